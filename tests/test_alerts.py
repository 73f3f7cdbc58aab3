"""Alerts raised by the running stream, against a recount of the whole topic."""

from __future__ import annotations

import datetime as dt

from revlens.model import sentiment as model_ops
from revlens.plans import service
from revlens.plans.inputs import stored_current_of, trained_model
from revlens.streaming import alerts, jobs
from tests import brute


def plain_alerts(messages, sentiment):
    """business and hour -> (reviews, negative) of every alert."""
    first = {}
    for m in brute.valid_messages(messages):
        sent = (m["timestamp"], m["partition"], m["offset"])
        if m["value"] not in first or sent < first[m["value"]][0]:
            first[m["value"]] = (sent, m["business_id"], sentiment[brute.as_text(m["obj"]["text"])] == 0.0)
    hours = {}
    for (sent_at, *_), business, negative in first.values():
        count = hours.setdefault(business, {}).setdefault(sent_at.replace(minute=0, second=0, microsecond=0), [0, 0])
        count[0] += 1
        count[1] += negative
    found = {}
    for business, counts in hours.items():
        before = False
        for hour, (reviews, negative) in sorted(counts.items()):
            if 2 * negative > reviews and not before:
                found[business, hour] = (reviews, negative)
            before = 2 * negative > reviews
    return found


def rows_of(found):
    return {(r["business_id"], r["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None)):
            (r["reviews"], r["negative"]) for r in found.collect()}


def sentiments(spark, model, messages):
    texts = {(brute.as_text(m["obj"]["text"]),) for m in brute.valid_messages(messages)}
    frame = spark.createDataFrame(sorted(texts), "text string")
    return {r["text"]: r["sentiment"] for r in model_ops.predict(model, frame).collect()}


def utc(messages):
    return [{**m, "timestamp": m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
             if m["timestamp"].tzinfo else m["timestamp"]} for m in messages]


def test_alerts_match_a_recount_however_messages_arrive(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    model = trained_model(stored_current_of(spark, tables))
    messages = utc(brute.read_rows(tables, "review_messages"))
    want = plain_alerts(messages, sentiments(spark, model, messages))
    assert want and rows_of(service.stream_business_alerts(spark, tables)) == want
    # The same messages, newest first and in four batches, with a restart after each.
    topic = spark.read.parquet(f"{tables}/review_messages.parquet")
    landing, run = str(tmp_path / "landing"), str(tmp_path)
    for part in (3, 2, 1, 0):
        rows = topic.where(f"month(timestamp) + if(partition % 2 = 0, 0, 1) = {part + 1}")
        rows.coalesce(1).write.mode("append").parquet(landing)
        jobs.run_until_caught_up(alerts.start_counting(
            jobs.file_message_stream(spark, landing), model, f"{run}/changes", f"{run}/counting"))
        jobs.run_until_caught_up(alerts.start_alerts(spark, f"{run}/changes", f"{run}/alerts", f"{run}/alerting"))
    assert spark.read.parquet(landing).count() == topic.count()
    assert rows_of(alerts.standing_alerts(alerts.alert_table(spark, f"{run}/alerts"))) == want
