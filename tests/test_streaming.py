"""Stream jobs against literal re-statements over the message table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.model import sentiment as model_ops
from revlens.operators.reviews import current_reviews
from revlens.plans import queries, steps
from revlens.sources.keyed import KeyedTable
from revlens.sources.tables import MESSAGE_SCHEMA
from revlens.streaming import jobs
from revlens.streaming.messages import decode, rejects
from tests import brute

SCALE = "sf0.01"


def _messages(data_root, scale=SCALE):
    return brute.read_rows(f"{data_root}/{scale}", "review_messages")


@pytest.fixture(params=["sf0.01", "odd"])
def scale(request):
    """Table folders the message jobs are checked on: sf0.01 and the odd-row copy."""
    return request.param


def test_quarantine_reasons(spark, data_root, scale):
    got = {(r["partition"], r["offset"]): (r["reason"], bytes(r["value"]) if r["value"] is not None else None)
           for r in queries.quarantine_bad_messages(spark, f"{data_root}/{scale}").collect()}
    want = {}
    for r in _messages(data_root, scale):
        reason = brute.reject_reason(r["value"])
        if reason:
            want[(r["partition"], r["offset"])] = (reason, r["value"])
    assert got == want


def test_made_up_bad_messages_are_rejected_and_the_rest_flow(spark):
    # Made-up payloads for the test: a broken object, a review without text and
    # one without a business id, next to one valid review.
    payloads = [b"{bad", b'{"review_id":"r1","user_id":"u1","business_id":"b1"}',
                b'{"review_id":"r2","user_id":"u1","text":"ok"}',
                b'{"review_id":"r3","user_id":"u1","business_id":"b1","text":"fine","stars":5}',
                b"\xff\xfe{}", b"[1, 2]", b"", None]
    rows = [(i, 0, dt.datetime(2023, 1, 1), "reviews", None, p, 0) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decoded = decode(df)
    reasons = {r["offset"]: r["reason"] for r in rejects(decoded).collect()}
    assert reasons == {0: "malformed", 1: "missing_text", 2: "missing_business_id",
                       4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed"}
    valid = jobs.valid_reviews(decoded).collect()
    assert [(r["review_id"], r["stars"]) for r in valid] == [("r3", 5.0)]


def test_parsed_messages(spark, data_root, scale):
    got = {(r["partition"], r["offset"]): (r["review_id"], r["business_id"], r["text"], r["stars"],
                                           r["useful"])
           for r in queries.parse_review_messages(spark, f"{data_root}/{scale}").collect()}
    want = {}
    for r in _messages(data_root, scale):
        obj = brute.decode_message(r["value"])
        if obj is None:
            continue
        useful = obj.get("useful")
        useful = useful if isinstance(useful, int) and not isinstance(useful, bool) else (
            int(useful.strip()) if isinstance(useful, str) and useful.strip().lstrip("-").isdigit()
            else None)
        want[(r["partition"], r["offset"])] = (
            brute.as_text(obj.get("review_id")), brute.as_text(obj.get("business_id")),
            brute.as_text(obj.get("text")), brute.star_number(obj.get("stars")), useful)
    assert got == want


def test_first_delivery_of_copies(spark, data_root, scale):
    got = {(r["partition"], r["offset"]) for r in
           queries.stream_dedup_messages(spark, f"{data_root}/{scale}").collect()}
    first = {}
    for r in brute.valid_messages(_messages(data_root, scale)):
        key = r["value"]
        rank = (r["timestamp"], r["partition"], r["offset"])
        if key not in first or rank < first[key]:
            first[key] = rank
    assert got == {(p, o) for _, p, o in first.values()}


def test_hourly_counts(spark, data_root, scale):
    got = {r["window_start"]: (r["messages"], r["valid"], r["rejected"], r["positive"], r["negative"])
           for r in queries.stream_hourly_review_counts(spark, f"{data_root}/{scale}").collect()}
    want: dict = {}
    for r in _messages(data_root, scale):
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        m, v, rej, pos, neg = want.get(hour, (0, 0, 0, 0, 0))
        ok = brute.reject_reason(r["value"]) is None
        stars = brute.star_number(brute.decode_message(r["value"]).get("stars")) if ok else None
        want[hour] = (m + 1, v + ok, rej + (not ok), pos + (stars in (4.0, 5.0)),
                      neg + (stars in (1.0, 2.0)))
    got = {k.replace(tzinfo=None): v for k, v in got.items()}
    assert got == want


def test_late_reviews(spark, data_root, scale):
    got = {(r["partition"], r["offset"]): r["lag"]
           for r in queries.late_reviews(spark, f"{data_root}/{scale}").collect()}
    want = {}
    for r in brute.valid_messages(_messages(data_root, scale)):
        if r["date"] is None:
            continue
        published = r["timestamp"].replace(tzinfo=None)
        lag = (published - r["date"]) // dt.timedelta(days=1)
        if lag > 7:
            want[(r["partition"], r["offset"])] = lag
    assert got == want


def test_superseded_messages(spark, data_root, scale):
    got = {(r["partition"], r["offset"]): r["winner_review_id"]
           for r in queries.superseded_messages(spark, f"{data_root}/{scale}").collect()}
    valid = brute.valid_messages(_messages(data_root, scale))
    best = brute.winners(valid)
    want = {}
    for r in valid:
        w = best[(r["user_id"], r["business_id"])]
        if r["review_id"] != w["review_id"]:
            want[(r["partition"], r["offset"])] = w["review_id"]
    assert got == want


def _split_messages(spark, data_root, folder, parts=3):
    """Land the message table as several files, so the stream sees several micro-batches."""
    table = pq.read_table(f"{data_root}/{SCALE}/review_messages.parquet")
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")


def test_stream_scoring_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    tables = f"{data_root}/{SCALE}"
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_messages(spark, data_root, landing)
    current = current_reviews(spark.read.parquet(f"{tables}/reviews.parquet"))
    model_dir = str(tmp_path / "models")
    model, _, _ = model_ops.retrain(current, model_dir)
    loaded = model_ops.load_model(model_ops.latest_model_path(spark, model_dir))

    def run(table, checkpoint, per_trigger):
        stream = jobs.file_message_stream(spark, str(landing), max_files_per_trigger=per_trigger)
        q = jobs.start_scoring(stream, loaded, str(tmp_path / table), str(tmp_path / f"{table}-rej"),
                               str(tmp_path / checkpoint))
        jobs.run_until_caught_up(q)
        return jobs.review_table(spark, str(tmp_path / table)).current()

    several = run("scored", "cp", 1)
    rows_once = Counter(tuple(r) for r in several.collect())
    again = run("scored", "cp", 1)
    assert Counter(tuple(r) for r in again.collect()) == rows_once
    one_batch = run("scored-one", "cp-one", None)
    assert Counter(tuple(r) for r in one_batch.collect()) == rows_once

    by_text = {r["review_id"]: r["sentiment"] for r in
               model_ops.predict(model, several.select("review_id", F.col("review").alias("text")))
               .collect()}
    assert all(by_text[r["review_id"]] == r["sentiment"] for r in several.collect())
    labelled = several.where(F.col("stars").isin(1.0, 2.0, 4.0, 5.0)).withColumn(
        "label", F.when(F.col("stars") >= 4, 1.0).otherwise(0.0))
    accuracy = labelled.agg(F.avg((F.col("label") == F.col("sentiment")).cast("double"))).first()[0]
    assert accuracy >= 0.8

    valid = brute.valid_messages(_messages(data_root))
    assert several.count() == len(brute.winners(valid))


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    rows = [(i, 0, dt.datetime(2023, 1, 1, 0, i), "reviews", None,
             f'{{"review_id":"r{i}","user_id":"u{i % 2}","business_id":"b1","text":"t{i}",'
             f'"date":"2020-01-0{i + 1}"}}'.encode(), 0) for i in range(4)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "in"))
    log = str(tmp_path / "log")
    batch = spark.read.parquet(str(tmp_path / "in"))
    table = jobs.review_table(spark, log)
    valid = jobs.valid_reviews(decode(batch)).drop("partition", "offset", "timestamp", "value",
                                                   "date_text")
    table.upsert(valid, 7)
    first = sorted(tuple(r) for r in table.current().collect())
    table.upsert(valid, 7)
    assert sorted(tuple(r) for r in table.current().collect()) == first
    assert [r[0] for r in first] == ["r2", "r3"]


def test_stream_scorecard_over_batch_and_stream(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["business_id"]: (round(r["score"], 6), r["positive_count"], r["review_count"],
                              r["top5positive"], r["top5negative"])
           for r in queries.stream_scorecard(spark, tables).collect()}
    best = brute.review_winners_from_rows(brute.read_rows(tables, "reviews"), _messages(data_root, scale))
    assert got == brute.scorecard(list(best.values()))


def test_windows_and_copies_across_micro_batches(spark, data_root, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_messages(spark, data_root, landing, parts=4)

    def stream():
        return jobs.file_message_stream(spark, str(landing), max_files_per_trigger=1)

    hours = str(tmp_path / "hours")
    jobs.run_until_caught_up(jobs.start_hourly_counts(stream(), hours, str(tmp_path / "cp-h")))
    jobs.run_until_caught_up(jobs.start_hourly_counts(stream(), hours, str(tmp_path / "cp-h")))
    got = {r["window_start"].replace(tzinfo=None): (r["messages"], r["valid"])
           for r in KeyedTable(spark, hours, ["window_start"], ["_version"]).current().collect()}
    want: dict = {}
    for r in _messages(data_root):
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        m, v = want.get(hour, (0, 0))
        want[hour] = (m + 1, v + (brute.reject_reason(r["value"]) is None))
    assert got == want

    first = str(tmp_path / "first")
    jobs.run_until_caught_up(jobs.start_first_delivery(stream(), first, str(tmp_path / "cp-f")))
    kept = {(r["partition"], r["offset"]) for r in
            KeyedTable(spark, first, ["value"], ["timestamp", "partition", "offset"], keep="least")
            .current().collect()}
    best = {}
    for r in brute.valid_messages(_messages(data_root)):
        rank = (r["timestamp"], r["partition"], r["offset"])
        if r["value"] not in best or rank < best[r["value"]]:
            best[r["value"]] = rank
    assert kept == {(p, o) for _, p, o in best.values()}


@pytest.fixture(scope="module")
def many_files(data_root, tmp_path_factory):
    """The tables with the message topic as a folder of several files."""
    tables = tmp_path_factory.mktemp("tables")
    for name in ("reviews", "review_messages"):
        table = pq.read_table(f"{data_root}/{SCALE}/{name}.parquet")
        (tables / f"{name}.parquet").mkdir()
        for i in range(3):
            pq.write_table(table.slice(i * len(table) // 3, (i + 1) * len(table) // 3 - i * len(table) // 3),
                           tables / f"{name}.parquet" / f"part-{i}.parquet")
    return str(tables)


def test_late_reviews_of_a_topic_in_many_files(spark, data_root, many_files):
    found, want = (Counter(map(tuple, queries.late_reviews(spark, tables).collect()))
                   for tables in (many_files, f"{data_root}/{SCALE}"))
    assert found == want and found
    assert queries.stream_hourly_review_counts(spark, many_files).agg(F.sum("messages")).first()[0] == len(_messages(data_root))


def test_messages_of_a_topic_in_many_files_are_classified(spark, data_root, many_files):
    scored = steps.stream_classify(spark, many_files)
    assert (Counter((r["partition"], r["offset"]) for r in scored.where("sentiment is not null").collect())
            == Counter((r["partition"], r["offset"]) for r in brute.valid_messages(_messages(data_root))))


def test_stream_source_reads_a_topic_in_many_files(spark, data_root, many_files):
    assert (Counter((r["partition"], r["offset"]) for r in steps.stream_source(spark, many_files).collect())
            == Counter((r["partition"], r["offset"]) for r in _messages(data_root)))


@pytest.mark.parametrize("job", ["scoring", "arrivals", "routing"])
def test_no_task_holds_decoded_messages_in_a_cache(spark, tmp_path, monkeypatch, job):
    # Made-up messages for the test: a review and a broken object.
    payloads = [b'{"review_id":"r1","user_id":"u1","business_id":"b1","text":"fine"}', b"{bad"]
    spark.createDataFrame([(i, 0, dt.datetime(2023, 1, 1), "reviews", None, p, 0) for i, p in enumerate(payloads)],
                          MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic")
    cached = []
    monkeypatch.setattr(jobs, "rejects", lambda decoded: cached.append(decoded.is_cached) or rejects(decoded))
    monkeypatch.setattr(jobs, "predict", lambda model, rows: rows.withColumn("sentiment", F.lit(1.0)))
    stream, ends = jobs.file_message_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/checkpoint"
    valid, bad = (KeyedTable(spark, f"{tmp_path}/{name}", ["review_id"], ["date"]) for name in ("valid", "bad"))
    if job == "arrivals":
        query = jobs.start_arrivals(stream, None, valid, bad, ends, 0)
    elif job == "scoring":
        query = jobs.start_scoring(stream, None, valid.path, bad.path, ends)
    else:
        query = jobs.start_routing(stream, valid.path, bad.path, ends)
    jobs.run_until_caught_up(query)
    assert [r["review_id"] for r in valid.history().collect()] == ["r1"]
    assert [r["reason"] for r in bad.history().collect()] == ["malformed"]
    assert cached and not any(cached)
