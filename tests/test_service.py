"""Stored tables with a current version, and the service jobs that read them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.model import sentiment as model_ops
from revlens.plans import queries, service
from revlens.plans.inputs import current_scorecard, input_table, scorecard_table, stored_current_of, trained_model
from revlens.sources.versions import VersionedTable
from revlens.streaming import jobs
from tests import brute


def test_readers_get_the_newest_complete_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.current()
    first = table.replace(spark.range(3).selectExpr("id as n"))
    assert table.current().count() == 3
    broken = spark.range(5).select(F.expr("if(id = 4, raise_error('made up'), id)").cast("long").alias("n"))
    with pytest.raises(Exception, match="made up"):
        table.replace(broken)
    assert table.current().count() == 3
    table.replace(spark.range(7).selectExpr("id as n"))
    assert table.current().count() == 7 and first.count() == 3


def test_lookups_read_the_stored_scorecard_until_reviews_change(spark, data_root, tmp_path):
    for name in ("reviews", "view_requests"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    tables = str(tmp_path)
    queries.business_scorecard(spark, tables)
    table = scorecard_table(spark, tables)
    stored = table.newest()
    answers = queries.business_sentiment_lookup(spark, tables)
    assert table.newest() == stored and answers.count() > 0
    queries.business_scorecard(spark, tables)
    assert table.newest()["version"] > stored["version"] and answers.count() > 0
    # A delivery of fewer reviews makes the stored scorecard outdated.
    spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet").where("crc32(business_id) % 2 = 0").coalesce(1) \
        .write.mode("overwrite").parquet(str(tmp_path / "reviews.parquet"))
    spark.catalog.refreshByPath(str(tmp_path / "reviews.parquet"))
    assert current_scorecard(spark, tables).where("crc32(business_id) % 2 != 0").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_cards_after_the_stream(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    reviews = brute.read_rows(tables, "reviews")
    before, after = (brute.scorecard(list(brute.review_winners_from_rows(reviews, messages).values()))
                     for messages in ([], brute.read_rows(tables, "review_messages")))
    want = {}
    for business in before.keys() | after.keys():
        old, new = before.get(business), after.get(business)
        if old is None or new is None or old[1:] != new[1:]:
            want[business] = tuple(card and card[at] for at in (0, 2) for card in (old, new))
    got = {r["business_id"]: (r["old_score"] and round(r["old_score"], 6), r["new_score"] and round(r["new_score"], 6),
                              r["old_reviews"], r["new_reviews"])
           for r in service.refresh_stored_scorecard(spark, tables).collect()}
    assert got == want


def test_a_replay_answers_from_stored_tables_and_can_be_repeated(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    model = trained_model(stored_current_of(spark, tables))
    requests = brute.read_rows(tables, "view_requests")
    stored = brute.review_winners_from_rows(brute.read_rows(tables, "reviews"), brute.read_rows(tables, "review_messages"))
    texts = spark.createDataFrame([(r["text"],) for r in stored.values()], "text string").distinct()
    sentiment = {r["text"]: r["sentiment"] for r in model_ops.predict(model, texts).collect()}
    cards = brute.scorecard(list(stored.values()), label=lambda r: sentiment[r["text"]])
    friends = {(r["user_id"], r["friend_id"]) for r in queries.build_friend_graph(spark, tables).collect()}
    want = {}
    for r in requests:
        if r["business_id"] in cards:
            card = cards[r["business_id"]]
            said = sorted(row["text"] for (user, business), row in stored.items()
                          if business == r["business_id"] and (r["user_id"], user) in friends)
            want[r["request_id"]] = (r["business_id"], card[0], card[3], card[4], said)
    for _ in range(2):
        answers = service.run_service(
            spark, model, input_table(spark, tables, "reviews"),
            jobs.file_message_stream(spark, tables, "review_messages.parquet"), input_table(spark, tables, "users"),
            input_table(spark, tables, "view_requests"), str(tmp_path / "store"))
        assert {r["request_id"]: (r["business_id"], round(r["score"], 6), r["top5positive"], r["top5negative"],
                                  r["friend_reviews"]) for r in answers.collect()} == want
    assert want


def test_retraining_tests_both_models_on_the_grown_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = brute.review_winners_from_rows(brute.read_rows(tables, "reviews"), brute.read_rows(tables, "review_messages"))
    ids = [(r["review_id"],) for r in rows.values() if brute.label_of(r["stars"]) is not None]
    parts = {r["split"]: r["count"] for r in model_ops.assign_split(
        spark.createDataFrame(ids, "review_id string")).groupBy("split").count().collect()}
    previous, retrained = service.periodic_retraining(spark, tables).collect()
    assert (previous["model"], retrained["model"]) == ("previous", "retrained")
    assert retrained["train_rows"] == parts["train"] > previous["train_rows"]
    assert previous["test_rows"] == retrained["test_rows"] == parts["test"]
    assert min(previous["accuracy"], retrained["accuracy"]) > 0.8
