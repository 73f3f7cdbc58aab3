"""Keyed tables, JSON sources, publishing and the approximate reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revlens.operators import approx
from revlens.operators.reviews import current_reviews
from revlens.plans import queries
from revlens.sources.keyed import KeyedTable
from revlens.sources.messages import publish_rows
from revlens.sources.tables import read_json, write_json
from revlens.streaming.jobs import review_table


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                                       "date timestamp_ntz, text string")


def test_upsert_keeps_newest_in_any_batch_order(spark, tmp_path):
    old = _reviews(spark, [("r1", "u", "b", dt.datetime(2020, 1, 1), "old")])
    new = _reviews(spark, [("r2", "u", "b", dt.datetime(2021, 1, 1), "new")])
    undated = _reviews(spark, [("r9", "u", "b", None, "undated")])
    forward = review_table(spark, str(tmp_path / "a"))
    for i, df in enumerate([old, new, undated]):
        forward.upsert(df, i)
    backward = review_table(spark, str(tmp_path / "b"))
    for i, df in enumerate([undated, new, old]):
        backward.upsert(df, i)
    assert [r["text"] for r in forward.current().collect()] == ["new"]
    assert [r["text"] for r in backward.current().collect()] == ["new"]
    forward.upsert(new, 1)
    assert forward.history().count() == 3


def test_compaction_writes_elsewhere(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], ["v"])
    table.upsert(spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int"), "one")
    with pytest.raises(ValueError):
        table.compact(str(tmp_path / "t"))
    compacted = table.compact(str(tmp_path / "t2"))
    assert sorted(tuple(r) for r in compacted.current().collect()) == [("a", 2), ("b", 1)]


def test_dimension_load_from_json_lines_is_idempotent(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    for name in ("businesses", "users", "checkins"):
        write_json(spark.read.parquet(f"{tables}/{name}.parquet"), str(tmp_path / name))
    sources = [read_json(spark, str(tmp_path / n), n) for n in ("businesses", "users", "checkins")]
    store = str(tmp_path / "store")
    first = {r["table"]: r["row_count"] for r in queries.ingest_dimensions_from(spark, *sources, store).collect()}
    second = {r["table"]: r["row_count"] for r in queries.ingest_dimensions_from(spark, *sources, store).collect()}
    assert first == second
    direct = {r["table"]: r["row_count"] for r in queries.ingest_dimensions(spark, tables).collect()}
    assert first == direct
    stored = spark.read.parquet(f"{store}/users").drop("batch", "_load")
    assert stored.count() == spark.read.parquet(f"{tables}/users.parquet").count()


def test_published_messages_round_trip(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    sent = publish_rows(reviews, str(tmp_path / "topic"))
    assert sent == reviews.count()
    values = [json.loads(bytes(r["value"]).decode("utf-8"))
              for r in spark.read.parquet(str(tmp_path / "topic")).collect()]
    expected = [{k: v for k, v in r.asDict().items() if v is not None} for r in reviews.collect()]

    def canonical(d):
        return json.dumps(d, sort_keys=True)

    assert sorted(map(canonical, values)) == sorted(map(canonical, expected))


def test_distinct_reviewers_within_bound(spark, data_root):
    tables = f"{data_root}/sf0.1"
    raw = spark.read.parquet(f"{tables}/reviews.parquet")
    exact = (raw.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("n")))
    est = approx.approx_distinct_reviewers(raw)
    joined = exact.join(est, "business_id", "full")
    bad = joined.where(F.abs(F.col("reviewers") - F.col("n")) > F.greatest(F.lit(2), 0.06 * F.col("n")))
    assert joined.where(F.col("n").isNull() | F.col("reviewers").isNull()).count() == 0
    assert bad.count() == 0


def test_useful_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    current = current_reviews(spark.read.parquet(f"{tables}/reviews.parquet"))
    values = sorted(r["useful"] for r in current.where(F.col("useful").isNotNull()).collect())
    n = len(values)
    for r in approx.approx_useful_quantiles(current).collect():
        q, v = r["quantile"], r["useful"]
        assert v in values
        assert sum(x <= v for x in values) >= (q - 0.01) * n
        assert sum(x < v for x in values) <= (q + 0.01) * n


def test_top_categories_are_exact(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["category"]: r["reviews"] for r in queries.approx_top_categories(spark, tables).collect()}
    exact = {r["category"]: r["n"] for r in
             queries.business_categories(spark, tables)
             .join(current_reviews(spark.read.parquet(f"{tables}/reviews.parquet")), "business_id")
             .groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert len(got) == min(20, len(exact))
    cut = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(exact[c] == n for c, n in got.items())
    assert all(c in got for c, n in exact.items() if n > cut)
