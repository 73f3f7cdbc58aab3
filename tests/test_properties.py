"""Properties: results do not depend on partitioning, scores are shares, parsing is exact."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.values import list_length, split_list, to_number, to_whole
from revlens.operators.reviews import current_reviews
from revlens.operators.scorecard import business_scorecard
from tests.helpers import spark_rows


def _reviews(spark, data_root, partitions):
    raw = spark.read.parquet(f"{data_root}/sf0.01/reviews.parquet")
    return raw.repartition(partitions) if partitions else raw


def test_scorecard_does_not_depend_on_partitioning(spark, data_root):
    one = spark_rows(business_scorecard(current_reviews(_reviews(spark, data_root, 1))))
    many = spark_rows(business_scorecard(current_reviews(_reviews(spark, data_root, 7))))
    assert one == many


def test_scores_are_shares(spark, data_root):
    card = business_scorecard(current_reviews(_reviews(spark, data_root, None)))
    bad = card.where((F.col("score") < 0) | (F.col("score") > 1)
                     | (F.col("positive_count") > F.col("review_count"))
                     | (F.abs(F.col("score") * F.col("review_count") - F.col("positive_count")) > 1e-9))
    assert bad.count() == 0


def _python_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?\d{1,18}", t) else None


def _python_list(text):
    if text is None:
        return None
    return [p.strip(" ") for p in text.split(",") if p.strip(" ") != ""]


values = st.one_of(st.none(), st.text(alphabet=" ,0123456789.-+xe\t", max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_value_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_whole("t").alias("w"), to_number("t").alias("n"),
                     split_list("t").alias("l"), list_length("t").alias("c")).collect()
    for r in rows:
        assert r["w"] == _python_whole(r["t"]), r["t"]
        assert r["l"] == _python_list(r["t"]), r["t"]
        assert r["c"] == len(_python_list(r["t"]) or []), r["t"]
        if r["n"] is not None:
            assert r["n"] == float(r["t"].strip(" ")), r["t"]
