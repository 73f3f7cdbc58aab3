"""Scorecard rules, friend-graph rules and discovery rules on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import discovery, graph, scorecard
from revlens.plans import queries
from tests import brute
from tests.helpers import most_join_rows


def _scored(spark, rows):
    """Current-review rows (business_id, text, useful, label) for the scorecard."""
    return spark.createDataFrame(
        [(f"r{i}", b, t, u, s) for i, (b, t, u, s) in enumerate(rows)],
        "review_id string, business_id string, text string, useful bigint, label double")


def test_golden_scorecard(spark):
    rows = [("111", "review1", 23, 1.0), ("111", "review2", 35, 1.0), ("111", "review3", 76, 0.0),
            ("222", "review4", 42, 0.0), ("222", "review5", 4, 0.0), ("222", "review6", 13, 1.0),
            ("333", "review7", 55, 0.0), ("333", "review8", 987, 0.0),
            ("444", "review9", 1, 1.0), ("444", "review10", 5, 1.0)]
    got = {r["business_id"]: (round(r["score"], 6), r["top5positive"], r["top5negative"])
           for r in scorecard.business_scorecard(_scored(spark, rows)).collect()}
    assert got == {
        "444": (1.0, ["review10", "review9"], None),
        "111": (round(2 / 3, 6), ["review1", "review2"], ["review3"]),
        "222": (round(1 / 3, 6), ["review6"], ["review4", "review5"]),
        "333": (0.0, None, ["review7", "review8"]),
    }


def test_ties_keep_more_than_five_and_strict_cut_keeps_five(spark):
    useful = [9, 8, 7, 6, 5, 5, 4]
    rows = [("b", f"t{u}-{i}", u, 1.0) for i, u in enumerate(useful)]
    loose = scorecard.business_scorecard(_scored(spark, rows)).first()
    strict = scorecard.business_scorecard(_scored(spark, rows), strict=True).first()
    assert len(loose["top5positive"]) == 6
    assert len(strict["top5positive"]) == 5


def test_useful_ranks_numerically_with_nulls_last(spark):
    rows = [("b", "nine", 9, 0.0), ("b", "seventy-six", 76, 0.0), ("b", "none", None, 0.0)]
    best = scorecard.most_useful_review(_scored(spark, rows)).first()
    assert best["review_id"] == "r1"
    top = scorecard.top_review_texts(_scored(spark, rows), k=2).first()
    assert top["top5negative"] == ["nine", "seventy-six"]


def test_equal_texts_collapse_but_both_count(spark):
    rows = [("b", "same", 3, 1.0), ("b", "same", 2, 1.0), ("b", "other", 1, 0.0)]
    card = scorecard.business_scorecard(_scored(spark, rows)).first()
    assert card["top5positive"] == ["same"]
    assert card["positive_count"] == 2 and card["review_count"] == 3


def test_friend_lists_are_cleaned(spark):
    users = spark.createDataFrame(
        [("u1", "A", "u2, u3, u2"), ("u2", "B", ""), ("u3", "C", "None"), ("u4", "D", None),
         ("u5", "E", "u5,x 9,")],
        "user_id string, name string, friends string")
    edges = sorted(tuple(r) for r in graph.friend_edges(users).collect())
    assert edges == [("u1", "u2"), ("u1", "u3"), ("u5", "u5"), ("u5", "x9")]
    vertices = {r["user_id"]: r["name"] for r in graph.friend_vertices(users, graph.friend_edges(users)).collect()}
    assert vertices == {"u1": "A", "u2": "B", "u3": "C", "u4": "D", "u5": "E", "x9": None}


def test_components_match_union_find(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        got = {r["user_id"]: r["component"] for r in queries.friend_components(spark, tables).collect()}
        users = brute.read_rows(tables, "users")
        edges = [tuple(r) for r in graph.friend_edges(spark.read.parquet(f"{tables}/users.parquet")).collect()]
        vertices = {u["user_id"] for u in users} | {a for a, _ in edges} | {b for _, b in edges}
        assert got == brute.components(vertices, edges), scale


def test_components_of_a_made_up_chain(spark):
    users = spark.createDataFrame(
        [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", None)],
        "user_id string, friends string")
    edges = graph.friend_edges(users)
    got = {r["user_id"]: r["component"]
           for r in graph.connected_components(spark, graph.friend_vertices(
               users.withColumn("name", F.lit(None).cast("string")), edges), edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_trending_matches_substrings_without_apostrophes(spark):
    businesses = spark.createDataFrame(
        [("b1", "One", "Town", "Bars, Food"), ("b2", "Two", "Town", "Barbers"),
         ("b3", "Three", "Town", "bar"), ("b4", "Four", "Town", None),
         ("b5", "Five", "Town", "Men's Clothing"), ("b6", "One", "Town", "Wine Bars")],
        "business_id string, name string, city string, categories string")
    scores = spark.createDataFrame([("b1", 0.5), ("b6", 0.9)], "business_id string, score double")
    scored = discovery.business_scores_or_zero(businesses, scores)
    requests = spark.createDataFrame(
        [(1, "Bar", "Town"), (2, "Mens", "Town"), (3, "Men's", "Town"), (4, "", "Town"),
         (5, "Bar", "town")], "request_id long, category string, city string")
    got = sorted((r["request_id"], r["rank"], r["business_id"], r["score"])
                 for r in discovery.trending_businesses(requests, scored).collect())
    assert got == [(1, 1, "b6", 0.9), (1, 2, "b1", 0.5), (1, 3, "b2", 0.0),
                   (2, 1, "b5", 0.0), (3, 1, "b5", 0.0)]
    by_name = sorted((r["request_id"], r["business_id"])
                     for r in discovery.trending_by_name(requests, scored).collect())
    assert by_name == [(1, "b2"), (1, "b6"), (2, "b5"), (3, "b5")]


def test_business_view_of_unknown_business_and_friendless_user(spark):
    users = spark.createDataFrame([("u1", "u2"), ("u2", None)], "user_id string, friends string")
    current = spark.createDataFrame(
        [("r1", "u2", "b1", "tasty", 4, 1.0), ("r2", "u3", "b1", "bland", 1, 0.0)],
        "review_id string, user_id string, business_id string, text string, useful bigint, label double")
    card = scorecard.business_scorecard(current)
    requests = spark.createDataFrame([(1, "u1", "b1"), (2, "u2", "b1"), (3, "u1", "nope")],
                                     "request_id long, user_id string, business_id string")
    got = {r["request_id"]: r["friend_reviews"]
           for r in discovery.business_view(requests, card, graph.friend_edges(users), current).collect()}
    assert got == {1: ["tasty"], 2: []}


def test_reviews_of_a_person_with_many_followers_are_not_paired_with_each(spark):
    # Made up: each requester has one friend, who follows a person with a review of every business.
    size = 200
    requests = spark.createDataFrame([(i, f"u{i}", f"b{i}") for i in range(size)], "request_id long, user_id string, business_id string")
    edges = spark.createDataFrame([(f"u{i}", f"v{i}") for i in range(size)] + [(f"v{i}", "w") for i in range(size)],
                                  "user_id string, friend_id string")
    current = spark.createDataFrame([("w", f"b{i}", f"r{i}") for i in range(size)], "user_id string, business_id string, review_id string")
    found = graph.reviews_within_two_hops(requests, edges, current)
    assert {tuple(r) for r in found.collect()} == {(i, "w", 2, f"r{i}") for i in range(size)}
    assert most_join_rows(found) <= 2 * size
