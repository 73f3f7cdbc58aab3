"""Influence and recommendations against plain-Python versions and held-out reviews."""

from __future__ import annotations

import pytest

from revlens.model.sentiment import assign_split
from revlens.operators.influence import influence
from revlens.plans import insights, queries
from revlens.plans.inputs import current_of
from revlens.sources.keyed import replace_table
from revlens.sources.tables import SCHEMAS


def plain_influence(people, links, damping=0.85):
    """Repeats the equation until nothing changes."""
    lists = {u: [v for a, v in links if a == u] for u in people}
    value = dict.fromkeys(people, 1 / len(people))
    for _ in range(300):
        idle = sum(value[u] for u in people if not lists[u])
        new = dict.fromkeys(people, (1 - damping + damping * idle) / len(people))
        for u, friends in lists.items():
            for v in friends:
                new[v] += damping * value[u] / len(friends)
        value = new
    return value


@pytest.mark.parametrize("links", [
    [], [("a", "a")], [("a", "b"), ("b", "a"), ("c", "a"), ("d", "e")], [("a", "b"), ("b", "c"), ("c", "d")],
    [(u, v) for u in "abcde" for v in "abc" if u != v] + [("f", "f")]])
def test_influence_in_small_graphs(spark, links):
    people = spark.createDataFrame([(p, None) for p in "abcdef"], "user_id string, name string")
    got = influence(spark, people, spark.createDataFrame(links, "user_id string, friend_id string")).collect()
    assert {r["user_id"]: r["influence"] for r in got} == pytest.approx(plain_influence("abcdef", links), rel=1e-6)


def test_people_whom_nobody_lists_need_no_more_hops(spark, monkeypatch):
    people = spark.createDataFrame([(p, None) for p in "abcdef"], "user_id string, name string")
    links = [(u, v) for u in "abcde" for v in "abcde" if u != v] + [("f", "a")]
    kind, hops = type(people), []
    plain = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: hops.append(df) or plain(df))
    got = influence(spark, people, spark.createDataFrame(links, "user_id string, friend_id string")).collect()
    assert {r["user_id"]: r["influence"] for r in got} == pytest.approx(plain_influence("abcdef", links), rel=1e-6)
    assert len(hops) < 30


def test_influential_people(spark, data_root):
    tables = f"{data_root}/odd"
    people = {r["user_id"]: r["name"] for r in queries.friend_graph_vertices(spark, tables).collect()}
    links = [tuple(r) for r in queries.build_friend_graph(spark, tables).collect()]
    got = insights.influential_people(spark, tables).collect()
    assert {r["user_id"]: r["name"] for r in got} == people and len(got) == len(people)
    assert {r["user_id"]: r["influence"] for r in got} == pytest.approx(plain_influence(list(people), links), rel=1e-6)


def test_recommendations_are_new_to_the_user(spark, data_root):
    tables = f"{data_root}/odd"
    found = insights.recommend_businesses(spark, tables).persist()
    reviewed = current_of(spark, tables).select("user_id", "business_id")
    assert found.count() > 0 and found.join(reviewed, ["user_id", "business_id"]).isEmpty()
    assert found.where("rank > 10 or expected not between 1 and 5 or expected is null").isEmpty()
    assert found.groupBy("user_id", "rank").count().where("count > 1").isEmpty()


def test_telling_terms_are_counted_once_for_all_categories(spark, tmp_path, monkeypatch):
    # Made-up reviews: one without text, one without stars, one of an unknown business and copies.
    reviews = [("r1", "u1", "b1", "5", "Good, good soup!"), ("r2", "u2", "b1", "1", "bad soup"), ("r3", "u1", "b2", "4", "soup"),
               ("r4", "u1", "b3", "5", "no category"), ("r5", "u1", "b9", "5", "unknown"), ("r6", "u3", "b1", "5", None),
               ("r7", "u4", "b1", None, "unlabelled"), ("r8", "u5", "b2", "1", " the ! "), ("r2", "u2", "b1", "1", "bad soup")]
    businesses = [("b1", "Food, Bars , Food,"), ("b2", "Bars"), ("b3", None), ("b2", "Bars")]
    for name, rows, columns in (("reviews", reviews, ["review_id", "user_id", "business_id", "stars", "text"]),
                                ("businesses", businesses, ["business_id", "categories"])):
        given = [tuple(dict(zip(columns, row, strict=True)).get(c) for c in SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(given, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    stored = []
    monkeypatch.setattr(insights, "replace_table", lambda df, path: stored.append(df) or replace_table(df, path))
    got = [(r["category"], r["label"], r["rank"], r["term"], r["positive"], r["negative"])
           for r in insights.telling_terms_by_category(spark, str(tmp_path), n=2).collect()]
    assert sorted(got) == [
        ("Bars", 0.0, 1, "bad", 0, 1), ("Bars", 0.0, 2, "bad soup", 0, 1), ("Bars", 1.0, 1, "good", 2, 0), ("Bars", 1.0, 2, "good good", 1, 0),
        ("Food", 0.0, 1, "bad", 0, 1), ("Food", 0.0, 2, "bad soup", 0, 1), ("Food", 1.0, 1, "good", 2, 0), ("Food", 1.0, 2, "good good", 1, 0)]
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert len([line for line in plan if "Aggregate [" in line and "term#" in line]) == 1
