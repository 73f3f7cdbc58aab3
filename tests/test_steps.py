"""Rows of single steps and of jobs over the model's sentiment, against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from revlens.plans import queries, steps
from tests import brute


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scored(spark, tables):
    """Current reviews with the model's sentiment."""
    return [r.asDict() for r in steps.project_scored_reviews(spark, tables).collect()]


def _current(tables):
    return brute.review_winners_from_rows(brute.read_rows(tables, "reviews"), [])


@pytest.mark.parametrize("step", [steps.stream_source, steps.decode_payload])
def test_payloads_are_the_messages_as_text(spark, tables, step):
    got = {(r["partition"], r["offset"]): r["payload"] for r in step(spark, tables).collect()}
    messages = brute.read_rows(tables, "review_messages")
    assert got.keys() == {(r["partition"], r["offset"]) for r in messages}
    for r in messages:
        try:
            text = r["value"] if r["value"] is None else r["value"].decode()
        except UnicodeDecodeError:
            continue
        assert got[r["partition"], r["offset"]] == text


def test_scored_reviews_are_the_current_ones(tables, scored):
    want = _current(tables)
    assert len(scored) == len(want)
    assert ({(r["user_id"], r["business_id"]): (r["review_id"], r["review"]) for r in scored}
            == {key: (r["review_id"], r["text"]) for key, r in want.items()})
    assert {r["sentiment"] for r in scored} == {0.0, 1.0}


def test_filter_polarity(spark, tables, scored):
    for value in (0.0, 1.0):
        got = steps.filter_polarity(spark, tables, value).collect()
        assert (Counter(r["review_id"] for r in got)
                == Counter(r["review_id"] for r in scored if r["sentiment"] == value))


def test_stars_sentiment_disagreement(spark, tables, scored):
    got = {r["business_id"]: (r["labelled"], r["disagree"], r["share"])
           for r in queries.stars_sentiment_disagreement(spark, tables).collect()}
    labelled, disagree = Counter(), Counter()
    for r in scored:
        label = brute.label_of(brute.star_number(r["stars"]))
        if label is not None:
            labelled[r["business_id"]] += 1
            disagree[r["business_id"]] += label != r["sentiment"]
    assert got == {b: (n, disagree[b], disagree[b] / n) for b, n in labelled.items()}


def test_sort_by_score(spark, tables):
    got = [(r["business_id"], round(r["score"], 6)) for r in steps.sort_by_score(spark, tables).collect()]
    want = brute.scorecard(list(_current(tables).values()))
    assert got == sorted(((b, card[0]) for b, card in want.items()), key=lambda x: (-x[1], x[0]))


def test_stream_classify_and_the_scorecard_of_its_sentiment(spark, tables):
    messages = brute.valid_messages(brute.read_rows(tables, "review_messages"))
    found = {(r["partition"], r["offset"]): (r["review_id"], r["sentiment"])
             for r in steps.stream_classify(spark, tables).collect()}
    assert {at: r[0] for at, r in found.items()} == {(r["partition"], r["offset"]): r["review_id"] for r in messages}

    # The plain scorecard takes stars, so each sentiment stands as 5 stars or 1.
    rows = [{"business_id": r["business_id"], "text": r["obj"]["text"],
             "useful": brute.whole_number(r["obj"].get("useful")),
             "stars": 5.0 if found[r["partition"], r["offset"]][1] else 1.0}
            for r in brute.winners(messages).values()]
    got = {r["business_id"]: (round(r["score"], 6), r["positive_count"], r["review_count"],
                              r["top5positive"], r["top5negative"])
           for r in queries.sentiment_scorecard(spark, tables).collect()}
    assert got == brute.scorecard(rows)
