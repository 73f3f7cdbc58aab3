"""Message validity, empty batches and stored tables that are written again."""

from __future__ import annotations

import pytest

from revlens.operators.reports import text_key
from revlens.functions.values import to_number
from revlens.plans import queries
from revlens.sources.keyed import KeyedTable
from revlens.streaming.messages import decode

FIELDS = '"review_id":"r","user_id":"u","business_id":"b"'

# Made-up payloads: (text, whether it is one object, the text field).
PAYLOADS = [
    (f'{{{FIELDS},"text":"t"}}', True, "t"),
    (f' {{{FIELDS},"text":"t"}} \n', True, "t"),
    (f'{{{FIELDS},"text":4.50}}', True, "4.50"),
    (f'{{{FIELDS},"text":1e3}}', True, "1e3"),
    (f'{{{FIELDS},"text":"a","text":"b"}}', True, "b"),
    (f'{{{FIELDS},"text":null}}', True, None),
    (f'{{{FIELDS},"text":"t"}}{{{FIELDS},"text":"t"}}', False, None),
    (f'{{{FIELDS},"text":"t"}},{{}}', False, None),
    (f'{{{FIELDS},"text":"t"}} junk}}', False, None),
    (f'{{{FIELDS},"text":"t"}}],[', False, None),
    (f'{{{FIELDS},"text":"t"}}}}', False, None),
    (f'[{{{FIELDS},"text":"t"}}]', False, None),
    ('{bad', False, None), ("", False, None), ("null", False, None), (None, False, None),
]


def test_only_one_json_object_is_valid(spark):
    rows = spark.createDataFrame([(i, None if t is None else bytearray(t.encode())) for i, (t, _, _) in enumerate(PAYLOADS)],
                                 "offset int, value binary")
    got = {r["offset"]: (r["is_object"], r["f_text"]) for r in decode(rows).collect()}
    assert got == {i: (ok, text) for i, (_, ok, text) in enumerate(PAYLOADS)}


def test_an_empty_retry_clears_its_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], ["v"])
    table.upsert(rows.where("k = 0"), "first")
    assert table.current().columns == ["k", "v"] and table.current().count() == 0
    table.upsert(rows, "second")
    assert table.current().count() == 1
    table.upsert(rows.where("k = 0"), "second")
    assert table.current().count() == 0


def test_topics_without_bad_messages_or_without_any(spark, data_root, tmp_path):
    messages = spark.read.parquet(f"{data_root}/sf0.001/review_messages.parquet")
    good = decode(messages).where("reason is null").select(*messages.columns)
    for name, rows in (("good", good), ("none", messages.where("false"))):
        rows.coalesce(1).write.parquet(str(tmp_path / name / "review_messages.parquet"))
        assert queries.quarantine_bad_messages(spark, str(tmp_path / name)).count() == 0


def test_a_second_run_leaves_the_first_result_readable(spark, data_root, tmp_path):
    spark.conf.set("revlens.store.dir", str(tmp_path / "store"))
    try:
        first = queries.business_scorecard(spark, f"{data_root}/sf0.001")
        rows = first.count()
        second = queries.business_scorecard(spark, f"{data_root}/sf0.001")
        assert first.count() == second.count() == rows > 0
        assert queries.sentiment_confusion_matrix(spark, f"{data_root}/sf0.001").count() == 4
    finally:
        spark.conf.unset("revlens.store.dir")


def test_the_model_follows_the_reviews(spark, data_root, tmp_path):
    reviews = spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet")
    weights = []
    for share in (0, 1):
        reviews.where(f"crc32(review_id) % 3 >= {share}").coalesce(1).write.mode("overwrite").parquet(
            str(tmp_path / "reviews.parquet"))
        spark.catalog.refreshByPath(str(tmp_path / "reviews.parquet"))
        weights.append([r["log_weight"] for r in queries.naive_bayes_weights(spark, str(tmp_path)).orderBy(
            "label", "bucket").collect()])
    assert weights[0] != pytest.approx(weights[1])


def test_blank_text_and_numbers_with_letters(spark):
    rows = spark.createDataFrame([(" \t ", "4d"), ("A \t b ", " 4.5 "), ("a b", "5F")], "text string, stars string")
    got = rows.select(text_key("text"), to_number("stars")).collect()
    assert [tuple(r) for r in got] == [("", None), ("a b", 4.5), ("a b", None)]
