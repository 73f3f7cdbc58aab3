"""Text features and the sentiment model against literal re-statements."""

from __future__ import annotations

from collections import Counter
import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revlens.functions.text import each_term, featurize, text_terms
from revlens.model import sentiment as model_ops
from revlens.operators.reviews import current_reviews
from revlens.plans import queries
from revlens.sources.tables import REVIEW_SCHEMA
from tests import brute


def test_hashed_term_counts_match_murmur3_buckets(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["review_id"]: (list(r["features"]), r["n_terms"])
           for r in queries.hashed_term_counts(spark, tables).collect()}
    texts = {r["review_id"]: r["text"] for r in brute.read_rows(tables, "reviews")
             if r["text"] is not None}
    assert set(got) == set(texts)
    for rid, text in texts.items():
        assert got[rid] == (brute.hashed_counts(text, 20), len(brute.terms(text))), rid


def test_terms_of_a_sentence(spark):
    df = spark.createDataFrame([(" The soup was NOT hot,  sadly! ",), ("Superb",), ("",)], "text string")
    rows = text_terms(df).select("text", "words", "bigrams", "terms").collect()
    by_text = {r["text"]: r for r in rows}
    assert by_text[" The soup was NOT hot,  sadly! "]["words"] == ["soup", "hot", "sadly"]
    assert by_text[" The soup was NOT hot,  sadly! "]["bigrams"] == ["soup hot", "hot sadly"]
    assert by_text["Superb"]["bigrams"] == []
    assert by_text[""]["terms"] == []


def test_bigrams_only_gives_a_zero_vector_for_one_word(spark):
    df = spark.createDataFrame([("Superb",)], "text string")
    row = featurize(df, 20, unigrams=False).select(vector_to_array("features").alias("f")).first()
    assert row["f"] == [0.0] * 20


def test_featurize_keeps_labelled_rows_when_training(spark):
    stars = ["1.0", "2", "3.0", "4.5", "5", "x", None]
    rows = [(f"r{i}", f"u{i}", "b1", None, s, "2020-01-01", "nice food", "1", "0", "0")
            for i, s in enumerate(stars)]
    raw = spark.createDataFrame(rows, REVIEW_SCHEMA)
    current = current_reviews(raw)
    assert current.count() == 7
    labels = sorted(r["label"] for r in current.where(F.col("label").isNotNull()).collect())
    assert labels == [0.0, 0.0, 1.0]


def _train_counts(spark, tables):
    rows = {r["review_id"]: r for r in queries.train_test_split(spark, tables).collect()}
    current = {r["review_id"]: r["text"]
               for r in current_reviews(spark.read.parquet(f"{tables}/reviews.parquet")).collect()}
    counts = {0.0: [0.0] * 20, 1.0: [0.0] * 20}
    docs = {0.0: 0, 1.0: 0}
    for rid, r in rows.items():
        if r["split"] != "train":
            continue
        docs[r["label"]] += 1
        for i, c in enumerate(brute.hashed_counts(current[rid], 20)):
            counts[r["label"]][i] += c
    return counts, docs


def test_naive_bayes_weights_follow_the_closed_form(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts, docs = _train_counts(spark, tables)
    n = docs[0.0] + docs[1.0]
    got = queries.naive_bayes_weights(spark, tables).collect()
    assert len(got) == 40
    for r in got:
        lab = r["label"]
        assert r["log_prior"] == pytest.approx(math.log((docs[lab] + 1) / (n + 2)), abs=1e-9)
        total = sum(counts[lab])
        want = math.log((counts[lab][r["bucket"]] + 1) / (total + 20))
        assert r["log_weight"] == pytest.approx(want, abs=1e-9)


def test_training_refuses_one_label(spark):
    train = spark.createDataFrame([("good food", 1.0), ("great", 1.0)], "text string, label double")
    with pytest.raises(model_ops.SingleLabelError):
        model_ops.fit(model_ops.naive_bayes_pipeline(64), train)


def test_retrained_model_beats_majority_and_reloads(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    current = current_reviews(spark.read.parquet(f"{tables}/reviews.parquet"))
    model, metrics, path = model_ops.retrain(current, str(tmp_path / "models"))
    assert metrics["accuracy"] >= metrics["majority_rate"]
    assert metrics["accuracy"] >= 0.8
    assert model_ops.latest_model_path(spark, str(tmp_path / "models")) == path
    again = model_ops.load_model(path)
    sample = current.select("review_id", "text")
    a = {r["review_id"]: r["sentiment"] for r in model_ops.predict(model, sample).collect()}
    b = {r["review_id"]: r["sentiment"] for r in model_ops.predict(again, sample).collect()}
    assert a == b


def test_confusion_matrix_adds_up_to_test_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    cells = queries.sentiment_confusion_matrix(spark, tables).collect()
    split = queries.train_test_split(spark, tables).where(F.col("split") == "test").count()
    assert len(cells) == 4 and sum(r["reviews"] for r in cells) == split


def test_logistic_regression_beats_majority(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = {r["model"]: r for r in queries.logistic_regression_model(spark, tables).collect()}
    majority = queries.retrain_sentiment_model(spark, tables).first()["majority_rate"]
    assert rows["logistic_regression"]["accuracy"] >= majority
    assert rows["naive_bayes"]["test_rows"] == rows["logistic_regression"]["test_rows"]


def test_batch_predictions_cover_every_current_review(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = queries.batch_predict_sentiment(spark, tables)
    current = current_reviews(spark.read.parquet(f"{tables}/reviews.parquet"))
    assert got.count() == current.count()
    bad = got.where(~F.col("sentiment").isin(0.0, 1.0) | (F.col("probability") < 0)
                    | (F.col("probability") > 1))
    assert bad.count() == 0


def test_featurized_reviews_match_murmur3_buckets(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = queries.featurize_reviews(spark, tables).collect()
    texts = {r["review_id"]: r["text"]
             for r in current_reviews(spark.read.parquet(f"{tables}/reviews.parquet")).collect()}
    assert rows and all(r["label"] in (0.0, 1.0) for r in rows)
    for r in rows:
        assert r["terms"] == brute.terms(texts[r["review_id"]])
        assert list(r["features"]) == brute.hashed_counts(texts[r["review_id"]], 20)


def test_tf_idf_rescales_by_document_frequency(spark, data_root):
    from revlens.functions.text import tf_idf
    from revlens.operators.reviews import distinct_documents

    tables = f"{data_root}/sf0.001"
    docs = distinct_documents(spark.read.parquet(f"{tables}/reviews.parquet"))
    got = {r["review_id"]: r["features"].toArray().tolist()
           for r in tf_idf(docs, 20).select("review_id", "features").collect()}
    counts = {r["review_id"]: brute.hashed_counts(r["text"], 20) for r in docs.collect()}
    n = len(counts)
    df = [sum(1 for c in counts.values() if c[i] > 0) for i in range(20)]
    for rid, c in counts.items():
        want = [c[i] * math.log((n + 1) / (df[i] + 1)) for i in range(20)]
        assert got[rid] == pytest.approx(want, abs=1e-9)


def test_every_term_is_counted(spark, data_root):
    from revlens.functions.text import term_counts
    from revlens.operators.reviews import distinct_documents

    docs = distinct_documents(spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet"))
    texts = {r["review_id"]: r["text"] for r in docs.collect()}
    got = {r["review_id"]: [tuple(f) for f in r["features"]] for r in term_counts(docs).collect()}
    assert got == {i: sorted(Counter(brute.terms(t)).items()) for i, t in texts.items()}


def test_term_counts_are_made_inside_the_rows(spark):
    """A row for each term would make many times the size of the texts to shuffle."""
    from revlens.functions.text import term_counts

    docs = spark.createDataFrame([("a", "b b c"), ("a", "b"), ("n", ""), (None, "x x")], "review_id string, text string")
    counts = term_counts(docs)
    assert "Generate" not in counts._jdf.queryExecution().toString()
    assert {r["review_id"]: [tuple(f) for f in r["features"]] for r in counts.collect()} == {
        "a": [("b", 3), ("b b", 1), ("b c", 1), ("c", 1)], "n": [], None: [("x", 2), ("x x", 1)]}


def test_texts_are_split_once_for_their_terms(spark):
    texts = spark.createDataFrame([(1, "good food"), (2, ""), (3, None)], "id int, text string")
    terms = each_term(texts, "id")
    assert sorted(map(tuple, terms.collect())) == [(1, "food"), (1, "good"), (1, "good food")]
    assert "size(" not in terms._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_counts_occurrences_and_texts_in_one_plain_list(spark, tmp_path, monkeypatch):
    # Made-up reviews with repeated words, a copy, a text without terms and one missing.
    texts = {"r1": "soup, soup soup!", "r2": "Soup good", "r3": " the ! ", "r4": None, "r5": "good"}
    rows = [tuple({"review_id": i, "text": texts[i]}.get(c) for c in REVIEW_SCHEMA.names) for i in [*texts, "r1"]]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    kind, counted = type(spark.range(1)), []
    plain = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: counted.append(df) or plain(df))
    found = [tuple(r) for r in queries.bigram_vocabulary(spark, str(tmp_path), max_terms=4).collect()]
    assert found == [("soup", 4, 2, 0), ("good", 2, 2, 1), ("soup soup", 2, 1, 2), ("soup good", 1, 1, 3)]
    # A row for each occurrence is made without first building a list of structs.
    assert "lambdafunction" not in counted[0]._jdf.queryExecution().optimizedPlan().toString()


def test_classifier_on_ready_features_is_that_of_the_pipeline(spark):
    # Made-up reviews.
    rows = spark.createDataFrame([("good food", 1.0), ("bad food", 0.0), ("good", 1.0)], "text string, label double")
    pipeline = model_ops.naive_bayes_pipeline(16)
    ready = model_ops.fit_classifier(pipeline, model_ops.text_features(rows, 16).select("label", "features"))
    assert ready.theta == model_ops.fit(pipeline, rows).stages[-1].theta
