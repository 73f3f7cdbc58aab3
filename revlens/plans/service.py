"""Jobs that run the review service on its stored tables: refresh, replay and retraining."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.model import sentiment as model_ops
from revlens.operators import discovery, graph, scorecard
from revlens.operators.reviews import REVIEW_KEY
from revlens.plans.inputs import grown_reviews, input_table, refreshed, stored_current_of, trained_model
from revlens.session import ensure_utc, new_run_dir
from revlens.sources.keyed import KeyedTable
from revlens.sources.messages import publish_rows
from revlens.sources.versions import VersionedTable
from revlens.streaming import alerts
from revlens.streaming import jobs as stream_jobs


def refresh_stored_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose scorecard changed when it was refreshed after the stream had been loaded.

    The scorecard of the batch load is stored first and then replaced; both versions are compared
    as readers got them.
    """
    run = new_run_dir(spark, "scorecard-refresh")
    table = VersionedTable(spark, f"{run}/scorecard")
    refreshed(table, scorecard.business_scorecard(stored_current_of(spark, tables_dir)))
    before = table.current()
    refreshed(table, scorecard.business_scorecard(grown_reviews(spark, tables_dir, run)))
    return scorecard.changed_cards(before, table.current())


def _sentiment_card(stored: DataFrame) -> DataFrame:
    return scorecard.business_scorecard(stored.withColumnsRenamed({"review": "text", "sentiment": "label"}))


def run_service(spark: SparkSession, model: PipelineModel, reviews: DataFrame, messages: DataFrame,
                users: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """Publish ``reviews``, score them and the ``messages`` stream, and answer all page requests.

    Everything is stored below ``store``: the topic, the scored review table, rejects with their
    reason, the scorecard by stored sentiment, friend edges and vertices. Answers are read from
    these tables alone. Another run on the same store publishes copies, which change no table.
    """
    table = KeyedTable(spark, f"{store}/reviews", REVIEW_KEY, ["date", "review_id", "origin", *stream_jobs.ARRIVAL])
    rejected = KeyedTable(spark, f"{store}/rejects", ["origin", "partition", "offset"], ["partition"])
    publish_rows(reviews, f"{store}/topic")
    topic = stream_jobs.file_message_stream(spark, f"{store}/topic")
    for origin, stream in enumerate((topic, messages)):
        stream_jobs.run_until_caught_up(stream_jobs.start_arrivals(
            stream, model, table, rejected, f"{store}/checkpoint-{origin}", origin))

    scored = VersionedTable(spark, f"{store}/current_reviews")
    card, edges, vertices = (VersionedTable(spark, f"{store}/{name}")
                             for name in ("scorecard", "friend_edges", "friend_vertices"))
    scored.replace(table.current())
    refreshed(card, _sentiment_card(scored.current()))
    edges.replace(graph.friend_edges(users))
    vertices.replace(graph.friend_vertices(users, edges.current()))
    stored = scored.current().withColumnsRenamed({"review": "text", "sentiment": "label"})
    return discovery.business_view(requests, card.current(), edges.current(), stored)


def replay_review_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page request answered after all reviews and messages went through the service."""
    return run_service(
        spark, trained_model(stored_current_of(spark, tables_dir)), input_table(spark, tables_dir, "reviews"),
        stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet"),
        input_table(spark, tables_dir, "users"), input_table(spark, tables_dir, "view_requests"),
        new_run_dir(spark, "service"))


def periodic_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the model before and after a retraining, on the same held-out reviews.

    The previous model knows the reviews of the batch load, the retrained one also those that the
    stream has added. Both are saved, and tested as they are read back.
    """
    run = new_run_dir(spark, "retraining")
    results, saved = [], []
    test = None
    for name, current in (("previous", stored_current_of(spark, tables_dir)),
                          ("retrained", grown_reviews(spark, tables_dir, run))):
        rows = model_ops.training_rows(current)
        model, train_rows = model_ops.fit_counted(model_ops.naive_bayes_pipeline(), rows.where("split = 'train'"))
        saved.append((name, train_rows, model_ops.save_model(model, f"{run}/models")))
        test = rows.where("split = 'test'")
    for name, train_rows, path in saved:
        tested = model_ops.evaluation_frame(model_ops.predict(model_ops.load_model(path), test)).first()
        results.append((name, train_rows, tested["test_rows"], tested["accuracy"]))
    return spark.createDataFrame(results, "model string, train_rows long, test_rows long, accuracy double")


def stream_business_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which the reviews of a business turned mostly negative, by the model's sentiment."""
    ensure_utc(spark)
    run = new_run_dir(spark, "alerts")
    model = trained_model(stored_current_of(spark, tables_dir))
    messages = stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet")
    stream_jobs.run_until_caught_up(alerts.start_counting(messages, model, f"{run}/changes", f"{run}/counting"))
    stream_jobs.run_until_caught_up(alerts.start_alerts(spark, f"{run}/changes", f"{run}/alerts", f"{run}/alerting"))
    return alerts.standing_alerts(alerts.alert_table(spark, f"{run}/alerts"))
