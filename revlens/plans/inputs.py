"""Inputs shared by the runnable jobs: delivered tables and what Spark derives from them.

Jobs read the delivered tables through ``input_table``. Derived inputs used
more than once by one job (current reviews, friend edges) are written once to
a folder below the shared checkpoint folder and read back, so their shuffles
run once per job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import MODEL_BUCKETS
from revlens.functions.values import star_label
from revlens.model import sentiment as model_ops
from revlens.operators import discovery, graph, scorecard
from revlens.operators.reviews import REVIEW_KEY, current_reviews, distinct_documents
from revlens.session import ensure_utc, table_dir, table_root
from revlens.sources.keyed import KeyedTable, replace_table
from revlens.sources.tables import MESSAGE_SCHEMA, read_table, table_path
from revlens.sources.versions import VersionedTable, fingerprint
from revlens.streaming import jobs as stream_jobs
from revlens.streaming.messages import decode, valid_reviews


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered table read with its fixed schema (in a UTC session)."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def store_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job stores table ``name`` (see ``revlens.session.table_dir``)."""
    return table_dir(spark, tables_dir, name)


def current_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews of the delivered review table (lazy; for single use)."""
    return current_reviews(input_table(spark, tables_dir, "reviews"))


def stored_current_of(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current reviews, or some ``columns`` of them, written once to the shared folder and read back.

    Jobs that use the current reviews more than once read this table, so the
    de-duplication shuffle runs once per job, as it would against the stored
    keyed review table. Jobs that name their columns carry no texts through that shuffle.
    """
    return replace_table(current_of(spark, tables_dir).select(*columns or "*"), store_path(spark, tables_dir, "current_reviews"))


def scores_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-business score, positive and labelled counts."""
    return scorecard.business_scores(current_of(spark, tables_dir))


def scorecard_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The stored scorecard that requests are answered from."""
    return VersionedTable(spark, table_root(spark, tables_dir, "scorecard"))


def refreshed(table: VersionedTable, card: DataFrame, made_from: str | None = None) -> DataFrame:
    """Store a scorecard as the current one. Files hold ranges of businesses, so that lookups read
    few of them and a join can split a hot business."""
    return table.replace(card, made_from, sort_within=["business_id"], cluster_by=["business_id"])


def refreshed_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard of the delivered reviews, stored as the current one."""
    made_from = fingerprint(spark, table_path(tables_dir, "reviews"))
    card = scorecard.business_scorecard(stored_current_of(spark, tables_dir))
    return refreshed(scorecard_table(spark, tables_dir), card, made_from)


def current_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored scorecard; refreshed first if the reviews have changed since or there is none."""
    table = scorecard_table(spark, tables_dir)
    newest = table.newest()
    if newest and newest["made_from"] == fingerprint(spark, table_path(tables_dir, "reviews")):
        return table.current()
    return refreshed_scorecard(spark, tables_dir)


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend edges of the delivered user table (lazy; for single use)."""
    return graph.friend_edges(input_table(spark, tables_dir, "users"))


def stored_edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend edges written once and read back, for jobs that use them more than once."""
    return replace_table(edges_of(spark, tables_dir), store_path(spark, tables_dir, "friend_edges"))


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review texts by review_id."""
    return distinct_documents(input_table(spark, tables_dir, "reviews"))


def scored_businesses_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with their score, 0.0 when unscored."""
    return discovery.business_scores_or_zero(input_table(spark, tables_dir, "businesses"),
                                             scores_of(spark, tables_dir))


def trained_model(current: DataFrame, num_features: int = MODEL_BUCKETS) -> PipelineModel:
    """The naive Bayes pipeline trained on the training split of the current reviews."""
    rows = model_ops.training_rows(current)
    return model_ops.fit(model_ops.naive_bayes_pipeline(num_features), rows.where(F.col("split") == "train"))


def grown_reviews(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """The review table below ``run`` after the batch load and the whole stream, with star labels.

    Of reviews with equal date and id, the one that arrived last counts.
    """
    columns = ("review_id", "user_id", "business_id", "user_loc", "text", "stars", "useful", "date")
    table = KeyedTable(spark, f"{run}/reviews", REVIEW_KEY, ["date", "review_id", *stream_jobs.ARRIVAL])
    table.upsert(current_of(spark, tables_dir).select(
        *columns, *[F.lit(None).cast(MESSAGE_SCHEMA[c].dataType).alias(c) for c in stream_jobs.ARRIVAL]), "load-reviews")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = valid_reviews(decode(batch)).withColumnRenamed("review", "text")
        table.upsert(valid.select(*columns, *stream_jobs.ARRIVAL), f"stream-{batch_id}")

    stream = stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet")
    stream_jobs.run_until_caught_up(stream_jobs.start_batches(stream, handle, f"{run}/checkpoint"))
    stored = table.compact(f"{run}/reviews-compacted").compacted()
    return stored.select(*columns).withColumn("label", star_label("stars"))
