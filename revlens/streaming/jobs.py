"""Structured Streaming jobs over the review topic.

Every job reads the topic as a stream, keeps its progress in a checkpoint and
writes each micro-batch with ``foreachBatch`` into a keyed Parquet table (or a
file sink, which is exactly-once by its own log). A replayed micro-batch
overwrites its own batch partition, so a restart after a failure never counts
anything twice. Final answers are resolved from the stored tables, never kept
as running sums in the stream.

A job that writes valid and rejected messages reads its micro-batch twice. Decoded
messages take about ten times the room of their files, so they are not cached.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.model.sentiment import latest_model_path, load_model, predict
from revlens.operators.keyed import latest_per_key
from revlens.sources.keyed import KeyedTable
from revlens.sources.tables import MESSAGE_SCHEMA
from revlens.streaming.messages import decode, rejects, valid_reviews

SCORED_COLUMNS = ("review_id", "user_id", "business_id", "user_loc", "review", "useful",
                  "stars", "date", "sentiment")
ARRIVAL = ("timestamp", "partition", "offset")


def file_message_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in the broker's record layout.

    ``name_glob`` restricts what is read of the folder, be it single files or tables
    of many files; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name_glob:
        # In braces even a plain name is a pattern; Spark streams no single file by its path.
        folder = f"{folder.rstrip('/')}/{{{name_glob}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "reviews",
                         **options: str) -> DataFrame:
    """The review topic read from Kafka (needs the spark-sql-kafka package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, with a checkpoint."""
    # A batch without rows stores the columns, so readers also work on a topic without messages.
    handler(stream.sparkSession.createDataFrame([], stream.schema), -time.time_ns())
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed review table: one row per (user_id, business_id), greatest (date, review_id)."""
    return KeyedTable(spark, path, ["user_id", "business_id"], ["date", "review_id"])


def start_scoring(stream: DataFrame, model: PipelineModel, table_path: str, rejects_path: str,
                  checkpoint: str, available_now: bool = True,
                  model_version: str | None = None) -> StreamingQuery:
    """Classify every valid review on the stream and upsert it into the review table.

    The model is loaded by the caller once, before the query starts; a new
    model is adopted by restarting the query with it on the same checkpoint.
    Invalid messages go to ``rejects_path`` with their reason. With
    ``model_version`` each stored row also records the model that scored it.
    """
    columns = list(SCORED_COLUMNS) + (["model_version"] if model_version else [])
    spark = stream.sparkSession
    table = review_table(spark, table_path)
    rejected = KeyedTable(spark, rejects_path, ["partition", "offset"], ["partition"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch)
        rejected.upsert(rejects(decoded), batch_id)
        valid = valid_reviews(decoded).withColumnRenamed("review", "text")
        scored = predict(model, valid).withColumnRenamed("text", "review")
        if model_version:
            scored = scored.withColumn("model_version", F.lit(model_version))
        table.upsert(scored.select(*columns), batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def start_arrivals(stream: DataFrame, model: PipelineModel, table: KeyedTable, rejected: KeyedTable,
                   checkpoint: str, origin: int) -> StreamingQuery:
    """Like ``start_scoring`` for one of several topics that fill the same table.

    ``origin`` numbers the topics in the order in which they count as arriving; each stored row
    carries it with its place in the topic.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch)
        rejected.upsert(rejects(decoded).withColumn("origin", F.lit(origin)), f"{origin}-{batch_id}")
        scored = predict(model, valid_reviews(decoded).withColumnRenamed("review", "text"))
        table.upsert(scored.withColumnRenamed("text", "review").withColumn("origin", F.lit(origin))
                     .select(*SCORED_COLUMNS, "origin", *ARRIVAL), f"{origin}-{batch_id}")

    return start_batches(stream, handle, checkpoint)


def start_scoring_with_latest(stream: DataFrame, models_root: str, table_path: str,
                              rejects_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start scoring with the most recently registered model.

    To adopt a newly retrained model, stop the running query and call this
    again with the same checkpoint: the stream resumes after the last
    finished micro-batch, and later batches are scored by the new model.
    """
    path = latest_model_path(stream.sparkSession, models_root)
    version = path.rstrip("/").rsplit("/", 1)[-1]
    return start_scoring(stream, load_model(path), table_path, rejects_path, checkpoint,
                         available_now, model_version=version)


def start_routing(stream: DataFrame, log_path: str, rejects_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Split the stream into a log of valid review messages and a rejects table."""
    spark = stream.sparkSession
    log = KeyedTable(spark, log_path, ["partition", "offset"], ["partition"])
    rejected = KeyedTable(spark, rejects_path, ["partition", "offset"], ["partition"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch)
        rejected.upsert(rejects(decoded), batch_id)
        log.upsert(valid_reviews(decoded), batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def start_first_delivery(stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep, per byte-identical valid value, the least (timestamp, partition, offset).

    Resolution happens on read of the keyed table, so the answer does not
    depend on how far apart copies arrive or in which order partitions deliver.
    """
    table = KeyedTable(stream.sparkSession, table_path, ["value"],
                       ["timestamp", "partition", "offset"], keep="least")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(valid_reviews(decode(batch))
                     .select("value", "timestamp", "partition", "offset", "review_id"), batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Per one-hour publication window: messages, valid, rejected, positive, negative."""
    decoded = decode(stream)
    valid = F.col("reason").isNull()
    stars = F.col("_stars")
    return (decoded.withColumn("_stars", F.trim(F.col("f_stars")).try_cast("double"))
            .groupBy(F.window("timestamp", "1 hour"))
            .agg(F.count("*").alias("messages"),
                 F.count(F.when(valid, 1)).alias("valid"),
                 F.count(F.when(valid & stars.isin(4.0, 5.0), 1)).alias("positive"),
                 F.count(F.when(valid & stars.isin(1.0, 2.0), 1)).alias("negative"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "messages", "valid", (F.col("messages") - F.col("valid")).alias("rejected"),
                    "positive", "negative"))


def start_hourly_counts(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Maintain hourly counts; each micro-batch upserts the windows it changed.

    The state holds one small row per hour. ``watermark`` bounds it for a
    stream that runs for years, at the price of ignoring messages that
    arrive later than that.
    """
    source = stream.withWatermark("timestamp", watermark) if watermark else stream
    table = KeyedTable(stream.sparkSession, table_path, ["window_start"], ["_version"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("_version", F.lit(batch_id).cast("bigint")), batch_id)

    return start_batches(hourly_counts(source), handle, checkpoint, available_now, "update")


def late_messages(stream: DataFrame, lag_days: int = 7) -> DataFrame:
    """Valid messages published more than ``lag_days`` whole days after the review date."""
    rows = valid_reviews(decode(stream)).where(F.col("date").isNotNull())
    lag = F.floor((F.unix_seconds(F.col("timestamp"))
                   - F.unix_seconds(F.col("date").cast("timestamp"))) / 86400).cast("int")
    return (rows.withColumn("lag", lag)
            .where(F.col("lag") > lag_days)
            .select("partition", "offset", "review_id", "lag"))


def start_late_reviews(stream: DataFrame, out_path: str, checkpoint: str, lag_days: int = 7,
                       available_now: bool = True) -> StreamingQuery:
    """Write late reviews to a Parquet file sink (exactly-once through its log)."""
    writer = (late_messages(stream, lag_days).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def superseded(log: DataFrame) -> DataFrame:
    """Valid messages whose review loses to another review of the same user and business."""
    winners = (review_table_order(log)
               .select("user_id", "business_id", F.col("review_id").alias("winner_review_id")))
    return (log.join(winners, ["user_id", "business_id"])
            .where(F.col("review_id") != F.col("winner_review_id"))
            .select("partition", "offset", "review_id", "winner_review_id"))


def review_table_order(rows: DataFrame) -> DataFrame:
    """The surviving review per (user_id, business_id): greatest (date, review_id)."""
    return latest_per_key(rows, ["user_id", "business_id"], ["date", "review_id"])
