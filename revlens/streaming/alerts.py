"""Alerts for businesses whose reviews turn negative, raised while the stream runs.

Two stream queries share the work, since each keeps state of its own kind. The
first knows the first delivery of every message and writes how the hourly counts
of a business change, taking a count back when an earlier delivery turns up
later. The second keeps the hours of each business and says which of them raise
an alert. How the topic is cut into batches, and in which order its partitions
arrive, makes no difference to the alerts that stand in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.model.sentiment import predict
from revlens.sources.keyed import KeyedTable
from revlens.streaming.jobs import start_batches
from revlens.streaming.messages import decode, valid_reviews

HOUR = 3_600
DELIVERY = ["sent_at", "partition", "offset"]
CHANGES = "business_id string, hour long, reviews long, negative long"
HOURS = "hours array<bigint>, reviews array<bigint>, negative array<bigint>, raised array<boolean>"
ALERTS = "business_id string, hour long, reviews long, negative long, raised boolean"


def _count_first_delivery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count a message in the hour of its first delivery, moving it when an earlier one arrives."""
    known = state.getOption
    first = known
    for batch in batches:
        row = batch.sort_values(DELIVERY).iloc[0]
        delivery = tuple(int(row[c]) for c in DELIVERY)
        if first is None or delivery < tuple(first[:3]):
            first = (*delivery, row["business_id"], int(row["negative"]))
    if first == known:
        return
    state.update(first)
    moved = [(first, 1)] if known is None else [(known, -1), (first, 1)]
    yield pd.DataFrame([(business, sent_at // (HOUR * 1_000_000), sign, sign * negative)
                        for (sent_at, _, _, business, negative), sign in moved],
                       columns=["business_id", "hour", "reviews", "negative"])


def _alerts_of(hours: dict[int, tuple[int, int]]) -> dict[int, bool]:
    """Whether each hour raises an alert: it is mostly negative, and the one with reviews before it was not."""
    raised, before = {}, False
    for hour in sorted(hours):
        reviews, negative = hours[hour]
        turned = 2 * negative > reviews
        raised[hour] = turned and not before
        before = turned
    return raised


def _watch_business(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the hours of a business and return those that changed."""
    hours, known = {}, {}
    if state.exists:
        for hour, reviews, negative, raised in zip(*state.get, strict=True):
            hours[hour], known[hour] = (reviews, negative), (reviews, negative, raised)
    for batch in batches:
        for hour, change in batch.groupby("hour")[["reviews", "negative"]].sum().iterrows():
            reviews, negative = hours.get(hour, (0, 0))
            hours[hour] = (reviews + int(change["reviews"]), negative + int(change["negative"]))
    hours = {hour: counts for hour, counts in hours.items() if counts[0]}
    found = {hour: (*hours[hour], raised) for hour, raised in _alerts_of(hours).items()}
    columns = [list(c) for c in zip(*found.values(), strict=True)] or [[], [], []]
    state.update((list(found), *columns))
    changed = [(key[0], hour, *found.get(hour, (0, 0, False))) for hour in known.keys() | found.keys()
               if found.get(hour) != known.get(hour)]
    yield pd.DataFrame(changed, columns=["business_id", "hour", "reviews", "negative", "raised"])


def start_counting(stream: DataFrame, model: PipelineModel, changes_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Score the topic and write how each message changes the hourly counts of its business.

    The state holds one small row for each different message.
    """
    scored = predict(model, valid_reviews(decode(stream)).withColumnRenamed("review", "text"))
    rows = scored.select(F.sha2("value", 256).alias("digest"), F.unix_micros("timestamp").alias("sent_at"),
                         "partition", "offset", "business_id", (F.col("sentiment") == 0).cast("long").alias("negative"))
    changes = rows.groupBy("digest").applyInPandasWithState(
        _count_first_delivery, CHANGES, "sent_at long, partition long, offset long, business_id string, negative long",
        "append", GroupStateTimeout.NoTimeout)
    writer = (changes.writeStream.format("parquet").option("path", changes_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["business_id", "hour"], ["_version"])


def start_alerts(spark: SparkSession, changes_path: str, table_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Raise and withdraw alerts as the counts change; each micro-batch is upserted into the table.

    The state holds the hours with reviews of each business.
    """
    changes = spark.readStream.schema(CHANGES).parquet(changes_path)
    alerts = changes.groupBy("business_id").applyInPandasWithState(
        _watch_business, ALERTS, HOURS, "update", GroupStateTimeout.NoTimeout)
    table = alert_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("_version", F.lit(batch_id).cast("long")), batch_id)

    return start_batches(alerts, handle, checkpoint, available_now, "update")


def standing_alerts(table: KeyedTable) -> DataFrame:
    """(business_id, window_start, reviews, negative) of the alerts that stand."""
    return (table.current().where("raised")
            .select("business_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"), "reviews", "negative"))
