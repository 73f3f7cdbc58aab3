"""Publishing review records as messages on the review topic.

A message carries no key and a UTF-8 JSON object of the record's non-null
fields as its value. With a Kafka cluster the rows go to the topic through
Spark's Kafka sink; without one they land as Parquet files in the broker's
record layout (topic, partition, offset, timestamp, key, value), which the
streaming jobs read as a file stream. The number of messages sent is the
number of input rows, every one of which is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC = "reviews"


def to_messages(rows: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One unkeyed message per row; the value is a JSON object of the non-null fields."""
    fields = [F.col(c).cast("string").alias(c) for c in rows.columns]
    return rows.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*fields)).cast("binary").alias("value"))


def publish_rows(rows: DataFrame, destination: str, topic: str = TOPIC, fmt: str = "parquet",
                 **options: str) -> int:
    """Publish every row (valid or not) and return the number of messages sent.

    ``fmt="kafka"`` sends to a Kafka topic (``destination`` is the bootstrap
    server list); ``fmt="parquet"`` writes record files to the folder
    ``destination``, with partition 0 and offsets in write order per file.
    """
    messages = to_messages(rows, topic)
    if fmt == "kafka":
        writer = (messages.write.format("kafka")
                  .option("kafka.bootstrap.servers", destination).option("topic", topic))
        for key, value in options.items():
            writer = writer.option(key, value)
    else:
        records = messages.select(
            F.monotonically_increasing_id().alias("offset"),
            F.lit(0).alias("partition"),
            F.current_timestamp().alias("timestamp"),
            "topic", "key", "value",
            F.lit(0).alias("timestampType"))
        records.write.mode("append").format(fmt).save(destination)
    return rows.count()
