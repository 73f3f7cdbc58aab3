"""Bounded training rows from documents and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_rows(docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents with a text, each text once.

    The rows are those of ``labels`` whose hashed id comes first, so the same
    ones are taken every time; ``max_rows`` also bounds what is broadcast.
    Labels that are null or belong to no document are ignored.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(id_column, F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_column), id_column, "label").limit(max_rows))
    return (docs.select(id_column, F.col(text_column).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), id_column)
            .select("text", "label").distinct())
