"""Keyed tables on plain Parquet.

There is no MERGE on plain Parquet, and a job must never overwrite the folder
it reads. A keyed table is therefore a folder of write batches: each load or
micro-batch is written to its own ``batch=<id>`` partition, so a retried batch
replaces only itself. Reading the
table resolves every key to its greatest row by the table's version order.
Compaction is an ordinary job that writes the resolved rows to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revlens.operators.keyed import latest_per_key

BATCH_COLUMN = "batch"


class KeyedTable:
    """A Parquet folder holding upserts for ``keys``; the greatest ``order`` wins."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[str], keep: str = "greatest"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.keep = keep

    def upsert(self, df: DataFrame, batch_id: str | int) -> None:
        """Write one batch to its own folder. Writing the same batch id again replaces it, so
        retries and replays leave the table unchanged. A batch without rows still
        stores its columns, and clears what an earlier try wrote."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def history(self) -> DataFrame | None:
        """Every row ever written, with its batch id; None before the first write."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def current(self) -> DataFrame:
        """One row per key: the greatest by the version order."""
        rows = self.history()
        if rows is None:
            raise FileNotFoundError(f"keyed table {self.path} has no batches yet")
        return latest_per_key(rows, self.keys, self.order, self.keep).drop(BATCH_COLUMN)

    def compacted(self) -> DataFrame:
        """The rows of a table that ``compact`` has just made: one for each key already."""
        return self.history().drop(BATCH_COLUMN)

    def compact(self, new_path: str) -> KeyedTable:
        """Write the resolved rows to a new folder and return that table."""
        if new_path.rstrip("/") == self.path:
            raise ValueError("compaction must write to a new folder, not the one it reads")
        table = KeyedTable(self.spark, new_path, self.keys, self.order, self.keep)
        table.upsert(self.current(), "compacted")
        return table


def replace_table(df: DataFrame, path: str, sort_within: Sequence[str] = (),
                  cluster_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a derived table (a scorecard, a report) and return it read back.

    ``cluster_by`` range-partitions the rows before writing, so each file
    holds a disjoint key range and readers looking up one key skip the other
    files by their min/max statistics; ``sort_within`` orders rows inside each
    file. Only use this for tables computed from other inputs: the folder
    written must not be one the plan reads.
    """
    out = df.repartitionByRange(*cluster_by) if cluster_by else df
    out = out.sortWithinPartitions(*sort_within) if sort_within else out
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
