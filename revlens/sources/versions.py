"""Derived tables that are replaced as a whole while others read them.

Each refresh writes a new version into a folder of its own and, once it is
complete, records it in the table's list of versions. Readers take the newest
recorded one, so they move from one complete version to the next; a refresh
that fails leaves the previous version current, and results that still read an
older version stay valid.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revlens.sources.keyed import replace_table

VERSION_LIST = "versions"


class VersionedTable:
    """A table below ``root``. ``made_from`` tells versions of different inputs apart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, rows: DataFrame, made_from: str | None = None, sort_within: Sequence[str] = (),
                cluster_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as the new current version and return them read back."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        written = replace_table(rows, f"{self.root}/{version}", sort_within, cluster_by)
        (self.spark.createDataFrame([(version, made_from)], "version string, made_from string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSION_LIST}"))
        return written

    def newest(self) -> Row | None:
        """(version, made_from) of the current version; None before the first one."""
        try:
            listed = self.spark.read.parquet(f"{self.root}/{VERSION_LIST}")
        except AnalysisException:
            return None
        return listed.orderBy(F.col("version").desc()).first()

    def current(self) -> DataFrame:
        """The rows of the current version."""
        newest = self.newest()
        if newest is None:
            raise FileNotFoundError(f"no version of {self.root} is complete yet")
        return self.spark.read.parquet(f"{self.root}/{newest['version']}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever files of a table are added, removed or written again. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    row = files.agg(F.count("*").alias("files"), total.alias("total")).first()
    return f"{row['files']}:{row['total'] or 0}"
