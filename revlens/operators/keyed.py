"""Keep one row per key: the building block of every upsert.

A keyed table (business, user, review) keeps, per key, the row that is
greatest by a version order. Resolving a key is a window over the key
partition with ``row_number() == 1``; Catalyst turns that filter into a
group limit that already runs before the shuffle, so a key's repeated rows
collapse on the map side and no group is materialised in one piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def _asc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   keep: str = "greatest") -> DataFrame:
    """Rows of ``df`` that are greatest (or least) per ``keys`` by ``order``.

    ``order`` is compared left to right; a null value ranks below every value.
    When the order ties, the rows must be copies of each other.
    """
    direction = _desc if keep == "greatest" else _asc
    window = Window.partitionBy(*keys).orderBy(*[direction(c) for c in order])
    return (df.withColumn("_pick", F.row_number().over(window))
              .where(F.col("_pick") == 1)
              .drop("_pick"))
