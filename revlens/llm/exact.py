"""Exact duplicates by a tree-merge of sorted digest runs.

Each input partition gives one run: its distinct digests, with the best row of
each. In every round FAN_IN runs with neighbouring numbers merge into one,
until a single run covers the table. A digest then has its keeper, which goes
back down the same tree to the partitions that hold copies. No step meets more
than FAN_IN rows of one digest, or more than one partition's copies of it, so
a text that makes up a third of the table crowds no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table

FAN_IN = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Of two texts with one digest, only those of equal size count as equal.
SAME_TEXT = ("digest", "size")
# monotonically_increasing_id has the partition's number above the lowest 33 bits.
PARTITION_SHIFT = 33


def _digested(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(row, run, id, chars, digest, size) of every row: ``row`` is unique, ``run`` its partition,
    ``chars`` the length of the text, digest and size those of the text without white space."""
    text = F.coalesce(text_column, F.lit(""))
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        F.char_length(text).alias("chars"), F.translate(text, WHITE_SPACE, "").alias("bare"))
            .select("row", F.shiftrightunsigned("row", PARTITION_SHIFT).alias("run"), "id", "chars",
                    F.unhex(F.sha2("bare", 256)).alias("digest"), F.octet_length("bare").alias("size")))


def _merged(runs: DataFrame, into: int) -> DataFrame:
    """Merge each ``into`` neighbouring runs: the best row and the number of copies of each text."""
    return (runs.groupBy(F.floor(F.col("run") / into).alias("run"), *SAME_TEXT)
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without ASCII white space. Of equal
    texts the longest original stays, then the one with the smallest id; its id
    is the ``keep_id`` of all. ``text_sha256`` is the digest of the text without
    white space.

    A null text counts as empty, and empty texts are equal. Exactly one row of a
    group is ``kept``, also where rows are repeated or ids shared; a row without
    an id stays only if no equally long copy has one. Other columns are not
    read. An empty table gives an empty result.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        return replace_table(rows, new_run_dir(spark, "digest-runs"))

    rows = stored(_digested(docs, id_column, text_column))
    best = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("unnamed"), "id", "row")
    levels = [stored(_merged(rows.select("run", *SAME_TEXT, best.alias("best"), F.lit(1).alias("copies")), 1))]
    last_run = rows.agg(F.max("run")).first()[0] or 0
    while last_run:
        levels.append(stored(_merged(levels[-1], FAN_IN)))
        last_run //= FAN_IN
    # Only texts with copies go back down.
    keepers = levels.pop().where("copies > 1")
    while levels:
        above = keepers.select(F.col("run").alias("above"), *SAME_TEXT, "best", "copies")
        below = levels.pop().select("run", *SAME_TEXT, F.floor(F.col("run") / FAN_IN).alias("above"))
        keepers = stored(below.join(above, ["above", *SAME_TEXT]).drop("above"))
    return (rows.join(keepers, ["run", *SAME_TEXT], "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
