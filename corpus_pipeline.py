"""Prepares documents for training: filters, removes near-duplicates and benchmark leaks, tokenises.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. A stage's
result is written before the next one reads it, so a lost executor costs one
stage's work at most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, jobs, pieces, quality, simhash, toxicity
from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table
from revlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject; null texts stay."""
    model = jobs.toxicity_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.score(spark, F.col("text"), model) < jobs.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.score(spark, F.col("text"), model) >= jobs.GOOD_FROM)


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, stored so that it stays the same, and its column.

    Ids may be null or shared by different documents, so they cannot tell which row to keep.
    """
    row = "_row"
    while row in docs.columns:
        row = f"_{row}"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    return replace_table(numbered, new_run_dir(spark, "numbered")), row


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, if any has one."""
    rows, row = _numbered(spark, docs)
    found = simhash.near_duplicates(rows, id_column=row, shingle=3, max_distance=3)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = (found.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first)
            .select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, row = _numbered(spark, docs)
    leaks = decontamination.leaked_items(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), doc_column=row)
    found = replace_table(leaks.select(row).distinct(), new_run_dir(spark, "leaks"))
    return rows.join(found, row, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece token ids."""
    return pieces.tokenized(docs, pieces.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one leaves."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), new_run_dir(spark, name))
    return docs
