"""The operators applied to a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, exact, licenses, pieces, quality, simhash, top_k, toxicity, url_rules, warc
from revlens.llm.labelled import training_rows
from revlens.session import new_run_dir
from revlens.sources.tables import table_path

MAX_TOXICITY_ROWS = 20_000
MAX_QUALITY_ROWS = 4_000
TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates: 3-word shingles, 3 bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, white space aside."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors closest to each vector whose id is divisible by 50, among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece token ids, and whether they decode to its exact text."""
    vocabulary = pieces.read_vocabulary()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    back = pieces.decoded(spark, F.col("token_ids"), vocabulary)
    return (pieces.tokenized(docs, vocabulary)
            .select("doc_id", "n_tokens", "token_ids", back.eqNullSafe(F.col("text")).alias("round_trip")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on at most MAX_TOXICITY_ROWS labelled documents outside the held-out fold."""
    return toxicity.fit(training_rows(docs, labels.where(_fold(5) != 0), "toxic", MAX_TOXICITY_ROWS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                        toxicity.score(spark, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fitted on at most MAX_QUALITY_ROWS labelled documents outside the held-out fold."""
    return quality.fit(training_rows(docs, labels.where(_fold(4) != 2), "quality", MAX_QUALITY_ROWS))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        quality.score(spark, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, also with other values in them."""
    return decontamination.leaked_items(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))


# Rules for the crawl: (host, path, verdict).
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with the longest URL rule that fits it."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judged(_table(spark, tables_dir, "pages"), rules)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text or notice inside a document."""
    return licenses.license_passages(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, each content once, and list the records read back."""
    path = new_run_dir(spark, "archives")
    warc.write_pages(_table(spark, tables_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return warc.read_archives(spark, path, "record_id", "record_type", "payload_length", "payload_digest",
                              "refers_to").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
