"""Single steps of the larger jobs, runnable on their own.

Each function applies one operator to the delivered tables and returns its
output, so a step can be inspected, tested or scheduled by itself: the scans
with their fixed schemas, the projections and filters, the joins and windows
of the scorecard, the text stages, and the streaming source and classifier.
They take (spark, tables_dir) like the jobs in ``revlens.plans.queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import MODEL_BUCKETS, normalize_text, term_counts, text_terms, tf_idf
from revlens.model import sentiment as model_ops
from revlens.operators import dimensions, discovery, scorecard
from revlens.plans.inputs import (
    current_of,
    documents_of,
    input_table,
    scored_businesses_of,
    scores_of,
    stored_current_of,
    trained_model,
)
from revlens.session import new_run_dir
from revlens.streaming import jobs as stream_jobs
from revlens.streaming.messages import decode, valid_reviews

# ---------------------------------------------------------------- scans


def scan_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business export read with its fixed 14-string schema."""
    return input_table(spark, tables_dir, "businesses")


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user export read with its fixed 22-string schema."""
    return input_table(spark, tables_dir, "users")


def scan_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check-in export read with its fixed 2-string schema."""
    return input_table(spark, tables_dir, "checkins")


def scan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review export read with an explicit 10-string schema (no inference)."""
    return input_table(spark, tables_dir, "reviews")


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review topic consumed as a stream: every message with its decoded payload.

    The stream lands in a Parquet file sink (exactly-once through its log) in a
    new run folder, which is read back.
    """
    run = new_run_dir(spark, "stream-source")
    stream = stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet")
    decoded = stream.select("partition", "offset", "timestamp", "topic",
                            F.col("value").cast("string").alias("payload"))
    query = (decoded.writeStream.format("parquet").option("path", f"{run}/messages")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    stream_jobs.run_until_caught_up(query)
    return spark.read.parquet(f"{run}/messages")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads as text."""
    return input_table(spark, tables_dir, "review_messages").select(
        "partition", "offset", F.col("value").cast("string").alias("payload"))


# ---------------------------------------------------------------- projections and filters


def project_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight served business columns with a numeric rating."""
    return dimensions.project_businesses(input_table(spark, tables_dir, "businesses"))


def project_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user columns with typed counts, join time and rating."""
    return dimensions.project_users(input_table(spark, tables_dir, "users"))


def project_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business id and the delivered check-in list."""
    return dimensions.project_checkins(input_table(spark, tables_dir, "checkins"))


def project_scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews scored by the model, in the keyed review table's columns."""
    current = stored_current_of(spark, tables_dir)
    scored = model_ops.predict(trained_model(current), current)
    return scored.select("review_id", "user_id", "business_id", "user_loc",
                         F.col("text").alias("review"), "useful", "sentiment", "stars", "date")


def filter_polar_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with 1, 2, 4 or 5 stars (compared as numbers)."""
    return (current_of(spark, tables_dir).where(F.col("stars").isin(1.0, 2.0, 4.0, 5.0))
            .select("review_id", "business_id", "stars", "text"))


def label_from_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current review with its star label (null for 3 stars and unparsable stars)."""
    return current_of(spark, tables_dir).select("review_id", "stars", "label")


def filter_polarity(spark: SparkSession, tables_dir: str, value: float = 1.0) -> DataFrame:
    """Scored current reviews whose sentiment equals ``value`` (positive by default)."""
    return project_scored_reviews(spark, tables_dir).where(F.col("sentiment") == F.lit(value))


def filter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, name and friend list of the users who requested a business page."""
    ids = input_table(spark, tables_dir, "view_requests").select("user_id")
    return (input_table(spark, tables_dir, "users").select("user_id", "name", "friends")
            .join(ids, "user_id", "left_semi"))


def filter_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses of every requested city (exact match), as candidates for trending."""
    cities = input_table(spark, tables_dir, "trending_requests").select("city").distinct()
    return (input_table(spark, tables_dir, "businesses")
            .join(cities, "city", "left_semi")
            .select("city", "categories", "business_id", "name"))


def filter_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested city and category, the businesses of the city whose categories
    contain the category (apostrophes removed on both sides), however often it was asked for."""
    requests = input_table(spark, tables_dir, "trending_requests")
    return (discovery.trending_candidates(requests, scored_businesses_of(spark, tables_dir))
            .select("city", "category", "business_id", "name"))


def strip_apostrophes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested categories with apostrophes removed, as they are matched."""
    return input_table(spark, tables_dir, "trending_requests").select(
        "request_id", "category", F.regexp_replace("category", "'", "").alias("match_category"))


# ---------------------------------------------------------------- joins, windows and aggregates


def attach_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business with its score; missing values take the serving defaults."""
    return discovery.attach_scores(input_table(spark, tables_dir, "businesses"), scores_of(spark, tables_dir))


def attach_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending shortlists (100 per request) with each business's check-in count."""
    businesses = input_table(spark, tables_dir, "businesses")
    counts = dimensions.checkin_counts(businesses, input_table(spark, tables_dir, "checkins"))
    requests = input_table(spark, tables_dir, "trending_requests")
    short = discovery.trending_businesses(requests, scored_businesses_of(spark, tables_dir), n=100)
    return discovery.attach_checkins(short, counts)


def collect_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, the sorted distinct texts of its top positive and negative reviews."""
    return scorecard.top_review_texts(current_of(spark, tables_dir))


def business_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: mean label (score), positive count and labelled review count."""
    return scores_of(spark, tables_dir)


def top_positive_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive current reviews ranked at most 5 by usefulness within their business."""
    return scorecard.ranked_reviews(current_of(spark, tables_dir), 1.0)


def top_negative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative current reviews ranked at most 5 by usefulness within their business."""
    return scorecard.ranked_reviews(current_of(spark, tables_dir), 0.0)


def sort_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard in display order: score descending, then business_id."""
    card = scorecard.business_scorecard(stored_current_of(spark, tables_dir))
    return card.orderBy(F.col("score").desc(), F.col("business_id").asc())


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the trained model, with the majority-class rate beside it."""
    current = stored_current_of(spark, tables_dir)
    rows = model_ops.training_rows(current)
    predicted = model_ops.predict(trained_model(current), rows.where(F.col("split") == "test"))
    return model_ops.evaluation_frame(predicted)


# ---------------------------------------------------------------- text


def normalize_text_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts with ``, . ! ? : ;`` deleted, trimmed and lower-cased."""
    return documents_of(spark, tables_dir).select("review_id", normalize_text("text").alias("normalized"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised texts split on white space (empty tokens dropped), before stop words."""
    docs = documents_of(spark, tables_dir)
    return text_terms(docs, stop_words=[]).select("review_id", F.col("words").alias("tokens"))


def tf_idf_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of each document rescaled by inverse document frequency."""
    return tf_idf(documents_of(spark, tables_dir), MODEL_BUCKETS).select("review_id", "features")


def count_vectorize_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term of each document with its count."""
    return term_counts(documents_of(spark, tables_dir))


# ---------------------------------------------------------------- friend lists


def explode_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma separated element of each friend list, as delivered."""
    users = input_table(spark, tables_dir, "users")
    return users.select("user_id", F.explode(F.split("friends", ",")).alias("friend"))


def clean_friend_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same elements with every space removed."""
    return explode_friends(spark, tables_dir).select(
        "user_id", F.regexp_replace("friend", " ", "").alias("friend_id"))


# ---------------------------------------------------------------- model storage and streams


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained pipeline to a new versioned folder; return the registry."""
    root = f"{new_run_dir(spark, 'models')}"
    model_ops.save_model(trained_model(stored_current_of(spark, tables_dir)), root)
    return spark.read.parquet(f"{root}/{model_ops.REGISTRY}")


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a saved and reloaded model for every current review."""
    root = f"{new_run_dir(spark, 'models')}"
    model_ops.save_model(trained_model(stored_current_of(spark, tables_dir)), root)
    model = model_ops.load_model(model_ops.latest_model_path(spark, root))
    current = stored_current_of(spark, tables_dir).select("review_id", "business_id", "text")
    return model_ops.predict(model, current).select("review_id", "business_id", "sentiment",
                                                    "probability")


def stream_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message on the stream with the model's sentiment (no upsert)."""
    run = new_run_dir(spark, "stream-classify")
    model = trained_model(stored_current_of(spark, tables_dir))
    stream = stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet")
    valid = valid_reviews(decode(stream)).withColumnRenamed("review", "text")
    scored = model_ops.predict(model, valid).select("partition", "offset", "review_id", "sentiment")
    query = (scored.writeStream.format("parquet").option("path", f"{run}/scored")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    stream_jobs.run_until_caught_up(query)
    return spark.read.parquet(f"{run}/scored")
