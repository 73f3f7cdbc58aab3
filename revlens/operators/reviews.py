"""Typing, validation and de-duplication of review records.

The review export repeats records, sends several reviews for one user and
business, and carries text where numbers and dates belong. "Current reviews"
are what the keyed review table holds: one review per (user_id, business_id),
the one with the greatest (date, review_id), an unparsable date ranking
lowest. Every review-based report starts from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.values import parse_local_time, star_label, to_number, to_whole
from revlens.operators.keyed import latest_per_key

REVIEW_KEY = ("user_id", "business_id")


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Every review record with numbers and dates typed; nothing is dropped."""
    return raw.select(
        "review_id", "user_id", "business_id", "user_loc",
        to_number("stars").alias("stars"),
        parse_local_time("date").alias("date"),
        "text",
        to_whole("useful").alias("useful"),
        to_whole("funny").alias("funny"),
        to_whole("cool").alias("cool"),
    )


def storable_condition() -> Column:
    """Rows the keyed review table can hold: a full key and a text."""
    return (F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
            & F.col("text").isNotNull())


def current_reviews(raw: DataFrame) -> DataFrame:
    """One typed review per (user_id, business_id): the greatest (date, review_id).

    Output columns: review_id, user_id, business_id, user_loc, text, stars,
    useful, date, label. Only the columns a caller keeps are read from the scan.
    """
    typed = (raw.where(storable_condition())
                .select("review_id", "user_id", "business_id", "user_loc", "text",
                        to_number("stars").alias("stars"),
                        to_whole("useful").alias("useful"),
                        parse_local_time("date").alias("date")))
    kept = latest_per_key(typed, REVIEW_KEY, ["date", "review_id"])
    return kept.withColumn("label", star_label("stars"))


def labelled(current: DataFrame) -> DataFrame:
    """Current reviews that carry a training label (1 or 2 stars, 4 or 5 stars)."""
    return current.where(F.col("label").isNotNull())


def distinct_documents(raw: DataFrame) -> DataFrame:
    """One (review_id, text) per review id with a text.

    Records repeating a review_id are copies, so a hash ``distinct`` over
    (review_id, text) keeps one of each; copies collapse map-side.
    """
    return raw.where(F.col("text").isNotNull()).select("review_id", "text").distinct()
