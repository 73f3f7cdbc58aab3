"""Business scorecard: mean sentiment and the most useful reviews of each polarity.

The score is a plain aggregate, so Spark combines partial sums on the map side
and a business with a third of all reviews costs no more than any other. The
"top reviews" are a rank filter over (business, polarity); Catalyst runs a
partial group limit before the shuffle, so only each map partition's leaders
(and their ties) travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.reviews import labelled

TOP_K = 5


def _non_empty(c: Column) -> Column:
    return F.when(F.size(c) > 0, c)


def business_scores(current: DataFrame) -> DataFrame:
    """business_id, positive_count, review_count, score over labelled current reviews."""
    return (labelled(current)
            .groupBy("business_id")
            .agg(F.sum("label").cast("bigint").alias("positive_count"),
                 F.count("label").alias("review_count"))
            .withColumn("score", F.col("positive_count") / F.col("review_count")))


def ranked_reviews(current: DataFrame, label: float, k: int = TOP_K) -> DataFrame:
    """Reviews of one polarity ranked at most ``k`` by ``useful`` within their business.

    Output: business_id, review_id, useful, text, rank (ties share a rank).
    """
    window = Window.partitionBy("business_id").orderBy(F.col("useful").desc_nulls_last())
    return (labelled(current).where(F.col("label") == F.lit(label))
            .select("business_id", "review_id", "useful", "text")
            .withColumn("rank", F.rank().over(window))
            .where(F.col("rank") <= k))


def top_review_texts(current: DataFrame, k: int = TOP_K, strict: bool = False) -> DataFrame:
    """Per business, the distinct texts of the k most useful reviews of each polarity.

    A review's rank is one plus the number of same-polarity reviews of the
    business with strictly greater ``useful``; null ``useful`` ranks last. Ties
    share a rank, so a set may hold more than k texts; ``strict=True`` cuts at
    exactly k rows per polarity instead (ties broken by review_id). Equal
    texts collapse into one element. Arrays are sorted and null when empty.
    """
    order = [F.col("useful").desc_nulls_last()]
    if strict:
        order.append(F.col("review_id").asc())
    ranked_by = F.row_number() if strict else F.rank()
    window = Window.partitionBy("business_id", "label").orderBy(*order)
    leaders = (labelled(current)
               .select("business_id", "label", "useful", "review_id", "text")
               .withColumn("_rank", ranked_by.over(window))
               .where(F.col("_rank") <= k))
    positive = F.sort_array(F.collect_set(F.when(F.col("label") == 1.0, F.col("text"))))
    negative = F.sort_array(F.collect_set(F.when(F.col("label") == 0.0, F.col("text"))))
    return (leaders.groupBy("business_id")
            .agg(_non_empty(positive).alias("top5positive"),
                 _non_empty(negative).alias("top5negative")))


def business_scorecard(current: DataFrame, k: int = TOP_K, strict: bool = False) -> DataFrame:
    """One row per business with a labelled current review.

    Columns: business_id, score, positive_count, review_count, top5positive,
    top5negative. Both inputs of the join are already grouped by business_id,
    so the join adds no shuffle of review rows.
    """
    scores = business_scores(current)
    tops = top_review_texts(current, k, strict)
    return (scores.join(tops, "business_id", "left")
            .select("business_id", "score", "positive_count", "review_count",
                    "top5positive", "top5negative"))


def changed_cards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Businesses whose card differs between two scorecards, or that only one of them has.

    Columns: business_id, old_score, new_score, old_reviews, new_reviews.
    """
    same = F.lit(True)
    for column in ("positive_count", "review_count", "top5positive", "top5negative"):
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    return (old.alias("old").join(new.alias("new"), F.col("old.business_id") == F.col("new.business_id"), "full")
            .where(F.col("old.business_id").isNull() | F.col("new.business_id").isNull() | ~same)
            .select(F.coalesce("old.business_id", "new.business_id").alias("business_id"),
                    F.col("old.score").alias("old_score"), F.col("new.score").alias("new_score"),
                    F.col("old.review_count").alias("old_reviews"), F.col("new.review_count").alias("new_reviews")))


def most_useful_review(current: DataFrame) -> DataFrame:
    """Per business, the current review with the greatest ``useful`` (null lowest),
    ties going to the smallest review_id."""
    window = Window.partitionBy("business_id").orderBy(
        F.col("useful").desc_nulls_last(), F.col("review_id").asc())
    return (current.select("business_id", "review_id", "useful")
            .withColumn("_n", F.row_number().over(window))
            .where(F.col("_n") == 1)
            .select("business_id", "review_id", "useful"))
