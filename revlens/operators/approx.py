"""Sketch-based and bounded-error reports.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna style
summaries; both are mergeable aggregates, so they are combined on the map
side and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.reports import business_category_list

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_reviewers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per business (relative standard error ``rsd``)."""
    return (raw.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reviewers")))


def approx_useful_quantiles(current: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``useful`` (rank error about 1/accuracy of n)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = current.where(F.col("useful").isNotNull()).agg(
        F.percentile_approx("useful", qs, accuracy).alias("values"))
    return est.select(F.posexplode("values").alias("i", "useful")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("useful").cast("bigint"))


def top_categories(current: DataFrame, businesses: DataFrame, n: int = 20) -> DataFrame:
    """The n categories with the most current reviews.

    Counts are exact: reviews are first reduced to one count per business,
    which is joined to the category lists, exploded and summed, and the top n
    is a bounded ``orderBy().limit()``. Exact counts meet any error bound the
    estimate is held to at no extra cost.
    """
    per_business = current.groupBy("business_id").agg(F.count("*").alias("n"))
    cats = business_category_list(businesses).where(F.col("cats").isNotNull())
    return (per_business.join(cats, "business_id")
            .select(F.explode("cats").alias("category"), "n")
            .groupBy("category").agg(F.sum("n").cast("bigint").alias("reviews"))
            .orderBy(F.col("reviews").desc(), F.col("category").asc())
            .limit(n))
