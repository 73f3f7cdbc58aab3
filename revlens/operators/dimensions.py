"""Business, user and check-in dimensions: typed projections, merges and derived lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.values import (
    TIME_FORMAT,
    distinct_list,
    list_length,
    parse_local_time,
    split_list,
    to_number,
    to_whole,
)
from revlens.operators.keyed import latest_per_key

# The business columns the serving layer reads.
STORED_BUSINESS_COLUMNS = ("business_id", "name", "address", "city", "state",
                           "postal_code", "stars", "categories")
# Columns compared between versions of a business, as delivered text.
COMPARED_BUSINESS_COLUMNS = ("name", "address", "city", "state", "postal_code",
                             "stars", "categories")


def project_businesses(raw: DataFrame) -> DataFrame:
    """The eight stored business columns; only ``stars`` is typed."""
    return raw.select("business_id", "name", "address", "city", "state", "postal_code",
                      to_number("stars").alias("stars"), "categories")


def project_users(raw: DataFrame) -> DataFrame:
    """Stored user columns with typed counts, join time and rating; raw friend list."""
    return raw.select(
        "user_id", "name",
        to_whole("review_count").alias("review_count"),
        parse_local_time("member_since", date_only=False).alias("member_since"),
        "friends",
        to_number("average_stars").alias("average_stars"),
    )


def project_checkins(raw: DataFrame) -> DataFrame:
    """Check-ins per business as delivered."""
    return raw.select("business_id", "date")


def merge_business_updates(businesses: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest version of every business across the base load and the update loads.

    The base rows count as older than every update (their ``loaded_at`` is
    null). Output: the stored business columns and ``loaded_at`` of the winner.
    """
    base = businesses.select(*STORED_BUSINESS_COLUMNS,
                             F.lit(None).cast("timestamp").alias("loaded_at"))
    loads = updates.select(*STORED_BUSINESS_COLUMNS, "loaded_at")
    latest = latest_per_key(base.unionByName(loads), ["business_id"], ["loaded_at"])
    return latest.withColumn("stars", to_number("stars"))


def business_change_log(businesses: DataFrame, updates: DataFrame) -> DataFrame:
    """Which compared fields each update load changed against the previous version.

    Versions are ordered by ``loaded_at`` with the base row first. Copies
    within one load are identical rows and collapse in a hash ``distinct``. A business whose first version is an update
    logs ``['new']``; loads that change nothing log no row. The comparison is
    a ``lag`` over each business's versions, partitioned by business_id.
    """
    cols = list(COMPARED_BUSINESS_COLUMNS)
    base = businesses.select("business_id", F.lit(None).cast("timestamp").alias("loaded_at"),
                             F.lit(0).alias("_base"), *cols)
    loads = updates.select("business_id", "loaded_at", F.lit(1).alias("_base"), *cols).distinct()
    versions = base.unionByName(loads)
    window = Window.partitionBy("business_id").orderBy(F.col("_base"), F.col("loaded_at"))
    prev = {c: F.lag(c).over(window) for c in cols}
    has_prev = F.lag("_base").over(window).isNotNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in sorted(cols)]),
        lambda x: x.isNotNull())
    logged = (versions
              .withColumn("_has_prev", has_prev)
              .withColumn("changed", F.when(F.col("_has_prev"), changed)
                          .otherwise(F.array(F.lit("new"))))
              .where((F.col("_base") == 1) & (F.size("changed") > 0)))
    return logged.select("business_id", "loaded_at", "changed")


def checkin_times(checkins: DataFrame) -> DataFrame:
    """Each business's check-in list as sorted timestamps; bad elements are dropped."""
    parsed = F.transform(F.coalesce(split_list("date"), F.array().cast("array<string>")),
                         lambda x: F.try_to_timestamp(x, F.lit(TIME_FORMAT)).cast("timestamp_ntz"))
    return checkins.select(
        "business_id",
        F.array_sort(F.filter(parsed, lambda x: x.isNotNull())).alias("checkin_times"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per distinct (business_id, category)."""
    return (businesses
            .select("business_id", F.explode(distinct_list("categories")).alias("category"))
            .dropDuplicates(["business_id", "category"]))


def checkin_counts(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Number of check-ins per business of ``businesses``; 0 without any.

    Counting happens on the check-in side before the join, so the join sees
    one small row per business.
    """
    counts = checkins.select("business_id", list_length("date").alias("checkins"))
    return (businesses.select("business_id")
            .join(counts, "business_id", "left")
            .select("business_id", F.coalesce("checkins", F.lit(0)).cast("bigint").alias("checkins")))


def checkin_hour_profile(checkins: DataFrame) -> DataFrame:
    """Check-ins per business, weekday (1 = Sunday .. 7 = Saturday) and hour of day.

    Lists are exploded in place and counted with a partial aggregate, so a
    business with thousands of check-ins adds one small row per map task.
    """
    parsed = F.transform(F.coalesce(split_list("date"), F.array().cast("array<string>")),
                         lambda x: F.try_to_timestamp(x, F.lit(TIME_FORMAT)))
    return (checkins.select("business_id", F.explode(parsed).alias("t"))
            .where(F.col("t").isNotNull())
            .groupBy("business_id", F.dayofweek("t").alias("weekday"), F.hour("t").alias("hour"))
            .agg(F.count("*").alias("checkins")))
