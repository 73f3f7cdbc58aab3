"""Reports over reviews, businesses and requests.

All of them are grouped aggregates, so Spark combines partial results on the
map side before any shuffle; a business or user holding a third of the rows
adds one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.values import distinct_list, parse_local_time, to_number, to_whole


def star_histogram(raw: DataFrame) -> DataFrame:
    """Review records per numeric star value (null for unparsable), in star order."""
    return (raw.groupBy(to_number("stars").alias("stars"))
            .agg(F.count("*").alias("reviews"))
            .orderBy(F.col("stars").asc_nulls_first()))


def label_balance(current: DataFrame) -> DataFrame:
    """Share of current reviews per label (1.0, 0.0, null) and of labelled ones.

    The three counts are one aggregate; the shares are computed from that
    single row, so no join or second pass over the reviews is needed.
    """
    totals = current.agg(
        F.count(F.when(F.col("label") == 1.0, 1)).alias("pos"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("neg"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("none"))
    rows = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("pos").alias("reviews")),
        F.struct(F.lit(0.0).alias("label"), F.col("neg").alias("reviews")),
        F.struct(F.lit(None).cast("double").alias("label"), F.col("none").alias("reviews")))
    exploded = totals.select("pos", "neg", "none", F.inline(rows))
    all_rows = F.col("pos") + F.col("neg") + F.col("none")
    labelled_rows = F.col("pos") + F.col("neg")
    return exploded.select(
        "label", "reviews",
        F.try_divide(F.col("reviews"), all_rows).cast("double").alias("share"),
        F.when(F.col("label").isNotNull(), F.try_divide(F.col("reviews"), labelled_rows))
        .cast("double").alias("share_of_labelled"))


def user_review_summary(current: DataFrame) -> DataFrame:
    """Per user: review count, polarity split, mean stars and first and last date."""
    return (current.groupBy("user_id")
            .agg(F.count("*").alias("reviews"),
                 F.count(F.when(F.col("label") == 1.0, 1)).alias("positive"),
                 F.count(F.when(F.col("label") == 0.0, 1)).alias("negative"),
                 F.avg("stars").alias("mean_stars"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_business_sentiment(current: DataFrame) -> DataFrame:
    """Per business and month: labelled reviews, positive ones and their share."""
    return (current.where(F.col("label").isNotNull() & F.col("date").isNotNull())
            .groupBy("business_id", _month("date").alias("month"))
            .agg(F.count("*").alias("reviews"),
                 F.sum("label").cast("bigint").alias("positive"))
            .withColumn("score", F.col("positive") / F.col("reviews")))


def business_category_list(businesses: DataFrame) -> DataFrame:
    """business_id with the distinct trimmed, non-blank categories of the business."""
    return businesses.select("business_id", distinct_list("categories").alias("cats"))


def category_trend_by_month(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category and month: labelled reviews of businesses in it and their mean label.

    Reviews are first reduced to counts per (business, month); only those
    small rows are joined to the category lists and exploded.
    """
    per_business = (current.where(F.col("label").isNotNull() & F.col("date").isNotNull())
                    .groupBy("business_id", _month("date").alias("month"))
                    .agg(F.count("*").alias("reviews"),
                         F.sum("label").cast("bigint").alias("positive")))
    cats = business_category_list(businesses).where(F.col("cats").isNotNull())
    return (per_business.join(cats, "business_id")
            .select(F.explode("cats").alias("category"), "month", "reviews", "positive")
            .groupBy("category", "month")
            .agg(F.sum("reviews").cast("bigint").alias("reviews"),
                 F.sum("positive").cast("bigint").alias("positive"))
            .withColumn("score", F.col("positive") / F.col("reviews")))


def city_category_sentiment(businesses: DataFrame, scores: DataFrame) -> DataFrame:
    """Per (city, category): businesses, scored ones, their mean score and labelled reviews."""
    base = (businesses.where(F.col("city").isNotNull() & F.col("categories").isNotNull())
            .select("business_id", "city", F.explode(distinct_list("categories")).alias("category")))
    joined = base.join(scores.select("business_id", "score", "review_count"), "business_id", "left")
    return (joined.groupBy("city", "category")
            .agg(F.count("*").alias("businesses"),
                 F.count("score").alias("scored"),
                 F.avg("score").alias("mean_score"),
                 F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("reviews")))


def text_key(c: str) -> F.Column:
    """The text in lower case, each run of white space made one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(F.col(c)), r"\s+", " "))


def duplicate_review_texts(current: DataFrame) -> DataFrame:
    """Text keys shared by at least two current reviews, with the businesses and users involved.

    Reviews are grouped by a digest of the key, so the distinct counts carry
    no texts; the texts of repeated keys alone are looked up afterwards.
    """
    keyed = (current.select(text_key("text").alias("text_key"), "business_id", "user_id")
             .where(F.col("text_key") != "").withColumn("_key", F.sha2("text_key", 256)))
    repeated = (keyed.groupBy("_key")
                .agg(F.count("*").alias("reviews"),
                     F.countDistinct("business_id").alias("businesses"),
                     F.countDistinct("user_id").alias("users"))
                .where(F.col("reviews") >= 2))
    texts = keyed.join(repeated.select("_key"), "_key", "left_semi").groupBy("_key").agg(
        F.first("text_key").alias("text_key"))
    return texts.join(repeated, "_key").select("text_key", "reviews", "businesses", "users")


VALIDATION_CHECKS = ("null_user_id", "null_business_id", "unknown_business", "null_text",
                     "blank_text", "bad_stars", "bad_date", "bad_useful", "repeated_row",
                     "repeated_key")


def row_flags(raw: DataFrame) -> DataFrame:
    """Every review record's fingerprint, user and business, with one 0/1 column per check
    that the record alone decides."""
    flags = {
        "null_user_id": F.col("user_id").isNull(),
        "null_business_id": F.col("business_id").isNull(),
        "null_text": F.col("text").isNull(),
        "blank_text": F.col("text").isNotNull() & (F.trim("text") == ""),
        "bad_stars": ~F.coalesce(to_number("stars").between(1.0, 5.0), F.lit(False)),
        "bad_date": parse_local_time("date").isNull(),
        "bad_useful": ~F.coalesce(to_whole("useful") >= 0, F.lit(False)),
    }
    return raw.select(row_fingerprint(raw).alias("_row"), "user_id", "business_id",
                      *[c.cast("int").alias(name) for name, c in flags.items()])


ROW_FLAGS = VALIDATION_CHECKS[:8]


def _long(one_row: DataFrame, names: tuple[str, ...]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows"))
                      for c in names])
    return one_row.select(F.inline(pairs))


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form (null fields omitted, so null and '' differ).

    Identical rows share it; grouping by it finds copies without moving the
    rows' text through a shuffle.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def review_validation_report(raw: DataFrame, businesses: DataFrame) -> DataFrame:
    """Failing rows per check (zero included), over all review records.

    One scan: every record gets its row-check flags and a fingerprint, then
    aggregates follow, each on far fewer rows than the last. Identical records
    collapse into one row per (fingerprint, user, business), distinct records
    into one per (user, business), those into one per business, which is what
    meets the business table; a final global sum gives every count.
    """
    own = [c for c in ROW_FLAGS if c != "unknown_business"]
    rows = (row_flags(raw).groupBy("_row", "user_id", "business_id")
            .agg(F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in own]))
    keyed = F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    pairs = (rows.groupBy("user_id", "business_id")
             .agg(F.count("*").alias("_d"), F.sum("_n").alias("_n"), *[F.sum(c).alias(c) for c in own])
             .withColumn("_copies", F.col("_n") - F.col("_d"))
             .withColumn("_extra_keys", F.when(keyed, F.col("_d") - 1).otherwise(F.lit(0))))
    known = businesses.select("business_id", F.lit(True).alias("_known")).distinct()
    unknown = F.col("business_id").isNotNull() & F.col("_known").isNull()
    totals = (pairs.groupBy("business_id").agg(*[F.sum(c).alias(c) for c in
                                                 ("_n", "_copies", "_extra_keys", *own)])
              .join(known, "business_id", "left")
              .withColumn("unknown_business", F.when(unknown, F.col("_n")).otherwise(F.lit(0))))
    totals = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ROW_FLAGS],
                       F.coalesce(F.sum("_copies"), F.lit(0)).alias("repeated_row"),
                       F.coalesce(F.sum("_extra_keys"), F.lit(0)).alias("repeated_key"))
    return _long(totals, VALIDATION_CHECKS)


def popular_business_pages(requests: DataFrame, per_day: int = 5) -> DataFrame:
    """Per UTC day, the most requested business pages with their distinct users."""
    daily = (requests.where(F.col("business_id").isNotNull())
             .groupBy(F.to_date("requested_at").alias("day"), "business_id")
             .agg(F.count("*").alias("requests"), F.countDistinct("user_id").alias("users")))
    window = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("business_id").asc())
    return (daily.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= per_day)
            .select("day", F.col("rank").cast("int").alias("rank"), "business_id", "requests", "users"))


def business_star_gap(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Listed business rating against the mean star value of its current reviews.

    A large gap marks a listing whose rating no longer reflects what reviewers
    say. Businesses without a rated current review are left out.
    """
    review_stars = (current.where(F.col("stars").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count("*").alias("rated_reviews"), F.avg("stars").alias("review_stars")))
    return (businesses.select("business_id", to_number("stars").alias("listed_stars"))
            .join(review_stars, "business_id")
            .withColumn("gap", F.col("review_stars") - F.col("listed_stars")))


def business_sentiment_drift(current: DataFrame) -> DataFrame:
    """Per business and calendar quarter: labelled reviews, mean label, and its change
    from the business's previous quarter with reviews (null for the first).

    Reviews are first reduced to one row per (business, quarter); the lag
    window then runs over each business's quarters only, a few rows per key.
    """
    quarters = (current.where(F.col("label").isNotNull() & F.col("date").isNotNull())
                .groupBy("business_id", F.trunc(F.to_date("date"), "quarter").alias("quarter"))
                .agg(F.count("*").alias("reviews"), F.avg("label").alias("score")))
    previous = F.lag("score").over(Window.partitionBy("business_id").orderBy("quarter"))
    return quarters.withColumn("change", F.col("score") - previous)
