"""Serving answers, computed for a whole table of requests at once.

A web handler answers one request at a time; here each answer is a join of
the request table with the scorecard, the businesses and the friend graph,
so one job serves any number of requests and Spark plans it like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.graph import friend_reviews

TOP_N = 10


def _no_apostrophes(c: Column) -> Column:
    return F.regexp_replace(c, "'", "")


NO_VALUE = "no value"


def fill_defaults(df: DataFrame) -> DataFrame:
    """Serving defaults: missing categories, id or name read ``no value``; a missing score 0.0."""
    out = df
    for c in ("categories", "business_id", "name"):
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(NO_VALUE)))
    if "score" in df.columns:
        out = out.withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))
    return out


def attach_scores(businesses: DataFrame, scores: DataFrame) -> DataFrame:
    """Every business with its score (left join), serving defaults filled in."""
    return fill_defaults(businesses.select("business_id", "name", "city", "categories")
                         .join(scores.select("business_id", "score"), "business_id", "left"))


def business_scores_or_zero(businesses: DataFrame, scores: DataFrame) -> DataFrame:
    """business_id, name, city, categories and score; 0.0 for unscored businesses."""
    return (businesses.select("business_id", "name", "city", "categories")
            .join(scores.select("business_id", "score"), "business_id", "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0))))


def trending_candidates(requests: DataFrame, scored_businesses: DataFrame) -> DataFrame:
    """Businesses matching each request: same city exactly, and the request
    category (apostrophes removed) a case-sensitive substring of the business
    categories (apostrophes removed). Null categories never match.

    Requests repeat the same (city, category) many times, so matching runs
    once per distinct pair. The city is the equi-join key; the substring test
    is the residual condition of that join, evaluated while probing, so only
    matches leave the join. The distinct asks are small (bounded by the
    category vocabulary per city) and adaptive execution broadcasts them when
    their measured size allows; each business is then checked against the
    asks of its own city, a cost linear in the businesses. An equi-join on
    generated substrings would avoid the residual test but materialise and
    shuffle (requested lengths x text length) rows per business instead.
    """
    valid = requests.where(F.col("city").isNotNull() & F.col("category").isNotNull()
                           & (F.col("category") != ""))
    asks = valid.select("city", "category").distinct()
    offer = (scored_businesses.where(F.col("categories").isNotNull() & F.col("city").isNotNull())
             .withColumn("_cats", _no_apostrophes(F.col("categories"))))
    matches = (asks.join(offer, "city")
               .where(F.col("_cats").contains(_no_apostrophes(F.col("category"))))
               .select("city", "category", "business_id", "name", "score"))
    return matches


def _rank_per_request(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    window = Window.partitionBy("city", "category").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)


def _attach_requests(requests: DataFrame, ranked: DataFrame, columns: list[str]) -> DataFrame:
    return (requests.select("request_id", "city", "category")
            .join(ranked, ["city", "category"])
            .select("request_id", F.col("rank").cast("int").alias("rank"), *columns))


def _by_score() -> list[Column]:
    return [F.col("score").desc(), F.col("business_id").asc()]


def trending_businesses(requests: DataFrame, scored_businesses: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n best-scoring matches of each request, ranked by score, then id."""
    ranked = _rank_per_request(trending_candidates(requests, scored_businesses), _by_score(), n)
    return _attach_requests(requests, ranked, ["business_id", "name", "score"])


def trending_by_name(requests: DataFrame, scored_businesses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Like trending_businesses with one entry per business name: the greatest id wins."""
    matches = trending_candidates(requests, scored_businesses)
    per_name = Window.partitionBy("city", "category", "name").orderBy(F.col("business_id").desc())
    kept = matches.withColumn("_n", F.row_number().over(per_name)).where(F.col("_n") == 1).drop("_n")
    ranked = _rank_per_request(kept, _by_score(), n)
    return _attach_requests(requests, ranked, ["business_id", "name", "score"])


def attach_checkins(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with their check-in count (0 for businesses without any)."""
    return (candidates.join(counts.select("business_id", "checkins"), "business_id", "left")
            .withColumn("checkins", F.coalesce("checkins", F.lit(0)).cast("bigint")))


def trending_by_checkins(requests: DataFrame, scored_businesses: DataFrame, counts: DataFrame,
                         shortlist: int = 100, n: int = TOP_N) -> DataFrame:
    """The ``shortlist`` best-scoring matches, re-ranked by check-in count; n kept."""
    short = _rank_per_request(trending_candidates(requests, scored_businesses), _by_score(), shortlist)
    with_counts = attach_checkins(short.drop("rank"), counts)
    ranked = _rank_per_request(
        with_counts, [F.col("checkins").desc(), F.col("score").desc(), F.col("business_id").asc()], n)
    return _attach_requests(requests, ranked, ["business_id", "name", "score", "checkins"])


def city_leaderboard(businesses: DataFrame, scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per city, the n scored businesses with the best score (then reviews, then id)."""
    scored = (businesses.where(F.col("city").isNotNull())
              .select("business_id", "name", "city")
              .join(scores.select("business_id", "score",
                                  F.col("review_count").alias("reviews")), "business_id"))
    window = Window.partitionBy("city").orderBy(
        F.col("score").desc(), F.col("reviews").desc(), F.col("business_id").asc())
    return (scored.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= n)
            .select("city", F.col("rank").cast("int").alias("rank"), "business_id", "name",
                    "score", "reviews"))


def scorecard_lookup(requests: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each request whose business_id (exact) has a scorecard, with that scorecard."""
    return (requests.select("request_id", "business_id")
            .join(scorecard.select("business_id", "score", "top5positive", "top5negative"),
                  "business_id")
            .select("request_id", "business_id", "score", "top5positive", "top5negative"))


def business_view(requests: DataFrame, scorecard: DataFrame, edges: DataFrame,
                  current: DataFrame) -> DataFrame:
    """Scorecard of the requested business plus the sorted texts of the user's
    friends' current reviews of it (an empty array when there are none)."""
    answered = scorecard_lookup(requests, scorecard)
    texts = (friend_reviews(requests, edges, current)
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list("review")).alias("friend_reviews")))
    return (answered.join(texts, "request_id", "left")
            .withColumn("friend_reviews",
                        F.coalesce("friend_reviews", F.array().cast("array<string>"))))


def friends_sentiment_summary(requests: DataFrame, edges: DataFrame, current: DataFrame) -> DataFrame:
    """Per request with a user and a business: friends' current reviews of the
    business, and how many of them are positive or negative."""
    valid = requests.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    counts = (friend_reviews(valid, edges, current)
              .groupBy("request_id")
              .agg(F.count("*").alias("friend_reviews"),
                   F.count(F.when(F.col("label") == 1.0, 1)).alias("positive"),
                   F.count(F.when(F.col("label") == 0.0, 1)).alias("negative")))
    return (valid.select("request_id")
            .join(counts, "request_id", "left")
            .select("request_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("friend_reviews", "positive", "negative")]))
