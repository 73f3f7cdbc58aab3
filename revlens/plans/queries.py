"""Runnable jobs: each takes a session and the folder of delivered tables.

These are the entry points a scheduler or a notebook calls. Each reads the
tables it needs (``<tables_dir>/<name>.parquet``), composes the operators,
writes the tables its job stores (below the shared checkpoint folder, see
``revlens.session.table_dir``) and returns the answer as a DataFrame. Shared
inputs come from ``revlens.plans.inputs``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import MODEL_BUCKETS, PARITY_BUCKETS, featurize, text_terms
from revlens.model import sentiment as model_ops
from revlens.operators import approx, dimensions, discovery, graph, reports, scorecard
from revlens.operators.reviews import (
    current_reviews,
    labelled,
    storable_condition,
    typed_reviews,
)
from revlens.plans.inputs import (
    current_of,
    current_scorecard,
    documents_of,
    edges_of,
    grown_reviews,
    input_table,
    refreshed_scorecard,
    scored_businesses_of,
    scores_of,
    store_path,
    stored_current_of,
    stored_edges_of,
    trained_model,
)
from revlens.session import ensure_utc, new_run_dir, shared_dir, store_dir
from revlens.sources.keyed import KeyedTable, replace_table
from revlens.sources.messages import publish_rows
from revlens.streaming import jobs as stream_jobs
from revlens.streaming.messages import decode, parsed_fields, valid_reviews

# ---------------------------------------------------------------- reviews and scores


def business_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and top review texts per business, stored in place of the previous scorecard."""
    return refreshed_scorecard(spark, tables_dir)


def load_reviews_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review record with typed stars, date and vote counts."""
    return typed_reviews(input_table(spark, tables_dir, "reviews"))


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load reviews into the keyed review table; rows without key or text go to rejects.

    The load is an idempotent batch upsert; the table is then compacted into a
    new folder (never the one being read), which later jobs read directly.
    """
    raw = input_table(spark, tables_dir, "reviews")
    ok = storable_condition()
    rejected = raw.where(~ok).withColumn(
        "reason", F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("business_id").isNull(), "null_business_id").otherwise("null_text"))
    replace_table(rejected, store_path(spark, tables_dir, "review_rejects"))
    rows = current_reviews(raw).select(
        "review_id", "user_id", "business_id", "user_loc", F.col("text").alias("review"),
        "stars", "useful", "date")
    table = stream_jobs.review_table(spark, store_path(spark, tables_dir, "reviews"))
    table.upsert(rows, "load-reviews")
    return table.compact(new_run_dir(spark, "reviews-compacted")).compacted()


def most_useful_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, the current review with the most useful votes (ties to the smallest id)."""
    return scorecard.most_useful_review(current_of(spark, tables_dir))


def star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records per numeric star value, null for unparsable stars, in star order."""
    return reports.star_histogram(input_table(spark, tables_dir, "reviews"))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current reviews per star label, and of labelled ones: the majority-class rate."""
    return reports.label_balance(current_of(spark, tables_dir))


def user_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: current reviews, polarity split, mean stars, first and last review date."""
    return reports.user_review_summary(current_of(spark, tables_dir))


def monthly_business_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and calendar month: labelled reviews, positive ones, their share."""
    return reports.monthly_business_sentiment(current_of(spark, tables_dir))


def category_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and calendar month: labelled reviews of its businesses and their mean label."""
    return reports.category_trend_by_month(current_of(spark, tables_dir),
                                           input_table(spark, tables_dir, "businesses"))


def business_sentiment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and quarter: mean star label and its change from the previous quarter."""
    return reports.business_sentiment_drift(current_of(spark, tables_dir))


def city_category_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and category: businesses, scored ones, their mean score and labelled reviews."""
    return reports.city_category_sentiment(input_table(spark, tables_dir, "businesses"),
                                           scores_of(spark, tables_dir))


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised texts shared by two or more current reviews, with their businesses and users."""
    return reports.duplicate_review_texts(current_of(spark, tables_dir))


def review_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records failing each validation check, zero counts included."""
    return reports.review_validation_report(input_table(spark, tables_dir, "reviews"),
                                            input_table(spark, tables_dir, "businesses"))


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog++, 1% relative error)."""
    return approx.approx_distinct_reviewers(input_table(spark, tables_dir, "reviews"))


def approx_useful_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of useful votes on current reviews (1% rank error)."""
    return approx.approx_useful_quantiles(current_of(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty categories with the most current reviews."""
    return approx.top_categories(current_of(spark, tables_dir), input_table(spark, tables_dir, "businesses"))


# ---------------------------------------------------------------- dimensions


def _load_keyed(spark: SparkSession, tables_dir: str, name: str, key: str,
                rows: DataFrame) -> DataFrame:
    table = KeyedTable(spark, store_path(spark, tables_dir, name), [key], ["_load"])
    table.upsert(rows.withColumn("_load", F.lit(0)), f"load-{name}")
    return table.current().drop("_load")


def load_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the business dimension keyed by id: the served columns with a numeric rating."""
    rows = dimensions.project_businesses(input_table(spark, tables_dir, "businesses"))
    return _load_keyed(spark, tables_dir, "businesses", "business_id", rows)


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the user dimension keyed by id with typed counts, join time and rating."""
    rows = dimensions.project_users(input_table(spark, tables_dir, "users"))
    return _load_keyed(spark, tables_dir, "users", "user_id", rows)


def load_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store check-in lists keyed by business, as delivered."""
    rows = dimensions.project_checkins(input_table(spark, tables_dir, "checkins"))
    return _load_keyed(spark, tables_dir, "checkins", "business_id", rows)


def ingest_dimensions_from(spark: SparkSession, businesses: DataFrame, users: DataFrame,
                           checkins: DataFrame, store: str) -> DataFrame:
    """Store the three dimensions and the friend graph below ``store``.

    Returns one row per stored table with the rows it holds after the load.
    Each table is written as a keyed upsert batch, so a second run on the
    same input leaves every table and count unchanged.
    """
    tables = {
        "businesses": ("business_id", dimensions.project_businesses(businesses)),
        "users": ("user_id", dimensions.project_users(users)),
        "checkins": ("business_id", dimensions.project_checkins(checkins)),
    }
    edges = graph.friend_edges(users)
    counts = []
    for name, (key, rows) in tables.items():
        table = KeyedTable(spark, f"{store}/{name}", [key], ["_load"])
        table.upsert(rows.withColumn("_load", F.lit(0)), f"load-{name}")
        counts.append(table.current().agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table"), "row_count"))
    edge_table = replace_table(edges, f"{store}/friend_edges")
    vertex_table = replace_table(graph.friend_vertices(users, edge_table), f"{store}/friend_vertices")
    for name, df in (("friend_edges", edge_table), ("friend_vertices", vertex_table)):
        counts.append(df.agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def ingest_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole dimension load from the delivered tables (read with fixed string schemas)."""
    return ingest_dimensions_from(
        spark, input_table(spark, tables_dir, "businesses"), input_table(spark, tables_dir, "users"),
        input_table(spark, tables_dir, "checkins"), store_path(spark, tables_dir, "dimensions"))


def merge_business_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the update loads to the business table; the latest load wins."""
    table = KeyedTable(spark, store_path(spark, tables_dir, "business_versions"), ["business_id"],
                       ["loaded_at"])
    base = input_table(spark, tables_dir, "businesses").select(
        *dimensions.STORED_BUSINESS_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"))
    updates = input_table(spark, tables_dir, "business_updates").select(
        *dimensions.STORED_BUSINESS_COLUMNS, "loaded_at")
    table.upsert(base, "base")
    table.upsert(updates, "updates")
    return (table.current().withColumn("stars", F.trim("stars").try_cast("double"))
            .select(*dimensions.STORED_BUSINESS_COLUMNS, "loaded_at"))


def business_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which business fields each update load changed against the previous version."""
    return dimensions.business_change_log(input_table(spark, tables_dir, "businesses"),
                                          input_table(spark, tables_dir, "business_updates"))


def checkin_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's check-in list parsed into sorted timestamps."""
    return dimensions.checkin_times(input_table(spark, tables_dir, "checkins"))


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business and distinct category."""
    return dimensions.business_categories(input_table(spark, tables_dir, "businesses"))


def checkin_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business, weekday and hour: when each business is busy."""
    return dimensions.checkin_hour_profile(input_table(spark, tables_dir, "checkins"))


def business_star_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed rating against the mean star value of current reviews, per business."""
    return reports.business_star_gap(input_table(spark, tables_dir, "businesses"),
                                     current_of(spark, tables_dir))


def checkin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business, zero for businesses without any."""
    return dimensions.checkin_counts(input_table(spark, tables_dir, "businesses"),
                                     input_table(spark, tables_dir, "checkins"))


# ---------------------------------------------------------------- friend graph


def build_friend_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the edge and vertex tables; return the edges."""
    users = input_table(spark, tables_dir, "users")
    edges = replace_table(graph.friend_edges(users), store_path(spark, tables_dir, "friend_edges"))
    replace_table(graph.friend_vertices(users, edges), store_path(spark, tables_dir, "friend_vertices"))
    return edges


def friend_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person of the friend graph with a display name."""
    users = input_table(spark, tables_dir, "users")
    return graph.friend_vertices(users, graph.friend_edges(users))


def friends_of_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page request, the requesting user's direct friends."""
    return graph.friends_of(input_table(spark, tables_dir, "view_requests"), edges_of(spark, tables_dir))


def friend_reviews_of_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page request, the current reviews the user's friends wrote about the business."""
    return (graph.friend_reviews(input_table(spark, tables_dir, "view_requests"),
                                 edges_of(spark, tables_dir), current_of(spark, tables_dir))
            .select("request_id", "friend_id", "review_id", "review"))


def business_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page request, the business's scorecard and its friends' reviews of it."""
    return discovery.business_view(input_table(spark, tables_dir, "view_requests"),
                                   current_scorecard(spark, tables_dir), edges_of(spark, tables_dir),
                                   current_of(spark, tables_dir))


def friend_of_friend_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page request, current reviews of the business by people within two friend hops."""
    return graph.reviews_within_two_hops(input_table(spark, tables_dir, "view_requests"),
                                         stored_edges_of(spark, tables_dir),
                                         stored_current_of(spark, tables_dir, "user_id", "business_id", "review_id"))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected friend circles, friendship taken as mutual; labelled by their least id."""
    users = input_table(spark, tables_dir, "users")
    edges = stored_edges_of(spark, tables_dir)
    return graph.connected_components(spark, graph.friend_vertices(users, edges), edges)


def friends_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page request, friends' reviews of the business and how many are positive or negative."""
    return discovery.friends_sentiment_summary(input_table(spark, tables_dir, "view_requests"),
                                               edges_of(spark, tables_dir), current_of(spark, tables_dir))


def friend_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: friends listed, those who are users, followers and mutual friendships."""
    return graph.degree_summary(input_table(spark, tables_dir, "users"), stored_edges_of(spark, tables_dir))


# ---------------------------------------------------------------- discovery


def trending_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category-and-city request, the ten best-scoring matching businesses."""
    return discovery.trending_businesses(input_table(spark, tables_dir, "trending_requests"),
                                         scored_businesses_of(spark, tables_dir))


def trending_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like trending_businesses, with one entry per business name."""
    return discovery.trending_by_name(input_table(spark, tables_dir, "trending_requests"),
                                      scored_businesses_of(spark, tables_dir))


def trending_by_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request, the hundred best-scoring matches re-ranked by check-ins, ten kept."""
    businesses = input_table(spark, tables_dir, "businesses")
    counts = dimensions.checkin_counts(businesses, input_table(spark, tables_dir, "checkins"))
    return discovery.trending_by_checkins(input_table(spark, tables_dir, "trending_requests"),
                                          scored_businesses_of(spark, tables_dir), counts)


def city_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the ten scored businesses with the best sentiment."""
    return discovery.city_leaderboard(input_table(spark, tables_dir, "businesses"),
                                      scores_of(spark, tables_dir))


def business_sentiment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each business page request, the score and top review texts on the stored scorecard."""
    return discovery.scorecard_lookup(input_table(spark, tables_dir, "view_requests"),
                                      current_scorecard(spark, tables_dir))


def popular_business_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the five most requested business pages."""
    return reports.popular_business_pages(input_table(spark, tables_dir, "view_requests"))


# ---------------------------------------------------------------- text features


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised, stop-word-free words of each distinct review text."""
    return text_terms(documents_of(spark, tables_dir)).select(
        "review_id", F.col("words").alias("tokens"))


def review_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs of each distinct review text after stop-word removal."""
    return text_terms(documents_of(spark, tables_dir)).select("review_id", "bigrams")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct review text's words and bigrams counted into twenty hash buckets."""
    return featurize(documents_of(spark, tables_dir), PARITY_BUCKETS).select(
        "review_id", vector_to_array("features").alias("features"),
        F.size("terms").cast("int").alias("n_terms"))


def featurize_reviews(spark: SparkSession, tables_dir: str, training: bool = True,
                      size: int = PARITY_BUCKETS) -> DataFrame:
    """Terms and hashed counts of current reviews; labelled ones only when training."""
    current = current_of(spark, tables_dir)
    rows = labelled(current) if training else current.withColumn("label", F.lit(None).cast("double"))
    return featurize(rows.select("review_id", "label", "text"), size).select(
        "review_id", "label", "terms", vector_to_array("features").alias("features"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF, ln((N + 1) / (df + 1)), of every term.

    N is counted over review ids alone (one narrow shuffle of ids), so the
    texts are de-duplicated and tokenised only once, by the main plan.
    """
    n_docs = (input_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
              .select("review_id").distinct().count())
    terms = (text_terms(documents_of(spark, tables_dir))
             .select("review_id", F.explode(F.array_distinct("terms")).alias("term")))
    return (terms.groupBy("term").agg(F.count("*").alias("df"))
            .withColumn("idf", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))))


def bigram_vocabulary(spark: SparkSession, tables_dir: str, max_terms: int = MODEL_BUCKETS) -> DataFrame:
    """Terms by occurrences (then code point order), with counts and a 0-based index.

    A text's terms are listed with its different terms behind them, so one pass
    counts both occurrences and texts. The totals are then sorted by
    ranges, each range numbers its own rows, and the sizes of the ranges before
    it give its first index, so no task sees more than its range.
    """
    listed = (text_terms(documents_of(spark, tables_dir))
              .select(F.size("terms").alias("length"),
                      F.posexplode_outer(F.concat("terms", F.array_distinct("terms"))).alias("place", "term"))
              .where(F.col("term").isNotNull()))
    totals = listed.groupBy("term").agg(
        F.count(F.when(F.col("place") < F.col("length"), 1)).alias("term_count"),
        F.count(F.when(F.col("place") >= F.col("length"), 1)).alias("doc_count"))
    order = [F.col("term_count").desc(), F.col("term").asc()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranges = (totals.repartitionByRange(parts, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before, first = 0, {}
    for row in ranges.groupBy("_range").count().orderBy("_range").collect():
        first[row["_range"]] = before
        before += row["count"]
    starts = spark.createDataFrame(list(first.items()), "_range int, _first long")
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_number", number).join(F.broadcast(starts), "_range")
            .withColumn("index", (F.col("_first") + F.col("_number")).cast("int"))
            .where(F.col("index") < max_terms).orderBy("index")
            .select("term", "term_count", "doc_count", "index"))


# ---------------------------------------------------------------- sentiment model


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test part of each labelled current review, seventy to thirty by hash."""
    return model_ops.training_rows(current_of(spark, tables_dir)).select("review_id", "label", "split")


def training_review_cap(spark: SparkSession, tables_dir: str, cap: int = 10_000) -> DataFrame:
    """The ``cap`` labelled current reviews with the smallest review_id."""
    return (labelled(current_of(spark, tables_dir))
            .select("review_id", "business_id", "label")
            .orderBy("review_id").limit(cap))


def retrain_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate on held-out reviews, and save to a new versioned folder."""
    root = store_dir(spark, tables_dir) or new_run_dir(spark, "store")
    _, metrics, _ = model_ops.retrain(stored_current_of(spark, tables_dir), f"{root}/models")
    row = tuple(metrics[k] for k in ("train_rows", "test_rows", "accuracy", "majority_rate",
                                     "num_features"))
    return spark.createDataFrame([row], model_ops.METRICS_SCHEMA)


def naive_bayes_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priors and bucket weights of naive Bayes fitted on twenty hashed buckets."""
    return model_ops.naive_bayes_weights(trained_model(stored_current_of(spark, tables_dir), PARITY_BUCKETS), spark)


def _test_predictions(current: DataFrame) -> DataFrame:
    rows = model_ops.training_rows(current)
    return model_ops.predict(trained_model(current), rows.where(F.col("split") == "test"))


def batch_predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment and positive-class probability of every current review."""
    current = stored_current_of(spark, tables_dir)
    return model_ops.predict(trained_model(current), current).select(
        "review_id", "business_id", "sentiment", "probability")


def sentiment_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews per true label and predicted sentiment."""
    return model_ops.confusion_matrix(_test_predictions(stored_current_of(spark, tables_dir)))


def logistic_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of naive Bayes and logistic regression on the same split.

    Texts are turned into features once, for the training and the test of both.
    """
    rows = model_ops.training_rows(current_of(spark, tables_dir))
    features = replace_table(model_ops.text_features(rows).select("label", "split", "features"),
                             new_run_dir(spark, "text_features"))
    results = []
    for name, pipeline in (("naive_bayes", model_ops.naive_bayes_pipeline()),
                           ("logistic_regression", model_ops.logistic_regression_pipeline())):
        model = model_ops.fit_classifier(pipeline, features.where("split = 'train'"))
        tested = model_ops.evaluation_frame(model_ops.predict(model, features.where("split = 'test'"))).first()
        results.append((name, tested["test_rows"], tested["accuracy"]))
    return spark.createDataFrame(results, "model string, test_rows long, accuracy double")


def stars_sentiment_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, how often the model's sentiment contradicts the star label."""
    current = stored_current_of(spark, tables_dir)
    predicted = model_ops.predict(trained_model(current), labelled(current))
    return (predicted.groupBy("business_id")
            .agg(F.count("*").alias("labelled"),
                 F.count(F.when(F.col("sentiment") != F.col("label"), 1)).alias("disagree"))
            .withColumn("share", F.col("disagree") / F.col("labelled")))


# ---------------------------------------------------------------- messages and streams


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "review_messages")


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stream_jobs.file_message_stream(spark, tables_dir, "review_messages.parquet")


def publish_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every review record as a message on the review topic; count them."""
    topic = new_run_dir(spark, "topic-reviews")
    published = publish_rows(input_table(spark, tables_dir, "reviews"), topic)
    return spark.createDataFrame([(published,)], "published bigint")


def parse_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads decoded and parsed into typed review fields."""
    return parsed_fields(decode(_messages(spark, tables_dir)))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the stream: valid messages to the message log, invalid ones to rejects."""
    run = new_run_dir(spark, "quarantine")
    query = stream_jobs.start_routing(_message_stream(spark, tables_dir), f"{run}/log",
                                      f"{run}/rejects", f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    return KeyedTable(spark, f"{run}/rejects", ["partition", "offset"], ["partition"]).current()


def score_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the topic with the saved model and keep the newest review per key."""
    run = new_run_dir(spark, "score-stream")
    model_ops.save_model(trained_model(stored_current_of(spark, tables_dir)), f"{run}/models")
    model = model_ops.load_model(model_ops.latest_model_path(spark, f"{run}/models"))
    query = stream_jobs.start_scoring(_message_stream(spark, tables_dir), model, f"{run}/reviews",
                                      f"{run}/rejects", f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    return stream_jobs.review_table(spark, f"{run}/reviews").current()


def sentiment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard over the sentiment that the scoring stream stored, in place of star labels.

    It also counts reviews with three or no stars, which carry no label.
    """
    scored = (score_review_stream(spark, tables_dir)
              .withColumnsRenamed({"review": "text", "sentiment": "label"}))
    return replace_table(scorecard.business_scorecard(scored), new_run_dir(spark, "sentiment-scorecard"))


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of every valid message value on the stream."""
    run = new_run_dir(spark, "dedup-stream")
    query = stream_jobs.start_first_delivery(_message_stream(spark, tables_dir), f"{run}/first",
                                             f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    table = KeyedTable(spark, f"{run}/first", ["value"], ["timestamp", "partition", "offset"],
                       keep="least")
    return table.current().select("partition", "offset", "review_id")


def stream_hourly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication hour: messages, valid and rejected ones, and their star polarity."""
    run = new_run_dir(spark, "hourly-stream")
    query = stream_jobs.start_hourly_counts(_message_stream(spark, tables_dir), f"{run}/hours",
                                            f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    table = KeyedTable(spark, f"{run}/hours", ["window_start"], ["_version"])
    return table.current().drop("_version")


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream reviews published more than a week after they were written."""
    run = new_run_dir(spark, "late-stream")
    query = stream_jobs.start_late_reviews(_message_stream(spark, tables_dir), f"{run}/late",
                                           f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    return spark.read.parquet(f"{run}/late")


def superseded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream reviews that lose to another review of the same user and business."""
    run = new_run_dir(spark, "superseded-stream")
    query = stream_jobs.start_routing(_message_stream(spark, tables_dir), f"{run}/log",
                                      f"{run}/rejects", f"{run}/checkpoint")
    stream_jobs.run_until_caught_up(query)
    log = KeyedTable(spark, f"{run}/log", ["partition", "offset"], ["partition"]).current()
    return stream_jobs.superseded(log)


def stream_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard of the review table after the batch load and the whole stream."""
    run = new_run_dir(spark, "stream-scorecard")
    card = scorecard.business_scorecard(grown_reviews(spark, tables_dir, run))
    return replace_table(card, f"{run}/scorecard", ["business_id"], cluster_by=["business_id"])
