"""Jobs that ask what people like, whom they follow and how they put it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import each_term
from revlens.operators import dimensions, graph, taste
from revlens.operators.influence import influence
from revlens.operators.reviews import labelled
from revlens.plans.inputs import current_of, edges_of, input_table, stored_current_of, stored_edges_of
from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table

TELLING_TERMS = 10


def influential_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everybody in the friend graph with their influence: who lists them, and how influential those are."""
    edges = stored_edges_of(spark, tables_dir)
    return influence(spark, graph.friend_vertices(input_table(spark, tables_dir, "users"), edges), edges)


def businesses_friends_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, the ten businesses that most friends liked and the user has not reviewed."""
    return taste.businesses_friends_like(
        input_table(spark, tables_dir, "users"), stored_edges_of(spark, tables_dir),
        stored_current_of(spark, tables_dir, "user_id", "business_id", "label"), input_table(spark, tables_dir, "businesses"))


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, how often friends who reviewed a business later had the same opinion."""
    return taste.friend_influence(input_table(spark, tables_dir, "users"), edges_of(spark, tables_dir),
                                  stored_current_of(spark, tables_dir))


def recommend_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, ten businesses they have not reviewed, by the stars they would likely give."""
    current = stored_current_of(spark, tables_dir)
    ratings = current.where("stars between 1 and 5").select("user_id", "business_id", "stars")
    return taste.recommended(taste.learn_tastes(spark, ratings), current, input_table(spark, tables_dir, "businesses"))


def telling_terms_by_category(spark: SparkSession, tables_dir: str, n: int = TELLING_TERMS) -> DataFrame:
    """Per category and label, the words and word pairs that most set its reviews apart from the others.

    Each text brings the categories of its business, so that its terms are counted straight into
    their totals: counts per business would be far more rows to hold and pass on. The totals are
    written once and ranked from both ends, so that each task passes on only its best terms of a category.
    """
    texts = labelled(current_of(spark, tables_dir)).select("business_id", "label", "text")
    categories = (dimensions.business_categories(input_table(spark, tables_dir, "businesses"))
                  .groupBy("business_id").agg(F.collect_list("category").alias("categories")))
    terms = each_term(texts.join(categories, "business_id"), "categories", "label")
    counts = [F.count(F.when(F.col("label") == label, 1)).alias(name) for label, name in ((1.0, "positive"), (0.0, "negative"))]
    totals = replace_table(
        terms.select(F.explode("categories").alias("category"), "term", "label").groupBy("category", "term").agg(*counts)
        .withColumn("ratio", (F.col("positive") + 1) / (F.col("negative") + 1)), new_run_dir(spark, "category_terms"))

    def ranked(label: float, order) -> DataFrame:
        window = Window.partitionBy("category").orderBy(order, F.col("term").asc())
        return (totals.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
                .select("category", F.lit(label).alias("label"), F.col("rank").cast("int").alias("rank"), "term",
                        "positive", "negative"))

    return ranked(1.0, F.col("ratio").desc()).unionByName(ranked(0.0, F.col("ratio").asc()))
