"""The friend graph: edges from users' friend lists, and the questions asked of it.

Friend lists are comma separated ids. Edges are cleaned once, at load: every
space is removed from an id, blanks and the ``None`` marker are dropped, and
repeats collapse. Edges are directed as listed. All traversals are joins keyed
on ids, driven by the requests that need them, so no hop ever pairs up all
neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import new_run_dir, shared_dir
from revlens.sources.keyed import replace_table

NO_FRIENDS_MARKER = "None"


def friend_edges(users: DataFrame, no_friends_marker: str = NO_FRIENDS_MARKER) -> DataFrame:
    """Distinct directed edges (user_id, friend_id) from the raw friend lists."""
    ids = F.transform(F.split(F.col("friends"), ","), lambda x: F.regexp_replace(x, " ", ""))
    kept = F.filter(ids, lambda x: (x != F.lit("")) & (x != F.lit(no_friends_marker)))
    return (users.where(F.col("friends").isNotNull())
            .select("user_id", F.explode(kept).alias("friend_id"))
            .distinct())


def friend_vertices(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Every person of the graph with a display name (null when not a user).

    Edge sources are users already, so only listed ids that are not users are
    added, with an anti join rather than a union of all edge ends.
    """
    people = users.select("user_id", "name")
    outsiders = (edges.select(F.col("friend_id").alias("user_id")).distinct()
                 .join(people.select("user_id"), "user_id", "left_anti")
                 .select("user_id", F.lit(None).cast("string").alias("name")))
    return people.unionByName(outsiders)


def friends_of(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """(request_id, friend_id) for every outgoing edge of each request's user."""
    return (requests.select("request_id", "user_id")
            .join(edges, "user_id")
            .select("request_id", "friend_id"))


def friend_reviews(requests: DataFrame, edges: DataFrame, current: DataFrame) -> DataFrame:
    """Current reviews of each request's business written by the user's direct friends.

    The review join is keyed on (author, business), so a popular business
    does not concentrate the work on one key.
    """
    wanted = (requests.select("request_id", "user_id", "business_id")
              .join(edges, "user_id")
              .select("request_id", "friend_id", "business_id"))
    reviews = current.select(F.col("user_id").alias("friend_id"), "business_id",
                             "review_id", F.col("text").alias("review"), "label")
    return wanted.join(reviews, ["friend_id", "business_id"])


def reviews_within_two_hops(requests: DataFrame, edges: DataFrame, current: DataFrame) -> DataFrame:
    """Current reviews of each request's business by people one or two hops away.

    Output: request_id, reviewer_id, hops (least number of hops), review_id.
    A path leads from the requester over a friend to a reviewer. Each friend listing a reviewer is
    an edge on which the businesses asked about by way of the friend meet those the reviewer wrote
    about. The shorter of the two lists is followed and looked up in the other, so neither people
    with very many reviews and followers nor those with very many requests multiply.
    """
    req = (requests.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
           .select("request_id", "user_id", "business_id"))
    first = (req.join(edges, "user_id")
             .select("request_id", "user_id", "business_id", F.col("friend_id").alias("via")))
    requested = req.select("business_id").distinct()
    reviews = (current.join(requested, "business_id", "left_semi")
               .select(F.col("user_id").alias("reviewer_id"), "business_id", "review_id"))
    itself = reviews.select(F.col("reviewer_id").alias("via"), "business_id", "reviewer_id",
                            "review_id", F.lit(1).alias("hops"))
    asked = first.select("via", "business_id").distinct()
    middle = (edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("reviewer_id"))
              .join(asked.groupBy("via").agg(F.count("*").alias("asked")), "via")
              .join(reviews.groupBy("reviewer_id").agg(F.count("*").alias("written")), "reviewer_id"))
    by_request = (middle.where("asked <= written").join(asked, "via")
                  .join(reviews, ["reviewer_id", "business_id"]))
    by_review = middle.where("asked > written").join(reviews, "reviewer_id")
    followers = (by_request.select("via", "business_id", "reviewer_id", "review_id")
                 .unionByName(by_review.select("via", "business_id", "reviewer_id", "review_id"))
                 .withColumn("hops", F.lit(2)))
    return (first.join(itself.unionByName(followers), ["via", "business_id"])
            .where(F.col("reviewer_id") != F.col("user_id"))
            .groupBy("request_id", "reviewer_id", "review_id")
            .agg(F.min("hops").cast("int").alias("hops"))
            .select("request_id", "reviewer_id", "hops", "review_id"))


def degree_summary(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user: friends, known_friends, followers and mutual friendships."""
    user_ids = users.select("user_id")
    out_deg = edges.groupBy("user_id").agg(F.count("*").alias("friends"))
    known = (edges.join(user_ids.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
             .groupBy("user_id").agg(F.count("*").alias("known_friends")))
    followers = (edges.groupBy(F.col("friend_id").alias("user_id"))
                 .agg(F.count("*").alias("followers")))
    reverse = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    mutual = (edges.join(reverse, ["user_id", "friend_id"], "left_semi")
              .groupBy("user_id").agg(F.count("*").alias("mutual")))
    out = user_ids
    for part in (out_deg, known, followers, mutual):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("friends", "known_friends", "followers", "mutual")])


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex, edges taken as undirected; the label is the least id."""
    roots = component_roots(spark, edges.select(F.col("user_id").alias("a"),
                                                F.col("friend_id").alias("b")))
    return (vertices.select("user_id").distinct()
            .join(roots.withColumnRenamed("vertex", "user_id"), "user_id", "left")
            .select("user_id", F.coalesce("root", "user_id").alias("component")))


def component_roots(spark: SparkSession, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, root) for every vertex of the undirected links (a, b) between two different
    vertices; the root is the least vertex of the component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is
    a min-aggregate per vertex, written to the shared folder, and a join of
    the links with it. Both sides of that join are plain shuffles, so adaptive
    execution can split the links of a vertex that has very many; no vertex's
    neighbourhood is ever collected. The link set is checkpointed every round
    to keep lineage short; rounds stop when one leaves the link set unchanged.
    """
    shared_dir(spark)
    current = (links.where(F.col("a") != F.col("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
               .distinct().checkpoint())
    for _ in range(max_rounds):
        stepped = _small_star(spark, _large_star(spark, current).checkpoint()).checkpoint()
        changed = (stepped.withColumn("_new", F.lit(True))
                   .join(current.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull()))
        current = stepped
        if changed.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every component is a star around its least vertex.
    stars = current.select(F.col("b").alias("vertex"), F.col("a").alias("root"))
    return stars.unionByName(current.select(F.col("a").alias("vertex"), F.col("a").alias("root"))
                             .distinct())


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(spark: SparkSession, nbrs: DataFrame) -> DataFrame:
    """The least vertex among each vertex and its neighbours, written and read back."""
    least = nbrs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return replace_table(least, new_run_dir(spark, "least_neighbours"))


def _large_star(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least vertex of u's neighbourhood."""
    nbrs = _both_ways(pairs)
    return (nbrs.where(F.col("b") > F.col("a"))
            .join(_least_neighbour(spark, nbrs), "a")
            .select(F.least("b", "m").alias("a"), F.greatest("b", "m").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct())


def _small_star(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    nbrs = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    members = nbrs.select("a", F.col("b").alias("v")).unionByName(
        nbrs.select("a", F.col("a").alias("v")).distinct())
    return (members.join(_least_neighbour(spark, nbrs), "a")
            .where(F.col("v") != F.col("m"))
            .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
            .distinct())
