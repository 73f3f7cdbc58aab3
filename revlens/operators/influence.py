"""Influence in the friend graph: how likely a walk along friend lists ends at a person.

Influence is PageRank. Its equation is solved as a series: everybody sends out
one unit, which is passed on along the lists and shrinks by the damping factor
at each hop; a person's influence is the sum of what arrives, scaled to a total
of one. Units of people without friends end there, which is the same as handing
them out evenly to all. Each hop is one aggregation of amounts over the links,
and only people whom something still reaches take part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.taste import numbered
from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table


def influence(spark: SparkSession, vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
              precision: float = 5e-7) -> DataFrame:
    """``vertices`` with their ``influence``, which is right to a relative error of ``precision``.

    After each two hops the rest of the series is guessed as geometric, at the rate at which the total
    shrank. Put into the equation, the guess misses each person's own unit by some amount; no
    influence is wrong by a greater share than the largest miss, since what is missed spreads as
    the units do. Two hops are compared because amounts between two groups of people may swing
    back and forth.
    """
    people = numbered(spark, vertices)
    friends = edges.groupBy("user_id").agg((F.lit(damping) / F.count("*")).alias("share"))
    listing = people.select("user_id", "number").join(friends, "user_id")
    listed = people.select(F.col("user_id").alias("friend_id"), F.col("number").alias("friend"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = replace_table(edges.join(listing, "user_id").join(listed, "friend_id").select("number", "friend", "share"),
                          new_run_dir(spark, "weighted_links"))
    links = links.repartition(parts, "number").persist()

    def passed_on(amounts: DataFrame) -> DataFrame:
        return (links.join(amounts, "number").groupBy(F.col("friend").alias("number"))
                .agg(F.sum(F.col("amount") * F.col("share")).alias("amount")).checkpoint())

    start = people.select("number", F.lit(1.0).alias("amount"))
    sent = start.count()
    amounts, missed = [start], 1.0
    while missed > precision:
        first = passed_on(start)
        second = passed_on(first)
        arrived = second.agg(F.sum("amount")).first()[0] or 0.0
        rest = 1 / (1 - arrived / sent) if sent else 1.0
        miss = F.abs(F.col("amount") * (1 - rest) + F.coalesce("second", F.lit(0.0)) * rest)
        missed = (start.join(second.withColumnRenamed("amount", "second"), "number", "left")
                  .agg(F.max(miss)).first()[0] or 0.0)
        amounts += [first, second]
        start, sent = second, arrived
    # The last two hops before the guess stand for all that follow them.
    amounts = amounts[:-3] + [part.withColumn("amount", F.col("amount") * rest) for part in amounts[-3:-1]]
    links.unpersist()
    sums = replace_table(reduce(DataFrame.unionByName, amounts).groupBy("number").agg(F.sum("amount").alias("amount")),
                         new_run_dir(spark, "influence"))
    total = sums.agg(F.sum("amount")).first()[0] or 1.0
    return people.join(sums, "number").withColumn("influence", F.col("amount") / total).drop("number", "amount")
