"""URL filter rules applied by a sort-merge range join.

A rule names a host and the beginning of a path. Written with the host's
labels reversed, host and path make a key, and a rule covers the interval of
all keys that begin with its own. Keys and rules are sorted together and read
once; a stack holds the rules whose intervals are open. Intervals of prefixes
are nested, so the top of the stack is the longest rule that fits. A page is
entered under its host and each parent domain, since rules cover subdomains.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Ends the host inside a key, so that no host is the beginning of another one's key.
HOST_END = "\x01"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^?#]*)", 1)
    host = F.translate(F.substring_index(rest, "/", 1), UPPER, LOWER)
    return host, F.substring(rest, F.length(host) + 1, F.length(rest))


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(HOST_END), path)


def _entered(pages: DataFrame, most_labels: int) -> DataFrame:
    """Each page under its host and every parent domain of at most ``most_labels`` labels, since no
    rule names a longer one; ``own`` marks the first."""
    labels = F.split("host", r"\.", -1)
    size = F.size(labels)
    parents = F.sequence(F.greatest(F.lit(2), size - most_labels + 1), size)
    levels = F.when(size > 1, F.concat(F.array(F.lit(1)), parents)).otherwise(F.array(F.lit(1)))
    domains = F.transform(levels, lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return (pages.select("*", F.posexplode(domains).alias("level", "domain"))
            .select("id", "host", "path", _key(F.col("domain"), F.col("path")).alias("key"),
                    (F.col("level") == 0).cast("long").alias("own"),
                    F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")))


def _sweep(open_at: dict[int, list[tuple[str, str, str]]]):
    """Read sorted rows once; ``open_at`` has the rules that are open where a partition begins."""
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack = None
        for batch in batches:
            rules, verdicts = [], []
            for part, key, rule, verdict in zip(batch["part"], batch["key"], batch["rule"],
                                                batch["verdict"], strict=True):
                if stack is None:
                    stack = list(open_at.get(part, ()))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                rules.append(stack[-1][1] if stack else None)
                verdicts.append(stack[-1][2] if stack else None)
            out = batch[["id", "host", "path", "own"]].assign(rule=rules, verdict=verdicts)
            yield out[batch["rule"].isna()]

    return sweep


def judged(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
           default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block). A rule fits a page
    of its host or any subdomain whose path begins with the rule's; the
    longest rule wins, of equally long ones that with the longer host. A page
    without a fitting rule has a null ``rule`` and the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Repeated
    rows are each returned. Of rules with the same host and path, block wins;
    rules with a null are left out. Other columns are not read.

    Keys are split into ranges of equal size, so a crowded host or URL is
    shared between tasks. Rules that are still open where a range begins are
    the ones whose key begins the range's first key; only beginnings as long as
    some rule's key are looked up, so URLs may have any length.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .select(F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path",
                      _key(F.col("host"), F.col("path")).alias("key"), F.lit(0).cast("long").alias("own"),
                      F.concat("host", "path").alias("rule"), "verdict"))
    sizes = listed.agg(F.sort_array(F.collect_set(F.length("key"))).alias("keys"),
                       F.max(F.size(F.split("host", r"\.", -1))).alias("labels")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_rules = F.col("rule").isNull()
    ordered = (listed.unionByName(_entered(urls, sizes["labels"] or 1))
               .repartitionByRange(parts, "key", first_rules, "id")
               .sortWithinPartitions("key", first_rules)
               .withColumn("part", F.spark_partition_id()).checkpoint())
    lengths = F.array(*map(F.lit, sizes["keys"])).cast("array<int>")
    begins = (ordered.groupBy("part").agg(F.min("key").alias("first"))
              .select("part", "first", F.explode(lengths).alias("size")).where("size <= length(first)")
              .select("part", F.expr("left(first, size)").alias("key")))
    open_at: dict[int, list[tuple[str, str, str]]] = {}
    for row in begins.join(listed, "key").select("part", "key", "rule", "verdict").collect():
        open_at.setdefault(row["part"], []).append((row["key"], row["rule"], row["verdict"]))
    for stack in open_at.values():
        stack.sort(key=lambda rule: len(rule[0]))
    kind = urls.schema["id"].dataType.simpleString()
    swept = ordered.mapInPandas(
        _sweep(open_at), f"id {kind}, host string, path string, own long, rule string, verdict string")
    longest = F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule"), -F.length("path_of_rule"), "rule", "verdict"))
    return (swept.withColumn("path_of_rule", F.regexp_replace("rule", r"(?s)^[^/]*", ""))
            .groupBy("id", "host", "path").agg(F.max(longest).alias("best"), F.sum("own").alias("copies"))
            .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))
