"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("reviews", "businesses", "users", "checkins", "business_updates", "review_messages",
          "view_requests", "trending_requests")


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "toArray"):
        return tuple(normalize(float(v)) for v in value.toArray())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in Spark: {only_left}\nonly in DuckDB: {only_right}"


def _plan_nodes(node):
    """The nodes of an executed plan, with those inside finished stages."""
    name, children = node.getClass().getSimpleName(), node.children()
    yield name, node
    inner = "executedPlan" if name == "AdaptiveSparkPlanExec" else "plan" if name.endswith("QueryStageExec") else None
    for below in [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]:
        yield from _plan_nodes(below)


def most_join_rows(df):
    """The most rows that any join made while ``df`` was computed; ``df`` must have been collected."""
    return max([0, *(node.metrics().apply("numOutputRows").value() for name, node in _plan_nodes(df._jdf.queryExecution().executedPlan())
                     if "Join" in name and node.metrics().contains("numOutputRows"))])


def rows_dealt_by(df, column):
    """How many rows were shuffled by ``column`` first while ``df`` was computed; ``df`` must have been collected."""
    return sum(node.metrics().apply("shuffleRecordsWritten").value() for name, node in _plan_nodes(df._jdf.queryExecution().executedPlan())
               if name == "ShuffleExchangeExec" and f"partitioning({column}#" in node.outputPartitioning().toString())
