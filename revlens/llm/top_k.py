"""Exact top-k inner-product search: every query meets every candidate once.

Candidates are dealt out to parts, and every part also gets all queries. A task
holds the queries of its part with the best scores found so far and reads the
candidates in a stream, some thousand at a time: one matrix product gives their
scores, and the few that beat a query's k-th best are merged in. Only the best
of each part leave it and are ranked. If there are more queries than a task
should hold, they are dealt out as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors scored by one matrix product.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 2048
# A part has at least this many candidates, if there are so many.
PART_CANDIDATES = 8192
# Components of the queries that one task holds.
QUERY_COMPONENTS = 1 << 23
# No inner product exceeds the greatest squared length, which has to fit a long.
LONGEST = float(1 << 62)
NOTHING = -(1 << 62)


def _quantised(vectors: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, matrix of whole numbers) of the usable ones of vectors of one length."""
    rows = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, dims)
    usable = np.isfinite(rows).all(axis=1)
    if ((rows[usable] ** 2).sum(axis=1) >= LONGEST).any():
        raise ValueError("a vector is too long for its scores to be whole numbers of 64 bits")
    return np.flatnonzero(usable), rows[usable]


def _longest(rows: np.ndarray) -> float:
    return float(np.sqrt((rows ** 2).sum(axis=1).max()))


class _Best:
    """The ``k`` best candidates so far of each query, best first; candidates come in id order."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k, self.longest = ids, rows, k, _longest(rows)
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        # No partial sum exceeds the product of the lengths, so floats below their precision are exact.
        bound = self.longest * _longest(rows) + 1
        kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        right = rows.astype(kind).T
        for at in range(0, len(self.ids), QUERY_BLOCK):
            self._merge(slice(at, at + QUERY_BLOCK), ids, self.rows[at:at + QUERY_BLOCK].astype(kind) @ right)

    def _merge(self, block: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        queries = self.ids[block]
        for own in np.flatnonzero(np.isin(queries, ids)):
            scores[own, ids == queries[own]] = NOTHING
        beaten = self.scores[block, -1].astype(scores.dtype)
        if len(ids) > self.k and (beaten == NOTHING).any():
            kth = np.partition(scores, -self.k, axis=1)[:, -self.k]
            beaten = np.maximum(beaten, np.maximum(kth - 1, NOTHING))
        at, which = np.nonzero(scores > beaten[:, None])
        if not len(at):
            return
        changed = np.unique(at)
        query = np.concatenate([np.repeat(changed, self.k), at])
        score = np.concatenate([self.scores[block][changed].ravel(), scores[at, which].astype(np.int64)])
        found = np.concatenate([self.found[block][changed].ravel(), ids[which]])
        order = np.lexsort((found, -score, query))
        starts = np.searchsorted(query[order], changed)
        kept = order[starts[:, None] + np.arange(self.k)]
        self.scores[block][changed], self.found[block][changed] = score[kept], found[kept]

    def result(self) -> pa.RecordBatch:
        at, rank = np.nonzero(self.scores > NOTHING)
        return pa.RecordBatch.from_pydict({
            "query_id": self.ids[at], "vec_id": self.found[at, rank], "score": self.scores[at, rank]})


def _searcher(k: int, scale: int):
    """Rows (dims, wanted, id, vector) of a part, by length with the queries first, to its best scores."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, queries, best = None, [], None
        for batch in batches:
            dims, wanted = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("dims", "wanted"))
            ids = batch.column("id").to_numpy()
            turns = np.flatnonzero((np.diff(dims) != 0) | (np.diff(wanted.astype(int)) != 0)) + 1
            for start, end in zip([0, *turns], [*turns, len(ids)]):
                if start == end:
                    continue
                if dims[start] != length:
                    if best:
                        yield best.result()
                    length, queries, best = dims[start], [], None
                for at in range(start, end, CANDIDATE_BLOCK):
                    size = min(CANDIDATE_BLOCK, end - at)
                    kept, rows = _quantised(batch.column("vector").slice(at, size), length, scale)
                    if not len(kept):
                        continue
                    if wanted[start]:
                        queries.append((ids[at:at + size][kept], rows))
                        continue
                    if queries:
                        best, queries = _Best(*map(np.concatenate, zip(*queries)), k), []
                    if best:
                        best.add(ids[at:at + size][kept], rows)
        if best:
            yield best.result()

    return search


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, exactly.

    Components become ``floor(scale * x)``, so scores are whole numbers.
    Returns (query_id, rank from 1, vec_id, score), ties going to the smaller
    vec_id; a query with fewer than ``k`` candidates gets them all. A
    candidate with the query's own id is not compared with it.

    Vectors that are null or empty, or hold a null or a non-finite component,
    take no part, nor do rows without an id. A vector too long for 64-bit scores
    is an error. Vectors of different lengths are not compared. Candidates that repeat
    an id are separate candidates; of queries that repeat one, the least
    vector counts. Other columns are not read.
    """
    spark = candidates.sparkSession
    vector = F.when(~F.exists(vector_column, lambda x: x.isNull()), F.col(vector_column))

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0)))

    wanted = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    offered = usable(candidates)
    components = wanted.agg(F.sum(F.size("vector"))).first()[0] or 0
    groups = -(-components // QUERY_COMPONENTS) or 1
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = min(most, offered.count() // PART_CANDIDATES + 1)

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        """Each row in every part where it is needed: part = group of queries * shards + shard of candidates."""
        own, others = (groups, shards) if is_query else (shards, groups)
        place = F.pmod(F.xxhash64("id", "vector"), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = rows.select("id", "vector", place.alias("own"), other.alias("other"))
        group, shard = ("own", "other") if is_query else ("other", "own")
        return placed.select((F.col(group) * shards + F.col(shard)).alias("part"), F.size("vector").alias("dims"),
                             F.lit(is_query).alias("wanted"), "id", "vector")

    parts = (dealt(wanted, True).unionByName(dealt(offered, False)).repartitionById(groups * shards, "part")
             .sortWithinPartitions("dims", F.desc("wanted"), "id").drop("part"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.mapInArrow(_searcher(k, scale), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
