"""Finds periodic runs of words: passages that say the same thing over and over.

A run is the longest stretch around it in which every word equals the one a
period earlier. By the runs theorem, each run holds a root that is the longest
Lyndon word from some position on, in the alphabet's order or the reversed one.
So each position gives two candidates, which are extended to the right and to
the left as far as the text repeats. How far two suffixes agree is the depth at
which they part in a suffix tree, and how far two prefixes agree is the same in
the tree of the reversed text. Trees are built by Ukkonen's algorithm; along an
Euler tour, the lowest node between two leaves is where they part, and a table
of minima over powers of two gives it in constant time.

Building trees is slow and most texts hardly repeat. A run of ``least_length``
words repeats a stretch of a known number of words at the distance of its
period, so only sections that repeated stretches cover need a tree. No run
reaches beyond them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
ARROW_TYPE = pa.struct({"runs": pa.list_(pa.struct({n: pa.int64() for n in ("start", "length", "period")})),
                        "collapsed": pa.string()})
MIXER = np.uint64(0x9E3779B97F4A7C15)


def leaf_order(letters: list[int]) -> tuple[list[int], list[int]]:
    """(suffixes in ascending order, letters that each shares with the one before it).

    Builds the suffix tree and walks it once. The last letter must be smaller than all others.
    A leaf is named by the complement of its suffix, so it is negative; leaves appear in the
    order of their suffixes.
    """
    size = len(letters)
    children: list[dict[int, int]] = [{}]
    begin, length_of, depth, link = [0], [0], [0], [0]
    leaf_begin: list[int] = []
    node = at = length = pending = 0
    for i, letter in enumerate(letters):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                at = i
            below = children[node]
            first = letters[at]
            child = below.get(first)
            if child is None:
                below[first] = ~len(leaf_begin)
                leaf_begin.append(i)
                if unlinked:
                    link[unlinked], unlinked = node, 0
            else:
                if child >= 0:
                    start, span = begin[child], length_of[child]
                    if length >= span:
                        node, at, length = child, at + span, length - span
                        continue
                else:
                    start = leaf_begin[~child]
                if letters[start + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(children)
                children.append({letters[start + length]: child, letter: ~len(leaf_begin)})
                leaf_begin.append(i)
                begin.append(start)
                length_of.append(length)
                depth.append(depth[node] + length)
                link.append(0)
                below[first] = split
                if child >= 0:
                    begin[child] += length
                    length_of[child] -= length
                else:
                    leaf_begin[~child] += length
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - pending + 1
    order, shared = [], []
    stack = [(0, 0)]
    while stack:
        node, low = stack.pop()
        if node < 0:
            order.append(~node)
            shared.append(low)
            continue
        below = children[node]
        ascending = sorted(below)
        here = depth[node]
        stack += [(below[c], here) for c in ascending[:0:-1]]
        stack.append((below[ascending[0]], low))
    assert len(order) == size
    return order, shared


class CommonPrefix:
    """Length of the common prefix of any two suffixes of a text."""

    def __init__(self, letters: list[int]):
        self.order, shared = leaf_order(letters)
        self.rank = np.empty(len(letters), np.int64)
        self.rank[self.order] = np.arange(len(letters))
        self.lowest = [np.array(shared, np.int32)]
        while 2 * (step := 1 << len(self.lowest) - 1) <= len(letters):
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For arrays of positions, no two of which are the same in one place."""
        a, b = self.rank[left], self.rank[right]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(a), np.int64)
        for n in np.unique(level):
            here = level == n
            table = self.lowest[n]
            found[here] = np.minimum(table[first[here]], table[last[here] - (1 << n) + 1])
        return found


def _next_smaller(ranks: Iterable[int], size: int) -> list[int]:
    """For each position the next one with a smaller rank, or ``size``."""
    found, open_at = [size] * size, []
    for i, rank in enumerate(ranks):
        while open_at and open_at[-1][0] > rank:
            found[open_at.pop()[1]] = i
        open_at.append((rank, i))
    return found


def runs_of(letters: list[int], least_length: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of a text of positive letters, by start and period."""
    size = len(letters)
    ahead, behind = CommonPrefix([*letters, 0]), CommonPrefix([*letters[::-1], 0])
    ranks = ahead.rank[:size]
    start = np.tile(np.arange(size), 2)
    end = np.array(_next_smaller(ranks.tolist(), size) + _next_smaller((-ranks).tolist(), size))
    # In the reversed order the end of the text is greatest and ends no root.
    rooted = (end < size) | (np.arange(2 * size) < size)
    start, end = start[rooted], end[rooted]
    period = end - start
    # Position i of the text is position size - i of what ends there, read backwards.
    length = period + ahead.of(start, end) + behind.of(size - start, size - end)
    start -= behind.of(size - start, size - end)
    wanted = length >= np.maximum(least_length, least_repeats * period)
    found = np.unique(np.stack([start, period, length], axis=1)[wanted], axis=0)
    return found[:, [0, 2, 1]]


def _covered(begins: np.ndarray, width: int, size: int) -> np.ndarray:
    """Length of the section around each of ``size`` words that stretches cover; 0 outside."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + width, -1)
    inside = np.cumsum(change[:-1]) > 0
    section = np.cumsum(np.diff(inside, prepend=False) != 0)
    return np.bincount(section)[section] * inside


def _repeating(words: list[bytes], width: int, least_repeats: int) -> np.ndarray:
    """Positions of the words that may lie in a run: where stretches of ``width`` words occur again."""
    nothing = np.empty(0, np.int64)
    if len(words) <= width:
        return nothing
    stretch = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    step = 1
    while step < width:
        stretch = (stretch[:-step] ^ stretch[:-step] >> np.uint64(29)) * MIXER + stretch[step:]
        step *= 2
    ascending = np.sort(stretch)
    again = ascending[1:] == ascending[:-1]
    if not again.any():
        return nothing
    begins = np.flatnonzero(np.isin(stretch, ascending[1:][again]))
    by_stretch = begins[np.argsort(stretch[begins], kind="stable")]
    # The distance to the nearest equal stretch is at most the period, and a run with its repeats
    # has to fit into its section.
    away = np.where(np.diff(stretch[by_stretch].view(np.int64)) == 0, np.diff(by_stretch), len(words))
    nearest = np.minimum(np.append(away, len(words)), np.insert(away, 0, len(words)))
    fits = nearest * least_repeats <= _covered(begins, width, len(words))[by_stretch]
    return np.flatnonzero(_covered(by_stretch[fits], width, len(words)))


def word_runs(words: list[bytes], least_length: int = 24, least_repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of the runs of a list of words, by start and period."""
    # The stretch that a run repeats is shortest when its period is least_length / least_repeats.
    width = 1 << (least_length - least_length // least_repeats).bit_length() - 1
    positions = _repeating(words, width, least_repeats)
    if not len(positions):
        return np.empty((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    letters, came_from, last = [], [], -2
    for at in positions.tolist():
        if at != last + 1:
            # A letter of its own keeps sections apart.
            letters.append(-at - 1)
            came_from.append(-1)
        letters.append(numbers.setdefault(words[at], len(numbers)))
        came_from.append(at)
        last = at
    ranked = np.unique(letters, return_inverse=True)[1] + 1
    found = runs_of(ranked.tolist(), least_length, least_repeats)
    found[:, 0] = np.array(came_from)[found[:, 0]]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _searched(text: Column, least_length: int, least_repeats: int) -> Column:
    @F.arrow_udf(f"runs {RUN_TYPE}, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        runs, left = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").split()
            found = word_runs(words, least_length, least_repeats)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            left.append(_collapsed(words, found))
        return pa.StructArray.from_arrays(
            [pa.array(runs, ARROW_TYPE["runs"].type), pa.array(left, pa.binary()).cast(pa.string())],
            fields=list(ARROW_TYPE))

    return search(text)


def periodic_runs(docs: DataFrame, text_column: str = "text", least_length: int = 24,
                  least_repeats: int = 3) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, replacing columns of those names.

    ``runs`` lists (start, length, period) in words, by start and period, of every run of at least
    ``least_length`` words and ``least_repeats`` periods. ``collapsed`` is the text with one space
    between words and only the first period of each run.

    Words are what ASCII white space separates; whole texts are searched, whatever their length. A
    null or empty text has no runs and an empty ``collapsed``. Repeated rows stay; an empty table
    stays empty.
    """
    return (docs.withColumn("_found", _searched(F.col(text_column), least_length, least_repeats))
            .withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found"))


def run_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row for each document of ``periodic_runs``: how many runs it has, the strongest one, and
    digests of all runs and of the collapsed text.

    The strongest run has most repeats, as an exact fraction of length and period; ties go to the
    smallest start, then the smallest period. ``exponent_milli`` is a thousand times its repeats.
    Without runs these columns are null.
    """
    def stronger(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, more).otherwise(first)).cast("int")

    strongest = F.get(F.array_sort("runs", stronger), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select(id_column, "runs", "collapsed", strongest.alias("top"))
            .select(id_column, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
