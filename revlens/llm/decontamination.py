"""Benchmark questions hidden in documents, also with other numbers, names or units.

Texts are read as templates: numbers, names and units of measure become typed
placeholders and all other words keep their hash. Windows of template words
are matched by a hash join. Where a document and an item match, the values in
their placeholders must correspond one to one: a question asked again with
other values is found, chance likeness is not. Words put in or left out shift
the rest of a copy, so matches at neighbouring shifts count together. Which
words are names is learned from the items and then holds in any case, so
upper-cased and lower-cased copies give the same template. Windows of the plain
text are matched too, so that items made mostly of numbers and names are found
where they are copied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table

TOKEN = re.compile(r"\d[\d.,]*\d|[^\W_]+|[.!?\n%$€£]")
UNITS = frozenset("""% $ € £ percent dollars euros pounds cents mm cm m km inches feet yards miles g kg
    tons ounces ml l litres liters gallons seconds minutes hours days weeks months years mph kmh
    degrees watts volts prozent stunden tage jahre heures jours ans horas días años""".split())
STOPS = frozenset(".!?\n")
# The kind of a token is kept in the low bits of its hash.
WORD, OTHER, NAME, CAPITALISED, NUMBER, UNIT, STOP, LINE = range(8)
NAME_SLOT, NUMBER_SLOT, UNIT_SLOT = (np.uint64(8 * n + 7) for n in (1, 2, 3))
REMEMBERED_TOKENS = 500_000
FILTER_BITS = 22
# What the benchmark says of a word, in a table of fixed size that the word's hash points into.
VOCABULARY_BITS = 22
UNSEEN, AS_WORD, AS_NAME = range(3)
BASE = np.uint64(0x9E3779B97F4A7C15)
WINDOW_SCHEMA = "id long, literal boolean, size int, position int, window long, slots array<string>"

HELD = pa.schema([("doc", pa.int64()), ("item", pa.int64()), ("covered", pa.float64()), ("same", pa.bool_())])


def _word_hash(token: str) -> int:
    return xxhash.xxh64_intdigest(token.casefold().encode("utf-8", "surrogatepass"))


class _Tokens(dict):
    """Hash and kind of a token; the memory is dropped when full.

    ``known`` says of the benchmark's words whether they are names. Other words
    are CAPITALISED or OTHER. Words that share a place in ``known`` are judged
    alike in items and documents, so a copy always gives the item's template.
    """

    def __init__(self, known: np.ndarray):
        super().__init__()
        self.known = known

    def __missing__(self, token: str) -> int:
        word = _word_hash(token)
        seen = self.known[word >> 64 - VOCABULARY_BITS]
        kind = (LINE if token == "\n" else STOP if token in STOPS else UNIT if token.lower() in UNITS else
                NUMBER if token[0].isdecimal() else NAME if seen == AS_NAME else WORD if seen == AS_WORD else
                CAPITALISED if token[0].isupper() else OTHER)
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        found = self[token] = word & ~7 | kind
        return found


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The place of each word of the texts, with how much oftener it is capitalised within a sentence than not.

    Texts all in one case say nothing about names.
    """
    for batch in batches:
        votes: Counter[int] = Counter()
        for text in batch["text"]:
            tokens = TOKEN.findall(text)
            mixed = not (text.isupper() or text.islower())
            for before, token in zip([".", *tokens], tokens, strict=False):
                if token[0].isalpha():
                    vote = (before not in STOPS if token[0].isupper() else -1) if mixed else 0
                    votes[_word_hash(token) >> 64 - VOCABULARY_BITS] += vote
        yield pd.DataFrame(list(votes.items()), columns=["place", "votes"])


def _vocabulary(asked: DataFrame) -> np.ndarray:
    """AS_NAME or AS_WORD at the place of each word of the (id, text) rows; at most one row a place is collected."""
    votes = (asked.mapInPandas(_votes, "place int, votes long").groupBy("place")
             .agg((F.sum("votes") > 0).alias("name")).toPandas())
    known = np.full(1 << VOCABULARY_BITS, UNSEEN, dtype=np.int8)
    known[votes["place"].to_numpy(dtype=np.int64)] = np.where(votes["name"].to_numpy(dtype=bool), AS_NAME, AS_WORD)
    return known


def template(text: str, memory: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """(words, symbols, where each symbol starts in the tokens, tokens) of a whole text.

    A run of names is one, also across a line break; a unit counts as such next
    to a number. A word the benchmark does not hold is a name if it is
    capitalised, unless it begins a sentence before another name; in a text
    without capitals it may always be one.
    """
    tokens = TOKEN.findall(text)
    codes = np.fromiter(map(memory.__getitem__, tokens), np.uint64, len(tokens))
    kinds = (codes & np.uint64(7)).astype(np.int8)
    solid = np.flatnonzero(kinds != LINE)
    begins = np.concatenate(([True], kinds[:-1] >= STOP))[solid] if len(kinds) else np.zeros(0, dtype=bool)
    codes, kinds = codes[solid], kinds[solid]
    if text.islower():
        kinds[kinds == OTHER] = CAPITALISED
        begins[:] = False
    before = np.concatenate(([STOP], kinds[:-1]))[:len(kinds)]
    after = np.concatenate((kinds[1:], [STOP]))[:len(kinds)]
    name = (kinds == NAME) | (kinds == CAPITALISED) & ~(begins & ((after == NAME) | (after == CAPITALISED)))
    unit = (kinds == UNIT) & ((before == NUMBER) | (after == NUMBER))
    symbols = np.where(name, NAME_SLOT, np.where(kinds == NUMBER, NUMBER_SLOT,
                       np.where(unit, UNIT_SLOT, codes & ~np.uint64(7))))
    kept = (kinds != STOP) & ~(name & np.concatenate(([False], name[:-1]))[:len(name)])
    return (codes & ~np.uint64(7))[kinds != STOP], symbols[kept], solid[kept], tokens


def _slots(symbols: np.ndarray, at: np.ndarray, tokens: list[str], start: int, size: int) -> list[str]:
    """The values in a window's placeholders, in order."""
    out = []
    for i in range(start, start + size):
        if symbols[i] in (NAME_SLOT, NUMBER_SLOT, UNIT_SLOT):
            end = at[i + 1] if i + 1 < len(at) else len(tokens)
            out.append(" ".join(t for t in tokens[at[i]:end] if t not in STOPS).lower())
    return out


def _hashes(line: np.ndarray, size: int, literal: bool) -> np.ndarray:
    """A hash of each window of ``size`` entries."""
    total = len(line) - size + 1
    hashes = np.full(total, 2 * size + literal, dtype=np.uint64)
    for i in range(size):
        hashes = (hashes ^ hashes >> np.uint64(31)) * BASE + line[i:i + total]
    return (hashes ^ hashes >> np.uint64(31)) * BASE


def _windows(size: int, known: np.ndarray, shapes: list[tuple[bool, int]] | None = None,
             wanted: np.ndarray | None = None):
    """Rows (id, text) to their windows, of the literal words and of the template.

    Without ``shapes``, the (literal, size) to look for, a text shorter than
    ``size`` is one window. ``wanted`` marks the hash ends worth sending. A
    template window holds words for at least half of ``size``, since bare
    placeholders match anything.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _Tokens(known)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                words, symbols, at, tokens = template(text, memory)
                plain = np.concatenate(([0], np.cumsum(symbols & np.uint64(7) == 0)))
                own = [(True, min(size, len(words))), (False, min(size, len(symbols)))]
                for literal, length in own if shapes is None else shapes:
                    line = words if literal else symbols
                    if not 0 < length <= len(line):
                        continue
                    hashes = _hashes(line, length, literal)
                    good = np.full(len(hashes), True) if literal else 2 * (plain[length:] - plain[:-length]) >= size
                    if wanted is not None:
                        good &= wanted[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    found = np.flatnonzero(good)
                    rows += [(key, literal, length, i, h, [] if literal else _slots(symbols, at, tokens, i, length))
                             for i, h in zip(found.tolist(), hashes.view(np.int64)[found].tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["id", "literal", "size", "position", "window", "slots"])

    return find


def _one_to_one(pairs: set[tuple[str, str]]) -> bool:
    return len({a for a, _ in pairs}) == len({f for _, f in pairs}) == len(pairs)


def alignment(hits: list[dict], windows: int, size: int, least: float) -> tuple[int, bool] | None:
    """(most windows of an item found together, whether values are ever the same), None below ``least``.

    Each shift between document and item is tried with all others less than the
    item's length away, the closest first. A shift is added if it brings further
    windows and all values still correspond one to one.
    """
    shifts: dict[int, dict[int, list[tuple[str, str]]]] = {}
    for h in hits:
        shifts.setdefault(h["shift"], {})[h["position"]] = list(zip(h["asked"], h["found"], strict=True))
    steps = sorted(range(1 - windows - size, windows + size), key=abs)
    most, same = 0, False
    for first in sorted(shifts, key=lambda s: (-len(shifts[s]), s)):
        covered: set[int] = set()
        values: set[tuple[str, str]] = set()
        for step in steps:
            further = shifts.get(first + step, {}).keys() - covered
            joined = values.union(*(shifts[first + step][p] for p in further)) if further else values
            if further and _one_to_one(joined):
                covered |= further
                values = joined
            elif step == 0 or len(covered) == windows:
                break
        if len(covered) >= least * windows:
            most = max(most, len(covered))
            same |= all(a == f for a, f in values)
        if same and most == windows:
            break
    return (most, same) if most else None


def _held(least: float):
    """Matches of a document and an item to how far they hold together."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if found := alignment(r["hits"], r["windows"], r["size"], least):
                    most, same = found
                    rows.append((r["doc"], r["item"], most / r["windows"],
                                 most == r["windows"] if r["literal"] else same))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=HELD.names), HELD, preserve_index=False)

    return judge


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_covered: float = 0.5,
                 doc_column: str = "doc_id", item_column: str = "item_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, covered, same_values) for each document that holds a benchmark item.

    An item is held if matching windows of ``window`` template words, in one
    place of the document, cover at least ``least_covered`` of its windows and
    their placeholder values correspond one to one. ``same_values`` is false if
    the values differ, as in a question asked again with other numbers. An item is
    also held if windows of its literal words cover as much; only so is one found
    whose placeholders outnumber its words, and its values count as the same if
    every word is there. An item shorter than ``window`` is
    one window, so a document that holds all of it is reported however short it is.

    Documents send only windows whose hash ends like one of the benchmark's: a
    bit table of fixed size, whatever the benchmark's, that lets through all
    true matches. The benchmark's vocabulary is a table of fixed size too. Rows without an
    id, null texts and items without a word are left out. Repeated rows count
    once. Other columns are not read.
    """
    spark = docs.sparkSession

    def keyed(table: DataFrame, column: str) -> DataFrame:
        return (table.where(F.col(column).isNotNull() & F.col(text_column).isNotNull())
                .select(F.col(column).cast("long").alias("id"), F.col(text_column).alias("text")))

    asked = keyed(benchmark, item_column).distinct()
    known = _vocabulary(asked)
    items = replace_table(asked.mapInPandas(_windows(window, known), WINDOW_SCHEMA),
                          new_run_dir(spark, "benchmark_windows"))
    ends = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("end")).distinct().toPandas()
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[ends["end"].to_numpy(dtype=np.int64)] = True
    shapes = sorted((r["literal"], r["size"]) for r in items.select("literal", "size").distinct().collect())
    totals = items.groupBy(F.col("id").alias("item"), "literal").agg(F.countDistinct("position").alias("windows"))
    hit = F.struct((F.col("d.position") - F.col("i.position")).alias("shift"), F.col("i.position").alias("position"),
                   F.col("i.slots").alias("asked"), F.col("d.slots").alias("found"))
    positions = F.array_distinct(F.transform("hits", lambda h: h["position"]))
    return (keyed(docs, doc_column).mapInPandas(_windows(window, known, shapes, wanted), WINDOW_SCHEMA).alias("d")
            .join(items.alias("i"), "window")
            .groupBy(F.col("d.id").alias("doc"), F.col("i.id").alias("item"), "i.literal", "i.size")
            .agg(F.collect_set(hit).alias("hits"))
            .join(totals, ["item", "literal"])
            .where(F.size(positions) >= least_covered * F.col("windows"))
            .mapInArrow(_held(least_covered), "doc long, item long, covered double, same boolean")
            .groupBy(F.col("doc").alias(doc_column), F.col("item").alias(item_column))
            .agg(F.max("covered").alias("covered"), F.max("same").alias("same_values")))
