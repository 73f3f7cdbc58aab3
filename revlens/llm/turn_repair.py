"""Repairs the order of roles in conversations by the cheapest edits.

A conversation is in order when an optional system turn is followed by pairs of
a user and an assistant turn. Every turn is kept, given another role or deleted,
and empty turns may be inserted; the cheapest such edits are found by dynamic
programming from the last turn to the first. The costs at a turn follow from
those at the next one, so they are stored only at checkpoints, a square root of
the length apart. Walking forward, the block up to the next checkpoint is worked
out again and gives the edits.

A task reads its conversations turn by turn: first one letter for each turn,
which is all that planning needs, then the texts, which it never holds together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NOT_BLANK = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"

# The turn written last, by the first letter of its role, or START for none.
START = ""
STATES = (START, "s", "u", "a")
# What a conversation costs that ends here: it may be empty, or end with an assistant turn.
AT_END = {START: 0, "s": inf, "u": inf, "a": 0}
# Turns that may follow; the last one is what an inserted or changed turn becomes.
FOLLOWED_BY = {START: "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
DELETED = "D"
COSTS = {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ROWS_AT_ONCE = 1000


def _with_inserts(costs: dict[str, float]) -> dict[str, float]:
    """The costs at a turn when others may be inserted before it."""
    costs["u"], costs["a"] = (min(costs["u"], INSERT_COST + costs["a"]),
                              min(costs["a"], INSERT_COST + costs["u"]))
    for state in (START, "s"):
        costs[state] = min(costs[state], INSERT_COST + costs["u"])
    return costs


def _choices(kind: str, state: str, after: dict[str, float]) -> Iterator[tuple[float, str, str]]:
    """(cost to the end, edit, next state) of each way to treat a turn.

    ``kind`` is the first letter of its role, a capital if the text is truncated, or DELETED if
    the turn has to go.
    """
    yield DELETE_COST + after[state], "D", state
    if kind != DELETED:
        extra = TRUNCATED_COST if kind.isupper() else 0
        letter, other = kind.lower(), FOLLOWED_BY[state][-1]
        if letter in FOLLOWED_BY[state]:
            yield extra + after[letter], "K", letter
        yield REROLE_COST + extra + after[other], "R", other


def _costs_before(kind: str, after: dict[str, float]) -> dict[str, float]:
    return _with_inserts({state: min(_choices(kind, state, after))[0] for state in STATES})


def cheapest_edits(kinds: str) -> Iterator[tuple[str, str]]:
    """(edit, role letter after it) in order; of equally cheap edits those first in ASCII order.

    ``kinds`` has a letter for each turn, see ``_choices``. Edits are K (keep), R (another
    role), D (delete) and I (insert before the next turn, or at the end).
    """
    size = len(kinds)
    spacing = max(1, isqrt(size))
    costs = _with_inserts(dict(AT_END))
    checkpoints = {size: costs}
    for at in range(size - 1, -1, -1):
        costs = _costs_before(kinds[at], costs)
        if at % spacing == 0:
            checkpoints[at] = costs
    state = START
    for first in range(0, size, spacing):
        end = min(first + spacing, size)
        block = [checkpoints[end]]
        for at in range(end - 1, first - 1, -1):
            block.append(_costs_before(kinds[at], block[-1]))
        for at in range(first, end):
            costs, after = block[end - at], block[end - at - 1]
            edit = "I"
            while edit == "I":
                other = FOLLOWED_BY[state][-1]
                choices = [*_choices(kinds[at], state, after), (INSERT_COST + costs[other], "I", other)]
                edit, state = min((e, s) for cost, e, s in choices if cost == costs[state])
                yield edit, state
    while AT_END[state]:
        state = FOLLOWED_BY[state][-1]
        yield "I", state


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of rows (conv_id, reading, kind, fault, turn, role, text).

    Each conversation comes twice in the same order, the first time for its kinds alone.
    """
    for conv_id, both in groupby(rows, itemgetter(0)):
        readings = groupby(both, itemgetter(1))
        _, first = next(readings)
        plan = cheapest_edits("".join(row[2] for row in first))
        _, turns = next(readings)
        for step, (edit, state) in enumerate(plan):
            if edit == "I":
                yield conv_id, step, edit, None, None, None, ROLES[state], ""
                continue
            *_, fault, turn, role, text = next(turns)
            if edit == "D":
                yield conv_id, step, edit, fault, turn, role, None, None
            else:
                yield conv_id, step, edit, fault, turn, role, role if edit == "K" else ROLES[state], text


def _summarised(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation of ordered edits."""
    for conv_id, edits in groupby(rows, itemgetter(0)):
        faults, audit, text = Counter(), [], hashlib.sha256()
        gaps = illegal = cost = written = 0
        last_turn = last_letter = None
        for _, _, edit, fault, turn, role, new_role, new_text in edits:
            audit.append(edit)
            cost += COSTS[edit]
            if edit != "I":
                faults[fault] += 1
                cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
                illegal += last_letter is not None and last_letter + role[:1] not in LEGAL_PAIRS
                last_letter = role[:1]
                if turn is not None:
                    gaps += 0 if last_turn is None else max(0, turn - last_turn - 1)
                    last_turn = turn
            if edit != "D":
                text.update(("\n" * (written > 0) + f"{new_role}:{new_text}").encode())
                written += 1
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
               "".join(audit), text.hexdigest())


def _streamed(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``function`` applied to the rows of each partition one by one; the first column is the id."""
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(row for batch in batches
                         for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for some in batched(found, ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(stream, schema)


def repaired(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, in order of ``step``, with the turns they leave.

    Columns: conv_id, step, edit (see ``cheapest_edits``), fault, turn, role, new_role, new_text.
    ``turn`` and ``role`` are null for an inserted turn, ``new_role`` and ``new_text`` for a
    deleted one. The first of these faults counts: ``blank`` (no text but white space),
    ``duplicate`` (an earlier turn has the same role and text), ``truncated`` (the text does not
    end with a full stop, exclamation or question mark). Blank and duplicate turns are deleted;
    a truncated one costs more to keep.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns go by number,
    null first, and those that share one by role and a digest of the text, so ties have a fixed
    order; a repeated row is a duplicate. A null role or text counts as empty. Turns without a
    conv_id form one conversation. An empty table gives no edits.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = "row_number() over (partition by conv_id, role, digest order by turn)"
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(ENDS_WELL), "truncated"))
    letter = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), DELETED)
            .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    second = F.col("reading") == 1
    ordered = (rows.withColumn("digest", F.md5("text")).repartition("conv_id")
               .withColumn("copy", F.expr(same)).withColumn("fault", fault).withColumn("kind", kind)
               .withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("text", F.when(second, F.col("text")))
               .sortWithinPartitions("conv_id", "reading", "turn", "role", "digest", "copy")
               .select("conv_id", "reading", "kind", "fault", "turn", "role", "text"))
    return _streamed(ordered, _edited, "step long, edit string, fault string, turn long, role string, "
                                       "new_role string, new_text string")


def summary(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id in ``conversations``, also those without a turn: what was wrong with the
    conversation and what became of it.

    ``gaps`` counts the missing numbers between its turns, ``illegal`` the neighbours whose roles
    may not follow each other, ``blank``, ``duplicate`` and ``truncated`` its faults. ``audit`` has
    the letter of each edit, ``cost`` their sum, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    found = _streamed(ordered, _summarised, ", ".join(f"{n} long" for n in COUNTS)
                      + ", audit string, repaired_sha256 string")
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select("conv_id").distinct()
    return (ids.join(found.withColumnRenamed("conv_id", "found_id"), F.col("conv_id").eqNullSafe(F.col("found_id")),
                     "left").drop("found_id").fillna(nothing, list(nothing)))
