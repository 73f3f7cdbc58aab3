"""Exact copies, periodic runs and turn repair against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from revlens.llm import exact, repetition, turn_repair

SCHEMA = "doc_id long, text string, digest string, run int, runs string"


def docs_of(spark, rows):
    """Documents with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "kept", 0, "kept") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_exact_copies_match_grouping_by_text(spark, partitions):
    random.seed(partitions)
    texts = ["", None, " \n", "a b", "ab", "a\x0bb ", "a\xa0b", "A b", "long " * 5_000, "é\r", "é"]
    rows = [(i, random.choice(texts)) for i in range(400)]
    groups = {}
    for i, text in rows:
        bare = "".join((text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))))
        groups.setdefault(bare, []).append((-len(text or ""), i))
    want = {i: (min(found)[1], len(found), min(found)[1] == i, hashlib.sha256(bare.encode()).hexdigest())
            for bare, found in groups.items() for _, i in found}
    got = exact.exact_duplicates(docs_of(spark, rows).repartition(partitions)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


def test_one_exact_copy_stays_of_rows_with_null_or_shared_ids(spark):
    rows = [(7, "x y"), (7, "x y"), (None, "x y"), (None, "alone"), (None, "z"), (3, "z")]
    got = exact.exact_duplicates(docs_of(spark, rows).repartition(3)).where("kept").collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in got) == [(0, 1), (3, 2), (7, 3)]
    assert exact.exact_duplicates(docs_of(spark, [])).count() == 0


def plain_runs(words, least_length, least_repeats):
    """Every maximal stretch of each period that no smaller period explains."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least_length, least_repeats * period):
                    found.append((start, end - start, period))
                start = end - period + 1
    return sorted((s, n, p) for s, n, p in found
                  if not any(p % q == 0 and any((a, b, c) == (a, b, q) and a <= s and s + n <= a + b
                                                for a, b, c in found) for q in range(1, p)))


def test_runs_of_short_texts_match_brute_force():
    random.seed(2)
    for _ in range(400):
        letters = [random.randint(1, random.choice((1, 2, 3))) for _ in range(random.randint(1, 40))]
        assert list(map(tuple, repetition.runs_of(letters, 2, 2).tolist())) == plain_runs(letters, 2, 2)


def made_up_words():
    words = []
    while len(words) < 200:
        part = [b"%d" % random.randint(1, random.choice((2, 5, 50))) for _ in range(random.randint(1, 14))]
        words += (part * random.randint(1, 6))[:random.randint(1, 80)]
    return words


def test_word_runs_match_brute_force_at_the_least_length():
    random.seed(3)
    for _ in range(200):
        words = made_up_words()
        assert list(map(tuple, repetition.word_runs(words).tolist())) == plain_runs(words, 24, 3)


def test_run_summary_of_odd_documents(spark):
    random.seed(4)
    texts = [None, "", " \n\t", "one", "ab " * 23, "ab\n" * 24, "a b c d e f g h " * 3, "ä ö " * 20_000]
    texts += [b" ".join(made_up_words()).decode() for _ in range(20)]
    found = repetition.periodic_runs(docs_of(spark, enumerate(texts)))
    got = {r["doc_id"]: tuple(r)[1:] for r in repetition.run_summary(found).collect()}
    assert "digest" in found.columns and len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, 24, 3) if len(words) < 10_000 else [(0, len(words), 2)]
        dropped = {at for s, n, p in runs for at in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        left = " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert got[i] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                          hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert repetition.periodic_runs(docs_of(spark, [])).count() == 0


def test_common_prefixes_match_comparison():
    random.seed(5)
    letters = [random.randint(1, 2) for _ in range(200)] + [0]
    left, right = np.array([(i, j) for i in range(0, 200, 3) for j in range(200) if i != j]).T
    for i, j, n in zip(left, right, repetition.CommonPrefix(letters).of(left, right), strict=True):
        assert letters[i:i + n] == letters[j:j + n] and letters[i + n] != letters[j + n]


def plain_edits(kinds):
    """The cheapest audit, first in ASCII order, by trying all edits from the first turn on."""
    def with_inserts(found):
        for _ in range(3):
            for last, (cost, audit) in list(found.items()):
                role = "a" if last == "u" else "u"
                found[role] = min(found.get(role, (cost + 3, "")), (cost + 2, audit + "I"))
        return found

    found = with_inserts({"": (0, "")})
    for kind in kinds:
        after = {}
        for last, (cost, audit) in found.items():
            ways = [(last, cost + 3, "D")]
            if kind != "D":
                cost += kind.isupper()
                other = "a" if last == "u" else "u"
                ways.append((other, cost + 2, "R"))
                if kind.lower() == other or (kind.lower(), last) == ("s", ""):
                    ways.append((kind.lower(), cost, "K"))
            for role, total, edit in ways:
                after[role] = min(after.get(role, (total + 1, "")), (total, audit + edit))
        found = with_inserts(after)
    return min(found[last] for last in ("", "a") if last in found)[1]


def test_edits_are_the_cheapest_and_first_in_order():
    random.seed(6)
    for size in [*range(9)] * 60 + [100, 1_000]:
        kinds = "".join(random.choices("suaxSUAXD", k=size))
        assert "".join(edit for edit, _ in turn_repair.cheapest_edits(kinds)) == plain_edits(kinds)


def test_repaired_conversations(spark):
    # Made-up chat turns with missing, repeated and cut-off ones.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "cut o"),
            (3, None, None, None), (3, 5, "user", " \n"),
            (4, 1, "assistant", "Yes."), (4, 1, "assistant", "Yes."), (None, 0, "user", "Who?")]
    turns = spark.createDataFrame([(*r, "kept", 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, kind string, step int")
    edits = turn_repair.repaired(turns)
    lines = {}
    for r in edits.orderBy("conv_id", "step").where("edit != 'D'").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['new_role']}:{r['new_text']}")
    assert lines == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"],
                     2: ["user:One?", "assistant:", "user:Two?", "assistant:cut o"],
                     4: ["user:", "assistant:Yes."], None: ["user:Who?", "assistant:"]}
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.summary(edits, ids).collect()}
    assert {i: row[:-1] for i, row in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 1, 3, "KIKK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 1, 0, 1, 5, "IKD"), None: (0, 0, 0, 0, 0, 2, "KI"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert all(row[-1] == hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() for i, row in got.items())
    assert turn_repair.repaired(turns.limit(0)).count() == 0


def test_a_conversation_of_many_turns_is_repaired(spark):
    long = spark.range(30_000).selectExpr("1 as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role",
                                          "concat('Turn ', id, '.') as text")
    [row] = turn_repair.summary(turn_repair.repaired(long), long).collect()
    assert row["audit"] == plain_edits("uaa" * 10_000) and row["illegal"] == 10_000


def test_the_pipeline_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b c d", "y"), (3, "other words here", "z")],
                                 "doc_id long, text string, _row string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(tuple(r) for r in kept.select("doc_id", "_row").collect()) == [(1, "x"), (3, "z")]
