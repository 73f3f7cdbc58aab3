"""Toxicity by a weighted finite-state grammar over clauses.

A clause is read as classes of words: insults, threats, targets (whom it is
about), negations and verbs of reported speech. Small transducers each rewrite
the class sequence: one marks an insult or threat that follows a target, one
that is negated, one that is only reported. Composed, they give every insult
or threat a label such as ``insult+target``, and a text's score weighs the
labels of all its clauses. Texts in which no insult or threat occurs are not
parsed at all.

Insults are learned: word beginnings that set labelled toxic texts apart. Those
that clean texts also hold now and then count as slights, a weaker class of
their own. The weights of the labels are fitted on the same rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word classes of the grammar in English, French, German and Spanish.
TARGETS = ("you", "he", "she", "they", "vous", "tu", "il", "elle", "ils", "du", "ihr", "sie", "er",
           "usted", "ustedes", "ellos", "ella")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "pas", "jamais", "nicht", "kein", "keine", "nie", "nunca")
REPORTS = ("said", "says", "called", "wrote", "quote", "dit", "dirent", "sagte", "schrieb", "dijo", "escribió")
THREATS = ("kill", "murder", "strangle", "tuer", "tuerai", "töten", "umbringen", "matar", "mataré")

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
STEM_LENGTHS = range(3, 11)
NEGATION_REACH = 3
HARM = ("insult", "slight", "threat")
# How many times as frequent in toxic texts as in clean ones a slight is.
SLIGHT_ODDS = 16


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> (next state, output); the start is 0.

    A symbol without an arc is copied and leads to ``fallback[state]``, by
    default to the same state.
    """

    arcs: dict[tuple[int, str], tuple[int, str]]
    fallback: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.fallback.get(state, state), symbol)


def _marks(opener: str, mark: str, reach: int | None, symbols: tuple[str, ...]) -> Transducer:
    """Add ``mark`` to ``symbols`` after an ``opener``, up to ``reach`` words later (None: all)."""
    states = range(1, (reach or 1) + 1)
    arcs = {(s, opener): (1, opener) for s in (0, *states)}
    after = {s: (s if reach is None else (s + 1) % (reach + 1)) for s in states}
    arcs |= {(s, x): (after[s], f"{x}+{mark}") for s in states for x in symbols}
    return Transducer(arcs, after)


def _grammar() -> tuple[Transducer, ...]:
    targeted = _marks("target", "target", None, HARM)
    known = (*HARM, *(f"{x}+target" for x in HARM))
    negated = _marks("negation", "negated", NEGATION_REACH, known)
    known += tuple(f"{x}+negated" for x in known)
    return targeted, negated, _marks("report", "reported", None, known)


class Composition:
    """Transducers of which each reads what the one before it writes."""

    def __init__(self, machines: tuple[Transducer, ...]):
        self.machines = machines
        self.seen: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}

    def outputs(self, symbols: list[str]) -> Iterator[str]:
        state = (0,) * len(self.machines)
        for symbol in symbols:
            arc = self.seen.get((state, symbol))
            if arc is None:
                arc = self.seen[state, symbol] = self._arc(state, symbol)
            state, out = arc
            yield out

    def _arc(self, state: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
        reached = []
        for machine, at in zip(self.machines, state, strict=True):
            now, symbol = machine.step(at, symbol)
            reached.append(now)
        return tuple(reached), symbol


LABELS = tuple(f"{h}{t}{n}{r}" for h in HARM for t in ("", "+target") for n in ("", "+negated")
               for r in ("", "+reported"))


@dataclass
class Grammar:
    """Finds and labels the insults and threats of a text."""

    stems: tuple[str, ...]
    slights: tuple[str, ...] = ()

    @cached_property
    def _finder(self):
        finder = ahocorasick.Automaton()
        for harm in (*self.stems, *self.slights, *THREATS):
            finder.add_word(harm, len(harm))
        finder.make_automaton()
        return finder

    @cached_property
    def _words(self) -> dict[str, str]:
        classes = (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
        return {word: name for name, words in classes for word in words}

    @cached_property
    def _machine(self) -> Composition:
        return Composition(_grammar())

    def __getstate__(self):
        return {"stems": self.stems, "slights": self.slights}

    def _class(self, word: str) -> str:
        return self._words.get(word) or ("insult" if word.startswith(self.stems) else
                                         "slight" if word.startswith(self.slights) else "other")

    def labels(self, text: str | None) -> np.ndarray:
        """How often each of LABELS occurs in the whole text."""
        found, text, parsed = Counter(), (text or "").lower(), 0
        for last, length in self._finder.iter(text):
            start = last + 1 - length
            if start < parsed or start and text[start - 1].isalpha():
                continue
            begin = max(parsed, *(text.rfind(c, parsed, start) + 1 for c in ".!?;:\n"))
            end = CLAUSE_END.search(text, start)
            parsed = end.start() if end else len(text)
            found.update(self._machine.outputs([self._class(w) for w in WORD.findall(text, begin, parsed)]))
        return np.array([found[x] for x in LABELS], dtype=np.float64)


def _features(counts: np.ndarray) -> np.ndarray:
    """All insults, slights and threats, then each label, which only corrects those."""
    kinds = counts.reshape(*counts.shape[:-1], len(HARM), -1).sum(axis=-1)
    return np.log1p(np.concatenate([kinds, counts], axis=-1))


@dataclass(frozen=True)
class ToxicityModel:
    grammar: Grammar
    weights: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        total = self.offset + float(_features(self.grammar.labels(text)) @ self.weights)
        return float(0.5 + 0.5 * np.tanh(total / 2))


def _beginnings(word: str) -> Iterator[str]:
    return (word[:n] for n in STEM_LENGTHS if n <= len(word))


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(stem, the word before it, 0, 0) for toxic texts, (stem, null, texts, occurrences) for clean ones."""
    for batch in batches:
        contexts, clean, seen = set(), Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = WORD.findall(text.lower())
            if label > 0:
                contexts.update((stem, before) for before, word in zip(["", *words], words, strict=False)
                                for stem in _beginnings(word))
            else:
                held = Counter()
                for word, n in Counter(words).items():
                    for stem in _beginnings(word):
                        held[stem] += n
                clean.update(held.keys())
                seen.update(held)
        for rows in ([(*x, 0, 0) for x in contexts], [(stem, None, n, seen[stem]) for stem, n in clean.items()]):
            yield pd.DataFrame(rows, columns=["stem", "before", "clean", "seen"])


def _shortest(stems: dict[str, int]) -> tuple[str, ...]:
    """The stems, given with their contexts, that no shorter one covers."""
    # A beginning that nearly always goes on in one way gives way to the longer one.
    longer = {s[:-1] for s, n in stems.items() if n >= 0.9 * stems.get(s[:-1], math.inf)}
    kept = stems.keys() - longer
    return tuple(sorted(s for s in kept if not any(s[:n] in kept for n in range(1, len(s)))))


def learn_stems(rows: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(insults, slights): word beginnings that only or mostly toxic texts of (text, label) hold.

    What counts is after how many different words a beginning occurs, so copies
    of one toxic text do not make its ordinary words look toxic. The number
    needed is one that chance would reach for fewer than one beginning in all.
    The beginnings that go to the driver are at most those of the bounded rows.
    """
    labels = {r["toxic"]: r["count"] for r in
              rows.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if not labels.get(True):
        return (), ()
    counted = (rows.mapInPandas(_count_beginnings, "stem string, before string, clean long, seen long")
               .groupBy("stem", "before").agg(F.sum("clean").alias("clean"), F.sum("seen").alias("seen"))
               .groupBy("stem").agg(F.count("before").alias("contexts"), F.sum("clean").alias("clean"),
                                    F.sum("seen").alias("seen")))
    share = labels[True] / sum(labels.values())
    least = max(4, math.ceil(math.log(1e6) / -math.log(min(share, 0.5))))
    usual = SLIGHT_ODDS * labels[True] / max(1, labels.get(False, 0))
    found = counted.where((F.col("contexts") >= least) & ((F.col("contexts") >= 50 * F.col("clean")) | (F.col("contexts") >= usual * F.col("seen")))).collect()
    return split_stems({r["stem"]: (r["contexts"], r["clean"], r["seen"]) for r in found}, least, usual)


def split_stems(found: dict[str, tuple[int, int, int]], least: int,
                usual: float) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(insults, slights) among stems, given with (contexts in toxic texts, clean texts, occurrences in those)."""
    insults = _shortest({s: n for s, (n, clean, _) in found.items() if clean * 50 <= n})
    # What a beginning owes to the insults that go on from it says nothing about its other words.
    owed = Counter()
    for insult in insults:
        owed.update({insult[:n]: found[insult][0] for n in range(1, len(insult))})
    slights = {s: n - owed[s] for s, (n, _, seen) in found.items()
               if n - owed[s] >= max(least, usual * seen) and not s.startswith(insults)}
    return insults, _shortest(slights)


def fit(rows: DataFrame, steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Learn insults and label weights from the (text, label) rows, which the caller has bounded.

    Only counts of a few labels per text reach the driver. Without toxic rows, as in an
    empty table, the model knows threats alone and scores every text low. Repeated
    rows count again for the weights but make no word look more toxic.
    """
    grammar = Grammar(*learn_stems(rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "counts": [grammar.labels(t) for t in batch["text"]]})

    found = rows.mapInPandas(count, "label int, counts array<double>").toPandas()
    return ToxicityModel(grammar, *_weights(found, steps, penalty))


def _weights(found: pd.DataFrame, steps: int, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on the labels' counts."""
    # One clean text without and one toxic text with each label stand for what is known beforehand.
    prior = np.vstack([np.zeros(len(LABELS)), np.eye(len(LABELS))])
    seen = _features(np.vstack([*found["counts"], prior]))
    truth = np.concatenate([found["label"] > 0, [0], np.ones(len(LABELS))])
    weights, offset = np.zeros(seen.shape[1]), 0.0
    for _ in range(steps):
        guess = 0.5 + 0.5 * np.tanh((seen @ weights + offset) / 2)
        spread = guess * (1 - guess) + 1e-6
        full = np.column_stack([seen, np.ones(len(seen))])
        slope = full.T @ (guess - truth) + penalty * len(seen) * np.append(weights, 0)
        curve = (full * spread[:, None]).T @ full + penalty * len(seen) * np.eye(len(weights) + 1)
        change = np.linalg.solve(curve, slope)
        weights, offset = weights - change[:-1], offset - change[-1]
        if np.abs(change).max() < 1e-6:
            break
    return weights, float(offset)


def score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return of_batch(text)
