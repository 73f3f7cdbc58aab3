"""Document quality from learned embeddings of hashed words and character n-grams.

A text becomes a bag of features: its words, its pairs of neighbouring words
and its character n-grams, each hashed to a bucket. A word that follows itself
gives one shared pair, whatever the word. Every bucket has a learned vector; a
document is the average of its features' vectors, and a softmax over that
average gives the class. The model is trained by stochastic gradient descent
on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 16
CHARACTER_NGRAMS = (3,)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3
CHARS_AT_ONCE = 1 << 18
WHITE_SPACE = np.array([ord(c) for c in " \t\n\r\v\f\x85\xa0"], dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(CHARS_AT_ONCE + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE)
INVERSES = _powers(pow(BASE, -1, 1 << 64))


def _word_hashes(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(polynomial hashes, starts, ends) of all runs without white space."""
    inside = np.concatenate(([False], ~np.isin(chars, WHITE_SPACE), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(chars * POWERS[:len(chars)], dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * INVERSES[starts], starts, ends


def _features(text: str) -> Iterator[np.ndarray]:
    """Hashes of the words, neighbouring pairs and n-grams of a text, read a part at a time.

    What a part's end cuts off is carried into the next one: an unfinished
    word, the word before it and the last characters.
    """
    unfinished, length = np.uint64(0), 0
    before = tail = np.zeros(0, dtype=np.uint64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at:at + CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(part, "<u4").astype(np.uint64)
        words, starts, ends = _word_hashes(chars)
        if length and len(words) and starts[0] == 0:
            words[:1] = words[:1] * np.uint64(pow(BASE, length, 1 << 64)) + unfinished
        elif length:
            words, length = np.append(unfinished, words), 0
        if at + CHARS_AT_ONCE < len(text) and len(ends) and ends[-1] == len(chars):
            length = int(ends[-1] - starts[-1]) + (length if len(ends) == 1 else 0)
            unfinished, words = words[-1], words[:-1]
        else:
            length = 0
        yield words
        line = np.concatenate((before, words)) if at else words
        yield np.where(line[1:] == line[:-1], np.uint64(1), line[1:] * np.uint64(3) + line[:-1])
        before = line[-1:]
        for n in CHARACTER_NGRAMS:
            gram = line = np.concatenate((tail[max(0, len(tail) - n + 1):], chars)) if at else chars
            for i in range(1, n):
                gram = gram[:-1] * np.uint64(BASE) + line[i:]
            yield gram + np.uint64(n)
        tail = np.concatenate((tail, chars[-max(CHARACTER_NGRAMS):]))[-max(CHARACTER_NGRAMS):]


def feature_buckets(text: str | None) -> np.ndarray:
    """The bucket of every feature of a text, repeats included; the whole text is read."""
    found = list(_features((text or "").lower()))
    if not found:
        return np.zeros(0, dtype=np.int64)
    hashed = np.concatenate(found) * MULTIPLIER
    return ((hashed ^ hashed >> np.uint64(29)) * MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """What each bucket's vector adds to the difference of the two classes, and its offset.

    Averaging vectors and then weighting them equals averaging the weighted
    vectors, so one number per bucket is all that scoring needs.
    """

    by_bucket: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without features has the offset alone."""
        buckets = feature_buckets(text)
        total = self.offset + (float(self.by_bucket[buckets].mean()) if len(buckets) else 0.0)
        return float(0.5 + 0.5 * np.tanh(total / 2))


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.unique(feature_buckets(t), return_counts=True) for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "buckets": [b.astype(np.int32).tobytes() for b, _ in rows],
                            "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in rows]})


def fit(rows: DataFrame, dims: int = 8, epochs: int = 6, rate: float = 30.0,
        seed: int = 7) -> QualityModel:
    """Train on the (text, label) rows, which the caller has bounded.

    Features are counted on the executors; the sample's counts then go to the
    driver, which runs the gradient descent. Without rows every score is 0.5.
    """
    bags = rows.mapInPandas(_bags, "label int, buckets binary, shares binary").toPandas()
    bags = bags.sort_values(["label", "buckets"], ignore_index=True)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    weights, offsets = np.zeros((2, dims)), np.zeros(2)
    for epoch in range(epochs):
        decay = 1 - epoch / epochs
        for at in random.permutation(len(bags)):
            buckets = np.frombuffer(bags["buckets"].iat[at], np.int32)
            shares = np.frombuffer(bags["shares"].iat[at], np.float32)
            # The few features of a short text would otherwise jump past the optimum.
            step = decay * min(rate, 1 / max(float(shares @ shares), 1e-9))
            average = shares @ vectors[buckets]
            raised = np.exp((scores := weights @ average + offsets) - scores.max())
            error = raised / raised.sum()
            error[bags["label"].iat[at]] -= 1
            back = weights.T @ error
            weights -= step * 0.05 * np.outer(error, average)
            offsets -= step * 0.005 * error
            vectors[buckets] -= step * np.outer(shares, back)
    return QualityModel((vectors @ (weights[1] - weights[0])).astype(np.float32),
                        float(offsets[1] - offsets[0]))


def score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return of_batch(text)
