"""Near-duplicate documents by SimHash fingerprints and an anchor-point covering.

A 64-bit fingerprint takes the majority of its shingles' hash bits, so texts
that share most shingles differ in few bits. Finding all fingerprints within
``max_distance`` bits of each other by comparing every pair is quadratic.
Instead the codewords of Hamming codes serve as anchors: every word of
``2**m - 1`` bits is within one bit of exactly one codeword (its home), and a
word at most one bit away from it is within two bits of that same codeword.
Cutting the 64 bits into enough blocks leaves at least one block of any linked
pair with one differing bit or none, so each fingerprint is compared only with
those whose home anchor it is within two bits of. No linked pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import component_roots
from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit number.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    shingles are ``shingle`` words joined by one space, repeats included. A
    text with fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:total].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + HASHES_AT_ONCE],
                                           ends[at:at + HASHES_AT_ONCE], strict=True)],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``fingerprint_of`` as a column; a long holds the same 64 bits."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


def block_layout(max_distance: int) -> tuple[int, int]:
    """(number of blocks, check bits m of the code); a block has ``2**m - 1`` bits.

    With ``max_distance`` differing bits, one of ``max_distance // 2 + 1``
    blocks has at most one of them.
    """
    blocks = max_distance // 2 + 1
    check_bits = (64 // blocks + 1).bit_length() - 1
    if max_distance < 0 or check_bits < 2:
        raise ValueError("max_distance must be from 0 to 41")
    return blocks, check_bits


def _block(fp: Column, number: int, length: int) -> Column:
    return F.shiftrightunsigned(fp, number * length).bitwiseAND(F.lit((1 << length) - 1))


def _syndrome(word: Column, check_bits: int) -> Column:
    """Position (from 1) of the bit in which a word differs from its home codeword, 0 for none."""
    found = F.lit(0)
    for bit in range(check_bits):
        mask = sum(1 << (p - 1) for p in range(1, 1 << check_bits) if p >> bit & 1)
        odd = F.bit_count(word.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        found = found.bitwiseOR(odd * F.lit(1 << bit))
    return found


def _flip(word: str, position: str) -> str:
    return f"({word} ^ shiftleft(1L, {position} - 1))"


def anchors(fingerprints: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(homes, guests), both (block, anchor, fp): a fingerprint's nearest anchor in each
    block, and all anchors within two bits of it."""
    blocks, check_bits = block_layout(max_distance)
    length = (1 << check_bits) - 1
    words = fingerprints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(n).alias("block"), _block(F.col("fp"), n, length).alias("word"))
        for n in range(blocks)])).alias("b")).select("fp", "b.block", "b.word")
    words = words.withColumn("s", _syndrome(F.col("word"), check_bits))
    home = f"if(s = 0, word, {_flip('word', 's')})"
    # Codewords two bits away differ in bits i and j with i xor j = s.
    pairs = f"filter(sequence(1, {length}), i -> (i ^ s) > i)"
    two_away = f"transform({pairs}, i -> {_flip(_flip('word', 'i'), '(i ^ s)')})"
    within = f"if(s = 0, array(word), concat(array({home}), {two_away}))"
    return (words.select("block", F.expr(home).alias("anchor"), "fp"),
            words.select("block", F.explode(F.expr(within)).alias("anchor"), "fp"))


def links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Every pair a < b of the distinct fingerprints ``fp`` within ``max_distance`` bits.

    Only linked pairs leave the join; its sides are plain shuffles on the
    anchor, which adaptive execution splits where one anchor is crowded.
    """
    homes, guests = anchors(fingerprints, max_distance)
    near = F.bit_count(F.col("h.fp").bitwiseXOR(F.col("g.fp"))) <= max_distance
    return (homes.alias("h")
            .join(guests.alias("g"), (F.col("h.block") == F.col("g.block"))
                  & (F.col("h.anchor") == F.col("g.anchor"))
                  & (F.col("h.fp") < F.col("g.fp")) & near)
            .select(F.col("h.fp").alias("a"), F.col("g.fp").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are reduced to one before any comparison, so a group of
    copies of any size costs one fingerprint.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated results. A row without an id is grouped like
    the others but never names a component; a component without any id has a
    null ``component_id``. Other columns of ``docs`` are not read. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    prints = replace_table(
        docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fp")),
        new_run_dir(spark, "fingerprints"))
    classes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = component_roots(spark, links(classes.select("fp"), max_distance))
    rooted = replace_table(classes.join(roots.withColumnRenamed("vertex", "fp"), "fp", "left")
                           .withColumn("root", F.coalesce("root", "fp")), new_run_dir(spark, "rooted"))
    # Both sides of the next join are read from tables, so that the fingerprints of a large component can be split.
    named = replace_table(rooted.groupBy("root").agg(F.min("least").alias("component_id")),
                          new_run_dir(spark, "components"))
    members = rooted.join(named, "root").select("fp", "component_id")
    return (prints.join(members, "fp")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
