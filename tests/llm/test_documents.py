"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import multiprocessing
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from revlens.llm import decontamination, licenses, pieces, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, fp string, label int"


def docs_of(spark, texts, schema=SCHEMA):
    """Documents with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "kept", 0) for i, t in texts], schema)


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(400)]
    base = [random.choices(words, k=150) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:8]:
        for _ in range(3):
            changed = list(b)
            changed[random.randrange(len(b))] = "ÄNDERUNG"
            texts.append("\t".join(changed))
    texts += ["", None, "  \n ", "One", "one", texts[0], "x " * 30_000]
    rows = list(enumerate(texts))
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"])
           for r in simhash.near_duplicates(docs_of(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    parent = dict.fromkeys(prints)
    root = {i: i for i in parent}
    for _ in rows:
        for a, b in itertools.combinations(root, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (prints[i], root[i]) for i in root}
    assert any(r != i for i, r in root.items())


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_no_link_is_missed(spark, distance):
    random.seed(distance)
    found = {random.getrandbits(64) for _ in range(60)}
    for one in list(found):
        for _ in range(3):
            for bit in random.sample(range(64), random.randint(1, 6)):
                one ^= 1 << bit
            found.add(one)
    signed = {x - (1 << 64 if x >> 63 else 0): x for x in found}
    got = {(r["a"], r["b"]) for r in simhash.links(
        spark.createDataFrame([(x,) for x in signed], "fp long"), distance).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(sorted(signed), 2)
                   if (signed[a] ^ signed[b]).bit_count() <= distance}


def test_empty_tables(spark):
    docs = docs_of(spark, [])
    vocabulary = pieces.read_vocabulary()
    assert simhash.near_duplicates(docs).count() == 0
    assert pieces.tokenized(docs, vocabulary).count() == 0
    assert licenses.license_passages(docs).count() == 0
    assert decontamination.leaked_items(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    rows = docs.select("text", "label")
    assert toxicity.fit(rows).score("a text") < 0.5
    assert quality.fit(rows).score("a text") == pytest.approx(0.5, abs=0.1)


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.read_vocabulary())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("the and  \n\t.,éß漢\N{LOWER ONE EIGHTH BLOCK}</s>"),
                                  st.characters(exclude_categories=["Cs"]))))
def test_pieces_decode_to_the_same_text(codec, text):
    assert codec.decode(codec.encode(text)) == text


def test_pieces_equal_the_library(codec, library):
    random.seed(2)
    parts = ["the", "ing", " ", "  ", "\n", "Zürich", "ñandú", ".", ",", "123", "</s>", "漢字", "🙂", "tion", "x"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(2000)]
    texts.append("lang " * 20_000 + "a" * 5_000)
    assert [codec.encode(t) for t in texts] == library.encode(texts)


def test_many_texts_at_once_equal_the_library_and_repeated_words_are_read_once(library):
    codec, read = pieces.Codec(pieces.read_vocabulary()), []
    split = codec._split
    codec._split = lambda part: read.append(part) or split(part)
    random.seed(4)
    parts = ["un", "der", "ing", "ß", "é", "«", "-", "3", "tion", "漢", "🙂", ",", "\n", "  "]
    words = ["".join(random.choices(parts, k=random.randint(1, 9))) for _ in range(500)]
    texts = ["", *(" ".join(random.choices(words, k=2_000)) for _ in range(100))]
    found = codec.encode_all(pa.array([None, *texts])).to_pylist()
    assert found == [None, *library.encode(texts)]
    assert sum(map(len, read)) < sum(map(len, texts)) / 20


def memory_of_a_long_batch():
    """The bytes of the texts, of their ids, and the most that Arrow held at once."""
    texts = pa.array(["the cat and the dog " * 5_000] * 240)
    found = pieces.Codec(pieces.read_vocabulary()).encode_all(texts)
    return texts.nbytes, found.nbytes, pa.default_memory_pool().max_memory()


def test_a_long_batch_needs_little_memory_besides_its_texts_and_ids():
    # A process of its own, as the highest use so far is counted from its start.
    with multiprocessing.get_context("spawn").Pool(1) as own:
        texts, ids, most = own.apply(memory_of_a_long_batch)
    assert most < texts + ids


def test_best_scores_win_without_merges():
    words = {"a": 0, "b": 1, "ab": 2, "abab": 3, " ": 4}
    scores = [-1.0, -1.0, -1.5, -9.0, -1.0]
    codec = pieces.Codec(pieces.Vocabulary(list(words), scores, words, [5] * 256, 5, merges=False))
    assert codec.encode("abab") == [4, 2, 2]


def test_token_columns_for_odd_texts(spark):
    vocabulary = pieces.read_vocabulary()
    docs = docs_of(spark, [(1, None), (2, ""), (3, "a b"), (3, "a b")])
    found = pieces.tokenized(docs, vocabulary).orderBy("doc_id").collect()
    assert [(r["token_ids"] is None, r["n_tokens"]) for r in found] == [
        (True, 0), (False, 0), (False, found[2]["n_tokens"]), (False, found[2]["n_tokens"])]


def test_clauses_are_labelled():
    grammar = toxicity.Grammar(("idiot",))
    expected = {
        "What an idiot.": "insult",
        "You are an idiot!": "insult+target",
        "She is not an idiot.": "insult+target+negated",
        "He said you are an idiot": "insult+target+reported",
        "I will kill them": "threat",
        "Videots say nothing": None,
    }
    for text, label in expected.items():
        counts = grammar.labels("A calm start. " + text + " A calm end.")
        assert {toxicity.LABELS[i] for i in counts.nonzero()[0]} == ({label} if label else set()), text


def test_toxicity_learns_insults_from_labels(spark):
    random.seed(3)
    words = [a + b for a in ("ran", "tel", "mor", "vis", "quo") for b in ("da", "lo", "mi", "ne", "pu", "sta")]
    # Made-up insults for the test.
    rows = []
    for n in range(600):
        text = random.choices(words, k=30)
        if toxic := n % 6 == 0:
            text.insert(random.randrange(30), "snark" + random.choice(words))
        rows.append((" ".join(text), int(toxic)))
    model = toxicity.fit(spark.createDataFrame(rows[:400], "text string, label int"))
    assert model.grammar.stems == ("snark",)
    assert all((model.score(t) >= 0.5) == bool(y) for t, y in rows[400:])
    assert model.score(None) == model.score("") < 0.5


def test_short_insults_and_words_that_are_mostly_insults_are_learned(spark):
    random.seed(8)
    words = [a + b for a in ("ran", "tel", "mor", "vis", "quo") for b in ("da", "lo", "mi", "ne", "pu", "sta")]
    # Made-up insults for the test: "zug" is one always, "grib" now and then an ordinary word.
    rows = []
    for n in range(1200):
        text = random.choices(words, k=30)
        if n % 6 == 0:
            for _ in range(3):
                text.insert(random.randrange(30), "zug" if n % 12 else "grib")
        elif n % 300 == 1:
            text[7] = "grib"
        rows.append((" ".join(text), int(n % 6 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    assert (model.grammar.stems, model.grammar.slights) == (("zug",), ("grib",))
    assert all((model.score(t) >= 0.5) == bool(y) for t, y in rows)


def test_quality_on_held_out_rows(spark):
    random.seed(4)
    words = [a + b for a in "bdfglmnprst" for b in ("an", "el", "or", "ist", "um")]
    # Made-up pages: prose, menus with bars and one word said over and over.
    rows = []
    for n in range(400):
        text = random.choices(words, k=40)
        if n % 4 == 0:
            text = [w + " |" for w in text] if n % 8 else [w for w in text[:8] for _ in range(6)]
        rows.append((" ".join(text), int(n % 4 != 0)))
    model = quality.fit(spark.createDataFrame(rows[:300], "text string, label int"))
    right = sum((model.score(t) >= 0.7) == bool(y) for t, y in rows[300:])
    assert right >= 97
    assert 0 <= model.score(None) == model.score("") <= 1


def test_features_do_not_depend_on_where_a_word_stands():
    both = quality.feature_buckets("one two")
    assert set(quality.feature_buckets("two")[:1]) <= set(both)
    assert len(quality.feature_buckets("ab " * 200_000)) > 500_000


@pytest.mark.parametrize("part", [1, 2, 5, 16])
def test_features_do_not_depend_on_where_a_text_is_cut(monkeypatch, part):
    texts = ["", "word", " two  words ", "one word after another, some_long_word_without_an_end", "a a a\n\nb" * 5]
    whole = [sorted(quality.feature_buckets(t)) for t in texts]
    monkeypatch.setattr(quality, "CHARS_AT_ONCE", part)
    assert [sorted(quality.feature_buckets(t)) for t in texts] == whole


ITEM = ("A train leaves the old station with 240 people on board and Maria counts 12 empty seats in every "
        "wagon before it rolls on through the valley for 3 hours")


def test_leaks_with_other_values_are_found(spark):
    changed = ITEM.replace("240", "318").replace("12", "7").replace("3 hours", "5 hours").replace("Maria", "Ben Cole")
    twice = "Add 5 apples to the red box and then put 5 apples under the big tree by the wall"
    texts = [(1, "Before it. " + ITEM + " and after."), (2, "Some words first. " + changed), (3, "A quiet text."),
             (4, None), (5, ""), (1, "Before it. " + ITEM + " and after."),
             (6, twice.replace("5", "8")), (7, twice.replace("5", "8", 1).replace("5", "9"))]
    benchmark = spark.createDataFrame([(10, ITEM), (11, "Too short."), (12, None), (13, twice)],
                                      "item_id long, text string")
    found = decontamination.leaked_items(docs_of(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found} == {
        (1, 10, True), (2, 10, False), (6, 13, False)}


def leaks_of(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"], r["same_values"])
            for r in decontamination.leaked_items(docs_of(spark, texts), benchmark).collect()}


def test_short_items_and_items_of_values_are_found(spark):
    capital, numbers, names = "What is the capital of France?", "3 8 21 55 144 377 987 2584 6765 17711", "Paris, Lima"
    texts = [(1, "A quiz. " + capital + " Nobody knew."), (2, "Next come " + numbers + " and so on."),
             (3, "We saw Oslo, Paris, Lima and Rome."), (4, "Next come 4 9 22 56 145 378 988 2585 6766 17712."),
             (5, "What is the capital of Peru?"), (6, "We saw Oslo and Rome.")]
    assert leaks_of(spark, texts, [(1, capital), (2, numbers), (3, names), (4, "?!")]) == {
        (1, 1, True), (2, 2, True), (3, 3, True), (5, 1, False)}


def test_leaks_with_words_put_in_or_left_out_are_found(spark):
    words = ITEM.split()
    changed = ITEM.replace("240", "318").replace("12", "7").replace("3 hours", "5 hours").split()
    texts = [(1, " ".join([*words[:15], "perhaps", *words[15:]])), (2, " ".join(words[:15] + words[16:])),
             (3, " ".join([*changed[:16], "perhaps", *changed[16:]])),
             (4, " ".join([*words[:15], *("and so it went on for a good long while".split()), *words[15:]])),
             (5, " ".join(words[:10]))]
    assert leaks_of(spark, texts, [(1, ITEM)]) == {(1, 1, True), (2, 1, True), (3, 1, False), (4, 1, True)}


def test_leaks_in_another_case_are_found(spark):
    german = ("Der Bauer bringt 14 Kisten mit Birnen auf den Markt und verkauft am Morgen 5 Kisten an den Wirt, "
              "wie viele Kisten bleiben dem Bauer am Abend")
    changed = ITEM.replace("240", "318").replace("12", "7").replace("Maria", "Ben\nCole")
    other = german.replace("14", "19").replace("5", "8").replace("Birnen", "Nüssen")
    texts = [(n, case("Before it. " + t + " and after.")) for n, (t, case) in enumerate(
        itertools.product((ITEM, german, changed, other), (str.upper, str.lower, str)))]
    assert leaks_of(spark, texts, [(1, ITEM), (2, german)]) == {
        (n, 1 + n // 3 % 2, n < 6) for n in range(12)}


def test_one_changed_value_is_not_the_same(spark):
    assert leaks_of(spark, [(1, ITEM.replace("3 hours", "5 hours"))], [(1, ITEM)]) == {(1, 1, False)}


def test_stages_keep_clean_documents_without_an_id_of_their_own(spark, tmp_path):
    random.seed(5)
    one, two, three, four = (" ".join(random.choices([f"w{i}" for i in range(400)], k=60)) for _ in range(4))
    docs = docs_of(spark, [(None, one), (None, two), (7, three), (7, four), (9, three), (None, four), (7, four)])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [(r["text"], r["doc_id"]) for r in kept.collect()]
    assert len(rows) == 4 and set(rows) == {(one, None), (two, None), (three, 7), (four, 7)}
    spark.createDataFrame([(1, two), (2, four)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    assert {(r["text"], r["doc_id"]) for r in clean.collect()} == {(one, None), (three, 7)}


def test_license_passages(spark):
    mit = licenses.TEMPLATES[2][1]
    altered = mit.replace("free of charge", "at no charge").replace("sublicense, ", "")
    texts = [(1, "Words. Released under the MIT License. More."), (2, "x " * 5000 + altered + " y" * 5000),
             (3, "The license of a driver was released."), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in licenses.license_passages(docs_of(spark, texts)).collect()}
    assert {i: r["license"] for i, r in found.items()} == {1: "MIT", 2: "MIT"}
    assert found[1]["passage"] == "Released under the MIT License"
    assert found[2]["passage"].startswith("Permission is hereby") and 0.8 <= found[2]["score"] < 1
    assert texts[1][1][found[2]["start"]:found[2]["end"]] == found[2]["passage"]


def test_related_licenses_are_told_apart():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at "
              "your option) any later version.")
    bsd = " ".join((*licenses.BSD_CLAUSES, licenses.BSD_DISCLAIMER)).replace("the copyright holder", "Example Ltd")
    texts = [("GPL-2.0", notice.format("General", 2)), ("GPL-3.0", notice.format("General", 3)),
             ("LGPL-2.1", notice.format("Lesser General", 2.1)), ("AGPL-3.0", notice.format("Affero General", 3)),
             ("BSD-3-Clause", bsd), *licenses.TEXTS.items()]
    assert {"MPL-2.0", "EPL-2.0", "CC0-1.0"} <= set(licenses.TEXTS)
    for name, text in texts:
        assert [hit[0] for hit in scanner.scan("Some words. " + text + " More words.")] == [name], name
