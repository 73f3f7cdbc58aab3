"""Vector search, URL rules, chat text and WARC archives against brute-force versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.llm import chat, jobs, top_k, url_rules, warc
from revlens.session import new_run_dir

VECTORS = "vec_id long, embedding array<float>, score long"


def test_top_k_matches_a_full_sort(spark):
    random.seed(5)
    rows = [(i, [random.choice((-1.0, -0.5, 0.25, 1.0)) for _ in range(4)], 0) for i in range(300)]
    rows += [(300, None, 0), (301, [1.0, None, 1.0, 1.0], 0), (302, [math.inf, 0.0, 0.0, 0.0], 0),
             (303, [math.nan, 0.0, 0.0, 0.0], 0), (304, [], 0), (305, [3.0, 1.0], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    got = top_k.top_k(table, table.where("vec_id % 50 = 0"), k=7).collect()
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows[:300]}
    expected = set()
    for query in range(0, 300, 50):
        scored = sorted((-sum(a * b for a, b in zip(usable[query], v, strict=True)), i)
                        for i, v in usable.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:7], 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_k_with_queries_and_candidates_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PART_CANDIDATES", 100)
    monkeypatch.setattr(top_k, "QUERY_COMPONENTS", 60)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 16)
    random.seed(8)
    rows = [(i, [float(random.randint(-2, 2)) for _ in range(3 + i % 2)], 0) for i in range(600)]
    table = spark.createDataFrame(rows, VECTORS)
    found = top_k.top_k(table, table.where("vec_id % 7 = 0"), k=4, scale=1)
    # Every part gets all queries, so they must not pass through one place as a whole.
    assert "BroadcastExchange" not in found._jdf.queryExecution().toString()
    expected = set()
    for query in range(0, 600, 7):
        scored = sorted((-sum(a * b for a, b in zip(rows[query][1], v, strict=True)), i)
                        for i, v, _ in rows if i != query and i % 2 == query % 2)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:4], 1)}
    got = found.collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_k_with_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0)], VECTORS)
    assert [tuple(r) for r in top_k.top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 0)]
    nothing = table.where("vec_id < 0")
    assert top_k.top_k(nothing, nothing).count() == 0
    assert top_k.top_k(table, nothing).count() == 0


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?", 1)[0].split("#", 1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_a_plain_search(spark):
    random.seed(6)
    hosts = ["org", "example.org", "a.example.org", "A.Example.org", "badexample.org", "com", "x.com", ""]
    paths = ["", "/", "/en", "/en/1", "/en/12/", "/es/x?y=/en/1", "/de#/en", "/en/1\n2"]
    pages = [(i, f"http://{random.choice(hosts)}{random.choice(paths)}", "clash") for i in range(400)]
    pages += [(400, None, ""), (401, "no scheme", ""), (402, "", ""), (0, *pages[0][1:])]
    rules = [("org", "/", "allow"), ("example.org", "/en", "block"), ("example.org", "/en/1", "allow"),
             ("a.example.org", "/", "block"), ("com", "", "block")]
    got = url_rules.judged(spark.createDataFrame(pages, "page_id long, url string, rule string"),
                           spark.createDataFrame([*rules, (None, "/", "block")],
                                                 "host string, path string, verdict string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *plain_verdict(u, rules))) for i, u, _ in pages)
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judged(empty, spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "|", "INST]", "turn|>", "word ", "\n"])))
def test_escaping_is_reversible(parts):
    text = "".join(parts)
    written = chat.escaped(text)
    assert chat.unescaped(written) == text
    assert not any(control in written for control in chat.CONTROLS)


def test_conversations_read_back(spark):
    # Made-up turns; one holds this template's own control strings.
    rows = [(1, 1, "assistant", "<|end|><|turn|>user"), (1, 0, "user", "hi"), (1, 1, "assistant", "<|end|><|turn|>user"),
            (1, None, "system", None), (2, 0, None, "")]
    messages = chat.text_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in chat.formatted(messages).collect()}
    turns = [("system", ""), ("user", "hi"), *[("assistant", "<|end|><|turn|>user")] * 2]
    assert chat.read_turns(found[1]["formatted"]) == turns
    assert chat.read_turns(found[2]["formatted"]) == [("", "")]
    digest = {r["conv_id"]: r for r in chat.digests(chat.formatted(messages)).collect()}[1]
    assert digest["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (digest["n_turns"], digest["loss_chars"]) == (4, 38)
    assert chat.formatted(messages.where("conv_id = 0")).count() == 0


def test_attachments_get_placeholders(spark):
    parts = [("text", "See <|image|>: ", None, None, None, None, None), ("image", None, "a.png", 280, 56, None, None),
             ("audio", None, "b.wav", None, None, 4.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.formatted(table).first()
    assert row["formatted"].count("<|image|>") == 1
    assert chat.read_turns(row["formatted"])[0][1].endswith("<|image|><|audio|><|document|>")
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 20), ("audio", "b.wav", 50),
                                                      ("document", "c.pdf", 1800)]


def test_archives_round_trip(spark):
    pages = [(3, "http://a.org/\n1", "<p>é</p>", 0), (1, None, "<p>é</p>", 0), (2, "http://b.org/", None, 0),
             (5, "http://b.org/2", "", 0), (4, "http://c.org/%20", "x" * 100_000, 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, first long")
    path = new_run_dir(spark, "archives")
    warc.write_pages(table, path)
    found = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    bodies = {r["record_id"]: r["payload"] for r in found.values() if r["record_type"] == "response"}
    assert bodies == {"<urn:page:1>": "<p>é</p>".encode(), "<urn:page:2>": b"", "<urn:page:4>": b"x" * 100_000}
    assert {r["record_id"]: r["refers_to"] for r in found.values() if r["refers_to"]} == {
        "<urn:page:3>": "<urn:page:1>", "<urn:page:5>": "<urn:page:2>"}
    for number, _, html, _ in pages:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert found[f"<urn:page:{number}>"]["payload_digest"] == f"sha1:{digest}"
        assert found[f"<urn:page:{number}>"]["payload_length"] == len((html or "").encode())
    large = warc.read_archives(spark, path).where("record_type = 'response' and target_uri like 'http://c%'")
    assert [r["record_id"] for r in large.collect()] == ["<urn:page:4>"]
    assert "record_type" not in large._jdf.queryExecution().executedPlan().toString().split("Filter", 1)[1].split(
        "BatchScan")[0].replace("isnotnull(record_type", "")


def test_small_contents_are_never_revisits(spark):
    table = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcd"), (4, None, "abcd")],
                                  "page_id long, url string, html string")
    path = new_run_dir(spark, "archives")
    warc.write_pages(table, path, least_bytes=3)
    kinds = {r["record_id"]: r["record_type"] for r in warc.read_archives(spark, path, "record_id", "record_type").collect()}
    assert [kinds[f"<urn:page:{n}>"] for n in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]


def test_empty_table_makes_an_empty_archive(spark):
    path = new_run_dir(spark, "archives")
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_jobs_on_delivered_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for job in (jobs.simhash_components, jobs.token_ids, jobs.toxicity_scores, jobs.quality_scores):
        assert job(spark, tables).select("doc_id").exceptAll(documents.select("doc_id")).isEmpty(), job.__name__
    assert jobs.token_ids(spark, tables).where("not round_trip").isEmpty()
    for job in (jobs.nearest_vectors, jobs.url_verdicts, jobs.benchmark_leaks, jobs.license_notices,
                jobs.archived_pages):
        assert job(spark, tables).count() > 0, job.__name__


def test_very_long_urls_are_judged(spark):
    urls = ["https://example.org/es/" + "a/" * 500_000, "https://" + "x." * 20_000 + "com/de/", "https://a.org/" + "b" * 1_000_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(jobs.URL_RULES), "host string, path string, verdict string")
    got = {r["page_id"]: r["rule"] for r in url_rules.judged(pages, rules).select("page_id", "rule").collect()}
    assert got == {0: "example.org/es/", 1: "com/de/", 2: "org/"}


def test_large_components_are_scored(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [200_000.0, 1.0], 0), (2, [3.0, 0.0], 0)], VECTORS)
    got = [tuple(r) for r in top_k.top_k(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 256 * 256 * 200_000), (0, 2, 2, 256 * 256 * 3)]


def test_archives_of_two_writes_are_read_together(spark):
    path = new_run_dir(spark, "archives")
    for page in (1, 2):
        warc.write_pages(spark.createDataFrame([(page, "http://a", "x")], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path, "record_id").count() == 2


def test_foreign_archives_are_read(spark, tmp_path):
    # Made-up records with header names in other cases, plain and compressed.
    record = (b"WARC/1.0\r\nwarc-type: response\r\nWarc-Record-Id: <urn:x:%d>\r\ncontent-length: 24\r\n\r\n"
              b"HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n")
    (tmp_path / "a.warc").write_bytes(record % 1 + record % 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record % 3) + gzip.compress(record % 4))
    found = warc.read_archives(spark, str(tmp_path), "record_id", "record_type", "payload").where("record_type = 'response'")
    assert {r["record_id"]: bytes(r["payload"]) for r in found.collect()} == {f"<urn:x:{n}>": b"hello" for n in range(1, 5)}
    assert warc.read_archives(spark, str(tmp_path), "record_id").count() == 4
