"""WARC archives as a Spark data source, and writing web pages to them once each.

Bodies are stored as HTTP responses with gzip content coding, so a record's
headers are plain text and its length is known before its body is touched. The
reader plans one partition for each archive file, reads a record's headers
first, drops the record if a pushed filter rules it out, and skips the body
unless the ``payload`` column is asked for.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from revlens.session import new_run_dir
from revlens.sources.keyed import replace_table

# Column of the data source and the record header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "WARC-X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS if c != "payload_length") + ", payload_length long, payload binary"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Encoding: gzip\r\n\r\n")
# Each write leaves a list of the archives that it made.
LIST_ENDING = ".archives.json"
ROWS_AT_ONCE = 500
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC asks for a date; pages come without the time of their capture.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def _line(value: str) -> str:
    """A header value on one line; line breaks, which no URI may hold, are percent-encoded."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict) -> bytes:
    """One record; only a response has a body."""
    body = HTTP_HEAD + _gzip(row["payload"] or b"") if row["record_type"] == "response" else b""
    head = ["WARC/1.1", f"WARC-Date: {UNKNOWN_DATE}",
            *(f"{header}: {_line(str(row[column]))}" for column, header in HEADERS.items()
              if row.get(column) is not None),
            *([f"WARC-Profile: {SAME_PAYLOAD}"] if row["record_type"] == "revisit" else []),
            f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    name: str
    records: int


class WarcWriter(DataSourceArrowWriter):
    """Writes an archive file for each task and, at the end, a list of those that count.

    Every write has a list of its own, so later ones add to earlier ones. A task that ran twice leaves a file that no list names, and readers ignore it.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                        out.write(record_bytes(row))
                        records += 1
        return Written(name, records)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}{LIST_ENDING}") as out:
            out.write(json.dumps([m.name for m in messages if m and m.records]).encode())


@dataclass
class Archive(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    """Reads the records of listed archives, of every ``*.warc`` and ``*.warc.gz`` file where there is no list.

    Header names may have any case.
    """

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over filters on headers: equality, lists of values, beginnings."""
        for one in filters:
            column = one.attribute[0] if hasattr(one, "attribute") else None
            if column in HEADERS and column != "payload_length" and isinstance(one, (EqualTo, In)):
                values = one.value if isinstance(one, In) else (one.value,)
                self.wanted.append((HEADERS[column].lower(), "in", tuple(values)))
            elif column in HEADERS and isinstance(one, StringStartsWith):
                self.wanted.append((HEADERS[column].lower(), "starts", (one.value,)))
            else:
                yield one

    def partitions(self) -> list[Archive]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(folder))
        lists = [f.path for f in files if f.path.endswith(LIST_ENDING)]
        if not lists:
            return [Archive(f.base_name) for f in sorted(files, key=lambda f: -f.size)
                    if f.path.endswith((".warc", ".warc.gz"))]
        names = []
        for path in lists:
            with store.open_input_stream(path, compression=None) as listed:
                names += json.loads(listed.read())
        return [Archive(name) for name in names]

    def _kept(self, head: dict[str, str]) -> bool:
        return all(header in head and (head[header] in values if kind == "in" else head[header].startswith(values))
                   for header, kind, values in self.wanted)

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # There are no archives.
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        file = store.open_input_file(f"{folder}/{partition.name}")
        with io.BufferedReader(gzip.GzipFile(fileobj=file) if partition.name.endswith(".gz") else file, 1 << 20) as archive:
            while line := archive.readline():
                if not line.strip():
                    continue
                head = {}
                while line := archive.readline().rstrip(b"\r\n"):
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    head[name.lower()] = value.strip()
                length = int(head["content-length"])
                if not self._kept(head):
                    archive.seek(length, io.SEEK_CUR)
                    continue
                payload = None
                if "payload" in self.columns:
                    payload = _payload(archive.read(length)) if length else None
                else:
                    archive.seek(length, io.SEEK_CUR)
                found = {c: head.get(HEADERS[c].lower()) for c in self.columns if c != "payload"}
                if found.get("payload_length") is not None:
                    found["payload_length"] = int(found["payload_length"])
                yield tuple(payload if c == "payload" else found[c] for c in self.columns)


def _payload(block: bytes) -> bytes:
    """The decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return zlib.decompress(body, wbits=31) if b"content-encoding: gzip" in head.lower() else body


class WarcDataSource(DataSource):
    """Format ``warc``; option ``path`` names a folder that all executors reach."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archives(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records of the archives in ``path``, with all or the named columns of SCHEMA.

    Without ``payload`` among the columns no body is read.
    """
    use_warc(spark)
    fields = dict(field.split() for field in SCHEMA.split(", "))
    schema = ", ".join(f"{c} {fields[c]}" for c in columns or fields)
    return spark.read.format("warc").schema(schema).option("path", path).load()


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32; every 5 hex digits make 4 of its digits."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0")
                        for at in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for every page to new archives in ``path``.

    Of pages with equal contents of at least ``least_bytes`` bytes, the one
    with the smallest id is a response; the others are revisits that refer to
    it and have no body of their own. Smaller pages are all responses. A null
    ``html`` is an empty page and a null URL is left out. Rows that repeat the
    smallest id are responses too; a row without an id is a revisit if its
    content has one with an id. Other columns are not read.
    """
    use_warc(pages.sparkSession)
    payload = F.encode(F.coalesce(html_column, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"),
                        payload.alias("payload"), base32_sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_length"))
    # Written first, so that the join with a content that many pages share can be split.
    shared = replace_table(
        rows.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        new_run_dir(pages.sparkSession, "shared_contents"))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")) & (
        F.col("payload_length") >= least_bytes)

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    (rows.join(shared, "payload_digest", "left")
     .select(name("id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
             "target_uri", F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
             F.when(again, name("first")).alias("refers_to"), "payload_length",
             F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").option("path", path).mode("append").save())
