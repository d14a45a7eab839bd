"""Web archive (WARC) files as a PySpark data source.

Reading plans one partition per archive file. The headers of a record are
parsed first and tested against the filters that Spark pushes down; the payload
of a record that fails them, or of any record if payloads aren't wanted, is
skipped without being decompressed. Writing makes one archive per task, each
record a gzip member of its own that states its length, so readers can skip it.

Register the source once per session with ``register(spark)``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone
from struct import pack, unpack_from

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringContains,
    StringEndsWith, StringStartsWith, WriterCommitMessage)

#: Columns of a record and the headers that hold them.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary, intact boolean"
ARROW = pa.schema([(name, pa.string()) for name in HEADERS]
                  + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ, ROWS_BYTES = 1 << 16, 8 << 20
TESTS = {EqualTo: lambda have, want: have == want, In: lambda have, want: have in want,
         StringStartsWith: lambda have, want: have.startswith(want),
         StringEndsWith: lambda have, want: have.endswith(want), StringContains: lambda have, want: want in have}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def gzip_member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its whole compressed length
    and its plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = 24 + len(body) + 8
    extra = b"sl" + pack("<HII", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + pack("<H", len(extra)) + extra + body
            + pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def record(row: dict, written_at: str) -> bytes:
    """One archive record. A response holds an HTTP head and the payload; a
    revisit holds only the head, whose length field is that of the payload it
    repeats."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
            "\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
              "WARC-Date": row.get("date") or written_at, "WARC-Target-URI": row.get("target_uri"),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "WARC-Refers-To": f"<{row['refers_to']}>" if row.get("refers_to") else None,
              "WARC-Profile": IDENTICAL if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n"
                   for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8") + block + b"\r\n\r\n"


class Member:
    """The plain bytes of one record, decompressed only as far as asked for."""

    def __init__(self, file, at: int):
        self.file, self.at, self.end = file, at, None
        file.seek(at)
        start = file.read(12)
        self.empty = not start
        self.zipped = start[:2] == b"\x1f\x8b"
        self.data, self.inflate = bytearray(), None
        if self.zipped:
            extra = file.read(unpack_from("<H", start, 10)[0]) if start[3] & 4 else b""
            if extra[:2] == b"sl":
                self.end = at + unpack_from("<I", extra, 4)[0]
            self.inflate = zlib.decompressobj(31)
            file.seek(at)
        elif start:
            file.seek(at)

    def more(self) -> bool:
        """Take in another piece; false at the end of the record or file."""
        if self.inflate is not None and self.inflate.eof:
            return False
        piece = self.file.read(READ)
        if not piece:
            return False
        self.data += self.inflate.decompress(piece) if self.inflate else piece
        if self.inflate is not None and self.inflate.eof:
            self.end = self.file.tell() - len(self.inflate.unused_data)
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Place after the next ``mark``, or -1."""
        while (found := self.data.find(mark, start)) < 0:
            if not self.more():
                return -1
        return found + len(mark)

    def upto(self, size: int) -> None:
        while len(self.data) < size and self.more():
            pass


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-cased name."""
    lines = re.sub(r"\r\n[ \t]+", " ", bytes(head).decode("utf-8", "replace")).split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:]) if name}


def records(file, filters: list, payloads: bool):
    """The records of an open archive, plain or gzipped by record, as tuples in
    the schema's order. Those that fail a filter are skipped by their headers."""
    at = 0
    while True:
        member = Member(file, at)
        if member.empty:
            return
        top = member.until(b"\r\n\r\n")
        if top < 0:
            return  # cut off
        head = fields_of(member.data[:top])
        length = int(head.get("content-length", 0))
        values = [head.get(name.lower()) for name in HEADERS.values()]
        row = {name: re.sub(r"^(?:sha1:|<)|>$", "", value) if value else value for name, value in zip(HEADERS, values)}
        if all(row[column] is not None and TESTS[kind](row[column], want) for kind, column, want in filters):
            body, size = top, length
            if head.get("content-type", "").startswith("application/http"):
                body = member.until(b"\r\n\r\n", top)
                size = int(fields_of(member.data[top:body]).get("content-length", length - (body - top)))
            payload = None
            if payloads and row["record_type"] != "revisit":
                member.upto(top + length)
                payload = bytes(member.data[body:top + length])
            intact = None if payload is None else len(payload) == size and digest(payload) == row["payload_digest"]
            yield (*row.values(), size, payload, intact)
        if not member.zipped:
            at += top + length + 4
            continue
        while member.end is None and member.more():
            member.data.clear()
        if member.end is None:
            return
        at = member.end


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters):
        """Take the tests of record type and other header columns against
        constants; Spark evaluates the rest."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if type(f) in TESTS and column in HEADERS and getattr(f, "value", None) is not None:
                self.filters.append((type(f), column, f.value))
            else:
                yield f

    def partitions(self):
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [Archive(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"]

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(self.path)
        if partition is None:
            return
        with store.open_input_file(partition.path) as file:
            rows, held = [], 0
            for row in records(file, self.filters, self.payloads):
                rows.append(row)
                held += 200 + len(row[-2] or b"")
                if held >= ROWS_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), ARROW)], schema=ARROW)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes an archive under a hidden name; the commit shows them.
    What lost or repeated tasks leave stays hidden."""

    def __init__(self, path: str):
        self.path = path
        self.written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator):
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(batch.num_rows):  # row by row: payloads are large
                out = out or store.open_output_stream(f"{path}/.{name}", compression=None)
                out.write(gzip_member(record(batch.slice(i, 1).to_pylist()[0], self.written_at)))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages):
        store, path = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None and message.name:
                store.move(f"{path}/.{message.name}", f"{path}/{message.name}")

    def abort(self, messages):
        store, path = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None and message.name:
                store.delete_file(f"{path}/.{message.name}")


class WarcDataSource(DataSource):
    """``format("warc")`` with the options ``path`` (a folder of archives) and
    ``payloads`` (``false``: headers only)."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let filters reach it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Archive pages, one record each, under a new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id becomes a response, and the others revisit it without
    storing the payload again. A null page counts as empty; records are named
    ``urn:page:<id>``, and pages with a null id are responses with a null name.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")
                        ).withColumn("sha", F.sha1("payload"))
    repeated = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("sha")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("first") < F.col("id")
    urn = lambda column: F.concat(F.lit("urn:page:"), column)
    (rows.join(repeated, "sha", "left")
     .select(F.coalesce(urn(F.col("id")), F.lit("urn:page:")).alias("record_id"), "target_uri", "payload",
             F.when(revisit, "revisit").otherwise("response").alias("record_type"),
             F.when(revisit, urn(F.col("first"))).alias("refers_to"))
     .write.format("warc").mode("append").save(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, with the columns of ``SCHEMA``.
    ``intact`` says whether a payload that was read has its recorded length and
    digest."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads)).load(path)
