"""Web archives (WARC) as a Spark data source, written and read in parallel.

Each write task makes one file of records, every record compressed on its own (gzip), with
its compressed length in the gzip header. A reader therefore takes a record's headers first
and passes over the rest of any record whose type, address or id a filter excludes, without
unpacking its payload. Files count only once a finished write has listed them, so a task
that ran twice leaves nothing behind.

Archives of other writers (``.warc`` and ``.warc.gz``, a file or a folder of them) are read
as well, headers first: an excluded record's payload is passed over unread in plain files,
and unpacked but not kept in compressed ones.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha1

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
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from emberline.llm.common import stored
from emberline.session import fresh_dir, table_path

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Columns that a filter can test before the payload is unpacked, with their headers.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
CAPTURED = "2024-01-01T00:00:00Z"
MANIFEST = "manifest-"
FETCH = 1 << 20
BATCH_BYTES = 16 << 20


def _header(value: str) -> str:
    """A header holds no line breaks."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if "\r" in value or "\n" in value else value


def write_record(row: dict) -> bytes:
    """One compressed record. A revisit holds the HTTP headers of the payload, not itself."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
    fields = {**{h: row.get(c) for c, h in HEADERS.items()}, "WARC-Payload-Digest": digest, "WARC-Date": CAPTURED}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{k}: {_header(v)}\r\n" for k, v in fields.items() if v is not None]
    record = "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    # gzip header with one extra field, 'sl': the lengths of the whole member and of the record.
    extra = b"sl" + struct.pack("<HQQ", 16, 12 + 20 + len(body) + 8, len(record))
    head = b"\x1f\x8b\x08\x04" + b"\0" * 4 + b"\0\xff" + struct.pack("<H", len(extra))
    return head + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path there. Hadoop's ``file:/x`` is ``/x``."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = located(self.path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            for i in range(batch.num_rows):
                out.write(write_record(batch.slice(i, 1).to_pylist()[0]))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = located(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(sorted(m.name for m in messages if m is not None and m.name)).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files without a manifest are never read."""


@dataclass
class Archive(InputPartition):
    path: str
    indexed: bool  # written here, so records name their compressed length


OWN_FILE = re.compile(r"part-[0-9a-f]{32}\.warc\.gz")


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        system, root = located(self.path)
        if system.get_file_info(root).type == fs.FileType.File:
            return [Archive(root, OWN_FILE.fullmatch(root.rpartition("/")[2]) is not None)]
        infos = system.get_file_info(fs.FileSelector(root))
        manifests = [i.path for i in infos if i.base_name.startswith(MANIFEST)]
        found = [Archive(i.path, False) for i in infos if i.base_name.endswith((".warc", ".warc.gz")) and not OWN_FILE.fullmatch(i.base_name)]
        for path in manifests:
            with system.open_input_stream(path) as file:
                found += [Archive(f"{root}/{name}", True) for name in json.loads(file.read())]
        if not found and not manifests:
            raise ValueError(f"{self.path} holds no finished web archive")
        return found

    def records(self, archive: Archive) -> Iterator[dict]:
        system, _ = located(self.path)
        if archive.indexed:
            with system.open_input_file(archive.path) as file:
                yield from read_records(file, file.size(), self.wanted)
        elif archive.path.endswith(".gz"):
            with system.open_input_stream(archive.path, compression="gzip") as file:
                yield from read_plain_records(file, archive.path, self.wanted)
        else:
            with system.open_input_file(archive.path) as file:
                yield from read_plain_records(file, archive.path, self.wanted)

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark passes where there are no files
            return
        schema, rows, held = pa.schema(ARROW_FIELDS), [], 0
        for row in self.records(partition):
            rows.append(row)
            held += len(row["payload"] or b"")
            if held > BATCH_BYTES or len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


ARROW_FIELDS = [(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]


def _fields(head: bytes) -> dict[str, str]:
    """The headers by their names in lower case; a line that begins with a blank goes on."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _row(fields: dict[str, str]) -> dict:
    return {c: fields.get(h.lower()) for c, h in HEADERS.items()}


_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)


def _with_payload(row: dict, fields: dict[str, str], block: bytes) -> dict:
    """The record with its payload: an HTTP message's body, or the whole block of other kinds.
    A revisit has none, only its length, where the HTTP headers state it."""
    payload = block
    http = b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if row["record_type"] == "revisit":
        stated = _CONTENT_LENGTH.search(http)
        return {**row, "payload_bytes": int(stated[1]) if stated else None, "payload": None}
    return {**row, "payload_bytes": len(payload), "payload": payload}


class _Unread:
    """What is left of a file, read as far as it is asked for."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.held, self.at = file, b"", 0

    def _more(self, size: int) -> bool:
        more = self.file.read(size)
        self.held, self.at = self.held[self.at :] + more, 0
        return bool(more)

    def upto(self, end: re.Pattern) -> bytes | None:
        """Everything before the next match of ``end``, which is passed; None if there is none."""
        while not (found := end.search(self.held, self.at)):
            if not self._more(FETCH):
                return None
        taken, self.at = self.held[self.at : found.start()], found.end()
        return taken

    def left(self) -> bytes:
        return self.held[self.at :]

    def take(self, size: int) -> bytes:
        while len(self.held) - self.at < size and self._more(max(FETCH, size - len(self.held) + self.at)):
            pass
        taken = self.held[self.at : self.at + size]
        self.at += len(taken)
        return taken

    def skip(self, size: int) -> bool:
        """Whether there was so much to pass over."""
        beyond = size - (len(self.held) - self.at)
        if beyond <= 0:
            self.at += size
            return True
        self.held, self.at = b"", 0
        if self.file.seekable():
            self.file.seek(min(self.file.tell() + beyond, self.file.size()))
            return self.file.tell() <= self.file.size()
        while beyond > 0 and (more := self.file.read(min(beyond, FETCH))):
            beyond -= len(more)
        return beyond == 0


_HEAD_END = re.compile(rb"\r?\n\r?\n")


def read_plain_records(file: pa.NativeFile, name: str, wanted: dict[str, set]) -> Iterator[dict]:
    """Records of any WARC file whose headers have one of the wanted values in each column
    named. Fails where a record is broken off or isn't one, so that none is lost unseen."""
    unread, n = _Unread(file), 0
    while (head := unread.upto(_HEAD_END)) is not None:
        head = head.lstrip(b"\r\n")
        fields = _fields(head)
        if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
            raise ValueError(f"{name}: what follows record {n} is no WARC record")
        n += 1
        size, row = int(fields["content-length"]), _row(fields)
        if all(row[c] in values for c, values in wanted.items()):
            block = unread.take(size)
            whole = len(block) == size
            if whole:
                yield _with_payload(row, fields, block)
        else:
            whole = unread.skip(size)
        if not whole or not unread.take(4).strip(b"\r\n") == b"":
            raise ValueError(f"{name}: record {n} is broken off")
    if not n or unread.left().strip():
        raise ValueError(f"{name}: what follows record {n} is no WARC record")


def read_records(file: pa.NativeFile, size: int, wanted: dict[str, set]) -> Iterator[dict]:
    """Records of a file written here whose headers have one of the wanted values in each
    column named."""
    at, begin, buffer = 0, 0, b""

    def fetch(start: int, length: int) -> bytes:
        nonlocal begin, buffer
        if start < begin or start + length > begin + len(buffer):
            file.seek(start)
            begin, buffer = start, file.read(max(length, FETCH))
        return buffer[start - begin : start - begin + length]

    while at < size:
        member, length = struct.unpack("<QQ", fetch(at, 32)[16:32])
        start, reach = b"", 1024
        while b"\r\n\r\n" not in start:
            start = zlib.decompressobj(-15).decompress(fetch(at + 32, min(reach, member - 40)), 8 * reach)
            reach *= 4
        head = start.partition(b"\r\n\r\n")[0]
        fields = _fields(head)
        row = _row(fields)
        if all(row[c] in values for c, values in wanted.items()):
            record = zlib.decompress(fetch(at + 32, member - 40), -15, length)
            yield _with_payload(row, fields, record[len(head) + 4 : -4])
        at += member


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes a record for each page: a response, or a revisit where another page has the
    same payload of at least ``min_bytes`` bytes; of such pages that with the largest id is
    the response.

    A null page is an empty one. Rows that repeat an id have records of their own, of the
    same type. Without pages the archive is empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    seen = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    known = stored(seen, "payload-digests")
    groups = (
        known.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
    )
    again = groups.where("least < response").select("digest", "response")
    revisits = known.join(again, "digest").where("page_id < response").select(F.col("page_id").alias("revisit_id"), "response").distinct()
    records = pages.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").select(
        F.when(F.col("response").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), F.col("response").cast("string")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive. Filters on header columns are applied before payloads are
    unpacked, for which this sets ``spark.sql.python.filterPushdown.enabled``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").load(path)


def page_id(uri: str) -> Column:
    return F.substring_index(uri, ":", -1).cast("long")


def warc_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's record holds after all pages were archived and read back."""
    path = fresh_dir(spark, "archive")
    archive(spark.read.parquet(table_path(folder, "pages")), path)
    found = read_archive(spark, path)
    return found.select(
        page_id("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
