"""WARC web archives as a Spark data source, named ``warc``.

Writing makes one ``.warc.gz`` file per task, a gzip member for each record,
and lists the files of a finished job in a manifest, so what a lost task left
behind is never read. Reading plans a partition per file and takes predicates
on record type and headers: each record's headers are parsed first, and the
payload of an unwanted record is skipped by the length that its member states,
neither read nor decompressed.
"""

from __future__ import annotations

import json
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from spinrate.llm.tables import Workspace, corpus_table
from spinrate.llm.words import portions

# The columns and the header each is kept in.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_length bigint, payload binary"
ARROW = pa.schema([(name, pa.int64() if name == "payload_length" else pa.string()) for name in HEADERS] + [("payload", pa.binary())])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = 24  # bytes of a member's header with its length field
HEAD_BYTES = 4096


def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def _record(row: dict, when: str) -> bytes:
    """A whole record; the payload is the body of an HTTP response."""
    block = b""
    if row["record_type"] == "response":
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
        block = head.encode() + row["payload"]
    lines = ["WARC/1.1", f"WARC-Date: {when}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    row = row | {"payload_digest": "sha1:" + b32encode(row["payload_sha1"]).decode()}
    lines += [f"{header}: {_one_line(row[name])}" for name, header in HEADERS.items() if row[name] is not None]
    lines += [f"WARC-Profile: {REVISIT}"] * (row["record_type"] == "revisit")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member that states its lengths in the field "sl"."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    sizes = (MEMBER + len(data) + 8).to_bytes(4, "little") + (len(record) % 2**32).to_bytes(4, "little")
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + (12).to_bytes(2, "little") + b"sl" + (8).to_bytes(2, "little") + sizes
    return head + data + zlib.crc32(record).to_bytes(4, "little") + (len(record) % 2**32).to_bytes(4, "little")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _records(file: pa.NativeFile, wanted, payloads: bool) -> Iterator[dict]:
    """The wanted records of a file, compressed by record or not at all."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        start = file.read(HEAD_BYTES)
        packed = start[:2] == b"\x1f\x8b"
        sized = packed and start[3] == 4 and start[12:14] == b"sl"
        unpack = zlib.decompressobj(31) if packed else None
        text = unpack.decompress(start) if packed else start
        while b"\r\n\r\n" not in text and (more := file.read(HEAD_BYTES)):
            text += unpack.decompress(more) if packed else more
        head, _, block = text.lstrip().partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields.get("content-length", 0))
        row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        take = bool(fields) and wanted(row)
        if take and payloads and length:
            while len(block) < length and (more := file.read(1 << 20)):
                block += unpack.decompress(more) if packed else more
            row["payload"] = block[:length].partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block[:length]
        if sized:
            at += int.from_bytes(start[16:20], "little")
        elif packed:  # the member's end is only found by unpacking it
            while not unpack.eof and (more := file.read(1 << 20)):
                unpack.decompress(more)
            at = file.tell() - len(unpack.unused_data)
        else:
            at += len(text) - len(text.lstrip()) + len(head) + 4 + length + 4
        if take:
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            yield row


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.allowed: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for x in filters:
            values = {EqualTo: lambda x: [x.value], In: lambda x: x.value}.get(type(x))
            if values and len(x.attribute) == 1 and x.attribute[0] in HEADERS and x.attribute[0] != "payload_length":
                self.allowed.append((x.attribute[0], frozenset(values(x))))
            else:
                yield x

    def partitions(self) -> list[Archive]:
        store, root = fs.FileSystem.from_uri(self.path)
        names = [x.path for x in store.get_file_info(fs.FileSelector(root)) if x.type == fs.FileType.File]
        manifests = [name for name in names if name.endswith(".manifest")]
        if manifests:
            names = [f"{root}/{name}" for manifest in manifests for name in json.loads(store.open_input_file(manifest).read())]
        return [Archive(name) for name in sorted(names) if name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in _records(file, lambda row: all(row[name] in values for name, values in self.allowed), self.payloads):
                rows.append(row)
                size += len(row.get("payload") or b"") + 200
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path, self.job = options["path"], uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        name, when = f"{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in portions(iterator, "payload"):
                file.write(b"".join(_member(_record(row, when)) for row in batch.to_pylist()))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{self.job}.manifest", compression=None) as file:
            file.write(json.dumps([x.name for x in messages if x]).encode())


class WarcSource(DataSource):
    """Options: ``path``, a folder by URI or absolute path, and ``payloads``, false to read headers only.

    Written rows have the columns that are read, but ``payload_sha1``, the
    payload's digest in binary, instead of ``payload_digest``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, and let it take predicates."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _base32(digest: Column) -> Column:
    """A digest of 20 bytes in base32: its bits in groups of five."""
    bits = F.concat(*[F.lpad(F.conv(F.hex(F.substring(digest, i, 5)), 16, 2), 40, "0") for i in (1, 6, 11, 16)])
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(*[F.substring(letters, F.conv(F.substring(bits, 5 * i + 1, 5), 2, 10).cast("int") + 1, F.lit(1)) for i in range(32)])


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files in the folder ``path``.

    Of pages with equal payloads, the one with the smallest page_id is stored
    as a response, and the others as revisits that refer to it. A null html is
    an empty payload; a null url leaves the header out. Pages with a null
    page_id are responses of their own, and so are rows that repeat the
    smallest page_id. Other columns are ignored; an empty table makes an empty
    archive.
    """
    register_warc(pages.sparkSession)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("bigint"))
    firsts = pages.groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("holders")).where("holders > 1")
    # Written first, so that the copies of a very common page can be dealt to many tasks in the join.
    firsts = Workspace(pages.sparkSession, "warc").keep(firsts.drop("holders"), "firsts")
    revisit = F.col("page_id") != F.col("first")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))
    records = pages.join(firsts, ["digest", "size"], "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.unhex("digest").alias("payload_sha1"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.col("size").alias("payload_length"),
        F.when(revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive of pages, without its payload.

    Size and digest of a response are taken from the payload as it was read
    back, those of a revisit from its headers. A page_id that was null is null.
    """
    register_warc(spark)
    responses = spark.read.format("warc").load(path).where("record_type = 'response'")
    responses = responses.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    responses = responses.withColumn("payload_length", F.octet_length("payload").cast("bigint")).withColumn("payload_digest", _base32(F.unhex(F.sha1("payload"))))
    revisits = spark.read.format("warc").option("payloads", "false").load(path).where("record_type = 'revisit'")
    revisits = revisits.withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", ""))
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)")
    return responses.unionByName(revisits).select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def archived_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC files and read back: size, digest and type of every record."""
    archive = f"{Workspace(spark, 'warc').path}/archive"
    archive_pages(corpus_table(spark, tables_dir, "pages"), archive)
    return archived_pages(spark, archive)
