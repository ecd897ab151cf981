"""Web archives: writing pages as WARC records and reading damaged archives back.

Spark's text writer lays the records out, so archives go to any file system that
Spark can write, one file or more per task. A page whose payload was already
archived becomes a ``revisit`` record that names the first one.

The reader takes plain records and gzip members. A record counts only if its header is whole,
its length is right and its payload has the stated digest. After a failed check
the reader looks for the next version line or member that passes, goes on there, and
reports the bytes between as a gap.

Defined results: a null payload is empty, a null id or address is left blank.
Pages that repeat the id of the first page with their payload are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.session import materialize

END = "\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.\d+\r\n")
START = re.compile(VERSION.pattern + b"|" + re.escape(MEMBER))
# What a header holds only if it runs into another record: a version line of its own, or a gzip member.
INSIDE = re.compile(rb"\n" + VERSION.pattern + b"|" + re.escape(MEMBER))
# Fields that a header has once; the first three it must have.
SINGLE = ["warc-type", "warc-record-id", "content-length", "warc-date", "warc-target-uri"]
# About the largest archive file, which a reader task holds in memory, unless one page is larger.
FILE_BYTES = 1 << 28
# Pages up to each of these sizes go to files of their own, with as many records as fit.
PAGE_BYTES = [1 << 16, 1 << 20, 1 << 24, 1 << 31]
READ_SCHEMA = (
    "file string, start bigint, stop bigint, type string, record_id string, refers_to string, uri string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every five hex digits are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write (page_id, url, html) as WARC records below ``path``.

    Of equal payloads with at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is a response and the others revisit it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(html)
    known = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"), size.alias("n"))
    equal = known.filter(F.col("n") >= min_revisit_bytes).groupBy("digest", "n")
    firsts = equal.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    repeated, _ = materialize(firsts.drop("copies"), "repeated-payloads")
    marked = known.join(repeated, ["digest", "n"], "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit(END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    refers = F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                      F.lit("\r\nWARC-Refers-To: "), name(F.col("first")))
    fields = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.translate(F.coalesce("url", F.lit("")), "\r\n", ""),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/http;msgtype=response"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, refers).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block,
    ]
    largest = known.agg(F.max("n")).first()[0] or 0
    for above, limit in zip([-1, *PAGE_BYTES], PAGE_BYTES):
        if above < largest or above < 0:
            records = marked.filter((F.col("n") > above) & (F.col("n") <= limit)).select(F.concat(*fields).alias("value"))
            sized = records.write.option("lineSep", END).option("maxRecordsPerFile", max(1, FILE_BYTES // limit))
            sized.mode("error" if above < 0 else "append").text(path)


def parse_record(data: bytes, at: int) -> tuple[int, dict] | None:
    """The end and the fields of the plain record at ``at``, or None if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or head < 0 or INSIDE.search(data, at, head):
        return None
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    names = [line.partition(":")[0].lower() for line in lines]
    # A header cut within a line goes on with the next record's: a line without a name, or a field that comes twice.
    if any(":" not in line and line[:1] not in (" ", "\t") for line in lines) or any(names.count(k) > 1 for k in SINGLE):
        return None
    fields = {k: line.partition(":")[2].strip() for k, line in zip(names, lines, strict=True)}
    length = fields.get("content-length", "")
    if not length.isdecimal() or not all(k in fields for k in SINGLE[:3]):
        return None
    stop = head + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    payload, kind = data[head + 4 : stop], fields.get("warc-type")
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if kind == "revisit" and stated else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != found:
            return None
        digest = found
    name = {"record_id": "warc-record-id", "refers_to": "warc-refers-to", "uri": "warc-target-uri"}
    record = {k: fields.get(v) for k, v in name.items()}
    return stop + 4, record | {"type": kind, "payload_bytes": size, "payload_digest": digest, "payload": payload}


def parse_member(data: bytes, at: int) -> tuple[int, list[dict]] | None:
    """The end of the gzip member at ``at``, and its records and gaps; None if its checksum fails or it has no record."""
    member, pieces, read = zlib.decompressobj(31), [], at
    try:
        while not member.eof and read < len(data):
            pieces.append(member.decompress(data[read : read + 65536]))
            read += 65536
    except zlib.error:
        return None
    found = list(salvage(b"".join(pieces), members=False)) if member.eof else []
    if all(row["type"] == "gap" for row in found):
        return None
    return min(read, len(data)) - len(member.unused_data), found


def salvage(data: bytes, members: bool = True) -> Iterator[dict]:
    """Every record that passes its checks, and the gaps between them, in order.

    Records and gaps inside a gzip member have the place of the whole member.
    """
    at, gap = 0, None
    while at < len(data):
        if members and data.startswith(MEMBER, at):
            found = parse_member(data, at)
        else:
            plain = parse_record(data, at)
            found = plain and (plain[0], [plain[1]])
        if found is None:
            gap = at if gap is None else gap
            following = (START if members else VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"type": "gap", "start": gap, "stop": at}
            gap = None
        for row in found[1]:
            yield row | {"start": at, "stop": found[0]}
        at = found[0]
    if gap is not None:
        yield {"type": "gap", "start": gap, "stop": at}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record, and one of type ``gap`` per run of bytes that no record covers."""
    names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    held += row["stop"] - row["start"]
                    rows.append(row | {"file": file.as_py()} | ({} if with_payload else {"payload": None}))
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)
