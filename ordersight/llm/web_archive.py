"""Web archives (WARC 1.1): write pages as records, read them back from their segments.

Large records are split into segments, which may end up in different files. Reading groups the
continuation records by the identifier of their origin, orders them by segment number, checks
the total length, and decodes the chunked transfer framing of the response inside.
Records end with two line breaks, so Spark's text writer with that separator writes archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16_384
FRAME_BYTES = 4096
RECORDS_PER_FILE = 4096
SEPARATOR = "\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"

_FIELDS = {"type": "string", "page": "string", "refers_to": "string", "origin": "string", "segment": "long",
           "total": "long", "digest": "string", "block": "binary"}


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = FRAME_BYTES) -> bytes:
    """Payload in chunked transfer framing."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes | None:
    """Payload from chunked transfer framing; None if it is broken."""
    parts, at = [], 0
    while True:
        stop = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:stop]) if stop >= 0 else None
        if not size:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(parts)
        part = body[stop + 2:stop + 2 + length]
        if len(part) < length or body[stop + 2 + length:stop + 4 + length] != b"\r\n":
            return None
        parts.append(part)
        at = stop + 4 + length


def _record(kind: str, headers: dict, block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Date": DATE, **headers, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def page_records(page: str | None, row: int, url: str | None, payload: bytes, original: str | None, revisit: bool,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    page, original = quote(page or "", safe=""), quote(original or "", safe="")
    name = f"<urn:page:{page}:{row}>"
    headers = {"WARC-Record-ID": name, "WARC-Target-URI": url and re.sub(r"\s", "%20", url),
               "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{original}>"
        return [_record("revisit", headers, status + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record("response", headers, block)]
    records = [_record("response", headers | {"WARC-Segment-Number": 1}, parts[0])]
    for i, part in enumerate(parts[1:], 2):
        records.append(_record("continuation", {
            "WARC-Record-ID": f"<urn:page:{page}:{row}:{i}>", "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": i, "WARC-Segment-Total-Length": len(block) if i == len(parts) else None}, part))
    return records


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each page to compressed archives in the new folder ``path``.

    Reads ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at least
    ``min_bytes`` bytes, that with the smallest ``page_id`` is a response and the others revisit
    it; rows that repeat its ``page_id`` are responses too. A null ``html`` is an empty payload. An id
    may hold any characters; an empty one is read back as null.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                found = [x for r in rows for x in page_records(r["page"], r["row"], r["url"], r["payload"], r["original"],
                                                               r["revisit"], segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    pages = pages.select("page_id", F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    key = F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload"))
    first = pages.select("page_id", key.alias("key")).filter("key is not null").groupBy("key") \
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    planned = pages.withColumn("key", F.coalesce(key, F.uuid())).join(first, "key", "left").select(
        F.col("page_id").cast("string").alias("page"), F.monotonically_increasing_id().alias("row"), "url", "payload",
        F.col("original").cast("string").alias("original"),
        (F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))).alias("revisit"))
    planned.mapInArrow(build, "record binary").select(F.col("record").cast("string")).write \
        .option("lineSep", SEPARATOR).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Headers and block of every record of an archive, by the lengths that the headers give."""
    at = 0
    while (start := content.find(b"WARC/1.", at)) >= 0:
        stop = content.index(b"\r\n\r\n", start)
        lines = content[start:stop].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = stop + 4 + int(headers["content-length"])
        yield headers | {"block": content[stop + 4:at]}


def _page(name: str | None) -> str | None:
    found = re.match(r"<urn:page:([^:>]*)", name or "")
    return unquote(found[1]) or None if found else None


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the archives of a folder."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for x in parse_archive(gzip.decompress(content.as_buffer())):
                    rows.append((x["warc-type"], _page(x.get("warc-record-id")), _page(x.get("warc-refers-to")),
                                 x.get("warc-segment-origin-id", x.get("warc-record-id")),
                                 int(x["warc-segment-number"]) if "warc-segment-number" in x else None,
                                 int(x["warc-segment-total-length"]) if "warc-segment-total-length" in x else None,
                                 x.get("warc-payload-digest", "").removeprefix("sha1:") or None, x["block"]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], list(_FIELDS))

    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x] for x in _FIELDS.values()]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{k} {v}" for k, v in _FIELDS.items()))


def _payload(blocks: list[bytes], total: int | None, revisit: bool) -> tuple[bytes | None, int | None, str | None]:
    """Payload, its size and its digest; a revisit only states the size."""
    block = b"".join(blocks)
    head, _, body = block.partition(b"\r\n\r\n")
    if total is not None and total != len(block):
        return None, None, None
    if revisit:
        size = re.search(rb"(?i)content-length: *(\d+)", head)
        return None, int(size[1]) if size else None, None
    if re.search(rb"(?i)transfer-encoding: *chunked", head):
        body = unchunked(body)
    return (None, None, None) if body is None else (body, len(body), digest(body))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each archived page, with its payload put together from all segments.

    ``complete`` is false, and a response's payload null, if segments are missing, the total
    length differs, the framing is broken, or the payload doesn't have the digest stated.
    """

    @F.arrow_udf("payload binary, payload_bytes long, found string")
    def decode(blocks: pa.Array, total: pa.Array, kind: pa.Array) -> pa.Array:
        rows = [_payload(b.as_py(), t.as_py(), k.as_py() == "revisit") for b, t, k in zip(blocks, total, kind)]
        columns = [*zip(*rows)] or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.string()))],
                                          ["payload", "payload_bytes", "found"])

    records = read_segments(spark, path)
    whole = records.filter("segment is null").select("type", "page", "refers_to", "digest", "total", F.array("block").alias("blocks"))
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    one = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    # A group is one record, whose size its writer bounded.
    split = records.filter("segment is not null").groupBy("origin").agg(
        one("type"), one("page"), one("refers_to"), one("digest"),
        F.coalesce(F.max("total"), F.lit(-1).cast("long")).alias("total"), parts.alias("parts"))
    joined = whole.union(split.select("type", "page", "refers_to", "digest", "total", F.col("parts.block")))
    read = joined.withColumn("d", decode("blocks", "total", "type"))
    return read.select("type", "page", "refers_to", "digest", "d.payload", "d.payload_bytes", F.coalesce(
        F.when(F.col("type") == "revisit", F.col("d.payload_bytes").isNotNull()).otherwise(F.col("d.found") == F.col("digest")),
        F.lit(False)).alias("complete"))
