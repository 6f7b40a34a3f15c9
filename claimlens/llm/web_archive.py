"""Write web pages as WARC files and read them back.

Pages with equal payloads are stored once: one of them becomes the response
record and the others revisit it. A response longer than a segment is split
into a first record and numbered continuation records, which may lie in any
file; the reader groups them by the record they continue, orders them, checks
the total length and removes the chunked transfer framing.

Spark's own text writer and binary reader move the bytes, so archives can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest block of one record.
SEGMENT_BYTES = 64 << 10
#: Records are written in bundles of about this size, so many to a file; a file is read by one task.
BUNDLE_BYTES, FILE_BUNDLES = 1 << 20, 64
CHUNK_BYTES = 16 << 10

_END = "\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write one WARC record per page to a new folder of gzip files.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is the response and the others revisit it. A NULL html
    is an empty payload, a NULL url an empty one. Ids are whole numbers; pages
    without an id are written under the id 'none', as responses. Records are
    named after their page's id and payload, so rows that share an id stay
    apart. Other columns are ignored.
    """
    text = F.coalesce(html_col, F.lit(""))
    narrow = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), text.alias("html"), F.sha1(text).alias("digest"))
    sizes = narrow.select("id", F.octet_length("html").cast("long").alias("bytes"), "digest")
    shared = sizes.where(F.col("bytes") >= min_revisit_bytes)
    latest = shared.groupBy("digest", "bytes").agg(F.max("id").alias("refers_to"))
    revisits = shared.join(latest, ["digest", "bytes"]).where("id < refers_to").select("id", "digest", "refers_to").distinct()
    placed = narrow.join(revisits, ["id", "digest"], "left")

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                page, url, html, digest, refers_to = (batch[name][i].as_py() for name in ("id", "url", "html", "digest", "refers_to"))
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                for record in _records(page, url, html.encode(), digest, refers_to, segment_bytes, date):
                    held.append(record)
                    size += len(record)
                    if size >= BUNDLE_BYTES:
                        yield _bundle(held)
                        held, size = [], 0
        if held:
            yield _bundle(held)

    bundles = placed.mapInArrow(run, "records binary").select(F.col("records").cast("string"))
    bundles.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", FILE_BUNDLES).text(path)


def _bundle(records: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([_END.encode().join(records)], pa.binary())], names=["records"])


def _records(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, segment_bytes: int, date: str) -> Iterator[bytes]:
    name = _name(page, digest)
    every = {"WARC-Date": date, "WARC-Target-URI": " ".join(url.split()), "Content-Type": "application/http;msgtype=response"}
    about = every | {"WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        block = _HTTP + b"Content-Length: %d%b" % (len(payload), _END.encode())
        yield _record("revisit", name, about | {"WARC-Refers-To": _name(refers_to, digest)}, block)
        return
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    framed = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + framed
    if len(block) <= segment_bytes:
        yield _record("response", name, about, block)
        return
    for number, start in enumerate(range(0, len(block), segment_bytes), 1):
        headers = (about if number == 1 else every | {"WARC-Segment-Origin-ID": name}) | {"WARC-Segment-Number": str(number)}
        if start + segment_bytes >= len(block):
            headers |= {"WARC-Segment-Total-Length": str(len(block))}
        own = name if number == 1 else f"{name[:-1]}:{number}>"
        yield _record("response" if number == 1 else "continuation", own, headers, block[start : start + segment_bytes])


def _name(page: int | None, digest: str) -> str:
    return f"<urn:page:{'none' if page is None else page}:{digest}>"


def _page(name: str | None) -> int | None:
    """The page that a record is named after; None for records of other archives."""
    kind, _, rest = (name or "").strip("<>").partition(":page:")
    number = rest.split(":")[0]
    return int(number) if kind == "urn" and number.lstrip("-").isdigit() else None


def _record(kind: str, name: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, **headers, "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n").encode() + block


_RECORD = """type string, record_id string, url string, digest string, refers_to string, http boolean,
    number int, total bigint, block binary"""
_PAGE = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
#: Records that hold a page; all others, such as warcinfo and request, are passed over.
_PAGES = ("response", "revisit", "resource")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every page of an archive, also one that other programs wrote.

    Files may be plain or gzip, in one piece or record by record, of any WARC
    version. Returns ``page_id`` (NULL for records not named after a page),
    ``url``, ``record_type`` (response, resource or revisit), ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (NULL for revisits,
    whose length and digest are still those of the full payload). A missing
    segment, a wrong total length or a payload that does not match its SHA-1
    digest stops the job with the record's name.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse_files, _RECORD)
    about = ("type", "digest", "refers_to", "http")
    whole = records.where("number is null").withColumn("segments", F.array(F.struct(F.lit(1).alias("number"), "block", F.length("block").cast("long").alias("total"))))
    whole = whole.withColumn("copies", F.lit(1).cast("long"))
    # Rows of equal pages give equal segments; those are moved once and counted.
    parts = (
        records.where("number is not null")
        .groupBy("record_id", "url", "number")
        .agg(*(F.max(name).alias(name) for name in (*about, "block", "total")), F.count("*").alias("copies"))
        .groupBy("record_id", "url")
        .agg(
            *(F.max(F.when(F.col("number") == 1, F.col(name))).alias(name) for name in about),
            F.sort_array(F.collect_list(F.struct("number", "block", "total"))).alias("segments"),
            F.max("copies").alias("copies"),
        )
    )
    columns = ["record_id", "url", *about, "segments", "copies"]
    pages = whole.select(*columns).unionByName(parts.select(*columns))
    # A continued record without its first segment has no type and is reported as broken.
    return pages.where(F.col("type").isNull() | F.col("type").isin(*_PAGES)).mapInArrow(_decode, _PAGE)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.string()) for name in ("type", "record_id", "url", "digest", "refers_to")]
        + [("http", pa.bool_()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
    )
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for headers, block in _parse(content.as_py()):
                number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
                if headers["warc-type"] not in (*_PAGES, "continuation") and not number:
                    continue
                rows.append({
                    "type": headers["warc-type"], "record_id": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                    "url": headers.get("warc-target-uri"), "digest": headers.get("warc-payload-digest"), "refers_to": headers.get("warc-refers-to"),
                    "http": headers.get("content-type", "application/http").startswith("application/http"),
                    "number": number and int(number), "total": total and int(total), "block": block,
                })
                size += len(block)
                if size > SEGMENT_BYTES * 64:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of a file."""
    plain = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {line[:40]!r}")
        headers = _headers(iter(stream.readline, b""))
        yield headers, stream.read(int(headers["content-length"]))


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Read header lines up to the empty one after them."""
    headers = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    pages, size = [], 0
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            block = _joined(row["record_id"], row["segments"])
            head, payload = _http_parts(block) if row["http"] else ({}, block)
            revisit = row["type"] == "revisit"
            method, _, digest = (row["digest"] or "").rpartition(":")
            if not revisit and method != "sha1":
                digest = payload_digest(payload)
            elif not revisit and payload_digest(payload) != digest:
                raise ValueError(f"{row['record_id']}: the payload does not match its digest")
            length = head.get("content-length")
            page = {
                "page_id": _page(row["record_id"]), "url": row["url"], "record_type": row["type"],
                "refers_to": _page(row["refers_to"]), "payload_digest": digest or None,
                "payload_bytes": (length and int(length)) if revisit else len(payload), "payload": None if revisit else payload,
            }
            for _ in range(row["copies"]):
                pages.append(page)
                size += len(page["payload"] or b"") + 1000
                if size > SEGMENT_BYTES * 64:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, size = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)


def _joined(name: str, segments: list[dict]) -> bytes:
    numbers, block = [s["number"] for s in segments], b"".join(s["block"] for s in segments)
    if numbers != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block):
        raise ValueError(f"{name}: segments {numbers} hold {len(block)} of {segments[-1]['total']} bytes")
    return block


def _http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response and undo its chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = _headers(iter(head.split(b"\r\n")[1:]))
    if headers.get("transfer-encoding", "").lower() != "chunked":
        return headers, body
    chunks, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return headers, b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        at = line_end + 4 + size
