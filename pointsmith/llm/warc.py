"""Web archives: writing pages as WARC captures, and assembling the records of each capture again.

A capture is a request, a response (or a revisit of an equal payload) and a metadata record. The
request and metadata name the response in ``WARC-Concurrent-To``. Each record is a gzip member of its
own, so any WARC reader can open the files and seek in them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators.limits import bounded_broadcast
from pointsmith.session import ship_by_value

ship_by_value(__name__)

SMALLEST_REVISIT = 1000  # payloads of fewer bytes are always stored
CAPTURES_PER_FILE = 2000
# Given to the unpacker at once. It copies whatever follows the end of a member, so this must not be the rest of the file.
STEP_BYTES = 4096
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary")
PARTS = {"request": 1, "response": 2, "metadata": 3}


def _record_id(part: str, page: int) -> str:
    """A name-based identifier: the same page gets the same one on every run."""
    h = hashlib.sha1(f"{part}:{page}".encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-5{h[13:16]}-8{h[17:20]}-{h[20:32]}>"


def _member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in headers if v is not None] + [f"Content-Length: {len(block)}"]
    raw = ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def _write(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            page, payload, first = row["page"], row["payload"] or b"", row["original"]
            # Control characters would end a header line.
            uri = None if row["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
            response = _record_id("response", page)
            digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
            revisit = first is not None and first != page
            common = [("WARC-Date", date), ("WARC-Target-URI", uri)]
            http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
            fields = {"page-id": page, "payload-length": len(payload)} | ({"original-page-id": first} if revisit else {})
            out.append(b"".join([
                _member([("WARC-Type", "request"), ("WARC-Record-ID", _record_id("request", page)), *common,
                         ("WARC-Concurrent-To", response), ("Content-Type", "application/http;msgtype=request")],
                        b"GET / HTTP/1.1\r\n\r\n"),
                _member([("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", response), *common,
                         ("WARC-Payload-Digest", digest), ("WARC-Profile", IDENTICAL if revisit else None),
                         ("WARC-Refers-To", _record_id("response", first) if revisit else None),
                         ("Content-Type", "application/http;msgtype=response")], http + (b"" if revisit else payload)),
                _member([("WARC-Type", "metadata"), ("WARC-Record-ID", _record_id("metadata", page)), *common,
                         ("WARC-Concurrent-To", response), ("Content-Type", "application/warc-fields")],
                        "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode())]))
            # A member ends in the high byte of its length: zero for a short metadata record. The text writer ends
            # each row with that byte.
            out[-1] = out[-1][:-1]
        yield pa.record_batch({"record": pa.array(out, pa.binary())})


def write_archives(pages: DataFrame, path: str, date: str = "2026-03-02T00:00:00Z", page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Writes a capture for every row of ``pages`` to new WARC files under ``path``.

    The payload is ``html`` in UTF-8, empty for null. Of equal payloads of at least
    ``SMALLEST_REVISIT`` bytes, the one with the largest id is stored, and the others
    refer to it. A null url leaves the target out. Ids must be integers, unique and not null.

    Spark's own writer and commit are used, so a lost task is simply run again, and
    ``path`` may be in any store that Spark can write to.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("bigint").alias("page"), F.col(url).alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"))
    large = F.octet_length("payload") >= SMALLEST_REVISIT
    originals = (rows.filter(large).groupBy("digest").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1").select("digest", "original"))
    marked = rows.join(bounded_broadcast(originals), "digest", "left")
    (marked.mapInArrow(lambda b: _write(date, b), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def _members(content: bytes) -> Iterator[bytes]:
    """The gzip members of a file one by one; a file that is not compressed comes whole."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    view, at = memoryview(content), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while at < len(view) and not unpacker.eof:
            given = view[at:at + STEP_BYTES]
            parts.append(unpacker.decompress(given))
            at += len(given) - len(unpacker.unused_data)
        yield b"".join(parts)


def _records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-cased names, and block of each record in ``raw``."""
    at = 0
    while (at := raw.find(b"WARC/", at)) >= 0:
        end = raw.index(b"\r\n\r\n", at)
        lines = raw[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers.get("content-length", 0))
        yield headers, raw[end + 4:end + 4 + size]
        at = end + 4 + size


def _hex_digest(value: str | None) -> str | None:
    """A labelled digest (base 32 or hexadecimal) as bare lower-case hexadecimal."""
    if not value:
        return None
    bare = value.rpartition(":")[2]
    return base64.b32decode(bare.upper()).hex() if len(bare) == 32 else bare.lower()


def _read(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                       ("refers_to", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                       ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for member in _members(content.as_py()):
                for h, block in _records(member):
                    http = h.get("content-type", "").startswith("application/http")
                    payload = block.partition(b"\r\n\r\n")[2] if http else block
                    kind, fields = h.get("warc-type"), {}
                    if h.get("content-type") == "application/warc-fields":
                        fields = dict(x.split(": ", 1) for x in payload.decode("utf-8", "replace").splitlines() if ": " in x)
                    stored = kind == "response"
                    rows.append({
                        "record_id": h.get("warc-record-id"), "type": kind, "concurrent_to": h.get("warc-concurrent-to"),
                        "refers_to": h.get("warc-refers-to"), "target_uri": h.get("warc-target-uri"),
                        "date": h.get("warc-date"), "fields": list(fields.items()),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if stored
                        else _hex_digest(h.get("warc-payload-digest")),
                        "payload_bytes": len(payload) if kind != "revisit" else None,
                        "payload": payload if payloads and stored else None})
                    held += len(payload) * payloads + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, types)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``path``, compressed by record, as a whole, or not at all.

    A response's digest and size are taken from the payload that was read. A revisit has
    the digest in its header, and no size. Without ``payloads``, only their measures are kept.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda b: _read(payloads, b), RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, and ``response``, ``request`` and ``metadata`` records.

    Records come together under the record they are concurrent to. A part that is
    missing is null. Of several requests or metadata records, the one with the smallest
    record id stands for all. Records of other types are left out.
    """
    record = F.struct(*(F.col(c) for c in records.columns if c != "fields"), F.map_entries("fields").alias("fields"))
    kind = F.when(F.col("type") == "revisit", "response").otherwise(F.col("type"))
    return (records.filter(kind.isin(*PARTS)).withColumn("_kind", kind)
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(*(F.min(F.when(F.col("_kind") == k, record)).alias(k) for k in ("response", "request", "metadata"))))


def field(part: str, name: str):
    """The value of a named field of a capture's part."""
    return F.element_at(F.map_from_entries(F.col(f"{part}.fields")), name)
