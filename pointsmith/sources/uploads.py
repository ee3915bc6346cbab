"""Decoding of uploaded CSV files of mixed encodings into numbered records.

Each uploaded file is one row (path, content bytes). Decoding is the only
step that needs Python: Spark's ``decode`` refuses GBK and raises on bad
bytes, so ``mapInPandas`` decodes each file (strict UTF-8 after removing a
byte-order mark, else GBK with U+FFFD for undecodable bytes) and splits it
into CSV records. Everything after this runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointsmith.session import ship_by_value

ship_by_value(__name__)

BOM = b"\xef\xbb\xbf"
RECORD_SCHEMA = "path string, record_no bigint, fields array<string>, encoding string"


def decode_bytes(data: bytes) -> tuple[str, str]:
    """(text, encoding): 'utf-8-bom', 'utf-8' or 'gbk' (bad GBK bytes become U+FFFD)."""
    label = "utf-8"
    if data.startswith(BOM):
        data, label = data[len(BOM):], "utf-8-bom"
    try:
        return data.decode("utf-8"), label
    except UnicodeDecodeError:
        return data.decode("gbk", errors="replace"), "gbk"


def split_records(text: str) -> list[list[str]]:
    """CSV records: comma separated, double quotes with doubled quotes, LF or CRLF, blank lines skipped.

    A carriage return without a line feed is part of its field. Fields may be of any length.
    """
    import csv
    import io
    import re
    csv.field_size_limit(2**31 - 1)
    # The parser takes a lone carriage return for a line end, so a character that the text lacks stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    marked = re.sub("\r(?!\n)", stand_in, text)
    rows = csv.reader(io.StringIO(marked, newline=""), delimiter=",", quotechar='"', doublequote=True,
                      skipinitialspace=False, strict=False)
    return [[f.replace(stand_in, "\r") for f in r] for r in rows if r]


def _decode_batches(batches):
    import pandas as pd
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            text, enc = decode_bytes(bytes(content) if content is not None else b"")
            records = split_records(text)
            if records:
                yield pd.DataFrame({"path": path, "record_no": range(1, len(records) + 1), "fields": records, "encoding": enc})


def decode_files(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file: (path, record_no, fields, encoding).

    Files are independent, so they are spread over tasks by path; one file
    is decoded within one task.
    """
    spark = files.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    return (files.select("path", "content").repartition(parts, "path")
            .mapInPandas(_decode_batches, RECORD_SCHEMA))
