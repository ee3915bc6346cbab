"""CSV decoding, roster and pass-list imports and stage marks against serial models."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pointsmith.sources.tables import read_table
from pointsmith.sources.uploads import decode_files
import serial_model as serial


def test_same_text_decodes_alike_in_every_encoding(spark):
    # A made-up two-person roster, stored three ways.
    text = "工号,姓名\r\nE001,张三\n\n\"E002\",\"李\"\"四\"\r\n"
    files = [("a.csv", text.encode("utf-8")), ("b.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
             ("c.csv", text.encode("gbk"))]
    df = spark.createDataFrame(files, "path string, content binary")
    got = {}
    for r in decode_files(df).collect():
        got.setdefault(r.path, []).append((r.record_no, tuple(r.fields), r.encoding))
    want = [(1, ("工号", "姓名")), (2, ("E001", "张三")), (3, ("E002", '李"四'))]
    for path, enc in (("a.csv", "utf-8"), ("b.csv", "utf-8-bom"), ("c.csv", "gbk")):
        assert sorted(got[path]) == [(n, f, enc) for n, f in want]


def test_bad_gbk_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([("x.csv", b"E1,\xff\xfe\n")], "path string, content binary")
    r = decode_files(df).first()
    assert r.encoding == "gbk" and r.fields[0] == "E1" and "�" in r.fields[1]


def test_records_end_at_line_feeds_only():
    from pointsmith.sources.uploads import split_records
    long = "x" * 200_000
    assert split_records('a\rb,c\r\nd,"e\nf"\n\n"g\r\nh",' + long) == [["a\rb", "c"], ["d", "e\nf"], ["g\r\nh", long]]


def inbox_model(spark, root):
    def rows(table, *columns):
        return [tuple(r) for r in read_table(spark, root, table).select(*columns).collect()]

    return serial.inbox_serial(
        rows("upload_files", "path", "uploaded_at", "kind", "stage", "content"),
        rows("staff", "id", "employee_id", F.col("deleted_at").isNull()),
        [r[:4] for r in rows("quiz_scores", "id", "user_id", "quiz_index", "score", "deleted_at") if r[4] is None],
        [r[0] for r in rows("points_ledger", "user_id", "type", "status") if r[1:] == ("quiz", "success")])
