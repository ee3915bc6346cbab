"""URL verdicts and web archives."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc

from pointsmith.llm import urls, warc
from pointsmith.session import fresh_dir
from pyspark.sql import functions as F


def test_url_rules_and_parts(spark):
    rules = [urls.Rule("com", "/", urls.ALLOW), urls.Rule("example.com", "/en/", urls.BLOCK)]
    rows = ["HTTP://WWW.Example.COM/en/a?b#c", "http://example.com", "http://notexample.com/en/x", "nothing", None,
            "http://a.example.com/EN/x", "x://h?y://z/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge(pages, rules, urls.train(urls.labelled_urls(spark))).collect()}
    assert got == {0: ("www.example.com", "/en/a", "example.com/en/"), 1: ("example.com", "", None),
                   2: ("notexample.com", "/en/x", "com/"), 3: ("", "", None), 4: ("", "", None),
                   5: ("a.example.com", "/EN/x", "com/"), 6: ("h", "", None)}


def test_url_model_on_hosts_it_has_not_seen(spark):
    bad = "super-casino-online cheapest-pills-shop hot-adult-cams free-bets-bonus best-poker-win click-ads-tracking".split()
    good = "riverside-library mountain-news botany-notes old-town-museum marine-research cooking-school".split()
    pages = spark.createDataFrame([(f"https://{h}.example.net/page/7", h in bad) for h in bad + good], "url string, bad boolean")
    judged = urls.judge(pages, [], urls.train(urls.labelled_urls(spark)))
    assert judged.filter((F.col("verdict") == urls.BLOCK) == F.col("bad")).count() >= 11


def test_archive_round_trip(spark):
    big, other = "<p>é</p>" * 300, "x" * 1000
    html = {1: big, 2: "small", 3: big, 4: None, 5: "small", 6: other, 7: big, 8: "WARC/1.1\r\n\r\n", 9: other, 10: ""}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\r\nX: y", h) for i, h in html.items()],
                                  "page_id int, url string, html string").repartition(3)
    path = fresh_dir(spark, "test-archive")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)
    assert records.count() == 30
    rows = warc.captures(records).withColumn("page", warc.field("metadata", "page-id").cast("int")).collect()
    assert {r.page for r in rows} == set(html)
    for r in rows:
        body = (html[r.page] or "").encode()
        revisit = r.page in (1, 3, 6)
        assert r.response.type == ("revisit" if revisit else "response")
        assert r.response.payload_digest == hashlib.sha1(body).hexdigest()
        assert r.response.payload == (None if revisit else bytearray(body))
        assert r.request.concurrent_to == r.response.record_id == r.capture_id
    ids = {r.page: r.capture_id for r in rows}
    assert {r.page: r.response.refers_to for r in rows if r.response.refers_to} == {1: ids[7], 3: ids[7], 6: ids[9]}


def test_members_are_read_without_copying_the_rest_of_the_file():
    blocks = [random.Random(i).randbytes(n) for i, n in enumerate([0, 10, 1000, 9000, 100_000] * 20)]
    content = b"".join(gzip.compress(b) for b in blocks)
    members = warc._members(content)
    tracemalloc.start()
    try:
        first = next(members)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < len(content) / 10
    assert [first, *members] == blocks
