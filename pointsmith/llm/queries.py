"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.llm import (audit, decontaminate, grading, licenses, mixing, neardup, phrases, pii, quality, repeats, secrets,
                            urls, warc)
from pointsmith.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.col("_q")[c].alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Size, source target and words taken for every document of the mixed corpus."""
    return mixing.plan(_table(spark, root, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are, or state in a line of their own, a known licence."""
    return licenses.scan(_table(spark, root, "documents").select("doc_id", "text"), licenses.known_licences(spark))


URL_RULES = [
    urls.Rule("com", "/", urls.ALLOW),
    urls.Rule("example.com", "/en/", urls.BLOCK),
    urls.Rule("www.example.com", "/en/", urls.ALLOW),
    urls.Rule("net", "/es/", urls.BLOCK),
    urls.Rule("net", "/fr/", urls.BLOCK),
]


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every page's url: by the listed rules, else by the trained model."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    model = urls.train(urls.labelled_urls(spark))
    return urls.judge(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of every document, counted and listed, with the terms that give them away."""
    found = pii.find(_table(spark, root, "documents").select("doc_id", "text"))
    of = {k: F.size(F.filter("spans", _of_kind(i))).cast("bigint").alias(f"n_{k}")
          for i, k in enumerate(pii.KINDS) if i != pii.TERM}
    base = F.filter("spans", lambda s: s["kind"] != pii.TERM)
    return found.select("doc_id", *of.values(), F.sha2(pii.listed(base), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def _of_kind(kind: int):
    return lambda s: s["kind"] == kind


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, on three-word shingles at a similarity of 0.85."""
    found = neardup.groups(_table(spark, root, "documents"), n=3, percent=85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that also stand elsewhere."""
    left = repeats.remove_repeats(_table(spark, root, "documents"), span=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    return decontaminate.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, counted and listed, with strings that look random."""
    found = secrets.find(_table(spark, root, "documents"))
    of = {k: F.size(F.filter("spans", _of_kind(i))).cast("bigint").alias(f"n_{k}")
          for i, k in enumerate(secrets.KINDS) if k != "random"}
    base = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index("random"))
    return found.select("doc_id", *of.values(), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC files in the shared folder and read back: its payload's measures and record type."""
    path = fresh_dir(spark, "archive")
    warc.write_archives(_table(spark, root, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, payloads=False))
    return found.select(
        warc.field("metadata", "page-id").cast("bigint").alias("page_id"),
        F.coalesce("response.payload_bytes", warc.field("metadata", "payload-length").cast("bigint")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        warc.field("metadata", "original-page-id").cast("bigint").alias("refers_to"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language, of those that occur a hundred times or more."""
    return phrases.collocations(_table(spark, root, "documents"), least=100, top=2000)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that learns from the labelled ones."""
    docs = _table(spark, root, "documents")
    return grading.grade(docs, grading.train(docs, _table(spark, root, "labels")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes in each language, at every place in every order."""
    return audit.interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))
