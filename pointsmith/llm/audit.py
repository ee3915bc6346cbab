"""How filters act on each other: what each one removes in every order that they could be applied in.

Documents are counted once, by which filters they fail. These counts form a tensor with one axis of two
(pass, fail) for each filter, and every figure is a contraction of it: an axis takes the documents that
pass, that fail, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.words import bind, words
from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
# The four text filters below, and the one that drops copies of documents with a smaller id.
FILTERS = "ABCDE"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails for being short, repetitive, loud or full of symbols."""
    n_words = bind(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    return {
        "A": n_words["n"] < 100,
        "B": 100 * n_words["distinct"] < 80 * n_words["n"],
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``fails``, the sum of ``2**i`` over the filters ``i`` that they fail.

    With ``n`` come ``good`` and ``toxic``, the documents so labelled. Copies are found over all parts. Of equal
    texts, those with the smallest id are no copies; an id that is missing counts as the largest.
    """
    text = F.coalesce("text", F.lit(""))
    checks = text_filters(text)
    flags = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(checks.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    own = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       flags.alias("fails"))
           .groupBy("doc_id", "part", "digest", "fails").agg(F.count(F.lit(1)).alias("n"))
           .join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))
    own = cut_lineage(own, "filter-failures")
    originals = own.groupBy(F.col("digest").alias("_text")).agg(F.min("doc_id").alias("_first"))
    # Both sides have the id in their key, so that a text in very many documents does not land in one task.
    marked = own.join(originals, (F.col("digest") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    fails = F.col("fails") + F.when(F.col("_text").isNull(), 1 << len(checks)).otherwise(0)
    return marked.groupBy("part", fails.alias("fails")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def contract(counts: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """The figures of each step of each order, from ``counts`` of all, good and toxic documents by failures.

    ``counts`` has a row for each of the three and a column for each value of ``fails``.
    """
    k = len(filters)
    tensor = counts.reshape(-1, *[2] * k).transpose(0, *range(k, 0, -1))
    orders = np.array(list(permutations(range(k))))
    place = np.argsort(orders, 1)[:, None, :]  # of each filter in each order
    step = np.arange(k)[None, :, None]

    def count(before: tuple, own: tuple, after: tuple) -> np.ndarray:
        """Documents by order, step and measure: one choice for the axes of earlier filters, this one and later ones."""
        take = np.where((place < step)[..., None], before, np.where((place == step)[..., None], own, after))
        axes = [x for i in range(k) for x in (take[:, :, i], [k + 1, k + 2, i + 1])]
        return np.einsum(tensor, list(range(k + 1)), *axes, [k + 1, k + 2, 0], optimize="greedy")

    removed, failed = count(PASS, FAIL, ALL), count(ALL, FAIL, ALL)[..., 0]
    shapley = np.bincount(orders.ravel(), removed[..., 0].ravel(), k).astype(np.int64)
    return {
        "filter_order": np.repeat(["".join(filters[i] for i in o) for o in orders], k), "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
        "kept": count(PASS, PASS, ALL)[..., 0].ravel(), "removed": removed[..., 0].ravel(),
        "redundant": (failed - removed[..., 0]).ravel(), "unique_fails": count(PASS, FAIL, PASS)[..., 0].ravel(),
        "good_lost": removed[..., 1].ravel(), "toxic_lost": removed[..., 2].ravel(), "shapley": shapley[orders].ravel()}


def _contracted(table: pa.Table) -> pa.Table:
    counts = np.zeros((3, 2 ** len(FILTERS)), np.int64)
    for row, name in enumerate(("n", "good", "toxic")):
        counts[row, table["fails"].to_numpy()] = table[name].to_numpy()
    found = {name: pa.array(values) for name, values in contract(counts, FILTERS).items()}
    return pa.table({"part": pa.array([table["part"][0].as_py()] * len(found["step"]), pa.string())} | found)


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``), order of the filters and step in it, what the step's filter does.

    ``kept`` documents are left after the step and ``removed`` ones go in it. ``redundant`` ones fail its filter but are gone
    already, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are those removed that are labelled so, and
    ``shapley`` is what the filter removes over all orders together.

    A null text is an empty one, a null language the part ``''``. Repeated rows count as often as they come, and are no
    copies of each other. Without documents there are no parts.
    """
    return failures(docs, labels).groupBy("part").applyInArrow(
        _contracted, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in FIGURES))
