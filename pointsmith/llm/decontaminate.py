"""Benchmark decontamination: documents that hold a passage of a test item.

Windows as long as an item get a SimHash of their five-word shingles. The fingerprint is looked
up in blocks of eight bits: if two fingerprints differ in at most ``RADIUS`` bits, some block of
theirs differs in at most two, so no item within the radius is missed. Candidates are then
compared on their shingles, each weighing as much as it occurs.

Most documents never meet an item: a bitmap of fixed size tells which shingles occur in any item, and only
texts with a window that shares enough of them are compared. Items and those texts are cut into blocks,
and each pair of blocks is one group, so any number of items costs one reading of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.wordhash import Tokenizer, Words
from pointsmith.llm.words import unused_name
from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

SHINGLE = 5
RADIUS = 23
FLIPS = RADIUS // 8
MAP_BITS = 26  # 8 MB for every task, however many items there are
ITEM_BLOCK, TEXT_BLOCK = 4 << 20, 1 << 20  # characters of items and texts that one group compares


def _signs(shingles: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 by fingerprint bit, a row for each shingle and a leading row of zeros."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """One row of eight bytes for each row of sums."""
    return np.packbits(sums > 0, axis=1)


def _cutter() -> Tokenizer:
    return Tokenizer(lower=True, strip=True)


def _shingles(cutter: Tokenizer, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a run of texts, and where those of each text begin and end.

    A text of fewer than five words has its whole word sequence as its only shingle.
    """
    found = [cutter.windows(words.h, SHINGLE)]
    n, size = np.diff(words.first), len(found[0])
    begin = np.minimum(words.first[:-1], size)
    end = np.clip(words.first[1:] - SHINGLE + 1, begin, size)
    for k in range(1, SHINGLE):
        short = np.flatnonzero(n == k)
        if len(short):
            found.append(cutter.windows(words.h, k)[words.first[short]])
            begin[short] = size + np.arange(len(short))
            end[short] = begin[short] + 1
            size += len(short)
    return np.concatenate(found), begin, end


def _n_shingles(n_words: int) -> int:
    return max(n_words - SHINGLE + 1, 1)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the shingle map by 64-bit cell, and the lengths of items as cells below 0."""
    cutter = _cutter()
    for batch in batches:
        for _, _, words in cutter.chunks(batch.column("text")):
            bit = np.unique(_shingles(cutter, words)[0] >> np.uint64(64 - MAP_BITS))
            length = np.unique(np.diff(words.first))
            length = length[length > 0]
            yield pa.record_batch({
                "cell": pa.array(np.r_[(bit >> np.uint64(6)).astype(np.int64), -length]),
                "bits": pa.array(np.r_[(np.uint64(1) << (bit & np.uint64(63))).view(np.int64), length * 0])})


def _suspects(lengths: list[int], cells: np.ndarray, bits: np.ndarray, least: float,
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has a window that shares enough shingles with all items together."""
    cutter = _cutter()
    table = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    table[cells] = bits
    table = table.view(np.uint8)
    sizes = sorted({_n_shingles(n) for n in lengths})
    fewest = least * min(sizes, default=1)
    for batch in batches:
        keep = []
        for a, _, words in cutter.chunks(batch.column("text")):
            shingles, begin, end = _shingles(cutter, words)
            at = shingles >> np.uint64(64 - MAP_BITS)
            shared = (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
            total = np.r_[0, np.cumsum(shared, dtype=np.int64)]
            for i in np.flatnonzero((total[end] - total[begin] >= fewest) & (end > begin)).tolist():
                sums = total[begin[i]:end[i] + 1]
                if any((sums[min(n, len(sums) - 1):] - sums[:-min(n, len(sums) - 1)]).max() >= least * n for n in sizes):
                    keep.append(a + i)
        yield batch.take(pa.array(keep, pa.int64()))


class ItemIndex:
    """Benchmark items by number of words, with their fingerprints in blocks."""

    def __init__(self, cutter: Tokenizer, ids: list[int], texts: pa.Array) -> None:
        by_length: dict[int, list] = {}
        for a, _, words in cutter.chunks(texts):
            shingles, begin, end = _shingles(cutter, words)
            for i, n in enumerate(np.diff(words.first).tolist()):
                if n:
                    by_length.setdefault(n, []).append((ids[a + i], shingles[begin[i]:end[i]]))
        self.distance = np.array([[bin(x ^ y).count("1") for y in range(256)] for x in range(256)], np.uint8)
        self.groups: dict[int, tuple] = {}
        for length, rows in by_length.items():
            prints = _fingerprints(np.stack([_signs(s)[-1] for _, s in rows]))
            near = self.distance[prints] <= FLIPS  # item, block, value of the block in a window
            self.groups[length] = ([i for i, _ in rows], [np.unique(s, return_counts=True) for _, s in rows], prints, near)
        known = [s for rows in by_length.values() for _, s in rows]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)

    def matches(self, shingles: np.ndarray, n_words: int, least: float) -> dict[int, tuple[float, int, int]]:
        """Per item found in a text: similarity, first word and number of words of its best window."""
        before, best, sums = np.r_[0, np.cumsum(np.isin(shingles, self.known))], {}, None
        for length, (ids, counts, prints, near) in self.groups.items():
            size = min(_n_shingles(length), len(shingles))
            starts = np.flatnonzero(before[size:] - before[:-size] >= least * _n_shingles(length))
            if not len(starts):
                continue
            sums = _signs(shingles) if sums is None else sums
            windows = _fingerprints(sums[starts + size] - sums[starts])
            for start, window in zip(starts.tolist(), windows, strict=True):
                candidates = np.flatnonzero(near[:, np.arange(8), window].any(1))
                candidates = candidates[self.distance[prints[candidates], window].sum(1) <= RADIUS]
                for c in candidates.tolist():
                    s = _similarity(np.unique(shingles[start:start + size], return_counts=True), counts[c])
                    if s >= least and s > best.get(ids[c], (0.0,))[0]:
                        best[ids[c]] = (s, start, min(size + SHINGLE - 1, n_words))
        return best


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight; a shingle weighs as much as it occurs."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _compare(least: float, texts: pa.Table, items: pa.Table) -> pa.Table:
    """Every item of a block that is found in the texts of another."""
    cutter = _cutter()
    index = ItemIndex(cutter, items.column("item_id").to_pylist(), items.column("text").combine_chunks())
    rows = []
    for a, _, words in cutter.chunks(texts.column("text").combine_chunks()):
        shingles, begin, end = _shingles(cutter, words)
        for i, n in enumerate(np.diff(words.first).tolist()):
            if n:
                rows += [(a + i, item, *m) for item, m in index.matches(shingles[begin[i]:end[i]], n, least).items()]
    at, item, similarity, start, n = zip(*rows, strict=True) if rows else ([],) * 5
    return pa.table({
        "doc_id": texts.column("doc_id").take(pa.array(at, pa.int64())), "item_id": pa.array(item, pa.int64()),
        "similarity": pa.array(similarity, pa.float64()), "first_word": pa.array(start, pa.int64()),
        "n_words": pa.array(n, pa.int64())})


def _blocks(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / size))


def leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``similarity``, and the
    window's ``first_word`` and ``n_words``.

    ``items`` has ``item_id`` and ``text``. Words are compared lower-cased (A-Z) and without ASCII
    punctuation. Whole texts are searched; a text shorter than an item is one window. An item of fewer
    than five words is found only in texts that consist of it, since so short a phrase proves nothing in
    running text. Null texts and texts without words match nothing. Repeated rows give repeated results.
    Only documents that may hold an item are shuffled.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.filter("text is not null and item_id is not null").select(F.col("item_id").cast("bigint"), "text")
    # At most 2^20 cells of the map, and fewer lengths than the root of twice the number of words.
    summary = (items.select("text").mapInArrow(_summarise, "cell bigint, bits bigint").groupBy("cell")
               .agg(F.bit_or("bits").alias("bits")).toArrow())
    cell, bits = (summary.column(c).to_numpy() for c in ("cell", "bits"))
    lengths, cells, bits = (-cell[cell < 0]).tolist(), cell[cell >= 0], bits[cell >= 0].view(np.uint64)
    suspects = cut_lineage(own.mapInArrow(lambda b: _suspects(lengths, cells, bits, least, b), own.schema), "suspects")

    n_items, n_texts = _blocks(items, ITEM_BLOCK), _blocks(suspects, TEXT_BLOCK)
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_items)).alias("item_block")
    text_block = F.pmod(F.monotonically_increasing_id(), F.lit(n_texts)).alias("text_block")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias(name)

    # With a stated number of partitions, small groups are not put together into one long task.
    parts = min(n_items * n_texts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pair = ["text_block", "item_block"]
    left = suspects.select("doc_id", "text", text_block).select("*", every(n_items, "item_block")).repartition(parts, *pair)
    right = items.select("item_id", "text", item_block).select("*", every(n_texts, "text_block")).repartition(parts, *pair)
    schema = own.select("doc_id").schema.add("item_id", "long").add("similarity", "double").add(
        "first_word", "long").add("n_words", "long")
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(
        lambda a, b: _compare(least, a, b), schema)


def keep_clean(docs: DataFrame, items: DataFrame, least: float = 0.8, text: str = "text",
               doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged; rows without an id are judged too."""
    key, leak = F.xxhash64(F.col(doc_id), F.col(text)), unused_name(docs, "leak")
    found = leaks(docs.select(key.alias("key"), F.col(text).alias("text")), items, least, "text", "key")
    return docs.join(found.select(F.col("doc_id").alias(leak)).distinct(), key == F.col(leak), "left_anti")
