"""Phrases whose words stand together far more often than chance would have it.

Candidates are found level by level: a phrase of ``k`` words can only be frequent if both
phrases of ``k - 1`` words in it are. Frequent phrases of one level are kept as a bitmap of
fixed size, which may let through too many phrases but never too few. One more pass over the
texts finds the longest candidate from each position. Equal ones are summed, dealt out by their
first two words and packed into tries, where the numbers of all that pass a state add up to the
exact count of its phrase. So the texts are read equally often however many phrases are frequent.

Words stand for a language and a spelling: the same spelling in two languages is two words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointsmith.llm.trie import build
from pointsmith.llm.wordhash import Tokenizer, Words, mix
from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

LONGEST = 5
BREAKS = b".,;:!?\n\x0b\x0c\r"
# A bitmap has 2**(SLOT_BITS + 6) bits, 8 MB. It passes through Spark's driver, and its size does not depend on the data.
SLOT_BITS = 20
# Phrases in one trie, about. More of them take further tries, which are built and walked side by side.
TRIE_PHRASES = 1 << 16
# Phrases that a task adds up before it sends them, 56 bytes each.
REMEMBERED = 1 << 20
# What Spark hands to a Python worker at once. Lists of words and their copies on either side take several times as much.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20)
UNKNOWN = "und"


class Pieces(Tokenizer):
    """Cuts texts at spaces, tabs and sentence marks; words on either side of a mark do not touch."""

    def __init__(self) -> None:
        super().__init__(lower=True)
        self.inside[list(BREAKS)] = False
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[65:91] += 32
        self.breaks = np.zeros(256, bool)
        self.breaks[list(BREAKS)] = True

    def touches(self, words: Words) -> np.ndarray:
        """Whether each word follows the one before it within a piece."""
        marks = np.r_[0, np.cumsum(self.breaks[words.data])]
        touch = np.zeros(len(words.h), bool)
        touch[1:] = marks[words.start[1:]] == marks[words.end[:-1]]
        touch[words.first[:-1][words.first[:-1] < len(touch)]] = False
        return touch

    def spelled(self, words: Words, at: np.ndarray) -> pa.Array:
        """The words numbered ``at``, in lower case."""
        size = words.end[at] - words.start[at]
        offsets = np.r_[0, np.cumsum(size)]
        data = self.fold[words.data[np.arange(offsets[-1]) + np.repeat(words.start[at] - offsets[:-1], size)]]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _keyed(cutter: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, list[str]]]:
    """Runs of texts with the key of each word, the number of its language, and all languages."""
    for batch in batches:
        found = batch.column("lang").fill_null(UNKNOWN).dictionary_encode()
        names = found.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
        lang = found.indices.to_numpy(zero_copy_only=False)
        for a, b, words in cutter.chunks(batch.column("text")):
            of = np.repeat(lang[a:b], np.diff(words.first))
            key = mix(words.h + salt[of]) if len(of) else words.h
            yield words, np.maximum(key, np.uint64(1)), of, names


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each run of texts, with their number."""
    cutter = Pieces()
    for words, key, lang, names in _keyed(cutter, batches):
        own, at, n = np.unique(key, return_index=True, return_counts=True)
        yield pa.record_batch({
            "lang": pa.array(names, pa.string()).take(pa.array(lang[at])), "key": pa.array(own.view(np.int64)),
            "word": cutter.spelled(words, at), "n": pa.array(n, pa.int64())})


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (bitmap[slot] >> ((keys >> np.uint64(58 - SLOT_BITS)) & np.uint64(63))) & np.uint64(1) > 0


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The fixed-size bitmap of a table's ``key`` column, put together by Spark."""
    bit = F.shiftrightunsigned("key", 58 - SLOT_BITS).bitwiseAND(F.lit(63)).cast("int")
    rows = (keys.groupBy(F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")).toArrow())
    bitmap = np.zeros(1 << SLOT_BITS, np.uint64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _runs(frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of frequent words that touch another one; 0 stands between words that do not touch."""
    cutter = Pieces()
    for words, key, _, _ in _keyed(cutter, batches):
        known = _holds(frequent.value, key)
        touch = cutter.touches(words) & known
        touch[1:] &= known[:-1]
        needed = touch.copy()
        needed[:-1] |= touch[1:]
        key, starts = key[needed], ~touch[needed]
        keys = np.zeros(len(key) + int(starts.sum()), np.uint64)
        keys[np.arange(len(key)) + np.cumsum(starts)] = key
        yield pa.record_batch({"keys": pa.array([keys.view(np.int64)], pa.list_(pa.int64()))})


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.column("keys"):
            if len(row.values or ()):
                yield row.values.to_numpy().view(np.uint64)


def _frequent_parts(cutter: Tokenizer, keys: np.ndarray, size: int, bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words start whose two shorter phrases are both in ``bitmap``, and their fingerprints."""
    gaps = np.r_[0, np.cumsum(keys == 0)]
    whole = gaps[size:] == gaps[:len(gaps) - size] if len(keys) >= size else np.zeros(0, bool)
    if bitmap is not None and len(whole):
        short = _holds(bitmap, cutter.windows(keys, size - 1))
        whole = whole & short[:-1] & short[1:]
    at = np.flatnonzero(whole)
    return at, cutter.windows(keys, size)[at]


def _sums(size: int, shorter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = Tokenizer()
    for keys in _sequences(batches):
        _, prints = _frequent_parts(cutter, keys, size, shorter and shorter.value)
        own, n = np.unique(prints, return_counts=True)
        yield pa.record_batch({"key": pa.array(own.view(np.int64)), "n": pa.array(n, pa.int64())})


def _longest(cutter: Tokenizer, keys: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, number and words of each phrase that is the longest in the bitmaps from where it starts."""
    size, prints = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint64)
    for k, level in enumerate(levels, 2):
        at, own = _frequent_parts(cutter, keys, k, levels[k - 3].value if k > 2 else None)
        held = _holds(level.value, own)
        size[at[held]], prints[at[held]] = k, own[held]
    at = np.flatnonzero(size)
    own, first, n = np.unique(prints[at], return_index=True, return_counts=True)
    at = at[first]
    rows = np.r_[keys, np.zeros(LONGEST, np.uint64)][at[:, None] + np.arange(LONGEST)]
    return own, n, np.where(np.arange(LONGEST) < size[at][:, None], rows, np.uint64(0))


def _merged(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal phrases of several parts as one, with the sum of their numbers."""
    prints, n, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(prints, kind="stable")
    first = np.flatnonzero(np.r_[True, prints[order][1:] != prints[order][:-1]])
    return prints[order[first]], np.add.reduceat(n[order], first), rows[order[first]]


def _spelled_out(levels: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the longest phrases start in this task's texts, as keys of their words.

    Equal ones are added up before they are sent, as far as a task remembers them.
    """
    cutter, parts, fresh = Tokenizer(), [], 0
    for keys in _sequences(batches):
        found = _longest(cutter, keys, levels)
        if len(found[0]):
            parts.append(found)
            fresh += len(found[0])
        if fresh >= REMEMBERED:
            parts, fresh = [_merged(parts)], 0
            if len(parts[0][0]) >= REMEMBERED:
                yield _spelled_rows(parts.pop())
    if parts:
        yield _spelled_rows(_merged(parts))


def _spelled_rows(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    _, n, rows = found
    return pa.record_batch({f"w{i}": pa.array(rows[:, i].view(np.int64)) for i in range(LONGEST)} | {"n": pa.array(n, pa.int64())})


def _weighed(least: int, table: pa.Table) -> pa.Table:
    """The phrases that at least ``least`` places of the texts start with, from a trie of the longest ones."""
    rows = np.column_stack([table[f"w{i}"].to_numpy() for i in range(LONGEST)]).view(np.uint64)
    own = build(rows)
    ended = np.c_[rows, np.zeros(len(rows), np.uint64)]
    total = own.visits(ended.ravel(), LONGEST, np.arange(len(rows)) * ended.shape[1], table["n"].to_numpy())
    state = np.flatnonzero(total >= least)
    keys = own.spell(state, LONGEST)
    used = (keys != 0).sum(1)
    values = pa.array(keys[np.arange(LONGEST) < used[:, None]].view(np.int64))
    return pa.table({"keys": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(used)], pa.int32()), values),
                     "n": pa.array(total[state])})


def _counted(longest: DataFrame, least: int) -> DataFrame:
    """``keys`` and exact ``n`` of every frequent phrase of two words or more.

    A phrase occurs where a longest one starts with it. Those with the same first two words share a trie.
    """
    shelves = longest.count() // TRIE_PHRASES + 1
    shelf = F.pmod(F.xxhash64("w0", "w1"), F.lit(shelves)).cast("int")
    return (longest.withColumn("shelf", shelf).groupBy("shelf")
            .applyInArrow(lambda table: _weighed(least, table), "keys array<bigint>, n bigint"))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to five words that occur at least ``least`` times: ``keys`` and ``n``.

    With them come the frequent words (``lang``, ``key``, ``word``, ``n``) and the number of all
    words by language (``lang``, ``total``). ``docs`` has ``lang`` and ``text``.
    """
    spark = docs.sparkSession
    every = cut_lineage(docs.mapInArrow(_words, "lang string, key bigint, word string, n bigint")
                        .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "words")
    words = every.filter(F.col("n") >= least)
    send = spark.sparkContext.broadcast
    known = send(_bitmap(words))
    runs = cut_lineage(docs.mapInArrow(lambda b: _runs(known, b), "keys array<bigint>"), "runs")
    levels: list = []
    for size in range(2, LONGEST + 1):
        shorter = levels[-1] if levels else None
        sums = runs.mapInArrow(lambda b, k=size, s=shorter: _sums(k, s, b), "key bigint, n bigint")
        levels.append(send(_bitmap(sums.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))))
    words_of = [f"w{i}" for i in range(LONGEST)]
    # Frequent phrases are in nearly every task's texts, and each task sends its own count of them. So there are no more
    # tasks than can run at once, however many files the texts fill.
    shards = runs.coalesce(spark.sparkContext.defaultParallelism)
    found = shards.mapInArrow(lambda b: _spelled_out(levels, b), ", ".join(f"{w} bigint" for w in [*words_of, "n"]))
    longest = cut_lineage(found.groupBy(words_of).agg(F.sum("n").alias("n")), "phrases")
    for sent in [known, *levels]:
        sent.destroy()
    counts = _counted(longest, least)
    return (counts.unionByName(words.select(F.array("key").alias("keys"), "n")), words,
            every.groupBy("lang").agg(F.sum("n").alias("total")))


def _named(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of two words or more with their ``lang`` and spelling."""
    each = phrases.filter(F.size("keys") > 1).select("keys", "n", F.posexplode("keys").alias("i", "key"))
    return (each.join(words.select("key", "lang", "word"), "key").groupBy("keys", "n")
            .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w"))
            .select("keys", "n", "lang", F.array_join("w.word", " ").alias("phrase")))


def _whole(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how far their parts attract each other.

    A phrase occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times, and with ``n``
    words in the language the score is ``1000 * a * n / (l * r)``, rounded down; the cut with the
    lowest score counts, the first of equal ones. A phrase inside a longer frequent one that has
    at least ``absorbed`` percent of its occurrences is left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text has no words, and a null language is ``und``. Repeated rows count as often as they come.
    Without any frequent phrase the result is empty.
    """
    with _small_batches(docs.sparkSession):
        phrases, words, totals = frequent_phrases(docs.select("lang", "text"), least)
    phrases = cut_lineage(phrases, "frequent-phrases")
    k, size = F.col("k"), F.size("keys")
    cuts = phrases.filter(size > 1).select("keys", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("keys", "n", "k", F.slice("keys", 1, k).alias("head"), F.slice("keys", k + 1, size - k).alias("tail"))
    parts = (cuts.join(phrases.select(F.col("keys").alias("head"), F.col("n").alias("l")), "head")
             .join(phrases.select(F.col("keys").alias("tail"), F.col("n").alias("r")), "tail"))
    # Every part of a phrase that lies in a longer one, with the longer one's count.
    spans = [(i, n) for n in range(2, LONGEST) for i in range(LONGEST - n + 1)]
    inner = F.filter(F.array(*(F.when((size > n) & (size >= i + n), F.slice("keys", i + 1, n)) for i, n in spans)), lambda x: x.isNotNull())
    longer = phrases.select(F.explode(inner).alias("keys"), "n").groupBy("keys").agg(F.max("n").alias("longer"))
    kept = (_named(phrases, words).join(longer, "keys", "left")
            .filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("n"), F.lit(True))))
    rated = (kept.join(parts.select("keys", "k", "l", "r"), "keys").join(F.broadcast(totals), "lang")
             .withColumn("score", F.call_function("div", 1000 * _whole("n") * _whole("total"), _whole("l") * _whole("r"))))
    best = rated.groupBy("lang", "phrase", "n", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))
