"""Substring dedup: removes passages whose word sequence also stands elsewhere in the corpus.

Every run of ``span`` words is a suffix of the corpus seen down to depth ``span``. Suffixes are
split by a short word sequence that each of them holds near its start: the one with the smallest
hash. Equal suffixes hold the same one, so each part can be searched alone, and
successive suffixes mostly share theirs, so they travel as one run. Where too many suffixes
share a sequence, they are split by one twice as long, and so on up to the whole ``span``. Within a part, a
suffix's node at depth ``span`` is known by a fingerprint. A node with two or more
suffixes below it is a repeat, and successive repeats make up the maximal ones.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.wordhash import Tokenizer, mix
from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

PREFIX = 8  # words in the shortest sequence that splits the suffixes
CROWD = 1 << 17  # suffixes that may always share one
BUCKETS = 16  # counts per part
RUN = np.dtype([("doc", "<i8"), ("at", "<i4"), ("n", "<i4"), ("sends", "?")])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return x if have == width else np.minimum(x[:len(x) - (width - have)], x[width - have:])


def _lengths(span: int) -> list[int]:
    """Words in the sequences that split the suffixes, from the shortest to the whole span."""
    out = [PREFIX]
    while 2 * out[-1] < span:
        out.append(2 * out[-1])
    return out + [span] * (span > PREFIX)


def _prefixes(cutter: Tokenizer, h: np.ndarray, span: int, crowded: list[np.ndarray]) -> np.ndarray:
    """The sequence that splits each suffix: the shortest whose bucket is not ``crowded`` at its length."""
    lengths = _lengths(span)[:len(crowded) + 1]
    least = [_sliding_min(cutter.windows(h, n), span - n + 1) for n in lengths]
    prefix = least.pop()
    for short, full in zip(reversed(least), reversed(crowded), strict=True):
        prefix = np.where(full[short % np.uint64(len(full))], prefix, short)
    return prefix


def _runs(cutter: Tokenizer, words, docs: np.ndarray, span: int, crowded: list[np.ndarray]) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive suffixes with equal prefixes, these prefixes, and the fingerprints of all their nodes."""
    length = np.diff(words.first)
    if not (length >= span).any():
        return np.zeros(0, RUN), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    least = _prefixes(cutter, words.h, span, crowded)
    nodes = cutter.windows(words.h, span)
    doc = np.repeat(np.arange(len(length)), length)[:len(nodes)]
    at = np.arange(len(nodes)) - words.first[doc]
    whole = at + span <= length[doc]
    least, nodes, doc, at = least[whole], nodes[whole], doc[whole], at[whole]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])
    runs = np.zeros(len(first), RUN)
    runs["doc"], runs["at"], runs["n"], runs["sends"] = docs[doc[first]], at[first], np.diff(np.r_[first, len(nodes)]), True
    return runs, least[first], nodes


def _drop_copies(runs: np.ndarray, prefix: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of runs that are equal here, one sends its nodes; the others, and it once more, are known to be repeats."""
    first = np.cumsum(runs["n"]) - runs["n"]
    key = mix(np.add.reduceat(mix(nodes), first) ^ prefix)
    _, one, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    copied = count[which] > 1
    known = runs[copied]
    known["sends"] = False
    sends = np.zeros(len(runs), bool)
    sends[one] = True
    return np.concatenate([runs[sends], known]), np.r_[prefix[sends], prefix[copied]], nodes[np.repeat(sends, runs["n"])]


def _found(span: int, crowded: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs, prefixes and nodes of each batch that has any, without copies."""
    cutter = Tokenizer()
    for batch in batches:
        docs = batch.column("key").to_numpy(zero_copy_only=False)
        found = [_runs(cutter, w, docs[a:b], span, crowded) for a, b, w in cutter.chunks(batch.column("text"))]
        if any(len(r) for r, _, _ in found):
            yield _drop_copies(*map(np.concatenate, zip(*found, strict=True)))


def _counts(span: int, parts: int, crowded: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many nodes would be sent, in all (bucket -1) and by bucket of their prefixes.

    Buckets with less than half a part's share of these batches are left out. So what is
    missing from a bucket over all tasks is at most half of a part's share.
    """
    buckets = BUCKETS * parts
    total = np.zeros(buckets, np.int64)
    for runs, prefix, _ in _found(span, crowded, batches):
        total += np.bincount((prefix % np.uint64(buckets)).astype(np.int64), runs["n"] * runs["sends"], buckets).astype(np.int64)
    some = np.flatnonzero(2 * parts * total > total.sum())
    yield pa.record_batch({"bucket": pa.array(np.r_[-1, some], pa.int32()),
                           "n": pa.array(np.r_[total.sum(), total[some]], pa.int64())})


def _crowded(own: DataFrame, span: int, parts: int) -> list[np.ndarray]:
    """For each length but the last needed one, the buckets whose suffixes are too many for one task."""
    crowded = []
    for _ in _lengths(span)[:-1]:
        held = crowded.copy()
        rows = dict(map(tuple, own.mapInArrow(lambda b, held=held: _counts(span, parts, held, b), "bucket int, n long")
                        .groupBy("bucket").agg(F.sum("n")).collect()))
        most = max(CROWD, rows.pop(-1, 0) // parts)
        full = np.zeros(BUCKETS * parts, bool)
        full[[bucket for bucket, n in rows.items() if 2 * n >= most]] = True
        if not full.any():
            break
        crowded.append(full)
    return crowded


def _suffixes(span: int, parts: int, crowded: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of each batch, packed by the part that their prefix falls into.

    Runs that send no nodes need no comparison, so they go by document.
    """
    for runs, prefix, nodes in _found(span, crowded, batches):
        prefix = np.where(runs["sends"], prefix, mix(runs["doc"].astype(np.uint64)))
        part = (prefix % np.uint64(parts)).astype(np.int64)
        owner = np.repeat(part, runs["n"] * runs["sends"])
        by_run, by_node = np.argsort(part, kind="stable"), np.argsort(owner, kind="stable")
        present = np.unique(part)
        r, n = np.searchsorted(part[by_run], np.r_[present, parts]), np.searchsorted(owner[by_node], np.r_[present, parts])
        runs, nodes = runs[by_run], nodes[by_node].astype("<u8")
        packed = [struct.pack("<qq", r[i + 1] - r[i], n[i + 1] - n[i]) + runs[r[i]:r[i + 1]].tobytes()
                  + nodes[n[i]:n[i + 1]].tobytes() for i in range(len(present))]
        for i in range(0, len(present), 64):
            yield pa.record_batch({"part": pa.array(present[i:i + 64], pa.int32()),
                                   "packed": pa.array(packed[i:i + 64], pa.binary())})


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_runs, n_nodes = struct.unpack_from("<qq", packed)
    return np.frombuffer(packed, RUN, n_runs, 16), np.frombuffer(packed, "<u8", n_nodes, 16 + n_runs * RUN.itemsize)


def _repeats(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges covered by repeats, part by part."""
    part, held = None, []

    def ranges() -> pa.RecordBatch:
        runs, node = np.concatenate([r for r, _ in held]), np.concatenate([n for _, n in held])
        sent, known = runs[runs["sends"]], runs[~runs["sends"]]
        order = np.argsort(node)
        same = node[order[1:]] == node[order[:-1]]
        repeated = np.zeros(len(node) + 2, bool)  # with a gap at either end
        repeated[order[1:][same] + 1] = repeated[order[:-1][same] + 1] = True
        first = np.cumsum(sent["n"]) - sent["n"]
        opens = np.zeros(len(node) + 2, bool)
        opens[first + 1] = True
        begin = np.flatnonzero(repeated[1:-1] & (~repeated[:-2] | opens[1:-1]))
        end = np.flatnonzero(repeated[1:-1] & (~repeated[2:] | np.r_[opens[2:-1], True]))
        run = np.searchsorted(first, begin, "right") - 1
        start = sent["at"][run] + (begin - first[run])
        return pa.record_batch({
            "key": pa.array(np.r_[sent["doc"][run], known["doc"]]),
            "start": pa.array(np.r_[start, known["at"]].astype(np.int32)),
            "stop": pa.array(np.r_[start + (end - begin) + span, known["at"] + known["n"] + span - 1].astype(np.int32))})

    for batch in batches:
        for p, packed in zip(batch.column("part").to_pylist(), batch.column("packed").to_pylist(), strict=True):
            if p != part and held:
                yield ranges()
                held = []
            part = p
            held.append(_unpack(packed))
    if held:
        yield ranges()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words outside the ranges, joined by one space."""
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist(),
                                strict=True):
            words = (text or b"").split()  # bytes split at the six ASCII spaces only
            kept, at = [], 0
            for r in sorted((r["start"], r["stop"]) for r in ranges or []):
                kept += words[at:r[0]]
                at = max(at, r[1])
            kept += words[at:]
            texts.append(b" ".join(kept))
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()),
                               "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, span: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes when it lies in a run of ``span`` successive words of its text that
    also starts anywhere else, in the same text included. All occurrences go, judged on
    the texts as they came. A null text has no words; repeated rows are each other's copies.

    ``spark.sql.shuffle.partitions`` sets the number of parts; each must fit in one task.
    Equal runs are merged before they are sent, and suffixes around a frequent line are split further, so neither
    passages nor lines in very many documents pile up. For that, suffixes are counted first.
    """
    if span < PREFIX:
        raise ValueError(f"span must be at least {PREFIX}")
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                      F.xxhash64(F.col(doc_id), F.col(text)).alias("key"))
    crowded = _crowded(own.select("key", "text"), span, parts)
    ranges = (own.select("key", "text")
              .mapInArrow(lambda b: _suffixes(span, parts, crowded, b), "part int, packed binary")
              .repartition(parts, "part").sortWithinPartitions("part")
              .mapInArrow(lambda b: _repeats(span, b), "key bigint, start int, stop int"))
    covered = cut_lineage(ranges.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")),
                          "repeats")
    return (own.join(covered, "key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_cut_out, own.select("doc_id").schema.add("n_words", "long").add("n_removed", "long")
                        .add("kept_text", "string")))
