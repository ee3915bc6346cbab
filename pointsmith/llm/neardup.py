"""Near duplicates by an LSH forest over MinHash signatures.

A signature holds minima of the document's hashed shingles. Every tree of the forest
sorts all signatures, each starting with other values, so that documents with a
common prefix lie side by side. A region shares a prefix of fixed length; in crowded
ones, all documents are compared, not only near ones. Neighbours that look alike tie
documents into loose groups. Within a group, every link is then decided on the full shingle
sets, so the estimates only say where to look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.graph import components
from pointsmith.llm.wordhash import Tokenizer, mix, shingle_sets
from pointsmith.llm.words import unused_name
from pointsmith.operators.limits import bounded_broadcast
from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

VALUES = 64         # minima in a signature, two bytes each
TREES = 12
PREFIX = 2          # values that neighbours share at least
REACH = 24          # how far along a sorted order every document looks before connected sets are told apart
PAIRS_AT_ONCE = 1 << 22
MARGIN = 0.2        # neighbours tie when their estimated similarity is above the threshold less this margin
GROUP_DOCS, GROUP_SHINGLES = 2048, 4_000_000  # most that one task compares at once; larger groups go in blocks


def _sign(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, set fingerprint and signature of each document."""
    cutter = Tokenizer(lower=True)
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for a, b, words in cutter.chunks(batch.column("text")):
            sets, first = shingle_sets(cutter, words, n)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            begin = first[:-1][full]
            sig = np.zeros((b - a, VALUES), ">u2")
            keys = np.zeros((b - a, 2), np.uint64)
            if len(full):
                for j, f in enumerate(factors):
                    low = np.minimum.reduceat((sets * f) >> np.uint64(16), begin)
                    sig[full, j] = (mix(low) & np.uint64(0xFFFF)).astype(np.uint16)
                keys[full, 0] = np.add.reduceat(sets, begin)
                keys[full, 1] = np.add.reduceat(mix(sets), begin)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(a, b - a), "n_shingles": pa.array(sizes, pa.int64()),
                "k1": pa.array(keys[:, 0].astype(np.int64)), "k2": pa.array(keys[:, 1].astype(np.int64)),
                "sig": pa.array([r.tobytes() for r in sig], pa.binary())})


def _neighbours(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties of alike signatures within each tree's regions: successive rows that share ``PREFIX`` values."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # the rows of the region still open

    def ties(ids: np.ndarray, sig: np.ndarray, region: np.ndarray) -> pa.RecordBatch:
        # One tie per document holds a connected set together.
        a, b = _stars(_alike_in_regions(ids, sig, region, least))
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        if not len(batch):
            continue
        sig = np.frombuffer(b"".join(batch.column("order").to_pylist()), np.uint16).reshape(len(batch), VALUES)
        region = np.column_stack([batch.column("tree").to_numpy(zero_copy_only=False), sig[:, :PREFIX]])
        ids = batch.column("rep").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((region[1:] != region[:-1]).any(1)) + 1
        if held and (held[-1][2][-1] != region[0]).any():
            changes = np.r_[0, changes]
        if len(changes):
            last = changes[-1]
            held.append((ids[:last], sig[:last], region[:last]))
            yield ties(*map(np.concatenate, zip(*held, strict=True)))
            held = []
            ids, sig, region = ids[last:], sig[last:], region[last:]
        held.append((ids, sig, region))
    if held:
        yield ties(*map(np.concatenate, zip(*held, strict=True)))


def _alike_in_regions(ids: np.ndarray, sig: np.ndarray, region: np.ndarray, least: float) -> np.ndarray:
    """Pairs that connect every two rows of a region whose estimated similarity is at least ``least``.

    Near rows are compared first. In a region that reaches further, the rows outside its
    largest connected set are then compared with all others, so no tie is left out and a large
    group of copies costs little more than its length.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    for lag in range(1, REACH + 1):
        b = np.arange(lag, len(ids))
        b = b[(region[b] == region[b - lag]).all(1)]
        if not len(b):
            break
        b = b[(sig[b] == sig[b - lag]).mean(1) >= least]
        pairs.append(np.stack([ids[b - lag], ids[b]]))
    first = np.r_[0, np.flatnonzero((region[1:] != region[:-1]).any(1)) + 1, len(ids)]
    large = np.flatnonzero(np.diff(first) > REACH + 1)
    if len(large):
        leaf, top = _stars(np.concatenate(pairs, 1))
        for r in large.tolist():
            own, rows = ids[first[r]:first[r + 1]], np.ascontiguousarray(sig[first[r]:first[r + 1]].T)
            root = own.copy()
            if len(leaf):
                at = np.minimum(np.searchsorted(leaf, own), len(leaf) - 1)
                root = np.where(leaf[at] == own, top[at], own)
            _, which, count = np.unique(root, return_inverse=True, return_counts=True)
            others = np.flatnonzero(which != count.argmax())
            step = max(1, PAIRS_AT_ONCE // len(own))
            for at in range(0, len(others), step):
                some = others[at:at + step]
                equal = np.zeros((len(some), len(own)), np.uint8)
                for value in rows:
                    equal += value[some, None] == value
                i, j = np.nonzero((equal >= least * VALUES) & (which[some, None] != which))
                pairs.append(np.stack([own[some[i]], own[j]]))
    return np.concatenate(pairs, 1)


def _stars(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of ``pairs`` but the smallest of each connected set, and that smallest one."""
    nodes, flat = np.unique(pairs, return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in flat.reshape(2, -1).T.tolist():
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    top = np.array([root(x) for x in range(len(nodes))], np.int64)
    leaf = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[leaf], nodes[top[leaf]]


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """All index pairs whose sets have a similarity of at least ``percent`` / 100."""
    size = np.array([len(s) for s in sets], np.int64)
    if len(sets) <= 12:
        return np.array([(i, j) for j in range(len(sets)) for i in range(j)
                         if 100 * min(size[i], size[j]) >= percent * max(size[i], size[j])
                         and _alike(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), size[i], size[j], percent)],
                        np.int64).reshape(-1, 2).T
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, slab = np.zeros((len(sets), len(sets)), np.float32), 2048
    for c in range(0, int(column[-1]) + 1 if len(column) else 0, slab):
        a, b = np.searchsorted(column, [c, c + slab])
        held = np.zeros((len(sets), slab), np.float32)
        held[row[a:b], column[a:b] - c] = 1
        common += held @ held.T
    i, j = np.nonzero(np.triu(common, 1))
    alike = _alike(common[i, j].astype(np.int64), size[i], size[j], percent)
    return np.stack([i[alike], j[alike]])


def _alike(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def _verify(n: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links on full shingle sets within each group; groups come one after another."""
    cutter = Tokenizer(lower=True)
    key, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = _linked(sets, percent) if len(sets) > 1 else np.zeros((2, 0), np.int64)
        a, b = _stars(np.array(ids, np.int64)[found]) if found.size else (found[0], found[1])
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        groups = list(zip(batch.column("root").to_pylist(), batch.column("block").to_pylist(), strict=True))
        docs = batch.column("doc_id").to_pylist()
        for a, _, words in cutter.chunks(batch.column("text")):
            flat, first = shingle_sets(cutter, words, n)
            for i in range(len(first) - 1):
                if groups[a + i] != key:
                    yield links()
                    key, ids, sets = groups[a + i], [], []
                ids.append(docs[a + i])
                sets.append(flat[first[i]:first[i + 1]].copy())
    yield links()


def _blocks(loose: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of loose groups with the ``block`` pairs they are compared in: one, unless the group is too large."""
    roots = loose.select(F.col("root").alias("node"), "root").distinct()
    members = cut_lineage(loose.unionByName(roots).join(sizes, F.col("node") == F.col("rep")).drop("rep"), "members")
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_DOCS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES))
    counts = members.groupBy("root").agg(parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.concat_ws(
        "-", F.least(i, own).cast("string"), F.greatest(i, own).cast("string")))
    return members.join(counts, "root").select("node", "root", F.explode(others).alias("block"))


def groups(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked when the distinct ``n``-word shingles of their whole
    lower-cased texts have a similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable over links. Texts without words
    have 0 shingles and stay alone, as do rows without an id. Rows repeated under one id
    belong together.

    Equal sets are one point of the forest, so exact copies cost nothing further. A
    loose group larger than one task can compare is split into blocks, and each pair of
    blocks is compared.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(own.mapInArrow(
        lambda b: _sign(n, b), "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, sig binary"), "signatures")
    points = cut_lineage(signed.filter("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2", "n_shingles").agg(
        F.min(F.struct("doc_id", "sig")).alias("r")).select(
        "k1", "k2", "n_shingles", F.col("r.doc_id").alias("rep"), F.col("r.sig").alias("sig")), "points")

    step = 2 * (VALUES // TREES)
    orders = F.array(*(F.struct(F.lit(t).alias("tree"), F.concat(
        F.expr(f"substring(sig, {t * step + 1})"), F.expr(f"substring(sig, 1, {t * step})")).alias("order"))
        for t in range(TREES)))
    forest = points.select("rep", F.inline(orders))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = (forest.repartitionByRange(parts, "tree", "order").sortWithinPartitions("tree", "order")
            .mapInArrow(lambda b: _neighbours(percent / 100 - MARGIN, b), "a bigint, b bigint"))

    members = cut_lineage(_blocks(components(ties), points.select("rep", "n_shingles")), "blocks")
    texts = own.join(bounded_broadcast(members), F.col("doc_id") == F.col("node"))
    links = (texts.select("root", "block", "doc_id", "text").repartition(parts, "root", "block")
             .sortWithinPartitions("root", "block").mapInArrow(lambda b: _verify(n, percent, b), "a bigint, b bigint"))
    linked = components(links)

    placed = points.join(linked, F.col("rep") == F.col("node"), "left").select(
        "k1", "k2", F.col("n_shingles").alias("_n"), F.coalesce("root", "rep").alias("component_id"))
    return (signed.drop("sig").join(placed, (signed.k1 == placed.k1) & (signed.k2 == placed.k2)
                                    & (signed.n_shingles == placed._n), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps the one with the smallest id.

    Of rows repeated under one id, the one with the smallest hash of its columns stays, so reruns agree. Rows
    without an id all stay.
    """
    name = unused_name(docs, "stays")
    kept = groups(docs, n, percent, text, doc_id).filter("doc_id = component_id").select(
        F.col("doc_id").alias(name)).distinct()
    kept = cut_lineage(kept, "kept")
    stays = docs.join(kept, F.col(doc_id).cast("bigint") == F.col(name), "left_semi")
    whole = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)))
    first = stays.groupBy(F.col(doc_id).alias("id")).agg(F.min_by(whole, F.xxhash64(whole)).alias("row"))
    named = first.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)))
    return named.unionByName(docs.filter(F.col(doc_id).isNull()))
