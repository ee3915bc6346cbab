"""Grades texts by a model that learns from labelled ones: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.llm import boosting
from pointsmith.llm.boosting import Model, predict
from pointsmith.llm.wordhash import Tokenizer, Words, mix
from pointsmith.session import ship_by_value

ship_by_value(__name__)

# Labelled rows that the model learns from at most. They are chosen by a hash of their id.
TRAINING_ROWS = 50_000
GOOD = 0.7
# Bytes counted together. What is in none of them (controls, for instance) counts as other.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:", b"!?", b"#$%&*",
           b"|", b"<>{}[]()=/\\_~^`+@", b"\"'-", bytes(range(0x80, 0x100))]
WINDOW = 4


def statistics(cutter: Tokenizer, words: Words) -> np.ndarray:
    """One row of statistics for each text; all are 0 for an empty one. None depends on the texts around it."""
    docs = len(words.offsets) - 1
    kind = np.full(256, len(CLASSES))
    for i, own in enumerate(CLASSES):
        kind[list(own)] = i
    size = np.diff(words.offsets)
    total = np.bincount(np.repeat(np.arange(docs), size) * (len(CLASSES) + 1) + kind[words.data],
                        minlength=docs * (len(CLASSES) + 1)).reshape(docs, -1)
    n = np.diff(words.first)
    of = np.repeat(np.arange(docs), n)
    length = words.end - words.start

    def count(on: np.ndarray) -> np.ndarray:
        return np.bincount(of[:len(on)], on, docs)

    def again(keys: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """How many of the keys stand in their text before."""
        keys = mix(keys ^ mix(of[:len(keys)].astype(np.uint64)))
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        return count(~first & whole)

    near = np.zeros(len(of), bool)
    near[1:] = (words.h[1:] == words.h[:-1]) & (of[1:] == of[:-1])
    windows = cutter.windows(words.h, WINDOW)
    inside = of[:len(windows)] == of[len(of) - len(windows):] if len(windows) else np.zeros(0, bool)
    mean = count(length) / np.maximum(n, 1)
    per_word = [count(near), again(words.h, np.ones(len(of), bool)), again(windows, inside), count(length > 14), count(length < 3),
                total[:, 8], total[:, 9], total[:, 7], total[:, 5], total[:, 4]]
    spread = np.sqrt(np.maximum(count(length * length) / np.maximum(n, 1) - mean ** 2, 0))
    return np.column_stack([total / np.maximum(size, 1)[:, None], np.column_stack(per_word) / np.maximum(n, 1)[:, None],
                            mean, spread, np.log1p(n)])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = Tokenizer()
    for batch in batches:
        for a, b, words in cutter.chunks(batch.column("text")):
            x = statistics(cutter, words)
            yield pa.record_batch({"doc_id": batch.column("doc_id")[a:b], "quality": batch.column("quality")[a:b],
                                   "x": pa.array(list(x), pa.list_(pa.float64()))})


def _graded(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = Tokenizer()
    for batch in batches:
        for a, b, words in cutter.chunks(batch.column("text")):
            score = predict(Model(*model.value), statistics(cutter, words))
            yield pa.record_batch({"doc_id": batch.column("doc_id")[a:b], "score": pa.array(score)})


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id; the model learns nothing from their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _id(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model of ``labels.quality``, from at most ``rows`` labelled documents that are not held out.

    Only the labels' ids are sent to the documents, and only statistics come back.
    """
    order = F.xxhash64("doc_id")
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", "quality").distinct().orderBy(order, "doc_id", "quality").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .mapInArrow(_described, f"{_id(docs)}, quality int, x array<double>")
             .orderBy(order, "doc_id", "quality", "x").limit(rows).toArrow())
    x = np.array(found["x"].to_pylist(), float, ndmin=2)
    return boosting.fit(x, found["quality"].to_numpy().astype(float))


def grade(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1; higher is better) and ``predicted`` of every row of ``docs``.

    A null text counts as an empty one, which the model grades like any other. Repeated rows get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rows = docs.select("doc_id", "text").mapInArrow(lambda b: _graded(sent, b), f"{_id(docs)}, score double")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= GOOD).cast("int").alias("predicted"))
