"""The quality model on invented texts: accuracy on documents that it has not learned from, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from pointsmith.llm import boosting, grading
from pointsmith.llm.wordhash import Tokenizer


def invented(n):
    """Half plain sentences, half made-up junk: one word over and over, or symbols after every word."""
    rng, rows = random.Random(3), []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        good = i % 2
        if not good:
            words = [w for w in words[:9] for _ in range(8)] if i % 4 else [w + "###" for w in words]
        rows.append((i, " ".join(words), good))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = invented(1200)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    # Labels of held-out documents are wrong on purpose: the model must not see them.
    labels = spark.createDataFrame([(i, 1 - g if zlib.crc32(str(i).encode()) % 4 == 2 else g, 0) for i, _, g in rows],
                                   "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in grading.grade(docs, grading.train(docs, labels)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    own = [got[i].predicted == good for i, _, good in rows if got[i].held_out]
    assert np.mean(own) > 0.97
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in got.values())


def test_odd_rows_and_empty_tables(spark, corpus, empty):
    some = spark.createDataFrame([(i, i % 2, None) for i in range(40)] + [(None, 1, 1), (3, None, 0)],
                                 "doc_id bigint, quality int, toxic int")
    rows = grading.grade(corpus, grading.train(corpus, some)).collect()
    assert len(rows) == corpus.count() and all(0 <= r.score <= 1 for r in rows)
    scores = {}
    for r in rows:
        assert scores.setdefault(r.doc_id, r.score) == r.score
    assert grading.grade(empty, grading.train(empty, some)).collect() == []
    assert {r.score for r in grading.grade(corpus, grading.train(corpus, some.limit(0))).collect()} == {0.5}


def test_statistics_do_not_depend_on_neighbours():
    import pyarrow as pa
    texts = ["one two two", "", "two two # | x", None, "é" * 40 + " É 9", "a b c d e a b c d e"]
    cutter = Tokenizer()
    together = np.concatenate([grading.statistics(cutter, w) for _, _, w in cutter.chunks(pa.array(texts))])
    alone = np.concatenate([grading.statistics(cutter, w) for t in texts for _, _, w in cutter.chunks(pa.array([t], pa.string()))])
    assert np.allclose(together, alone) and not together[1].any()


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosting.fit(x[:3000], y[:3000], trees=60)
    assert ((boosting.predict(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
