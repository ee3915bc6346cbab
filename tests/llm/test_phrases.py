"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from pointsmith.llm import phrases, trie

LOWER = {i: i + 32 for i in range(65, 91)}


def counted(rows):
    """Occurrences of all phrases of up to five words, and of all words, by language."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            found.update((lang, tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    return found, total


def expected(rows, least, top):
    f, total = counted(rows)
    frequent = {p: n for p, n in f.items() if n >= least and len(p[1]) > 1}
    inner = {(lang, p[i:i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
             if n >= f[lang, p[i:i + k]]}
    by_lang = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            score, k = min((1000 * a * total[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            by_lang.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, total[lang], -score) for lang, own in by_lang.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1))


@pytest.fixture(scope="module")
def texts():
    """Invented texts in several languages: marks, line breaks, capitals, tabs, nulls, blanks, repeats and a very long one."""
    rng = np.random.default_rng(5)
    words = ["the", "red", "Fox", "über", "a\xa0b", "x", "of", "　", "end", "😀"]
    gaps = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"]

    def text(n):
        return "".join(words[int(i)] + gaps[int(j)] for i, j in zip(rng.zipf(1.5, n) % 10, rng.integers(0, 9, n), strict=True))

    rows = [(["en", "de", None, "und", "émile"][i % 5], text(int(rng.integers(1, 300)))) for i in range(60)]
    return rows + rows[:7] + [("en", None), (None, ""), ("en", " \n\t"), ("fr", "once"), ("en", text(30_000))]


@pytest.mark.parametrize("least,in_trie", [(5, 1 << 18), (12, 40)])
def test_collocations_equal_plain_counts(spark, texts, monkeypatch, least, in_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_trie)  # 40 makes several tries
    docs = spark.createDataFrame(texts, "lang string, text string")
    got = sorted(map(tuple, phrases.collocations(docs, least=least, top=50).collect()))
    assert len(got) > 50 and got == expected(texts, least, 50)


def test_no_frequent_phrase_gives_no_rows(spark):
    for rows in ([], [("en", "all words differ here")], [(None, None)]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert phrases.collocations(docs, least=2).collect() == []


def test_trie_counts_its_sequences():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    sequences = keys[np.minimum(rng.zipf(1.3, (3000, 5)), 299)]
    sequences[np.arange(5) >= rng.integers(2, 6, 3000)[:, None]] = 0
    sequences = np.unique(sequences, axis=0)
    text = keys[np.minimum(rng.zipf(1.3, 20_000), 299)]
    text[::11] = 0
    own = trie.build(sequences)
    states = np.flatnonzero(own.accepts)
    got = {tuple(k[k > 0].tolist()): n for k, n in zip(own.spell(states, 5), own.visits(text, 5)[states], strict=True)}
    every = Counter(tuple(text[i:i + k].tolist()) for k in range(2, 6) for i in range(len(text) - k + 1))
    assert got == {s: every[s] for s in (tuple(r[r > 0].tolist()) for r in sequences)}


def test_texts_are_read_equally_often_however_many_phrases_are_frequent(spark, texts, monkeypatch):
    docs, written = spark.createDataFrame(texts, "lang string, text string"), []
    cut = phrases.cut_lineage
    monkeypatch.setattr(phrases, "cut_lineage", lambda df, label: written.append(label) or cut(df, label))
    monkeypatch.setattr(phrases, "REMEMBERED", 100)  # tasks send what they have added up several times
    passes = []
    for size in (1 << 18, 40):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
        phrases.frequent_phrases(docs, 5)[0].collect()
        passes.append(written[:])
        written.clear()
    assert passes[0] == passes[1]
    got = sorted(map(tuple, phrases.collocations(docs, least=5, top=50).collect()))
    assert got == expected(texts, 5, 50)


def test_phrases_are_sent_once_from_each_core_however_many_files_there_are(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    sent, rows_of = spark.sparkContext.accumulator(0), phrases._spelled_rows

    def counted_rows(found):
        sent.add(len(found[0]))
        return rows_of(found)

    monkeypatch.setattr(phrases, "_spelled_rows", counted_rows)
    docs = spark.createDataFrame([("en", "one two three four five six seven")] * 40 * cores, "lang string, text string")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1k")  # a task for each file
    try:
        found = phrases.frequent_phrases(docs.repartition(4 * cores), 40 * cores)[0].filter("size(keys) > 1").collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == 6 + 5 + 4 + 3 and {r.n for r in found} == {40 * cores}
    assert 6 <= sent.value <= 6 * cores
