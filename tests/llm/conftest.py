"""Small invented corpora shared by the tests."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, kept string"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented documents with copies, edits, shared passages, nulls, blanks, repeated rows and clashing columns."""
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([3, 30, 120, 400])) for _ in range(60)]
    shared = prose(rng, 60)
    for i in range(12):  # one text with ever more changed words
        words = texts[2].split() + prose(random.Random(1), 200).split()
        for _ in range(i):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[5]] * 5 + [f"{prose(rng, 20)} {shared}\n{prose(rng, 20)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "ONE", "two words", "😀 über\x0bé " * 40, prose(rng, 9000)]
    rows = [(i, t, "en", f"s{i % 5}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5], DOCS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)
