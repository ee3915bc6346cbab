"""Filter interactions against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from pointsmith.llm import audit
from pointsmith.llm.words import SPACES


def failed(text):
    """Names of the text filters that a text fails."""
    words = [w for w in re.split(SPACES, text) if w]
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text)}
    return {name for name, hit in checks.items() if hit}


def applied(docs, labels):
    first = {}
    for doc_id, _, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    docs = [(lang or "", failed(text or "") | ({"E"} if doc_id > first[text or ""] else set()), *labels.get(doc_id, (0, 0)))
            for doc_id, lang, text in docs]
    rows = []
    for part in {d[0] for d in docs}:
        own, shapley, steps = [d for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in d[1] for d in own) - len(gone),
                              sum(d[1] == {name} for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone)))
        rows += [s + (shapley[s[1][s[2] - 1]],) for s in steps]
    return sorted(rows)


def test_every_order_equals_filters_applied_in_turn(spark, corpus):
    loud = "SOME WORDS " * 60
    more = spark.createDataFrame([(901, loud, "fr"), (900, loud, "en"), (902, loud, None), (903, "a $ b " * 50, ""), (904, None, "fr")],
                                 "doc_id bigint, text string, lang string")
    docs = corpus.unionByName(more, allowMissingColumns=True)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 1000, 2)}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id bigint, quality int, toxic int")
    got = sorted(map(tuple, audit.interactions(docs, table).collect()))
    assert got == applied([(r.doc_id, r.lang, r.text) for r in docs.collect()], labels)


def test_rows_without_an_id_come_after_the_others(spark, empty):
    docs = spark.createDataFrame([(None, "same", "x"), (5, "same", "x"), (None, "lone", "x"), (None, "lone", "x")],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1), (5, None, 1)], "doc_id bigint, quality int, toxic int")
    first = {r.fails: (r.n, r.good, r.toxic) for r in audit.failures(docs, labels).collect()}
    assert first == {1: (3, 0, 1), 17: (1, 0, 0)}
    assert audit.interactions(empty, labels).collect() == []
