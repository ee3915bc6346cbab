"""Secret scans: listed patterns, and strings that pass for random under a battery of tests.

A long string with letters and digits is read in the narrowest encoding that has all its characters.
Three tests ask whether they could be independent, even draws from it: chi-squared over
eight equal parts of the alphabet, runs above and below its middle, and the correlation of successive
characters. Names, slugs and paths fail at least one. What the battery cannot
tell from random is reported as a secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.session import cut_lineage, ship_by_value

ship_by_value(__name__)

KINDS = ["assign", "access", "hex", "random"]
WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{12,}"), re.compile("[0-9a-f]{32,}")

SHORTEST = 24  # the tests have little power below this length
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", LOWER + "234567", UPPER + DIGITS, LOWER + DIGITS,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
             UPPER + LOWER + DIGITS + "+/-_"]

# Share of truly random strings among those discarded as structured.
LOST = 0.01
CLASSES, BINS = 8, 64  # length classes, and steps of -2 log2 p, in which p-values are counted


def p_value(text: str) -> float:
    """Chance that even, independent draws from the string's encoding look as uneven as it does."""
    alphabet = next(e for e in ENCODINGS if set(text) <= set(e))
    place, n, size = {c: i for i, c in enumerate(alphabet)}, len(text), len(alphabet)
    x = np.array([place[c] for c in text], float)
    part = (np.arange(size) * 8 // size)
    expected = np.bincount(part, minlength=8) * n / size
    chi = float(((np.bincount(part[x.astype(int)], minlength=8) - expected) ** 2 / expected).sum())
    # Wilson and Hilferty: the cube root of chi-squared over its 7 degrees of freedom is nearly normal.
    tails = [0.5 * math.erfc(((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63) / math.sqrt(2))]
    high = x >= size / 2
    a = int(high.sum())
    b = n - a
    if a and b:
        runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
        spread = max(2 * a * b * (2 * a * b - n) / (n * n * (n - 1)), 1e-9)
        tails.append(math.erfc(abs(runs - mean) / math.sqrt(2 * spread)))
    else:
        tails.append(0.5 ** (n - 1))
    centred = x - x.mean()
    energy = float((centred ** 2).sum())
    r = float((centred[1:] * centred[:-1]).sum()) / energy if energy else 1.0
    tails.append(math.erfc(abs(r + 1 / n) * math.sqrt(n / 2)))
    return min(1.0, len(tails) * min(tails))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the listed patterns."""
    spans, low = [], text.lower()
    if any(w in low for w in WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    tried = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length_class", pa.int32()), ("bin", pa.int32())])
    for batch in batches:
        spans, candidates = [], []
        for text in batch.column("text").to_pylist():
            text, found, more = text or "", [], []
            # Every pattern but an assignment is one long run without spaces.
            long = any(len(w) >= 16 for w in text.split())
            if long or "=" in text or ":" in text:
                found = base_spans(text)
            for m in CANDIDATE.finditer(text) if long else ():
                s = m[0]
                if (re.search("[0-9]", s) and re.search("[A-Za-z]", s)
                        and not any(a < m.end() and m.start() < b for a, _, b in found)):
                    p = p_value(s)
                    more.append({"start": m.start(), "end": m.end(),
                                 "length_class": min(CLASSES - 1, (len(s) - SHORTEST) // 8),
                                 "bin": min(BINS - 1, int(-2 * math.log2(max(p, 1e-300))))})
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            candidates.append(more)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(span)),
                               "candidates": pa.array(candidates, pa.list_(tried))})


def structured_from(counts: dict[tuple[int, int], int], lost: float = LOST) -> list[int]:
    """Per length class, the first bin whose strings are discarded (Benjamini and Hochberg's rule on counted p-values).

    Longer strings give the tests more power, so each class is judged among its own.
    """
    bars = []
    for c in range(CLASSES):
        total = sum(n for (k, _), n in counts.items() if k == c)
        below, bar = 0, BINS
        for b in range(BINS - 1, -1, -1):
            below += counts.get((c, b), 0)
            if below and total * 2.0 ** (-b / 2) / below <= lost:
                bar = b
        bars.append(bar)
    return bars


def find(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end in code points, end exclusive) of every row of ``docs``.

    Kinds count through ``KINDS``. Null and empty texts have no spans, and repeated
    rows have equal ones. The texts are read once. Of the p-values, only counts in a table of
    fixed size reach the driver.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spans = "array<struct<start:int,kind:int,end:int>>"
    scanned = cut_lineage(own.mapInArrow(
        _scan, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, spans {spans}, "
               "candidates array<struct<start:int,end:int,length_class:int,bin:int>>"), "secrets")
    counts = {(r["length_class"], r["bin"]): r["n"] for r in scanned.select(F.inline("candidates")).groupBy(
        "length_class", "bin").agg(F.count(F.lit(1)).alias("n")).collect()}
    bars = F.array(*map(F.lit, structured_from(counts)))
    random = F.transform(F.filter("candidates", lambda c: c["bin"] < F.get(bars, c["length_class"])), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["end"].alias("end")))
    return scanned.select("doc_id", F.sort_array(F.concat("spans", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in order."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
