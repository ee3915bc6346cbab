"""Fingerprints of words and word sequences for whole Arrow batches of texts, with numpy.

Everything is 64-bit arithmetic that wraps around. A sequence's fingerprint is a
polynomial over its parts, taken from running sums, and then mixed. Equal
sequences have equal fingerprints; different ones agree by chance once in about
2^60 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pointsmith.session import ship_by_value

ship_by_value(__name__)

SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd base and of its inverse, extended as longer inputs come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


class Words:
    """Words of a run of texts: fingerprints ``h``, byte ranges, and ``first`` word of each text (one more at the end)."""

    def __init__(self, h: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, data: np.ndarray,
                 offsets: np.ndarray) -> None:
        self.h, self.start, self.end, self.first, self.data, self.offsets = h, start, end, first, data, offsets


class Tokenizer:
    """Cuts texts into words; ``lower`` lower-cases A-Z, ``strip`` treats ASCII punctuation as space."""

    def __init__(self, lower: bool = False, strip: bool = False) -> None:
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[65:91] += 32
        self.inside = np.ones(256, bool)
        self.inside[list(SPACES + PUNCTUATION * strip)] = False
        self.value = mix(fold.astype(np.uint64) + np.uint64(1))
        self.bytes, self.words = Powers(), Powers()

    def chunks(self, texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
        """Runs of texts of up to ``limit`` bytes, or one longer text: first and last index (exclusive) and words."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        a = 0
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
            yield a, b, self.cut(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            a = b

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.inside[data]
        border = np.zeros(n + 1, bool)
        border[offsets] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
        up, down = self.bytes.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * up[:n], out=total[1:])
        h = mix((total[end] - total[start]) * down[start])
        return Words(h, start, end, np.searchsorted(start, offsets), data, offsets)

    def windows(self, h: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of all runs of ``n`` successive values of ``h``; the caller skips those across texts."""
        if len(h) < n:
            return np.zeros(0, np.uint64)
        up, down = self.words.upto(len(h) + 1)
        total = np.zeros(len(h) + 1, np.uint64)
        np.cumsum(h * up[:len(h)], out=total[1:])
        return mix((total[n:] - total[:-n]) * down[:len(h) - n + 1] + np.uint64(n))


def shingle_sets(tokenizer: Tokenizer, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, sorted, end to end, and where each text's begin (one more at the end).

    A text of fewer words has its whole word sequence as its only shingle, and one
    without words has none.
    """
    w, sets = tokenizer.windows(words.h, n), []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(w[a:b - n + 1]))
        else:
            sets.append(tokenizer.windows(words.h[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64))
    first = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=first[1:])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), first
