"""Tries over integer symbols, packed into two arrays, that numpy walks from many positions at once.

A state's child by symbol ``c`` is state ``base[state] + c``, if that one's ``parent`` is the state.
"""

from __future__ import annotations

import numpy as np

from pointsmith.session import ship_by_value

ship_by_value(__name__)

ROOT, FREE = 0, -1
# Slots looked at together when children are placed, and symbols checked before the misfits among them are dropped.
LOOK, CHECK = 4096, 8


class Trie:
    """``symbols`` are the sorted 64-bit keys; key ``i`` has symbol ``i + 1``, and 0 stands for any other key."""

    def __init__(self, base: np.ndarray, parent: np.ndarray, accepts: np.ndarray, symbols: np.ndarray) -> None:
        self.base, self.parent, self.accepts, self.symbols = base, parent, accepts, symbols

    def encode(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.symbols, keys), len(self.symbols) - 1)
        return np.where(self.symbols[at] == keys, at + 1, 0)

    def visits(self, keys: np.ndarray, depth: int, at: np.ndarray | None = None, n: np.ndarray | None = None) -> np.ndarray:
        """How often walks of two to ``depth`` keys reach each state: from every position, or ``n`` times from those in ``at``."""
        symbol = np.r_[self.encode(keys), np.zeros(depth, np.int64)]
        at = np.arange(len(keys)) if at is None else at
        n = np.ones(len(at), np.int64) if n is None else n
        state, reached = symbol[at], np.zeros(len(self.base), np.int64)
        on = (state > 0) & (self.parent[state] == ROOT)
        at, state, n = at[on], state[on], n[on]
        for _ in range(1, depth):
            at = at + 1
            after = self.base[state] + symbol[at]
            on = (symbol[at] > 0) & (self.parent[after] == state)
            at, state, n = at[on], after[on], n[on]
            np.add.at(reached, state, n)
        return reached

    def spell(self, states: np.ndarray, depth: int) -> np.ndarray:
        """The keys on the way to each state, one row each, filled up with 0."""
        keys = np.zeros((len(states), depth), np.uint64)
        now = states
        while (inner := now != ROOT).any():
            up = np.where(inner, self.parent[now], ROOT)
            symbol = np.where(inner, now - self.base[up], 0)
            keys = np.where(inner[:, None], np.c_[self.symbols[symbol - 1], keys[:, :-1]], keys)
            now = up
        return keys


def build(sequences: np.ndarray) -> Trie:
    """A trie of distinct sequences of keys: one row each, filled up with 0 at its end."""
    symbols = np.unique(sequences[sequences > 0])
    rows = np.searchsorted(symbols, sequences) + (sequences > 0)
    rows = rows[np.lexsort(rows.T[::-1])].astype(np.int64)
    # Nodes by level: a node is a run of rows with one prefix.
    node, parents, labels, count = np.zeros(len(rows), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    last = np.zeros(len(rows), np.int64)
    for column in rows.T:
        on = np.flatnonzero(column > 0)
        pair = np.c_[node[on], column[on]]
        new = np.r_[True, (pair[1:] != pair[:-1]).any(1)] if len(on) else np.zeros(0, bool)
        parents.append(pair[new, 0])
        labels.append(pair[new, 1])
        node[on] = count + np.cumsum(new) - 1
        last[on] = node[on]
        count += int(new.sum())
    parent, label = np.concatenate(parents), np.concatenate(labels)  # of node i + 1
    by_parent = np.argsort(parent, kind="stable")
    kids, first = label[by_parent], np.searchsorted(parent[by_parent], np.arange(count + 1))
    bases = _place(kids, first, len(symbols))
    state = np.zeros(count, np.int64)
    level = np.cumsum([1, *map(len, parents[1:])])
    for a, b in zip(level[:-1], level[1:], strict=True):
        state[a:b] = bases[parent[a - 1:b - 1]] + label[a - 1:b - 1]
    size = int(max(bases.max() + len(symbols), state.max())) + 1
    base, up, accepts = np.zeros(size, np.int32), np.full(size, FREE, np.int32), np.zeros(size, bool)
    base[state], up[state[1:]], accepts[state[last]] = bases, state[parent], True
    return Trie(base, up, accepts, symbols)


def _place(kids: np.ndarray, first: np.ndarray, n_symbols: int) -> np.ndarray:
    """For each node a base from which all its children fall into slots of their own, crowded nodes first."""
    size = np.diff(first)
    bases = np.zeros(len(size), np.int64)
    taken = np.zeros(2 * (n_symbols + LOOK) + len(kids), bool)
    taken[:n_symbols + 1] = True  # the root's children
    low = at = n_symbols + 1
    number = 0  # of the last node's children
    inner = np.flatnonzero(size[1:]) + 1
    for node in inner[size[inner] > 1][np.argsort(-size[inner][size[inner] > 1], kind="stable")]:
        own = kids[first[node]:first[node + 1]]
        if len(own) < number:  # as many children as before go on where those found room
            at = low
        number, look = len(own), min(LOOK, 64 * len(own))
        while True:
            if len(taken) < at + LOOK + n_symbols + 1:
                taken = np.r_[taken, np.zeros(len(taken), bool)]
            fits = at + np.flatnonzero(~taken[at:at + look]) - own[0]
            for k in range(0, len(own), CHECK):
                fits = fits[~taken[fits[:, None] + own[k:k + CHECK]].any(1)]
            if len(fits):
                break
            at += look
        bases[node] = fits[0]
        taken[fits[0] + own] = True
    single = inner[size[inner] == 1]
    free = np.flatnonzero(~taken[n_symbols + 1:])[:len(single)] + n_symbols + 1
    free = np.r_[free, len(taken) + np.arange(len(single) - len(free))]
    bases[single] = free - kids[first[single]]
    return bases
