"""Counting phrases of word ids in bounded memory: a burstable trie.

The upper levels of the trie branch on the digits of a phrase's first word id;
its leaves are containers in which the phrases lie by their hash.  A container
that fills up bursts into one per next digit, so a first word with very many
followers ends up in many containers.  When the whole trie reaches its limit, its
fullest subtree leaves as one sorted run; whoever merges the runs adds up what
several of them say about a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidewater.llm.textblocks import mix

# Phrases in a container before it bursts, and in the trie before a subtree leaves.
CONTAINER = 1 << 16
CAPACITY = 1 << 21
_DIGIT = 4
_ID_BITS = np.uint64(24)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _addresses(words: np.ndarray) -> np.ndarray:
    """Where each phrase lies: digits of its first word, then a hash of the rest."""
    rest = np.zeros(len(words), np.uint64)
    for column in words.T[1:]:
        rest = mix(rest * _STEP + column)
    top = np.uint64(64) - _ID_BITS
    return words[:, 0] >> top << top | rest >> _ID_BITS


def _combined(at: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by address, equal phrases added up."""
    order = np.argsort(at, kind="stable")
    at, words, counts = at[order], words[order], counts[order]
    new = np.ones(len(at), bool)
    new[1:] = (words[1:] != words[:-1]).any(1)
    heads = np.flatnonzero(new)
    return at[heads], words[heads], np.add.reduceat(counts, heads) if len(heads) else counts


class Container:
    """Phrases whose address begins with the leading ``bits`` of ``start``."""

    def __init__(self, start: int, bits: int):
        self.start, self.bits = start, bits
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = self.packed = 0

    def add(self, part: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        self.parts.append(part)
        self.held += len(part[0])

    def pack(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [_combined(*(np.concatenate(x) for x in zip(*self.parts)))]
        self.held = self.packed = len(self.parts[0][0])
        return self.parts[0]

    def burst(self) -> list[Container]:
        at, words, counts = self.pack()
        bits = self.bits + _DIGIT
        out = [Container(self.start + (k << (64 - bits)), bits) for k in range(1 << _DIGIT)]
        cuts = [*np.searchsorted(at, np.array([c.start for c in out], np.uint64)), len(at)]
        for c, a, b in zip(out, cuts[:-1], cuts[1:]):
            if b > a:
                c.add((at[a:b].copy(), words[a:b].copy(), counts[a:b].copy()))
                c.packed = b - a
        return out


class PhraseTrie:
    """Feed it phrases with ``add`` and read sorted runs from ``add`` and ``runs``."""

    def __init__(self, capacity: int = CAPACITY, container: int = CONTAINER):
        self.capacity, self.container = capacity, container
        self.leaves = [Container(k << (64 - _DIGIT), _DIGIT) for k in range(1 << _DIGIT)]

    def add(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count the rows of ``words``; yields the runs that had to leave."""
        if not len(words):
            return
        at, words, counts = _combined(_addresses(words), words, np.ones(len(words), np.int64))
        cuts = [*np.searchsorted(at, np.array([c.start for c in self.leaves], np.uint64)), len(at)]
        leaves: list[Container] = []
        for leaf, a, b in zip(self.leaves, cuts[:-1], cuts[1:]):
            if b > a:
                leaf.add((at[a:b].copy(), words[a:b].copy(), counts[a:b].copy()))
                # Packing at twice the packed size keeps its cost in proportion.
                if leaf.held > max(self.container, 2 * leaf.packed):
                    leaf.pack()
            leaves += leaf.burst() if leaf.packed > self.container and leaf.bits + _DIGIT < 64 else [leaf]
        self.leaves = leaves
        while sum(c.held for c in self.leaves) > self.capacity:
            yield self._leave()

    def _leave(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out the fullest subtree below the root as one sorted run."""
        held = np.zeros(1 << _DIGIT, np.int64)
        for c in self.leaves:
            held[c.start >> (64 - _DIGIT)] += c.held
        fullest = int(held.argmax())
        parts, leaves = [], []
        for c in self.leaves:
            if c.start >> (64 - _DIGIT) != fullest:
                leaves.append(c)
            elif c.held:
                parts.append(c.pack()[1:])
        self.leaves = sorted([*leaves, Container(fullest << (64 - _DIGIT), _DIGIT)], key=lambda c: c.start)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Everything still held, subtree by subtree."""
        while any(c.held for c in self.leaves):
            yield self._leave()
