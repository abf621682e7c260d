"""Columnar text handling inside Arrow tasks.

A block is a run of whole texts laid end to end as one byte array with the
offsets of each text.  Word boundaries and hashes are computed for all its
texts at once; a block is cut by bytes, so memory does not follow the number
of rows that Spark puts in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
# Hashing takes some 40 bytes of memory for each byte of text at once.
_HASHED_BYTES = 128 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Block:
    """Texts ``i`` in ``data[offsets[i]:offsets[i + 1]]``, with their rows."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each value's offsets; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``max_bytes`` (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield Block(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with the letters A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are not white space."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    ends_here = solid.copy()
    ends_here[:-1] &= ~solid[1:]
    ends_here[inner - 1] = solid[inner - 1]
    ends = np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x * _MULTIPLIER
    x ^= x >> np.uint64(32)
    x *= _SECOND
    x ^= x >> np.uint64(29)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bytes: int = _HASHED_BYTES) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans ascend without overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + max_bytes, side="right")), first + 1)
        lengths = ends[first:last] - starts[first:last]
        heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        codes = data[np.repeat(starts[first:last], lengths) + place].astype(np.uint64)
        codes += (place.astype(np.uint64) + np.uint64(1)) << np.uint64(8)
        out[first:last] = mix(np.add.reduceat(mix(codes), heads))
        first = last
    return out


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    Words are compared with A-Z in lower case.  A text with fewer words has
    its whole word sequence as the only shingle; one without words has none.
    """
    data = lower(block.data)
    starts, ends, owner = word_bounds(data, block.offsets)
    words = span_hashes(data, starts, ends)
    cuts = np.searchsorted(owner, np.arange(len(block) + 1))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * _MULTIPLIER + words[k : k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            short = np.array([b - a], np.uint64)
            for w in words[a:b]:
                short = short * _MULTIPLIER + w
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
