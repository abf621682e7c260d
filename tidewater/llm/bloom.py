"""A blocked Bloom filter over 64-bit keys.

Each key sets four bits within one block of 512, so that a test touches one
cache line.  The filter has a fixed greatest size; beyond it false positives
rise, and the exact join that follows each use removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

# Greatest number of 512-bit blocks: 64 MB.
MAX_BLOCKS = 1 << 20
_WORDS = 8


def _bits(key: Column, blocks: int) -> list[Column]:
    """The word and the bit in it, for each of the four bits that a key sets."""
    out = []
    for i in range(4):
        part = F.shiftrightunsigned(key, 20 + 9 * i)
        word = F.pmod(key, F.lit(blocks)) * _WORDS + F.pmod(part, F.lit(_WORDS))
        out.append(F.struct(word.alias("word"), F.pmod(F.shiftrightunsigned(part, 3), F.lit(64)).cast("int").alias("bit")))
    return out


def bloom_words(keys: DataFrame) -> np.ndarray:
    """The filter of the column ``key``, sized for 16 bits a key up to ``MAX_BLOCKS``."""
    blocks, held = 1 << 10, keys.count()
    while blocks * 32 < held and blocks < MAX_BLOCKS:
        blocks *= 2
    used = (
        keys.select(F.explode(F.array(*_bits(F.col("key"), blocks))).alias("b"))
        .groupBy("b.word")
        .agg(F.expr("bit_or(shiftleft(1L, b.bit))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(blocks * _WORDS, np.int64)
    words[used["word"].to_numpy()] = used["bits"].to_numpy()
    return words.view(np.uint64)


def maybe_contains(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never false for one that is."""
    keys = keys.astype(np.int64)
    home, raw, out = (keys % (len(words) // _WORDS)) * _WORDS, keys.view(np.uint64), np.ones(len(keys), bool)
    for i in range(4):
        part = raw >> np.uint64(20 + 9 * i)
        word = words[home + (part % np.uint64(_WORDS)).astype(np.int64)]
        out &= (word >> ((part >> np.uint64(3)) % np.uint64(64))) & np.uint64(1) == 1
    return out
