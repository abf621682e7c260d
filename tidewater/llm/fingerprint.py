"""Quartile bucket digests: short fingerprints that stay alike for like texts.

Triplets of bytes, taken from each run of four, are counted in hashed buckets.
Two bits say in which quartile of the counts each bucket lies.  A header holds
the text's length on a logarithmic scale and the ratios of the quartiles.  The
difference of two digests is a bounded sum over buckets and header.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from tidewater.llm.textblocks import Block, blocks

BUCKETS = 128
_PATTERNS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
_HEADER = 3
# Cost of buckets one, two and three quartiles apart, and the most that the
# header can add; two digests differ by at most GREATEST.
_STEPS = np.array([0, 1, 2, 6])
_MOST_LENGTH, _MOST_RATIOS = 40, 30
GREATEST = BUCKETS * int(_STEPS[-1]) + _MOST_LENGTH + _MOST_RATIOS


def digests(block: Block) -> list[str]:
    """Hexadecimal digest of every text of a block."""
    counts = np.zeros((len(block), BUCKETS), np.int64)
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    data = block.data.astype(np.uint32)
    for salt, (a, b, c) in enumerate(_PATTERNS):
        n = len(data) - c
        if n <= 0:
            continue
        code = data[a : a + n] | data[b : b + n] << 8 | data[c : c + n] << 16
        bucket = ((code + np.uint32(salt << 24)) * np.uint32(2654435761)) >> np.uint32(25)
        inside = owner[:n] == owner[c:]
        counts += np.bincount((owner[:n] * BUCKETS + bucket)[inside], minlength=counts.size).reshape(counts.shape)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(2).astype(np.uint8)
    body = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    length = np.minimum(np.log1p(np.diff(block.offsets)) * 8, 255)
    ratios = quartiles[:, :2] * 255 // np.maximum(quartiles[:, 2:], 1)
    head = np.column_stack((length, ratios)).astype(np.uint8)
    return [bytes(row).hex() for row in np.hstack((head, body))]


def differences(left: list[str], right: list[str]) -> np.ndarray:
    """Difference score of each pair of digests, from 0 to ``GREATEST``."""
    a, b = (
        np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1).astype(np.int64) for x in (left, right)
    )
    score = np.minimum(np.abs(a[:, 0] - b[:, 0]), _MOST_LENGTH)
    score += np.minimum(np.abs(a[:, 1:_HEADER] - b[:, 1:_HEADER]).sum(1) // 4, _MOST_RATIOS)
    for shift in (0, 2, 4, 6):
        score += _STEPS[np.abs((a[:, _HEADER:] >> shift & 3) - (b[:, _HEADER:] >> shift & 3))].sum(1)
    return score


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the digest of the column ``text`` as ``name``; null counts as empty.

    The other columns, repeated rows included, stay as they are; ``name`` must
    be new.
    """
    if name in df.columns:
        raise ValueError(f"column {name} exists already")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array(digests(block), pa.string())], names=[*block.rows.schema.names, name]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return df.mapInArrow(add, ", ".join([*fields, f"`{name}` string"]))


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal digests, 0 for a pair that differs as much as possible; null if one is null."""
    out = np.full(len(left), np.nan)
    both = (left.notna() & right.notna()).to_numpy()
    if both.any():
        out[both] = 1 - differences(left[both].tolist(), right[both].tolist()) / GREATEST
    return pd.Series(out).astype(object).where(both, None)
