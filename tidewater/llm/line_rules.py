"""Quality rules for texts, with lines that many documents of a host share removed.

A line counts by its words: A-Z in lower case, white space collapsed.  Each such
line is hashed together with its host, and the documents that hold it are
counted.  Equal texts count as one document, so copies alone condemn nothing.
Lines in more documents than the limit are menus, notices and other furniture; a
document that mostly consists of them is rejected, as is one that is too short
or repeats itself.

Only hashes of lines are shuffled, never texts.  A line that very many documents
hold is a hot key of one join, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from tidewater.llm.storage import materialize, table
from tidewater.llm.textblocks import Block, blocks, lower, mix, span_hashes, text_bytes, word_bounds

# A line in more than this many different texts of one host is removed.
MOST_DOCUMENTS = 20
# A document must keep this percentage of its words when common lines go.
LEAST_LEFT = 50
LEAST_WORDS = 50
MOST_REPEATED = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

_MEASURED = (
    "digest long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line: long, words: long>>"
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set bytes in each text."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _runs(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys of a text together, and where each run of them begins."""
    order = np.lexsort((key, owner))
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (key[order][1:] != key[order][:-1])
    return order, np.flatnonzero(new)


def _repeated_words(words: np.ndarray, owner: np.ndarray, texts: int, width: int = 3) -> np.ndarray:
    """Per text, the words that lie in a window of ``width`` words found at least twice."""
    windows = len(words) - width + 1
    if windows < 1:
        return np.zeros(texts, np.int64)
    rolled = np.zeros(windows, np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words[k : k + windows]
    inside = np.flatnonzero(owner[:windows] == owner[width - 1 :])
    _, group, size = np.unique(mix(rolled[inside]) ^ mix(owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[inside[size[group] > 1] + k] = True
    return np.bincount(owner[covered], minlength=texts)


def _line_keys(block: Block, host: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word: its text's number, first byte, end, words and normalised hash."""
    starts, ends, owner = word_bounds(block.data, block.offsets)
    breaks = np.flatnonzero(block.data == 0x0A)
    at = np.searchsorted(breaks, starts)
    first = np.ones(len(starts), bool)
    first[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(first)
    size = np.diff(np.append(heads, len(starts)))
    text, at = owner[heads], at[heads]
    begin = np.maximum(np.concatenate(([0], breaks + 1))[at], block.offsets[text])
    end = np.minimum(np.append(breaks, len(block.data))[at], block.offsets[text + 1])
    if not len(heads):
        return text, begin, end, size, np.zeros(0, np.uint64)
    words = span_hashes(lower(block.data), starts, ends)
    place = (np.arange(len(starts)) - np.repeat(heads, size)).astype(np.uint64)
    return text, begin, end, size, mix(np.add.reduceat(mix(words + place * _STEP), heads) ^ host[text])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = len(block)
        starts, ends, owner = word_bounds(block.data, block.offsets)
        host = block.rows.column("host").to_numpy().view(np.uint64)
        text, begin, end, size, key = _line_keys(block, host)
        _, different = _runs(text, span_hashes(block.data, begin, end))
        order, heads = _runs(text, key)
        lines = np.bincount(text[order][heads], minlength=texts)
        held = pa.StructArray.from_arrays(
            [key[order][heads].view(np.int64), np.add.reduceat(size[order], heads) if len(heads) else size], names=["line", "words"]
        )
        counts = (
            np.bincount(owner, minlength=texts),
            _per_text(~_SPACES[block.data] & (block.data & 0xC0 != 0x80), block.offsets),
            _per_text(_SYMBOLS[block.data], block.offsets),
            np.bincount(text, minlength=texts) - np.bincount(text[different], minlength=texts),
            _repeated_words(span_hashes(block.data, starts, ends), owner, texts),
        )
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("doc_id"),
                block.rows.column("digest"),
                *(pa.array(c.astype(np.int64)) for c in counts),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lines))).astype(np.int32)), held),
            ],
            names=["doc_id", *(f.split()[0] for f in _MEASURED.split(", ")[:6]), "lines"],
        )


def _measured(docs: DataFrame, host: str) -> DataFrame:
    keyed = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.xxhash64(host).alias("host"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(keyed.mapInArrow(_measure, f"doc_id {kind}, {_MEASURED}"), "line_measures")


def _removed(measured: DataFrame, most_documents: int) -> DataFrame:
    """For each text with common lines: their hashes and how many words they hold."""
    lines = measured.select("doc_id", "digest", F.inline("lines"))
    common = materialize(
        lines.groupBy("line").agg(F.count_distinct("digest").alias("n")).where(F.col("n") > most_documents).select("line"),
        "common_lines",
    )
    # Repeated rows hold the same lines, which count once.
    return (
        lines.join(common, "line").distinct().groupBy("doc_id", "digest")
        .agg(F.sum("words").alias("gone"), F.collect_list("line").alias("common"))
    )


def _depleted(gone: Column, words: Column, least_left: int) -> Column:
    return (words - F.coalesce(gone, F.lit(0))) * 100 < words * least_left


def judge_lines(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT) -> DataFrame:
    """Rule counts and verdict of every row of ``docs`` (``doc_id``, ``text``, ``host``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in three-word
    windows found at least twice in the text), ``base_failed``, ``kept`` and
    ``n_common_words`` (words in lines that too many documents share).  Null
    texts are empty and fail for lack of words.  Rows without a host form a host
    of their own.  Repeated rows are judged each; an empty table gives an empty
    result; other columns are ignored.
    """
    measured = _measured(docs, host)
    gone = _removed(measured, most_documents).select(F.col("doc_id").alias("id"), F.col("digest").alias("d"), "gone")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    return measured.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~_depleted(F.col("gone"), F.col("n_words"), least_left)).alias("kept"),
        F.coalesce("gone", F.lit(0)).alias("n_common_words"),
    )


@F.pandas_udf(StringType())
def _without(text: pd.Series, host: pd.Series, common: pd.Series) -> pd.Series:
    """Each text without its lines whose hash is in ``common``."""
    out = text.copy()
    for i, keys in enumerate(common):
        if keys is None or text.iloc[i] is None:
            continue
        data, offsets = text_bytes(pa.array([text.iloc[i]]))
        _, begin, end, _, key = _line_keys(Block(None, data, offsets), host.iloc[i : i + 1].to_numpy().view(np.uint64))
        left = np.ones(len(data), bool)
        for a, b in zip(begin[np.isin(key.view(np.int64), keys)], end[np.isin(key.view(np.int64), keys)]):
            left[a : b + 1] = False  # with its line break
        out.iloc[i] = data[left].tobytes().decode()
    return out


def drop_common_lines(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT) -> DataFrame:
    """The documents that pass all rules, their texts without common lines.

    Columns stay as they are, whatever their names.  Repeated rows stay
    repeated.  See ``judge_lines`` for nulls and empty tables.
    """
    measured = _measured(docs, host)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    gone = _removed(measured, most_documents).select(F.col("doc_id").alias("id"), F.col("digest").alias("d"), "gone", "common")
    good = (
        measured.where(~failed).select("doc_id", "digest", "n_words").distinct()
        .join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")), "left")
        .where(~_depleted(F.col("gone"), F.col("n_words"), least_left))
        .select(F.col("doc_id").alias("id"), F.col("digest").alias("d"), "common")
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("digest"), F.xxhash64(host).alias("host"))
    joined = rows.join(good, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")))
    text = _without("row.text", "host", "common")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, lines shared across their source aside."""
    return judge_lines(table(spark, base_dir, "documents"))
