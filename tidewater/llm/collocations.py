"""Phrases whose words belong together, mined for each language.

Phrases are counted length by length.  Tasks count in a burstable trie and send
sorted runs, which Spark merges by whole phrase, so that a first word with a third
of all phrases still spreads over all tasks.  A phrase can only be frequent when
the phrases within it are, so a Bloom filter of these sorts out most occurrences
before they are counted; what it lets through by mistake is counted exactly and
then falls to the least count.

Words travel as 64-bit ids, hashed together with their language.  The vocabulary
shows whether two words share an id; then everything is hashed anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.bloom import bloom_words, maybe_contains
from tidewater.llm.phrase_trie import PhraseTrie
from tidewater.llm.storage import materialize, shuffle_partitions, table
from tidewater.llm.textblocks import Block, blocks, lower, mix, span_hashes, word_bounds

LEAST_COUNT = 10
# A phrase goes when a longer one holds it in this percentage of its occurrences.
COVERED = 50
BEST = 2000

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN_ROWS = 1 << 17


def _words(block: Block, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, each word's start, end and id, and whether the next word is in the same piece."""
    data = lower(block.data)
    broken = _BREAKS[data]
    starts, ends, owner = word_bounds(np.where(broken, np.uint8(0x20), data), block.offsets)
    if not len(starts):
        return data, starts, ends, np.zeros(0, np.uint64), np.zeros(0, bool)
    language = mix(block.rows.column("language").to_numpy().view(np.uint64) + np.uint64(seed) * _STEP)
    ids = mix(span_hashes(data, starts, ends) + language[owner])
    passed = np.concatenate(([0], np.cumsum(broken)))
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (owner[1:] == owner[:-1]) & (passed[starts[1:]] == passed[ends[:-1]])
    return data, starts, ends, ids, joined


def _vocabulary(texts: DataFrame, seed: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and count ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, starts, ends, ids, _ = _words(block, seed)
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            size = ends[first] - starts[first]
            heads = np.concatenate(([0], np.cumsum(size)))
            letters = data[np.repeat(starts[first] - heads[:-1], size) + np.arange(heads[-1])]
            words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(heads.astype(np.int64)), pa.py_buffer(letters.tobytes()))
            text = np.searchsorted(block.offsets, starts[first], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), block.rows.column("lang").take(pa.array(text)), words.cast(pa.string()), pa.array(n)],
                names=["id", "lang", "word", "n"],
            )

    counted = texts.mapInArrow(count, "id long, lang string, word string, n long")
    return materialize(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "vocabulary")


def _key(first: Column, *rest: Column) -> Column:
    """Filter key of a phrase; ``_filter_keys`` gives the same for arrays."""
    key = first
    for word in rest:
        key = F.shiftleft(key, 21).bitwiseOR(F.shiftrightunsigned(key, 43)).bitwiseXOR(word)
    return key


def _filter_keys(words: np.ndarray) -> np.ndarray:
    key = words[:, 0]
    for column in words.T[1:]:
        key = (key << np.uint64(21) | key >> np.uint64(43)) ^ column
    return key.view(np.int64)


def count_phrases(texts: DataFrame, shorter: DataFrame, width: int, seed: int = 0, least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of ``width`` words (``w0``, ``w1``, ... and count ``n``) that occur at least ``least_count`` times.

    ``shorter`` holds such phrases of one word less; every part of a frequent
    phrase is in it.
    """
    names = [f"w{i}" for i in range(width)]
    parts = bloom_words(shorter.select(_key(*(F.col(c) for c in names[:-1])).alias("key")))
    known = texts.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def sent(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for words, n in runs:
                for a in range(0, len(n), _RUN_ROWS):
                    cut = slice(a, a + _RUN_ROWS)
                    yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in words[cut].T.copy()), pa.array(n[cut])], names=[*names, "n"])

        for block in blocks(batches, "text"):
            *_, ids, joined = _words(block, seed)
            if len(ids) < width:
                continue
            short = np.stack([ids[k : len(ids) - width + 2 + k] for k in range(width - 1)], 1)
            likely = maybe_contains(known.value, _filter_keys(short))
            whole = likely[:-1] & likely[1:]
            for k in range(width - 1):
                whole &= joined[k : k + len(whole)]
            at = np.flatnonzero(whole)
            yield from sent(trie.add(np.stack([ids[at + k] for k in range(width)], 1)))
        yield from sent(trie.runs())

    counted = texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return materialize(counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "phrases")


def cohesion(a: Column, l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exactly; the products may pass 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (a, l, r)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def mine_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, covered: int = COVERED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words of every language.

    Needs ``text`` and ``lang``; a null language is ``und``, null texts hold no
    words, other columns are ignored.  Repeated rows count each.  Returns
    ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    the two parts of its weakest cut, all words ``n`` of the language, and
    ``score``.  No phrase often enough gives an empty table.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    for seed in range(8):
        vocabulary = _vocabulary(texts, seed)
        if not vocabulary.groupBy("id").count().where("count > 1").limit(1).count():
            break
    else:
        raise ValueError("more words than 64-bit ids can tell apart")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    words = materialize(vocabulary.where(F.col("n") >= least_count).select(F.col("id").alias("w0"), "lang", "word", "n"), "frequent_words")
    pairs = count_phrases(texts, words, 2, seed, least_count)
    triples = count_phrases(texts, pairs, 3, seed, least_count)

    def named(i: int) -> DataFrame:
        return words.select(F.col("w0").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 0 else []))

    longer = triples.select("w0", "w1", "n").union(triples.select(F.col("w1").alias("w0"), F.col("w2").alias("w1"), "n"))
    most = longer.groupBy("w0", "w1").agg(F.max("n").alias("most"))
    two = (
        pairs.join(most, ["w0", "w1"], "left").where(F.coalesce(F.col("most") * 100 < F.col("n") * covered, F.lit(True)))
        .join(named(0), "w0").join(named(1), "w1")
        .select("lang", F.concat_ws(" ", "word0", "word1").alias("phrase"), F.col("n").alias("a"), F.col("n0").alias("l"), F.col("n1").alias("r"))
        .withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))
    )
    left = pairs.withColumnRenamed("n", "n01")
    right = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("n12"))
    cuts = (
        triples.join(left, ["w0", "w1"]).join(right, ["w1", "w2"]).join(named(0), "w0").join(named(1), "w1").join(named(2), "w2")
        .withColumn("s1", cohesion(F.col("n"), F.col("n0"), F.col("n12")))
        .withColumn("s2", cohesion(F.col("n"), F.col("n01"), F.col("n2")))
    )
    early = F.col("s1") <= F.col("s2")
    three = cuts.select(
        "lang", F.concat_ws(" ", "word0", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
        F.when(early, F.col("n0")).otherwise(F.col("n01")).alias("l"), F.when(early, F.col("n12")).otherwise(F.col("n2")).alias("r"),
        F.least("s1", "s2").alias("score"),
    )
    # First the best of each share of a language, so that no task ranks a whole one.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    picked = (
        two.union(three).withColumn("share", share)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    )
    return picked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of each language of the documents."""
    return mine_collocations(table(spark, base_dir, "documents"))
