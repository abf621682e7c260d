"""Mixing sources to target weights by iterative proportional fitting.

Every document lies in a cell of source, language and topic.  The cells' token
counts are raked: scaled to the target share of each source, then of each
language, then of each topic, again and again until all three hold.  A cell's
factor is the probability with which its documents are kept.  Every level has a
target of its own, however many there are: cells that are too many for one
machine are raked as a table.

Topics are regions of vocabulary.  Each distinct long word votes on three
random hyperplanes, so texts that share much of their vocabulary mostly fall
on the same sides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import session
from tidewater.llm.storage import materialize, table
from tidewater.llm.textblocks import blocks, lower, span_hashes, word_bounds

DIMENSIONS = ("source", "lang", "topic")
# Share of all tokens to keep, and the power that evens out observed shares
# where no target is given: 1 keeps them, 0 makes all levels equal.
KEEP_SHARE = 0.7
TEMPERATURE = 0.7
# Up to this many cells are raked in the driver's memory, which is faster than
# raking them as a table and gives the same probabilities.
DRIVER_CELLS = 200_000

TOPIC_PLANES = 3
_LONG_WORD = 6
# Text that is measured at once.
_BLOCK_BYTES = 512 << 10
_OTHERS = "*"
_SWEEPS = 500
_SETTLED = 1e-9


def _measured(docs: DataFrame, with_rows: bool) -> DataFrame:
    """Each row's level in every dimension, and its number of words as ``mix_tokens``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            data = lower(block.data)
            starts, ends, owner = word_bounds(data, block.offsets)
            tokens = np.bincount(owner, minlength=len(block))
            long = ends - starts >= _LONG_WORD
            words, owner = span_hashes(data, starts[long], ends[long]), owner[long]
            order = np.lexsort((words, owner))
            words, owner = words[order], owner[order]
            new = np.concatenate(([True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))[: len(words)]
            topic = np.zeros(len(block), np.int64)
            for plane in range(TOPIC_PLANES):
                votes = ((words[new] >> np.uint64(7 * plane)) & np.uint64(1)).astype(float) * 2 - 1
                topic = topic * 2 + (np.bincount(owner[new], votes, len(block)) > 0)
            rows = block.rows if with_rows else block.rows.select(["doc_id", "source", "lang"])
            added = [pa.array(tokens.astype(np.int64)), pa.array([f"={t}" for t in topic])]
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "mix_tokens", "mix_topic"])

    kept = docs if with_rows else docs.select("doc_id", "source", "lang", "text")
    fields = [f for f in kept.schema.fields if with_rows or f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "mix_tokens long, mix_topic string"])
    # A null level is a level of its own, apart from any text.
    level = {f"mix_{d}": F.coalesce(F.concat(F.lit("="), F.col(d).cast("string")), F.lit("")) for d in ("source", "lang")}
    return kept.mapInArrow(measure, schema).withColumns(level)


def _target_shares(cells: DataFrame, dimension: str, wanted: Mapping[str | None, float] | None) -> DataFrame:
    """Every level of a dimension with its share of the kept tokens."""
    level, share = f"mix_{dimension}", f"share_{dimension}"
    sizes = cells.groupBy(level).agg(F.sum("tokens").cast("double").alias("held"))
    if wanted is None:
        shares = sizes.withColumn(share, F.when(F.col("held") > 0, F.pow("held", F.lit(TEMPERATURE))).otherwise(0.0))
    else:
        named = [("" if k is None else f"={k}", float(v)) for k, v in wanted.items() if k != _OTHERS]
        shares = sizes.join(cells.sparkSession.createDataFrame(named, f"{level} string, {share} double"), level, "left")
        others = shares.where(F.col(share).isNull()).agg(F.sum("held")).first()[0] if _OTHERS in wanted else None
        shares = shares.withColumn(share, F.coalesce(share, F.col("held") * (wanted[_OTHERS] / others if others else 0.0)))
    whole = shares.agg(F.sum(share)).first()[0] or 1.0
    return shares.select(level, (F.col(share) / whole).alias(share))


def rake(tokens: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Probability of keeping each cell so that kept tokens meet all targets.

    ``levels`` has each cell's level number in every dimension, ``targets``
    each level's share.  Probabilities end at 1: a target beyond what its
    levels hold is met as far as they go.
    """
    p, total = np.full(len(tokens), keep), keep * tokens.sum()
    for _ in range(_SWEEPS):
        before = p.copy()
        for level, target in zip(levels, targets):
            held = np.bincount(level, tokens * p, len(target))
            p = np.minimum(p * (target * total / np.maximum(held, 1e-300))[level], 1)
        if np.abs(p - before).max(initial=0) < _SETTLED:
            break
    return p


def _rake_table(cells: DataFrame, keep: float) -> DataFrame:
    """Do what ``rake`` does on a table of any size: add ``mix_probability`` to ``cells``."""
    spark = cells.sparkSession
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells, written = cells.withColumn("mix_probability", F.lit(float(keep))), None
    for _ in range(_SWEEPS):
        cells = cells.withColumn("before", F.col("mix_probability"))
        for d in DIMENSIONS:
            held = cells.groupBy(f"mix_{d}").agg(F.sum(F.col("tokens") * F.col("mix_probability")).alias("held"))
            factor = F.col(f"share_{d}") * total / F.greatest("held", F.lit(1e-300))
            scaled = cells.join(held, f"mix_{d}").withColumn("mix_probability", F.least(F.col("mix_probability") * factor, F.lit(1.0)))
            # Each step reads what the one before wrote, which is then of no more use.
            last, written = written, session.work_path(spark, "mixture_sweep", fresh=True)
            scaled.drop("held").write.parquet(written)
            cells = spark.read.parquet(written)
            if last:
                folder = spark._jvm.org.apache.hadoop.fs.Path(last)
                folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        if (cells.agg(F.max(F.abs(F.col("mix_probability") - F.col("before")))).first()[0] or 0) < _SETTLED:
            break
    return cells


def cell_probabilities(
    measured: DataFrame, targets: Mapping[str, Mapping[str | None, float]], keep: float, driver_cells: int = DRIVER_CELLS
) -> DataFrame:
    """Raked ``mix_probability`` of each cell."""
    names = [f"mix_{d}" for d in DIMENSIONS]
    cells = materialize(measured.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "mixture_cells")
    aimed = cells
    for d in DIMENSIONS:
        aimed = aimed.join(_target_shares(cells, d, targets.get(d)), f"mix_{d}")
    if cells.count() > driver_cells:
        return _rake_table(aimed, keep).select(*names, "mix_probability")
    rows = aimed.orderBy(*names).toArrow().combine_chunks()
    levels, shares = [], []
    for d in DIMENSIONS:
        level = rows[f"mix_{d}"].to_numpy()
        _, first, level = np.unique(level.astype(str), return_index=True, return_inverse=True)
        levels.append(level)
        shares.append(rows[f"share_{d}"].to_numpy()[first])
    p = rake(rows["tokens"].to_numpy().astype(float), levels, shares, keep)
    raked = rows.select(names).append_column("mix_probability", pa.array(p, pa.float64()))
    # At most ``driver_cells`` short rows.
    return F.broadcast(measured.sparkSession.createDataFrame(raked))


def _drawn(rows: DataFrame, cells: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``mix_probability`` and whether it is ``mix_kept``."""
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    joined = rows.join(cells, [f"mix_{d}" for d in DIMENSIONS])
    return joined.withColumn("mix_kept", chance < F.col("mix_probability"))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str | None, float]] | None = None, keep: float = KEEP_SHARE, seed: int = 0) -> DataFrame:
    """Sample ``docs`` so that kept tokens have the target shares.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to shares by level
    (null is a level; ``*`` stands for all that are not named, which share it by
    their tokens; without it they get nothing); a dimension without targets
    gets its observed shares evened out.  Columns stay as they
    are, whatever their names.  A row is drawn by a hash of its id, so repeated rows share one fate
    and a rerun keeps the same rows.
    """
    read = ("doc_id", "source", "lang", "text")
    inner = {c: c if c in read else f"extra_{i}" for i, c in enumerate(docs.columns)}
    rows = _measured(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in inner.items())), with_rows=True)
    cells = cell_probabilities(_measured(docs, with_rows=False), targets or {}, keep)
    return _drawn(rows, cells, seed).where("mix_kept").select(*(F.col(n).alias(c) for c, n in inner.items()))


def mixture_report(docs: DataFrame, targets: Mapping[str, Mapping[str | None, float]] | None = None, keep: float = KEEP_SHARE, seed: int = 0) -> DataFrame:
    """For every row: its cell, words, probability, weight and whether it is kept."""
    measured = materialize(_measured(docs, with_rows=False), "mixture_rows")
    cells = cell_probabilities(measured, targets or {}, keep)
    return _drawn(measured, cells, seed).select(
        "doc_id", "source", "lang", F.expr("cast(substr(mix_topic, 2) as int)").alias("topic"), F.col("mix_tokens").alias("tokens"),
        F.col("mix_probability").alias("probability"), (F.col("mix_probability") / keep).alias("weight"), F.col("mix_kept").alias("kept"),
    )


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrated sampling probability of every document."""
    return mixture_report(table(spark, base_dir, "documents"))
