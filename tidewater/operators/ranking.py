"""Deduplication and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key: the greatest ``value`` (binary order), null losing.

    A ``max`` aggregate, so Spark combines partial maxima before the shuffle
    and a hot key costs one row per task, not its whole group.  Rows of a key
    whose values are all null keep a null.
    """
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank.

    ``order`` should end on a unique key so ties are broken the same way on
    every run.  Spark plans this as a group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``, numbered from 1.

    ``orderBy().limit()`` runs as a per-task top-n and one merge of n rows
    per task, so the whole table is never sorted.  The rank is attached
    after the limit over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def frequent_values(df: DataFrame, column: str, n: int, support: float = 0.001) -> DataFrame | None:
    """The ``n`` most frequent non-null values with their exact ``requests``, or none if that is unsure.

    A first pass keeps a summary that holds every value with more than
    ``support`` of all rows, ``1 / support`` values at most.  A second pass counts
    only these, so rare values are never shuffled.  When the last of the ``n``
    isn't above ``support`` itself, a value that the summary left out might tie
    with it or beat it; the caller then has to count all values.
    """
    likely = df.select(column).freqItems([column], support).first()[0]
    kind = df.schema[column].dataType.simpleString()
    candidates = df.sparkSession.createDataFrame([(x,) for x in likely if x is not None], f"`{column}` {kind}")
    counts = df.join(F.broadcast(candidates), column).groupBy(column).agg(F.count("*").alias("requests"))
    rows = counts.orderBy(F.desc("requests"), F.asc(column)).limit(n).collect()
    if len(rows) < n or rows[-1]["requests"] <= support * df.count():
        return None
    return df.sparkSession.createDataFrame(rows, counts.schema)
