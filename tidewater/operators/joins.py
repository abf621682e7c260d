"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Equi-join a fact table to a deduplicated lookup table.

    Spark broadcasts a lookup side whose size in bytes is below its threshold,
    known from the files or measured at run time, and shuffles it otherwise.
    Nothing is kept between calls, so a replaced lookup file takes effect at
    once.  With ``inner``, facts whose key is null or unknown drop out.
    """
    return fact.join(dim, on, how)
