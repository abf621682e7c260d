"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def percent_round(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded with ties to even; null when whole is 0."""
    return F.bround(F.try_divide(part * F.lit(100.0), whole.cast("double")), digits)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` unrounded; null when whole is 0."""
    return F.try_divide(part * F.lit(100.0), whole.cast("double"))
