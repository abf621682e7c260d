"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def prefix_before(col: Column | str, delim: str = " -") -> Column:
    """Text before the first ``delim``, or all of it; not trimmed.

    ``'HIT-AND-RUN - INJURY'`` gives ``'HIT-AND-RUN'``: only a space followed by
    a hyphen separates parts.
    """
    return F.substring_index(F.col(col) if isinstance(col, str) else col, delim, 1)


def fill_constant(col: Column | str, value: str) -> Column:
    """Replace null with a constant."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(value))


def extract_title(name: Column | str) -> Column:
    """Honorific of ``'Surname, Title. Given names'``.

    The text between the first and the second comma (or after the first comma),
    cut at its first full stop and trimmed.  A name without a comma has none.
    """
    c = F.col(name) if isinstance(name, str) else name
    piece = F.get(F.split(c, ","), 1)
    return F.trim(F.substring_index(piece, ".", 1))


def split_words(col: Column | str) -> Column:
    """Whitespace-separated words, empty pieces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.trim(c), r"\s+"), lambda w: w != "")
