"""Tell rows that surely have no partner in a join from those that may have one.

The keys set bits of an array that is sent to every task, so rows with long texts
need not be shuffled to find out that nothing matches them.  The array has a fixed
greatest size; beyond it more rows count as possible matches, and the exact join that
follows each use sorts them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Greatest number of 64-bit words: 8 MB.
MAX_WORDS = 1 << 20


def part_rows(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose column ``on`` may occur in ``keys``, and those where it surely doesn't."""
    words, held = 1 << 10, keys.count()
    while words < held and words < MAX_WORDS:
        words *= 2
    home, bit = F.pmod(F.xxhash64(on), F.lit(words)), F.pmod(F.shiftrightunsigned(F.xxhash64(on), 40), F.lit(64)).cast("int")
    used = keys.select(home.alias("id"), bit.alias("bit")).groupBy("id").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    every = keys.sparkSession.range(words).join(used, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    sieve = F.broadcast(every.agg(F.transform(F.array_sort(F.collect_list("word")), lambda w: w["bits"]).alias("__sieve")))
    hashed = rows.withColumns({"__home": home.cast("int"), "__bit": bit})
    passes = F.expr("(shiftrightunsigned(__sieve[__home], __bit) & 1) = 1")
    return tuple(hashed.join(sieve, passes, how).drop("__home", "__bit") for how in ("left_semi", "left_anti"))
