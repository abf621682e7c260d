"""Column profiles computed in one pass over a table.

Each profile is a single aggregate with one expression per column and
statistic (one scan, partial aggregation on every task, one tiny shuffle),
followed by an unpivot of the one-row result into one row per column.
Nothing is computed column by column in separate jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater import session

# Bandwidths after which exp(-z * z / 2) is 0 as a double.
_REACH = 39


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def column_profile(
    df: DataFrame,
    columns: Sequence[str],
    stats: Mapping[str, Callable[[Column], Column]],
    shared: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per column with ``position``, ``column_name`` and each statistic.

    ``stats`` maps an output name to an aggregate built from the column;
    ``shared`` holds table-wide aggregates repeated on every row (row counts).
    """
    shared = dict(shared or {})
    aggs = [expr.alias(f"s__{name}") for name, expr in shared.items()]
    for i, c in enumerate(columns):
        for name, fn in stats.items():
            aggs.append(fn(_q(c)).alias(f"c{i}__{name}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            *[_q(f"c{i}__{name}").alias(name) for name in stats],
            *[_q(f"s__{name}").alias(name) for name in shared],
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``null_count`` (SQL nulls only) and the table's ``rows``."""
    columns = list(columns or df.columns)
    return column_profile(
        df,
        columns,
        {"null_count": lambda c: F.count_if(c.isNull())},
        {"rows": F.count(F.lit(1))},
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, non-null count, and the table's rows."""
    types = dict(df.dtypes)
    prof = column_profile(
        df, df.columns, {"non_null": lambda c: F.count(c)}, {"rows": F.count(F.lit(1))}
    )
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return prof.select(
        "position", "column_name", type_map[F.col("column_name")].alias("data_type"), "non_null", "rows"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: exact number of distinct non-null values.

    Exact distinct counts over many columns at once expand every row once
    per column; for very large tables prefer ``approx_distinct_counts``.
    """
    columns = list(columns or df.columns)
    return column_profile(df, columns, {"distinct_values": lambda c: F.count_distinct(c)})


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """Per column: HyperLogLog++ distinct estimate and exact null count.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps a
    5% error bound five deviations away.  Each row is unpivoted into
    (column, 64-bit hash of the value) pairs and one grouped aggregate keeps
    one sketch per column: a single sketch buffer per group is far cheaper
    than one very wide aggregation row holding every column's sketch.
    """
    columns = list(columns or df.columns)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.when(_q(c).isNotNull(), F.xxhash64(_q(c))).alias("h"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return (
        df.select(cells.alias("c"))
        .select("c.*")
        .groupBy("position", "column_name")
        .agg(
            F.approx_count_distinct("h", rsd).alias("approx_distinct"),
            F.count_if(F.col("h").isNull()).alias("exact_nulls"),
        )
    )


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Interpolated quantiles per column: ``column_name`` and ``q``, one number per share.

    Position ``p * (count - 1)`` of the sorted non-null values, interpolated
    between the closest ranks.  Distinct values with their counts are written in
    ranges of ascending values.  The rows of earlier ranges, added up, show which
    ranges hold the wanted ranks; only these are ranked value by value, so no
    task sees more of a column than one range.  A column without values gives no
    row.
    """
    spark = df.sparkSession
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("value")) for c in columns))
    counts = df.select(F.inline(cells)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    path = session.work_path(spark, "value_ranges", fresh=True)
    counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.schema("column_name string, value double, n bigint, part int").parquet(path)

    # One row per range and column.
    whole = Window.partitionBy("column_name")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("column_name", "part")
        .agg(F.sum("n").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
        .withColumn("last", F.sum("held").over(whole) - 1)
    )
    wanted = F.array(*(F.struct(F.lit(i).alias("i"), (F.col("last") * F.lit(float(p))).alias("at")) for i, p in enumerate(shares)))
    ranks = parts.select("*", F.inline(wanted)).select("*", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))
    aimed = ranks.where("rank >= before and rank < before + held")
    inside = Window.partitionBy("column_name", "part").orderBy("value")
    ranked = (
        ranged.join(aimed.select("column_name", "part", "before").distinct(), ["column_name", "part"])
        .withColumn("upto", F.col("before") + F.sum("n").over(inside))
        .select("column_name", "part", "value", "n", "upto")
    )
    found = aimed.join(ranked, ["column_name", "part"]).where("rank >= upto - n and rank < upto")
    # A whole position has one rank, any other lies between two.
    weight = F.when(F.col("rank") == F.col("at"), 1.0).otherwise(1 - F.abs(F.col("at") - F.col("rank")))
    each = found.groupBy("column_name", "i").agg(F.sum(F.col("value") * weight).alias("value"))
    return each.groupBy("column_name").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("q"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    prof = column_profile(
        df,
        columns,
        {
            "count": lambda c: F.count(c),
            "mean": lambda c: F.avg(c.cast("double")),
            "std": lambda c: F.stddev_samp(c.cast("double")),
            "min": lambda c: F.min(c).cast("double"),
            "max": lambda c: F.max(c).cast("double"),
        },
    )
    quartiles = (F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75")))
    return prof.join(exact_quantiles(df, columns), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *quartiles, "max"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles by Greenwald-Khanna sketch: values of the column whose rank is
    within ``n / accuracy`` of the exact rank, in bounded memory."""
    return column_profile(
        df,
        columns,
        {
            "count": lambda c: F.count(c),
            "q": lambda c: F.percentile_approx(c.cast("double"), [0.25, 0.5, 0.75], accuracy),
        },
    ).select(
        "column_name",
        "count",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Per column and distinct non-null value (as text): the number of rows.

    Every row is expanded once per listed column into (column, value) and the
    pairs are counted with map-side combining, so a hot value is reduced on
    each task before the shuffle.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("p")
    return (
        df.select(pairs)
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def any_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where at least one of ``columns`` is null (a filter, no shuffle)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | _q(c).isNull()
    return df.where(cond)


def mode(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """The most frequent non-null value and its count; ties go to the smallest.

    Counting is a grouped aggregate; only the per-value counts (one row per
    distinct value) reach the final ordering.
    """
    counts = df.where(_q(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc(col)).limit(1)


def block_null_map(df: DataFrame, id_col: str, block: int, columns: Sequence[str]) -> DataFrame:
    """Null counts per id block and column, zero counts included."""
    per_block = df.groupBy(F.floor(_q(id_col) / F.lit(block)).cast("bigint").alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_q(c).isNull()).alias(f"n__{c}") for c in columns],
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), _q(f"n__{c}").alias("nulls")) for c in columns
    ]
    return per_block.select("block", F.inline(F.array(*structs)), "rows")


def equal_width_histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; density scaled.

    The bounds are one aggregate whose single row (three numbers) comes back
    to the driver; the counts are a grouped aggregate over at most ``bins``
    keys; empty bins are filled from a generated range of ``bins`` rows.
    Bin i is ``[lo + (i-1)w, lo + iw)``; equal min and max widen to +-0.5.
    """
    vals = df.select(_q(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, passengers bigint, density double"
    if not st["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = st["mn"], st["mx"], st["n"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    near = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    # The division may round across an edge; the computed edges decide.
    below = F.col("v") < F.lit(lo) + (near - 1) * F.lit(w)
    above = (F.col("v") >= F.lit(lo) + near * F.lit(w)) & (near < bins)
    idx = near - below.cast("int") + above.cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    filled = F.coalesce(F.col("c"), F.lit(0)).cast("bigint")
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
        filled.alias("passengers"),
        (filled / F.lit(n * w)).alias("density"),
    )


def gaussian_kde(df: DataFrame, group: str, col: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule) from the group's sample
    standard deviation ``s``; the grid spans min - r/2 to max + r/2 with
    ``r = max - min``, both ends included.  Rows are first reduced to
    (group, value, weight), so the kernel sum runs over distinct values, not
    rows, and those are spread over all tasks by their hash.  Each value meets
    only the grid points within reach of its kernel, the fewer the more rows a
    group has; beyond it the kernel is 0 as a double.  Partial sums per grid
    point are combined before the shuffle.  Groups with fewer than two values
    or no spread give no rows.
    """
    vals = df.select(_q(group).alias("g"), _q(col).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()
    )
    weights = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("k"))
    stats = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("mn"),
        F.max("v").alias("mx"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    r = F.col("mx") - F.col("mn")
    groups = stats.select(
        "g",
        "n",
        (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"),
        (F.col("mn") - r / 2).alias("lo"),
        (r * 2 / F.lit(points - 1)).alias("step"),
    )
    x = F.col("lo") + (F.col("point") - 1) * F.col("step")
    norm = math.sqrt(2 * math.pi)
    kernel = F.col("k") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2)
    joined = weights.join(groups, "g")
    first = F.floor((F.col("v") - F.col("h") * _REACH - F.col("lo")) / F.col("step")) + 1
    last = F.ceil((F.col("v") + F.col("h") * _REACH - F.col("lo")) / F.col("step")) + 1
    reach = F.sequence(F.greatest(first, F.lit(1)), F.least(last, F.lit(points)))
    # A value of no weight gives every group its whole grid.
    everywhere = groups.select("g", F.col("lo").alias("v"), F.lit(0).cast("bigint").alias("k"), "n", "h", "lo", "step")
    return (
        joined.select("*", F.explode(reach).alias("point"))
        .unionByName(everywhere.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")))
        .withColumn("x", x)
        .groupBy("g", "point", "x", "n", "h")
        .agg(F.sum(kernel).alias("ksum"))
        .select(
            F.col("g").alias(group),
            F.col("point").cast("int").alias("point"),
            "x",
            (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(norm))).alias("density"),
        )
    )
