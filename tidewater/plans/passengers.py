"""Profiles of the passenger table: shape, missing values, distributions.

The passenger table stacks the labelled rows and the unlabelled rows by
column name, with a null label for the latter.  Every profile here is one
or two grouped aggregates over it; per-column statistics are computed for
all columns in the same pass (``operators.profile``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import session
from tidewater.functions.bands import (
    AGE_EDGES,
    FARE_EDGES,
    FARE_LABELS,
    PARCH_EDGES,
    SIBSP_EDGES,
    age_band,
    band_labels,
    fare_band,
    parch_band,
    sibsp_band,
)
from tidewater.functions.numeric import percent, percent_round
from tidewater.functions.text import extract_title, split_words
from tidewater.operators.profile import (
    approx_quartiles,
    block_null_map,
    describe_numeric,
    distinct_counts,
    equal_width_histogram,
    gaussian_kde,
    mode,
    null_counts,
    schema_profile,
    value_counts,
)
from tidewater.sources.tables import read_table

PASSENGER_COLUMNS = [
    "PassengerId",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
]


def stack_passengers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and unlabelled rows in one table, matched by column name.

    Repeats are kept; the label is null for the unlabelled rows.
    """
    return train.unionByName(test, allowMissingColumns=True).select(*PASSENGER_COLUMNS)


def unlabelled(stacked: DataFrame, label: str = "Survived") -> DataFrame:
    """Rows without a label, label column removed."""
    return stacked.where(F.col(label).isNull()).drop(label)


def null_profile(stacked: DataFrame) -> DataFrame:
    """Nulls per column and their percentage (two decimals, ties to even)."""
    prof = null_counts(stacked)
    return prof.select(
        "column_name",
        F.col("null_count").alias("nulls"),
        percent_round(F.col("null_count"), F.col("rows")).alias("null_percent"),
    )


def value_shares(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-null value's percentage of its column's non-null rows.

    The per-column totals (one row per column) are summed from the value
    counts and joined back by broadcast, so no task holds a whole column's
    values.
    """
    counts = value_counts(df, columns, "n")
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    return counts.join(totals, "column_name").select(
        "column_name", "value", percent(F.col("n"), F.col("total")).alias("share_percent")
    )


def rate_within_groups(df: DataFrame, groups: list[str], label: str = "Survived") -> DataFrame:
    """Positives as a percentage of each group's rows, for several group columns.

    Every row is expanded once per group column and counted in one grouped
    aggregate; rows with a null label count in the denominator.
    """
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value")) for g in groups]
        )
    )
    expanded = df.select(pairs.alias("p"), F.col(label).alias("y")).select("p.*", "y")
    agg = (
        expanded.where(F.col("group_value").isNotNull())
        .groupBy("group_column", "group_value")
        .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
    )
    rate = percent_round(F.col("pos"), F.col("n"))
    return agg.select(
        "group_column",
        "group_value",
        rate.alias("survived_percent"),
        (F.lit(100.0) - rate).alias("not_survived_percent"),
    )


def share_of_total(df: DataFrame, group: str, label: str = "Survived") -> DataFrame:
    """A group's positives as a percentage of all rows (not of the group).

    The grand total is summed over the grouped rows, null group included,
    as a scalar subquery over the same grouped counts (one scan).
    """
    agg = df.groupBy(group).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
    total = agg.select(F.sum("n")).scalar()
    rate = percent_round(F.col("pos"), total)
    return (
        agg.select(group, rate.alias("survived_percent"))
        .where(F.col(group).isNotNull())
        .select(group, "survived_percent", (F.lit(100.0) - F.col("survived_percent")).alias("not_survived_percent"))
    )


def group_median(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Count and exact (interpolated) median of ``col`` per group.

    Spark's exact median keeps a count per distinct value of the group, so
    memory follows the number of distinct ages, not rows.
    """
    return df.groupBy(*keys).agg(F.count(col).alias("ages"), F.median(col).alias("age_median"))


def impute_age(stacked: DataFrame) -> DataFrame:
    """Fill missing ages from the (Sex, Pclass) median, then the overall median.

    Both medians come from one small table of row counts per (Sex, Pclass,
    Age): the group median is a frequency-weighted percentile of it, and the
    overall median after the group fill is a weighted percentile over the
    same cells with each group's missing ages counted at its median.  The
    group medians (one row per group) are joined back to the rows; null keys match null keys.  The table is scanned
    twice in all: once for the counts, once for the rows.
    """
    cells = stacked.groupBy("Sex", "Pclass", "Age").agg(F.count(F.lit(1)).alias("k"))
    med = (
        cells.where(F.col("Age").isNotNull())
        .groupBy("Sex", "Pclass")
        .agg(F.percentile("Age", 0.5, F.col("k")).alias("age_median"))
        .select(F.col("Sex").alias("m_sex"), F.col("Pclass").alias("m_pclass"), "age_median")
    )

    def with_median(df: DataFrame) -> DataFrame:
        cond = df["Sex"].eqNullSafe(F.col("m_sex")) & df["Pclass"].eqNullSafe(F.col("m_pclass"))
        return df.join(med, cond, "left")

    filled_cells = with_median(cells).select(F.coalesce("Age", "age_median").alias("v"), "k")
    overall = filled_cells.where(F.col("v").isNotNull()).select(F.percentile("v", 0.5, F.col("k"))).scalar()
    return with_median(stacked).select(
        "PassengerId",
        "Sex",
        "Pclass",
        F.coalesce(F.col("Age"), F.col("age_median"), overall).alias("age_filled"),
        F.col("Age").isNull().alias("imputed"),
    )


# Band dimensions reported for the labelled rows: (name, expression, labels).
def _band_dimensions() -> list[tuple[str, F.Column, list[str]]]:
    return [
        ("age", age_band(), band_labels(AGE_EDGES)),
        ("sibsp", sibsp_band(), band_labels(SIBSP_EDGES, include_lowest=True)),
        ("parch", parch_band(), band_labels(PARCH_EDGES, include_lowest=True)),
        ("fare", fare_band(), list(FARE_LABELS)),
    ]


def _explode_bands(df: DataFrame, dims: list[tuple[str, F.Column]], extra: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), e.alias("band")) for n, e in dims]))
    return df.select(pairs.alias("p"), *extra).select("p.*", *extra)


def band_counts(train: DataFrame) -> DataFrame:
    """Rows per band of age, siblings, parents and fare, empty bands included.

    Counting is one grouped aggregate; the fixed list of defined bands (26
    rows) is the left side of a join that fills the empty ones with 0.
    """
    dims = _band_dimensions()
    counts = (
        _explode_bands(train, [(n, e) for n, e, _ in dims], [])
        .where(F.col("band").isNotNull())
        .groupBy("dimension", "band")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    spark = train.sparkSession
    grid = spark.createDataFrame(
        [(n, label) for n, _, labels in dims for label in labels], "dimension string, band string"
    )
    return grid.join(counts, ["dimension", "band"], "left").select(
        "dimension", "band", F.coalesce(F.col("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )


def band_crosstab(train: DataFrame, label: str = "Survived") -> DataFrame:
    """Rows per (dimension, band, label) for bands with any labelled row.

    Dimensions: the four bands and the port.  Both label values are listed
    for every band that has a kept row, zero counts included.
    """
    dims = [(n, e) for n, e, _ in _band_dimensions()] + [("port", F.col("Embarked"))]
    counts = (
        _explode_bands(train, dims, [label])
        .where(F.col("band").isNotNull() & F.col(label).isNotNull())
        .groupBy("dimension", "band")
        .agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    )
    cells = F.array(
        F.struct(F.lit(0).alias("survived"), F.col("n0").alias("passengers")),
        F.struct(F.lit(1).alias("survived"), F.col("n1").alias("passengers")),
    )
    return counts.select("dimension", "band", F.inline(cells))


def title_term_weights(stacked: DataFrame) -> DataFrame:
    """Occurrences of each title word and its weight relative to the commonest."""
    words = stacked.select(F.explode(split_words(extract_title("Name"))).alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.select(F.max("occurrences")).scalar()
    return counts.select("term", "occurrences", (F.col("occurrences") / top).alias("weight"))


def survivors_by_title(stacked: DataFrame) -> DataFrame:
    """Per title: total rows and survivors (null when there are none)."""
    titled = stacked.select(extract_title("Name").alias("title"), "Survived").where(F.col("title").isNotNull())
    return titled.groupBy("title").agg(
        F.nullif(F.count_if(F.col("Survived") == 1), F.lit(0)).cast("bigint").alias("survived"),
        F.count(F.lit(1)).alias("total"),
    )


# ---------------------------------------------------------- query functions


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, base_dir, "passengers_train")


def _stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return stack_passengers(
        read_table(spark, base_dir, "passengers_train"), read_table(spark, base_dir, "passengers_test")
    )


def passenger_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled and unlabelled passengers stacked, label null for the latter."""
    return _stacked(spark, base_dir)


def unlabelled_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacked rows to be scored, without the label column."""
    return unlabelled(_stacked(spark, base_dir))


def passenger_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and filled count of each stacked column."""
    prof = schema_profile(_stacked(spark, base_dir))
    return prof.select(F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows")


def passenger_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per stacked column, as counts and rounded percentages."""
    return null_profile(_stacked(spark, base_dir))


def passenger_null_map(spark: SparkSession, base_dir: str, block: int = 100) -> DataFrame:
    """Nulls per block of passenger ids and column, zeros included."""
    stacked = _stacked(spark, base_dir)
    return block_null_map(stacked, "PassengerId", block, PASSENGER_COLUMNS[1:])


def passenger_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values per stacked column."""
    return distinct_counts(_stacked(spark, base_dir)).select("column_name", "distinct_values")


def passenger_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of the categorical passenger columns."""
    cols = ["Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked"]
    return value_counts(_stacked(spark, base_dir), cols, "passengers")


def passenger_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage share of each value among labelled passengers."""
    return value_shares(_train(spark, base_dir), ["Survived", "Pclass", "Sex", "Embarked"])


def survival_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival percentage within each class and within each sex."""
    return rate_within_groups(_train(spark, base_dir), ["Pclass", "Sex"])


def survival_share_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors of each sex as a percentage of all labelled passengers."""
    return share_of_total(_train(spark, base_dir), "Sex")


def passenger_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric columns."""
    return describe_numeric(_stacked(spark, base_dir), ["Age", "Fare", "SibSp", "Parch"])


def passenger_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles of age and fare."""
    return approx_quartiles(_stacked(spark, base_dir), ["Age", "Fare"])


def embarked_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most common port of embarkation (ties to the smallest)."""
    return mode(_stacked(spark, base_dir), "Embarked", "passengers")


def age_median_by_sex_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median age per sex and class, the fill values for missing ages."""
    return group_median(_stacked(spark, base_dir), ["Sex", "Pclass"], "Age")


def passenger_age_imputed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages filled from the sex-and-class median, then the overall median."""
    return impute_age(_stacked(spark, base_dir))


def age_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width age histogram scaled to a density."""
    return equal_width_histogram(_stacked(spark, base_dir), "Age", bins)


def age_density_by_class(spark: SparkSession, base_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of age in each class (labelled rows)."""
    return gaussian_kde(_train(spark, base_dir), "Pclass", "Age", points)


def class_density_by_sex(spark: SparkSession, base_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of class within each sex."""
    return gaussian_kde(_stacked(spark, base_dir), "Sex", "Pclass", points)


def title_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title word counts with weights relative to the commonest word."""
    return title_term_weights(_stacked(spark, base_dir))


def passenger_survivors_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors beside total passengers per title."""
    return survivors_by_title(_stacked(spark, base_dir))


def passenger_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers per age, sibling, parent and fare band, empty bands included."""
    return band_counts(_train(spark, base_dir))


def passenger_band_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivor and non-survivor counts per band and port."""
    return band_crosstab(_train(spark, base_dir))


# ------------------------------------------- expected results in DuckDB SQL
# DuckDB statements over views named like the input tables; the tests
# compare them with the jobs above.


def _unpivot_counts(agg: str, alias: str, table: str = "stacked", cols=PASSENGER_COLUMNS) -> str:
    """One row per column of ``table`` holding ``agg`` (with ``{c}`` for the column)."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {agg.format(c=c)} AS {alias} FROM {table}" for c in cols
    )


_STACKED_SQL = """
stacked AS (
    SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
    FROM passengers_train
    UNION ALL
    SELECT PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
           Cabin, Embarked
    FROM passengers_test
),
titled AS (
    SELECT *, CASE WHEN strpos(Name, ',') > 0
                   THEN trim(split_part(split_part(Name, ',', 2), '.', 1)) END AS title
    FROM stacked
)"""

PASSENGER_UNION_SQL = "WITH" + _STACKED_SQL + " SELECT * FROM stacked"

UNLABELLED_PASSENGERS_SQL = "WITH" + _STACKED_SQL + " SELECT * EXCLUDE (Survived) FROM stacked WHERE Survived IS NULL"

PASSENGER_SCHEMA_PROFILE_SQL = "WITH" + _STACKED_SQL + """,
types(position, column_name, data_type) AS (VALUES
    (1, 'PassengerId', 'bigint'), (2, 'Survived', 'int'), (3, 'Pclass', 'int'),
    (4, 'Name', 'string'), (5, 'Sex', 'string'), (6, 'Age', 'double'), (7, 'SibSp', 'int'),
    (8, 'Parch', 'int'), (9, 'Ticket', 'string'), (10, 'Fare', 'double'),
    (11, 'Cabin', 'string'), (12, 'Embarked', 'string')),
counts AS (""" + _unpivot_counts("count({c})", "non_null") + """)
SELECT CAST(t.position AS INTEGER) AS position, t.column_name, t.data_type, c.non_null,
       (SELECT count(*) FROM stacked) AS rows
FROM types t JOIN counts c USING (column_name)
"""

PASSENGER_NULL_PROFILE_SQL = "WITH" + _STACKED_SQL + """,
counts AS (""" + _unpivot_counts("count(*) - count({c})", "nulls") + """)
SELECT column_name, nulls, round_even(100.0 * nulls / (SELECT count(*) FROM stacked), 2) AS null_percent
FROM counts
"""

PASSENGER_NULL_MAP_SQL = "WITH" + _STACKED_SQL + """,
blocked AS (SELECT *, CAST(floor(PassengerId / 100) AS BIGINT) AS block FROM stacked),
cells AS (""" + " UNION ALL ".join(
    f"SELECT block, '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS rows "
    f"FROM blocked GROUP BY block"
    for c in PASSENGER_COLUMNS[1:]
) + """)
SELECT block, column_name, nulls, rows FROM cells
"""

PASSENGER_DISTINCT_PROFILE_SQL = "WITH" + _STACKED_SQL + """
""" + _unpivot_counts("count(DISTINCT {c})", "distinct_values")

PASSENGER_VALUE_COUNTS_SQL = "WITH" + _STACKED_SQL + """
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS passengers "
    f"FROM stacked WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked")
)

PASSENGER_VALUE_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"100.0 * count(*) / (SELECT count({c}) FROM passengers_train) AS share_percent "
    f"FROM passengers_train WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("Survived", "Pclass", "Sex", "Embarked")
)

SURVIVAL_RATE_BY_GROUP_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS group_column, CAST({c} AS VARCHAR) AS group_value, "
    f"round_even(100.0 * count(*) FILTER (WHERE Survived = 1) / count(*), 2) AS survived_percent, "
    f"100 - round_even(100.0 * count(*) FILTER (WHERE Survived = 1) / count(*), 2) AS not_survived_percent "
    f"FROM passengers_train WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("Pclass", "Sex")
)

SURVIVAL_SHARE_BY_SEX_SQL = """
SELECT Sex,
       round_even(100.0 * count(*) FILTER (WHERE Survived = 1) / (SELECT count(*) FROM passengers_train), 2)
           AS survived_percent,
       100 - round_even(100.0 * count(*) FILTER (WHERE Survived = 1)
                        / (SELECT count(*) FROM passengers_train), 2) AS not_survived_percent
FROM passengers_train WHERE Sex IS NOT NULL GROUP BY Sex
"""

PASSENGER_NUMERIC_SUMMARY_SQL = "WITH" + _STACKED_SQL + """
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM stacked"
    for c in ("Age", "Fare", "SibSp", "Parch")
)

EMBARKED_MODE_SQL = "WITH" + _STACKED_SQL + """
SELECT Embarked, count(*) AS passengers FROM stacked WHERE Embarked IS NOT NULL
GROUP BY Embarked ORDER BY passengers DESC, Embarked LIMIT 1
"""

AGE_MEDIAN_BY_SEX_CLASS_SQL = "WITH" + _STACKED_SQL + """
SELECT Sex, Pclass, count(Age) AS ages, median(Age) AS age_median FROM stacked GROUP BY Sex, Pclass
"""

PASSENGER_AGE_IMPUTED_SQL = "WITH" + _STACKED_SQL + """,
med AS (SELECT Sex, Pclass, median(Age) AS m FROM stacked GROUP BY Sex, Pclass),
step1 AS (
    SELECT s.PassengerId, s.Sex, s.Pclass, coalesce(s.Age, med.m) AS age1, s.Age IS NULL AS imputed
    FROM stacked s LEFT JOIN med ON s.Sex IS NOT DISTINCT FROM med.Sex
                                AND s.Pclass IS NOT DISTINCT FROM med.Pclass
)
SELECT PassengerId, Sex, Pclass, coalesce(age1, (SELECT median(age1) FROM step1)) AS age_filled, imputed
FROM step1
"""

AGE_HISTOGRAM_SQL = "WITH" + _STACKED_SQL + """,
st AS (
    SELECT count(Age) AS n,
           CASE WHEN min(Age) = max(Age) THEN min(Age) - 0.5 ELSE min(Age) END AS lo,
           CASE WHEN min(Age) = max(Age) THEN max(Age) + 0.5 ELSE max(Age) END AS hi
    FROM stacked
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 31) t(b)),
binned AS (
    SELECT (SELECT max(b) FROM range(1, 31) t(b) WHERE Age >= lo + (b - 1) * ((hi - lo) / 30)) AS bin
    FROM stacked, st WHERE Age IS NOT NULL
)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 30 AS bin_start, lo + bins.bin * (hi - lo) / 30 AS bin_end,
       count(binned.bin) AS passengers, count(binned.bin) / (n * (hi - lo) / 30) AS density
FROM bins CROSS JOIN st LEFT JOIN binned ON binned.bin = bins.bin
WHERE n > 0
GROUP BY bins.bin, lo, hi, n
"""

_KDE_SQL = """
vals AS (SELECT {g} AS g, CAST({v} AS DOUBLE) AS v FROM {t} WHERE {g} IS NOT NULL AND {v} IS NOT NULL),
st AS (
    SELECT g, count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx FROM vals GROUP BY g
    HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (
    SELECT g, n, s * pow(n, -0.2) AS h, CAST(p AS INTEGER) AS point,
           (mn - (mx - mn) / 2) + (p - 1) * (2 * (mx - mn) / 999) AS x
    FROM st, range(1, 1001) t(p)
)
SELECT grid.g AS {g}, point, x,
       sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN vals USING (g)
GROUP BY grid.g, point, x, n, h
"""

AGE_DENSITY_BY_CLASS_SQL = "WITH" + _KDE_SQL.format(g="Pclass", v="Age", t="passengers_train")

CLASS_DENSITY_BY_SEX_SQL = "WITH" + _STACKED_SQL + "," + _KDE_SQL.format(g="Sex", v="Pclass", t="stacked")

TITLE_WEIGHTS_SQL = "WITH" + _STACKED_SQL + """,
terms AS (
    SELECT unnest(string_split_regex(trim(title), '\\s+')) AS term FROM titled WHERE title IS NOT NULL
),
counts AS (SELECT term, count(*) AS occurrences FROM terms WHERE term <> '' GROUP BY term)
SELECT term, occurrences, occurrences / (SELECT max(occurrences) FROM counts) AS weight FROM counts
"""

SURVIVORS_BY_TITLE_SQL = "WITH" + _STACKED_SQL + """
SELECT title, nullif(count(*) FILTER (WHERE Survived = 1), 0) AS survived, count(*) AS total
FROM titled WHERE title IS NOT NULL GROUP BY title
"""

_BANDS_SQL = """
banded AS (
    SELECT Survived, Embarked,
           CASE WHEN Age > 0 AND Age <= 10 THEN '(0, 10]' WHEN Age > 10 AND Age <= 20 THEN '(10, 20]'
                WHEN Age > 20 AND Age <= 30 THEN '(20, 30]' WHEN Age > 30 AND Age <= 40 THEN '(30, 40]'
                WHEN Age > 40 AND Age <= 50 THEN '(40, 50]' WHEN Age > 50 AND Age <= 60 THEN '(50, 60]'
                WHEN Age > 60 AND Age <= 70 THEN '(60, 70]' WHEN Age > 70 AND Age <= 80 THEN '(70, 80]'
           END AS age,
           CASE WHEN SibSp >= 0 AND SibSp <= 1 THEN '[0, 1]' WHEN SibSp > 1 AND SibSp <= 8
                THEN '(' || (SibSp - 1) || ', ' || SibSp || ']' END AS sibsp,
           CASE WHEN Parch >= 0 AND Parch <= 1 THEN '[0, 1]' WHEN Parch > 1 AND Parch <= 6
                THEN '(' || (Parch - 1) || ', ' || Parch || ']' END AS parch,
           CASE WHEN Fare > 0 AND Fare <= 7.9 THEN 'Low' WHEN Fare > 7.9 AND Fare <= 14.45 THEN 'Mid'
                WHEN Fare > 14.45 AND Fare <= 31.28 THEN 'High_Mid' WHEN Fare > 31.28 AND Fare <= 120 THEN 'High'
           END AS fare
    FROM passengers_train
),
long AS (
    SELECT 'age' AS dimension, age AS band, Survived FROM banded
    UNION ALL SELECT 'sibsp', sibsp, Survived FROM banded
    UNION ALL SELECT 'parch', parch, Survived FROM banded
    UNION ALL SELECT 'fare', fare, Survived FROM banded
)"""

PASSENGER_BAND_COUNTS_SQL = "WITH" + _BANDS_SQL + """,
grid(dimension, band) AS (VALUES
    ('age', '(0, 10]'), ('age', '(10, 20]'), ('age', '(20, 30]'), ('age', '(30, 40]'),
    ('age', '(40, 50]'), ('age', '(50, 60]'), ('age', '(60, 70]'), ('age', '(70, 80]'),
    ('sibsp', '[0, 1]'), ('sibsp', '(1, 2]'), ('sibsp', '(2, 3]'), ('sibsp', '(3, 4]'),
    ('sibsp', '(4, 5]'), ('sibsp', '(5, 6]'), ('sibsp', '(6, 7]'), ('sibsp', '(7, 8]'),
    ('parch', '[0, 1]'), ('parch', '(1, 2]'), ('parch', '(2, 3]'), ('parch', '(3, 4]'),
    ('parch', '(4, 5]'), ('parch', '(5, 6]'),
    ('fare', 'Low'), ('fare', 'Mid'), ('fare', 'High_Mid'), ('fare', 'High'))
SELECT g.dimension, g.band, count(l.band) AS passengers
FROM grid g LEFT JOIN long l ON l.dimension = g.dimension AND l.band = g.band
GROUP BY g.dimension, g.band
"""

PASSENGER_BAND_CROSSTAB_SQL = "WITH" + _BANDS_SQL + """,
kept AS (
    SELECT dimension, band, Survived AS y FROM long WHERE band IS NOT NULL AND Survived IS NOT NULL
    UNION ALL
    SELECT 'port', Embarked, Survived FROM banded WHERE Embarked IS NOT NULL AND Survived IS NOT NULL
)
SELECT dimension, band, s.survived, count(*) FILTER (WHERE y = s.survived) AS passengers
FROM kept, (VALUES (0), (1)) s(survived)
GROUP BY dimension, band, s.survived
"""
