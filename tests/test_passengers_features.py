"""Passenger profiles and feature encoding on a golden table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.functions.text import extract_title
from tidewater.operators.profile import equal_width_histogram, gaussian_kde
from tidewater.plans import passengers
from tidewater.sources.tables import PASSENGERS_TEST_SCHEMA, PASSENGERS_TRAIN_SCHEMA

# Invented passengers: ages and fares on band edges, a missing age and port,
# a doubled-quote nickname, several cabins in one field.
TRAIN = [
    (1, 0, 3, "Ash, Mr. Al", "male", 10.0, 0, 0, "T1", 7.90, None, "S"),
    (2, 1, 3, "Bay, Mr. Bo", "male", 21.0, 1, 0, "T2", 7.91, None, "C"),
    (3, 0, 3, "Cox, Dr. Cy", "male", None, 0, 0, "T3", 0.0, None, None),
    (4, 1, 1, 'Day, Mrs. Di "Dee"', "female", 80.0, 1, 2, "T4", 120.0, "B1 B2", "S"),
]
TEST = [
    (5, 2, "Elm, Miss. Eve", "female", None, 0, 0, "T5", 120.01, "C3", "C"),
    (6, 1, "Fox, Mrs. Fay", "female", 30.0, 0, 1, "T6", 31.28, None, "Q"),
]


@pytest.fixture(scope="module")
def golden(spark):
    train = spark.createDataFrame(TRAIN, PASSENGERS_TRAIN_SCHEMA)
    test = spark.createDataFrame(TEST, PASSENGERS_TEST_SCHEMA)
    return train, test


def test_age_imputation_group_then_overall(spark, golden):
    got = {r.PassengerId: (r.age_filled, r.imputed) for r in passengers.impute_age(passengers.stack_passengers(*golden)).collect()}
    assert got[3] == (15.5, True)  # median of the male third-class ages 10 and 21
    assert got[5] == (21.0, True)  # no ages in its group: overall median after the group fill
    assert got[1] == (10.0, False)


def test_name_without_comma_has_no_title(spark):
    df = spark.createDataFrame([("Nocomma Mr. X",), ("A, the Countess. of B",)], "Name string")
    assert [r.t for r in df.select(extract_title("Name").alias("t")).collect()] == [None, "the Countess"]


def test_kde_matches_brute_force(spark):
    vals = {"a": [1.0, 2.0, 2.0, 7.5], "b": [3.0, 3.0, 3.0], "c": [4.0]}
    df = spark.createDataFrame([(g, v) for g, vs in vals.items() for v in vs], "g string, v double")
    got = {(r.g, r.point): (r.x, r.density) for r in gaussian_kde(df, "g", "v", 50).collect()}
    assert {g for g, _ in got} == {"a"}  # no spread, or a single value: no rows
    v = np.array(vals["a"])
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(v.min() - (v.max() - v.min()) / 2, v.max() + (v.max() - v.min()) / 2, 50)
    dens = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    for i in range(50):
        x, d = got[("a", i + 1)]
        assert abs(x - grid[i]) < 1e-9 and abs(d - dens[i]) < 1e-12


def test_histogram_last_bin_closed_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (None,)], "v double")
    rows = equal_width_histogram(df, "v", 3).orderBy("bin").collect()
    assert [r.passengers for r in rows] == [1, 1, 1]
    assert abs(sum(r.density * (r.bin_end - r.bin_start) for r in rows) - 1.0) < 1e-12
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = equal_width_histogram(const, "v", 2).orderBy("bin").collect()
    assert [(r.bin_start, r.bin_end, r.passengers) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert equal_width_histogram(empty, "v").count() == 0


def test_band_counts_list_every_band(spark, golden):
    rows = passengers.band_counts(golden[0]).collect()
    assert len(rows) == 26
    got = {(r.dimension, r.band): r.passengers for r in rows}
    assert got[("fare", "Low")] == 1 and got[("fare", "High")] == 1 and got[("fare", "Mid")] == 1
    assert got[("age", "(30, 40]")] == 0
    assert got[("sibsp", "[0, 1]")] == 4


def test_quantiles_approx_within_rank_bound(spark, sf_dir):
    stacked = passengers._stacked(spark, sf_dir)
    approx = {r.column_name: r for r in passengers.approx_quartiles(stacked, ["Age", "Fare"]).collect()}
    for col in ("Age", "Fare"):
        vals = sorted(r[0] for r in stacked.select(col).where(F.col(col).isNotNull()).collect())
        n = len(vals)
        assert approx[col]["count"] == n
        for p, q in ((0.25, approx[col].q25), (0.5, approx[col].q50), (0.75, approx[col].q75)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_bound(spark, sf_dir):
    from tidewater.plans import mart

    incidents, _ = mart._inputs(spark, sf_dir)
    approx = {r.column_name: r for r in mart.incident_distinct_profile_approx(spark, sf_dir).collect()}
    exact = incidents.agg(*[F.count_distinct(c).alias(c) for c in incidents.columns]).first()
    for c in incidents.columns:
        e, a = exact[c], approx[c].approx_distinct
        assert abs(a - e) <= (2 if e < 40 else 0.05 * e), c


def test_histogram_edges_belong_to_the_bin_they_start(spark):
    ages = spark.createDataFrame([(0.0,), (46.0,), (92.0,)], "Age double")
    bins = {r.bin: r.passengers for r in equal_width_histogram(ages, "Age").collect()}
    assert bins[1] == bins[16] == bins[30] == 1
