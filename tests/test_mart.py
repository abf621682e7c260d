"""District mart: golden case, dictionary rules and plan shape."""

import os

from pyspark.sql import functions as F

from tidewater.operators.joins import lookup_join
from tidewater.plans import mart
from tidewater.sources.tables import INCIDENTS_SCHEMA, OFFENSE_CODES_SCHEMA

# Invented dictionary rows: duplicate codes, Latin-1 text, names with and
# without ' -'.
CODES = [
    (1, "BURGLARY - SHOP - ATTEMPT"),
    (1, "ARSON"),
    (2, "HIT-AND-RUN - INJURY"),
    (3, "FRAUD"),
    (4, "THEFT - CAFÉ"),
]

# Invented incidents: a null district, null and -1 coordinates, an unknown
# code, a row with exactly one -1.
INCIDENTS = [
    ("A1", 2017, 1, 1, 42.0, -71.0),
    ("A1", 2018, 1, 4, 44.0, -73.0),
    ("A1", 2018, 1, 4, -1.0, -1.0),
    ("A1", 2018, 1, 2, None, None),
    ("A1", 2018, 1, 3, -1.0, -70.0),
    ("A1", 2018, 2, 99, 10.0, 10.0),
    (None, 2017, 5, 2, 41.0, -70.0),
    ("B2", 2017, 5, 3, -1.0, -1.0),
]


def _frames(spark):
    codes = spark.createDataFrame(CODES, OFFENSE_CODES_SCHEMA)
    full = [
        (f"I{i}", code, d, "", None, None, y, m, "Monday", 0, None, None, lat, lng)
        for i, (d, y, m, code, lat, lng) in enumerate(INCIDENTS)
    ]
    incidents = spark.createDataFrame(full, INCIDENTS_SCHEMA)
    return incidents, codes


def test_golden_mart(spark):
    incidents, codes = _frames(spark)
    rows = [tuple(r) for r in mart.district_mart(incidents, codes).collect()]
    assert rows == [
        ("A1", 5, 1, "THEFT, BURGLARY, FRAUD", 43.0, -72.0),
        ("N/A", 1, 1, "HIT-AND-RUN", 41.0, -70.0),
    ]


def test_coordinate_rules_are_not_complements(spark):
    incidents, _ = _frames(spark)
    r = mart.coordinate_quality(incidents).first()
    assert (r.valid_rows, r.invalid_rows, r.rows) == (4, 3, 8)


def test_dictionary_keeps_greatest_name_and_prefix(spark):
    codes = spark.createDataFrame(
        [(5, "A-B - C - D"), (5, None), (6, None), (7, "FRAUD"), (7, "FRAUD"), (8, "trailing ")],
        OFFENSE_CODES_SCHEMA,
    )
    got = {r.CODE: (r.NAME, r.CRIME_TYPE) for r in mart.offense_dictionary(codes).collect()}
    assert got == {5: ("A-B - C - D", "A-B"), 6: (None, None), 7: ("FRAUD", "FRAUD"), 8: ("trailing ", "trailing ")}


def test_monthly_median_is_lower_median(spark):
    # Counts 1, 2, 3, 10 per month give 2; counts 1, 4 give 1.
    codes = spark.createDataFrame([(1, "X")], OFFENSE_CODES_SCHEMA)
    months = {"D1": [1, 2, 3, 10], "D2": [1, 4]}
    rows = []
    for d, counts in months.items():
        for month, n in enumerate(counts, start=1):
            rows += [(f"{d}-{month}-{k}", 1, d, "", None, None, 2018, month, "Monday", 0, None, None, 1.0, 1.0) for k in range(n)]
    incidents = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    got = {r.DISTRICT: r.crimes_monthly for r in mart.district_metrics(mart.enrich_incidents(incidents, codes)).collect()}
    assert got == {"D1": 2, "D2": 1}


def test_result_does_not_depend_on_partitioning(spark, sf_dir):
    incidents, codes = mart._inputs(spark, sf_dir)
    a = sorted(tuple(r) for r in mart.district_mart(incidents, codes).collect())
    b = sorted(tuple(r) for r in mart.district_mart(incidents.repartition(13), codes.repartition(3)).collect())
    assert [x[:4] for x in a] == [x[:4] for x in b]
    for x, y in zip(a, b):
        assert abs(x[4] - y[4]) < 1e-9 and abs(x[5] - y[5]) < 1e-9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_broadcasts_dictionary_and_scans_once(spark, sf_dir):
    plan = _plan(mart.district_mart(*mart._inputs(spark, sf_dir)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("incidents.parquet") == 1  # the facts are scanned once


def test_top10_pushes_district_filter_to_scan(spark, sf_dir):
    df = mart.district_top10_crime_types(spark, sf_dir, "C1")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(DISTRICT), EqualTo(DISTRICT,C1)" in plan or "EqualTo(DISTRICT,C1)" in plan


def test_mart_overwrites_single_file(spark, sf_dir, tmp_path):
    out = str(tmp_path / "mart")
    mart.district_crime_mart(spark, sf_dir, out)
    first = spark.read.parquet(out).collect()
    mart.district_crime_mart(spark, sf_dir, out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 1
    again = spark.read.parquet(out).collect()
    assert [r.DISTRICT for r in again] == sorted(r.DISTRICT for r in again)
    assert len(again) == len(first)


def test_top_k_per_group_breaks_ties_by_the_last_key(spark):
    from tidewater.operators.ranking import keep_greatest, top_k_per_group

    df = spark.createDataFrame(
        [("d1", "a", 3), ("d1", "b", 3), ("d1", "c", 5), ("d1", "d", 1), ("d2", "x", 1)],
        "d string, t string, n int",
    )
    got = sorted(
        (r.d, r.rank, r.t) for r in top_k_per_group(df, ["d"], [F.desc("n"), F.asc("t")], 3).collect()
    )
    assert got == [("d1", 1, "c"), ("d1", 2, "a"), ("d1", 3, "b"), ("d2", 1, "x")]
    names = spark.createDataFrame([(1, None), (1, "B"), (1, "a"), (2, None)], "k int, v string")
    assert sorted((r.k, r.v) for r in keep_greatest(names, ["k"], "v").collect()) == [(1, "a"), (2, None)]


def test_replaced_dictionary_takes_effect(spark, tmp_path):
    facts = spark.createDataFrame([("I1", 1, "A", None, None)], "INCIDENT_NUMBER string, OFFENSE_CODE int, DISTRICT string, Lat double, Long double")
    seen = []
    for name in ("OLD", "NEW"):
        path = str(tmp_path / "codes")
        spark.createDataFrame([(1, name)], "CODE int, NAME string").write.mode("overwrite").parquet(path)
        dictionary = mart.offense_dictionary(spark.read.parquet(path))
        seen.append(lookup_join(facts, dictionary.withColumnRenamed("CODE", "OFFENSE_CODE"), "OFFENSE_CODE").first()["NAME"])
    assert seen == ["OLD", "NEW"]


def test_marts_of_different_inputs_stay_apart(spark, data_root, sf_dir):
    first = mart.district_crime_mart(spark, sf_dir)
    before = first.collect()
    mart.district_crime_mart(spark, f"{data_root}/sf0.001")
    assert first.collect() == before
