"""Stored sketches and frequent values against counting everything."""

from pyspark.sql import functions as F

from tidewater.operators.ranking import frequent_values
from tidewater.operators.sketches import add_rows, stored_distinct_counts
from tidewater.plans import weblog


def test_merged_sketches_estimate_all_rows(spark, tmp_path):
    store = str(tmp_path)
    assert stored_distinct_counts(spark, store).count() == 0
    rows = spark.range(40_000).selectExpr("id", "id % 50 as few", "if(id % 4 = 0, null, cast(id % 9000 as string)) as `many.x`", "cast(null as int) as none")
    for i in (0, 1, 2, 1):  # one delivery comes twice
        add_rows(rows.where(f"id % 3 = {i}"), store, str(i))
    got = {r.column_name: r for r in stored_distinct_counts(spark, store).collect()}
    exact = {"id": 40_000, "few": 50, "many.x": rows.select("`many.x`").distinct().count() - 1, "none": 0}
    assert {k: r.exact_nulls for k, r in got.items()} == {"id": 0, "few": 0, "many.x": 10_000, "none": 40_000}
    assert all(r["rows"] == 40_000 for r in got.values())
    assert all(abs(got[k].approx_distinct - n) <= 0.05 * n for k, n in exact.items())


def test_frequent_values_are_exact_or_unsure(spark):
    # A few common values among very many rare ones, with ties and nulls.
    rows = spark.range(60_000).select(
        F.expr("case when id % 10 < 4 then concat('top', id % 10) when id % 10 = 4 then null else concat('rare', id) end").alias("url")
    )
    assert [tuple(r) for r in frequent_values(rows, "url", 4).collect()] == [(f"top{i}", 6000) for i in range(4)]
    assert frequent_values(rows, "url", 5) is None
    for n in (4, 5):
        assert weblog.top_stored_values(rows, "url", n).collect() == weblog.top_values(rows, "url", n).collect()
