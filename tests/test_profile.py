"""Exact quantiles and densities against plain calculations."""

import numpy as np
import pytest

from tidewater.operators.profile import describe_numeric, exact_quantiles, gaussian_kde


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_quantiles_over_many_ranges(spark, partitions):
    draw = np.random.default_rng(4)
    columns = {
        "spread": draw.lognormal(3, 2, 4001),
        "tied": np.minimum(draw.poisson(0.4, 4001), 3).astype(float),
        "one": np.full(4001, 7.5),
    }
    rows = [(*map(float, r), None, float(i) if i < 2 else None) for i, r in enumerate(zip(*columns.values()))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.createDataFrame(rows, "spread double, tied double, one double, empty double, `two.x` double")
        shares = (0.0, 0.1, 0.25, 0.5, 0.999, 1.0)
        got = {r.column_name: r.q for r in exact_quantiles(df, df.columns, shares).collect()}
        plain = {r.column_name: r for r in describe_numeric(df, df.columns).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(got) == {*columns, "two.x"}
    for name, values in {**columns, "two.x": np.array([0.0, 1.0])}.items():
        assert got[name] == pytest.approx(np.quantile(values, shares), rel=1e-12)
    assert plain["empty"]["count"] == 0 and plain["empty"].q50 is None and plain["one"].q25 == 7.5


def test_density_far_from_narrow_kernels_is_zero(spark):
    # Two far clusters in a group of many rows: most grid points lie beyond the kernels' reach.
    values = [0.0] * 3000 + [1e-3 * i for i in range(50)] + [1000.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", None)], "g string, v double")
    got = {r.point: r.density for r in gaussian_kde(df, "g", "v", 200).collect()}
    h = np.std(values, ddof=1) * len(values) ** -0.2
    grid = np.linspace(-500, 1500, 200)
    want = [np.exp(-(((x - np.array(values)) / h) ** 2) / 2).sum() / (len(values) * h * np.sqrt(2 * np.pi)) for x in grid]
    assert sorted(got) == list(range(1, 201))
    assert [got[i + 1] for i in range(200)] == pytest.approx(want, rel=1e-9)
    assert min(got.values()) == 0.0
