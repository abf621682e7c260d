"""The forecast against repeating the year before, and its use of known months only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import crime_patterns
from tidewater.sources.tables import read_table


def _errors(rows, counts):
    """Absolute differences over the test year: of the forecast, and of last year's counts."""
    tested = [r for r in rows if r.actual is not None]
    before = lambda r: counts.get((r.DISTRICT, r.month.year - 1, r.month.month), 0)
    return sum(abs(r.expected - r.actual) for r in tested), sum(abs(before(r) - r.actual) for r in tested)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_beats_repeating_the_year_before(spark, data_root, folder):
    tables = [read_table(spark, os.path.join(data_root, folder), name) for name in ("incidents", "offense_codes")]
    rows = crime_patterns.forecast(*tables).collect()
    used = crime_patterns.enrich_incidents(*tables).groupBy("DISTRICT", "YEAR", "MONTH").count().collect()
    counts = {(r.DISTRICT, r.YEAR, r.MONTH): r["count"] for r in used}
    last = max((y, m) for _, y, m in counts)
    assert len(rows) == 24 * len({d for d, *_ in counts})
    assert {(r.DISTRICT, r.month) for r in rows if r.actual is None} == {
        (d, dt.date(last[0] + (last[1] + k) // 12, (last[1] + k) % 12 + 1, 1)) for d in {d for d, *_ in counts} for k in range(12)
    }
    assert all(r.actual == counts.get((r.DISTRICT, r.month.year, r.month.month), 0) for r in rows if r.actual is not None)
    assert all(r.expected >= 0 for r in rows)
    ours, repeated = _errors(rows, counts)
    assert ours < repeated


def test_the_test_year_is_not_used_to_foretell_it(spark, data_root):
    incidents, codes = (read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in ("incidents", "offense_codes"))
    inside = "YEAR * 12 + MONTH > 2018 * 12 + 6"
    changed = incidents.where(f"not ({inside})").union(incidents.where(f"{inside} and (HOUR < 3 or YEAR * 12 + MONTH = 2019 * 12 + 6)"))
    expected = lambda rows: {(r.DISTRICT, r.month): r.expected for r in rows.where("actual is not null").collect()}
    assert expected(crime_patterns.forecast(incidents, codes)) == pytest.approx(expected(crime_patterns.forecast(changed, codes)))


def test_no_incidents(spark, data_root):
    incidents, codes = (read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in ("incidents", "offense_codes"))
    assert crime_patterns.forecast(incidents.where(F.lit(False)), codes).count() == 0
