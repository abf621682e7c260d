"""Jobs over stored event tables and CSV exports."""

import os

import pytest

from tidewater.plans import mart, weblog

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_dashboard_reads_only_the_dates_in_range(spark, tmp_path):
    events = str(tmp_path / "events")
    weblog.weblog_ingest(spark, BASE, events)
    stored = weblog.weblog_dashboard(spark, BASE, events_path=events)
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    parsed = weblog.weblog_dashboard(spark, BASE)
    assert sorted(map(str, stored.collect())) == sorted(map(str, parsed.collect()))


def _exports(tmp_path, hour):
    """Made-up incident and code exports."""
    incidents, codes = tmp_path / "incidents.csv", tmp_path / "codes.csv"
    incidents.write_text(
        "INCIDENT_NUMBER,OFFENSE_CODE,DISTRICT,REPORTING_AREA,SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET,Lat,Long\n"
        f'I1,7,A1,1,,2018-01-02 03:04:05,2018,1,Tuesday,{hour},Part One,"THE ""OLD"" ST, N",42.5,-71.5\n',
        encoding="latin-1",
    )
    codes.write_text("CODE,NAME\n7,LARCENY - BICYCLE\n", encoding="latin-1")
    return str(incidents), str(codes)


def test_mart_from_csv(spark, tmp_path):
    rows = mart.district_crime_mart_from_csv(spark, *_exports(tmp_path, 3), str(tmp_path / "mart")).collect()
    assert [r["DISTRICT"] for r in rows] == ["A1"]
    assert "LARCENY" in str(rows[0])


def test_bad_value_in_an_unused_column_stops_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        mart.district_crime_mart_from_csv(spark, *_exports(tmp_path, "three"), str(tmp_path / "mart"))
