"""Visits at the edges of a pause and of a day."""

import datetime as dt

from tidewater.plans import visits

# Invented access-log lines of one client.
TIMES = ["29/Nov/2017:23:40:00", "30/Nov/2017:00:10:00", "30/Nov/2017:00:10:00", "30/Nov/2017:00:40:01"]


def _lines(spark, times):
    rows = [("log-1", i, f"192.0.2.1,[{t},GET /p{i} HTTP/1.1,{200 + 204 * (i % 2)}") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "path string, line_no bigint, message string")


def test_a_pause_of_exactly_the_limit_joins_and_a_longer_one_splits(spark):
    rows = visits.visits(visits.to_events(_lines(spark, TIMES))).orderBy("session_start").collect()
    assert [(r.requests, r.urls, r.errors, r.entry_url, r.exit_url) for r in rows] == [(3, 3, 1, "/p0", "/p1"), (1, 1, 1, "/p3", "/p3")]
    assert rows[0].session_end == dt.datetime(2017, 11, 30, 0, 10)
