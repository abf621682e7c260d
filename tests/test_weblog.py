"""Weblog parsing, typed fields, dashboard aggregates and date pruning."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.weblog import integer_part, parse_log_time
from tidewater.plans import weblog

# Invented access-log lines: a header, a repeated line, a URL with a comma
# and a space, an IPv6 client wrapped in noise, a line one second past the
# dashboard range, an impossible date, an impossible address and junk.
LINES = [
    "IP,Time,URL,Status",
    "192.0.2.1,[29/Nov/2017:06:58:55,GET /login.php HTTP/1.1,200",
    "192.0.2.1,[29/Nov/2017:06:58:55,GET /login.php HTTP/1.1,200",
    "192.0.2.2,[1/Dec/2017:6:00:00,POST /find?q=a,b c HTTP/1.0,302",
    "noise 2001:db8::1,[02/Mar/2018:23:59:00,GET / HTTP/2,404 noise",
    "192.0.2.3,[02/Mar/2018:23:59:01,GET /late HTTP/1.1,200",
    "192.0.2.4,[31/Feb/2018:10:00:00,GET /bad-date HTTP/1.1,500",
    "999.0.2.5,[29/Nov/2017:07:00:00,GET /bad-ip HTTP/1.1,200",
    "sh:,cannot,open,file",
]


def _lines(spark, lines=LINES):
    return spark.createDataFrame(
        [("log-1", i + 1, m) for i, m in enumerate(lines)], "path string, line_no bigint, message string"
    )


def test_golden_events(spark):
    ev = weblog.to_events(_lines(spark)).collect()
    assert len(ev) == 6
    by_url = {}
    for e in ev:
        by_url.setdefault(e.url, []).append(e)
    assert len(by_url["/login.php"]) == 2
    assert by_url["/login.php"][0].date_parsed == dt.datetime(2017, 11, 29, 6, 58, 55)
    assert by_url["/find?q=a,b c"][0].status == 302
    assert by_url["/find?q=a,b c"][0].date_parsed == dt.datetime(2017, 12, 1, 6, 0, 0)
    assert by_url["/"][0].ip == "2001:db8::1"
    bad = by_url["/bad-date"][0]
    assert bad.date_parsed is None and bad.tags == ["Parsed", "_dateparsefailure"] and bad.event_date is None
    assert all(e.type == "weblog" for e in ev)


def test_golden_dashboard(spark):
    ev = weblog.in_range(weblog.to_events(_lines(spark)), weblog.DASHBOARD_START, weblog.DASHBOARD_END)
    rows = {(r.day, r.status, r.is_total): r.requests for r in weblog.status_table_with_total(ev).collect()}
    assert rows == {
        (dt.date(2017, 11, 29), 200, False): 2,
        (dt.date(2017, 12, 1), 302, False): 1,
        (dt.date(2018, 3, 2), 404, False): 1,
        (None, None, True): 4,
    }


def test_null_status_is_its_own_group_beside_the_total(spark):
    # Invented line whose status is beyond int range.
    lines = LINES[:2] + ["192.0.2.9,[29/Nov/2017:07:00:00,GET /x HTTP/1.1,99999999999"]
    ev = weblog.to_events(_lines(spark, lines))
    rows = sorted((str(r.status), r.is_total, r.requests) for r in weblog.status_table_with_total(ev).collect())
    assert rows == [("200", False, 1), ("None", False, 1), ("None", True, 2)]


def test_integer_part_and_time_parsing(spark):
    status = ["200", "+200", "-3", "200.7", ".5", "-0.5", "0000000200", "99999999999", "2147483647.9"]
    df = spark.createDataFrame([(s,) for s in status], "s string")
    got = [r.i for r in df.select(integer_part("s").alias("i")).collect()]
    assert got == [200, 200, -3, 200, 0, 0, 200, None, 2147483647]
    times = {
        "29/Nov/2017:06:58:55": dt.datetime(2017, 11, 29, 6, 58, 55),
        "1/dec/2017:6:00:00": dt.datetime(2017, 12, 1, 6, 0, 0),
        "30/Feb/2018:10:00:00": None,
        "29/November/2017:06:58:55": None,
        "29/Nov/17:06:58:55": None,
        "29/Nov/2017:06:58:60": None,
        "29/Nov/2017:06:58:55.123": None,
    }
    df = spark.createDataFrame([(k,) for k in times], "s string")
    got = {r.s: r.t for r in df.select("s", parse_log_time("s").alias("t")).collect()}
    assert got == times


def test_weeks_start_on_monday(spark):
    ev = weblog.to_events(_lines(spark))
    weeks = {r.bucket for r in weblog.status_over_time(ev, "week").collect() if r.bucket is not None}
    assert all(w.weekday() == 0 for w in weeks)
    assert dt.date(2017, 11, 27) in weeks


def test_event_table_reads_prune_dates(spark, tmp_path):
    table = str(tmp_path / "events")
    weblog.ingest(_lines(spark), table)
    df = weblog.read_events(spark, table, dt.datetime(2017, 12, 1), dt.datetime(2017, 12, 1, 23, 59))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert [r.url for r in df.collect()] == ["/find?q=a,b c"]
    # A second ingestion appends; a null request time lands in the null partition.
    weblog.ingest(_lines(spark), table)
    assert weblog.read_events(spark, table).count() == 12
    assert weblog.read_events(spark, table).where(F.col("event_date").isNull()).count() == 2


def test_top_values_share_uses_all_kept_events(spark):
    ev = weblog.to_events(_lines(spark))
    rows = weblog.top_values(ev, "ip", 2).collect()
    assert [(r.rank, r.ip, r.requests) for r in rows] == [(1, "192.0.2.1", 2), (2, "192.0.2.2", 1)]
    assert abs(rows[0].share_percent - 100 * 2 / 6) < 1e-9


def test_auto_buckets_follow_range_and_status_spread():
    assert weblog.auto_interval(dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2), 50) == "30 minutes"
    assert weblog.auto_interval(weblog.DASHBOARD_START, weblog.DASHBOARD_END, 50) == "week"
    assert weblog.auto_interval(weblog.DASHBOARD_START, weblog.DASHBOARD_END, 200) == "day"
    assert weblog.auto_width(200, 504, 50) == 10
    assert weblog.auto_width(200, 210, 50) == 1
    assert weblog.auto_width(None, None, 50) == 1


def test_one_pass_grammar_equals_per_group_extraction(spark):
    from tidewater.functions.weblog import LOG_FIELDS, LOG_LINE_PATTERN, with_log_fields

    # Invented tricky lines: a separator character and a tab inside the URL,
    # a line break before the match, a URL cut by a line break, two matches
    # on one line, lower-case and full month names, a null line.
    lines = [
        "10.0.0.1,[01/Nov/2017:10:00:00,GET /a\u0001b\tc HTTP/1.1,200",
        "prefix\n10.0.0.2,[01/nov/2017:10:00:00,GET /x HTTP/1.1,301",
        "10.0.0.3,[01/November/2017:10:00:00,GET /y\nz HTTP/1.1,200",
        "1.1.1.1,[1/Dec/2017:1:00:00,GET /p HTTP/1.1,200 2.2.2.2,[2/Dec/2017:2:00:00,GET /q HTTP/1.0,404",
        "x999.1.1.1,[1/Dec/2017:1:00:00,GET / HTTP/1.1,+200.5",
        None,
        "",
    ]
    df = spark.createDataFrame([(m,) for m in lines], "message string")
    got = [tuple(r) for r in with_log_fields(df).select("matched", *LOG_FIELDS).collect()]
    want = []
    for m in lines:
        sub = spark.createDataFrame([(m,)], "message string")
        hit = sub.select(F.coalesce(F.col("message").rlike(LOG_LINE_PATTERN), F.lit(False))).first()[0]
        groups = sub.select(*[F.regexp_extract("message", LOG_LINE_PATTERN, i + 1) for i in range(6)]).first()
        want.append((hit, *(tuple(groups) if hit else (None,) * 6)))
    assert got == want
    assert got[0][4] == "/a\u0001b\tc"
    assert got[3][1] == "1.1.1.1" and got[4][0] is False  # 999 is no octet; 99 follows a digit


def test_auto_bucket_panels_equal_counts_at_the_chosen_buckets(spark, sf_dir):
    events = weblog._events(spark, sf_dir)
    panels = weblog.auto_bucket_panels(events, weblog.DASHBOARD_START, weblog.DASHBOARD_END, 50, 50)
    rows = panels.collect()
    interval, width = rows[0].interval, rows[0].status_width
    assert {(r.interval, r.status_width) for r in rows} == {(interval, width)}
    kept = weblog.in_range(events, weblog.DASHBOARD_START, weblog.DASHBOARD_END).collect()
    expected = {}
    for e in kept:
        t = e.date_parsed
        if interval == "week":
            start = (t - dt.timedelta(days=t.weekday())).replace(hour=0, minute=0, second=0)
        elif interval == "day":
            start = t.replace(hour=0, minute=0, second=0)
        else:
            raise AssertionError(interval)
        s = None if e.status is None else (e.status // width) * width
        expected[(start, s)] = expected.get((start, s), 0) + 1
    assert {(r.bucket_start, r.status_bucket): r.requests for r in rows} == expected
    assert len({r.bucket_start for r in rows}) <= 50


def test_empty_range_has_a_total_of_zero(spark):
    events = spark.createDataFrame([], "date_parsed timestamp, status int")
    rows = [tuple(r) for r in weblog.status_table_with_total(events).collect()]
    assert rows == [(None, None, 0, True)]
