"""Web request events from access-log lines, and the dashboard aggregates.

Lines are parsed by one fixed grammar (``functions.weblog``); lines that do
not match (headers, shell errors, cut-off lines) are dropped, and matched
lines become typed events.  A request time that is not a real instant is
kept as an event with a null ``date_parsed`` and the tag
``_dateparsefailure``.  Events are appended to a Parquet table partitioned
by ``event_date``, which dashboard reads prune by date.

Parsing is a narrow, per-row stage (no shuffle).  Every dashboard figure is
one grouped aggregate with map-side combining, so a hot client or status
costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater import session
from tidewater.functions.weblog import LOG_LINE_PATTERN as _P
from tidewater.functions.weblog import (
    integer_part,
    log_fields_from_parts,
    log_parts,
    parse_log_time,
    with_log_fields,
)
from tidewater.operators.ranking import frequent_values, top_n
from tidewater.sources.sinks import append_partitioned
from tidewater.sources.tables import read_table

EVENT_COLUMNS = [
    "message",
    "type",
    "tags",
    "ip",
    "weblogdate",
    "http_method",
    "url",
    "http_version",
    "status",
    "date_parsed",
    "event_date",
]

EVENT_SCHEMA = (
    "message string, type string, tags array<string>, ip string, weblogdate string, "
    "http_method string, url string, http_version string, status int, "
    "date_parsed timestamp, event_date date"
)

# The saved dashboard time range, both ends inclusive (UTC).
DASHBOARD_START = dt.datetime(2017, 11, 7, 0, 0, 0, tzinfo=dt.timezone.utc)
DASHBOARD_END = dt.datetime(2018, 3, 2, 23, 59, 0, tzinfo=dt.timezone.utc)


def _utc(ts: dt.datetime) -> dt.datetime:
    """A bound as an aware UTC instant; a naive bound is read as UTC.

    Spark turns a naive literal into an instant with the Python process's
    local zone, which would shift the range on a driver outside UTC.
    """
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


# ------------------------------------------------------------------ parsing


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``matched`` and its six captured fields as text."""
    parsed = with_log_fields(lines.select("path", "line_no", "message"))
    return parsed.select(
        "path",
        "line_no",
        "matched",
        "ip",
        "weblogdate",
        "http_method",
        "url",
        "http_version",
        F.col("status_text"),
    )


def to_events(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events from matched lines; repeated lines stay repeated.

    The grammar and the time format each run once per line, in projections
    below a one-element ``inline``; the event columns come out of it, so
    later filters (match, time range) sit above the generator and never
    re-run the regex.  Works on a batch or a streaming frame with a
    ``message`` column: it keeps no state across rows.  Columns named in
    ``keep`` come first.
    """
    parts = lines.select("message", *keep).withColumn("__parts", log_parts("message"))
    matched, fields = log_fields_from_parts(F.col("__parts"))
    timed = parts.withColumn("__ts", parse_log_time(fields["weblogdate"]))
    ts = F.col("__ts")
    row = F.struct(
        matched.alias("matched"),
        F.col("message").alias("message"),
        F.lit("weblog").alias("type"),
        F.when(ts.isNull(), F.array(F.lit("Parsed"), F.lit("_dateparsefailure")))
        .otherwise(F.array(F.lit("Parsed")))
        .alias("tags"),
        fields["ip"].alias("ip"),
        fields["weblogdate"].alias("weblogdate"),
        fields["http_method"].alias("http_method"),
        fields["url"].alias("url"),
        fields["http_version"].alias("http_version"),
        integer_part(fields["status_text"]).alias("status"),
        ts.alias("date_parsed"),
        F.to_date(ts).alias("event_date"),
    )
    return timed.select(*keep, F.inline(F.array(row))).where(F.col("matched")).drop("matched")


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per log file: lines, events kept, lines dropped, unreadable times.

    The same single-pass parse as ``to_events`` over every line (one pass,
    one grouped aggregate keyed by file), to watch what ingestion drops.
    """
    parts = lines.select("path", "message").withColumn("__parts", log_parts("message"))
    matched, fields = log_fields_from_parts(F.col("__parts"))
    flags = parts.select(
        "path",
        matched.alias("matched"),
        (matched & parse_log_time(fields["weblogdate"]).isNull()).alias("bad_time"),
    )
    return flags.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("matched").alias("events"),
        F.count_if(~F.col("matched")).alias("dropped_lines"),
        F.count_if("bad_time").alias("date_parse_failures"),
    )


def reshipped_lines(lines: DataFrame) -> DataFrame:
    """Per log file: lines shipped more than once and their extra copies.

    Two grouped aggregates: copies per (path, line_no), then per path.
    """
    copies = lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return copies.groupBy("path").agg(
        F.count(F.lit(1)).alias("reshipped_lines"), F.sum(F.col("n") - 1).alias("extra_copies")
    )


def ingest(lines: DataFrame, table_path: str) -> None:
    """Append the events of ``lines`` to the event table at ``table_path``.

    A table that a stream writes is refused: its readers follow the stream's own
    log and would never see these rows.  ``plans.event_store`` takes both.
    """
    spark = lines.sparkSession
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/_spark_metadata")
    if log.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(log):
        raise ValueError(f"{table_path} is written by a stream; use an event store for both")
    append_partitioned(to_events(lines), table_path, "event_date")


def read_events(
    spark: SparkSession,
    table_path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Read the event table, limited to ``[start, end]`` when given.

    The bounds become a predicate on the partition column too, so only the
    folders of the dates in range are listed and read.
    """
    df = spark.read.schema(EVENT_SCHEMA).parquet(table_path)
    if start is not None or end is not None:
        df = in_range(df, start, end)
    return df


# ------------------------------------------------------------- aggregates


def in_range(events: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Events with ``start <= date_parsed <= end`` (null times are out)."""
    cond = F.col("date_parsed").isNotNull()
    if start is not None:
        start = _utc(start)
        cond = cond & (F.col("date_parsed") >= F.lit(start)) & (F.col("event_date") >= F.lit(start.date()))
    if end is not None:
        end = _utc(end)
        cond = cond & (F.col("date_parsed") <= F.lit(end)) & (F.col("event_date") <= F.lit(end.date()))
    return events.where(cond)


def time_bucket(ts: Column | str, interval: str = "day") -> Column:
    """Start of the UTC bucket holding ``ts``.

    ``day`` and ``week`` give a date (weeks start on Monday); ``hour``,
    ``minute``, ``month``, ``quarter`` and ``year`` a truncated timestamp; a
    duration such as ``'3 hours'`` a fixed-width window start.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if interval == "day":
        return F.to_date(c)
    if interval == "week":
        return F.to_date(F.date_trunc("week", c))
    if interval in ("second", "minute", "hour", "month", "quarter", "year"):
        return F.date_trunc(interval, c)
    return F.window(c, interval).start


def status_bucket(status: Column | str = "status", width: int = 1) -> Column:
    """``floor(status / width) * width`` as int; null stays null."""
    c = F.col(status) if isinstance(status, str) else status
    if width == 1:
        return c
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("int")


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per UTC day of ``date_parsed``; null times left out."""
    return (
        events.where(F.col("date_parsed").isNotNull())
        .groupBy(F.to_date("date_parsed").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def status_counts(events: DataFrame, width: int = 1) -> DataFrame:
    """Events per status bucket; a null status is a group of its own."""
    return events.groupBy(status_bucket("status", width).alias("status")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def status_over_time(
    events: DataFrame, interval: str = "day", width: int = 1, bucket_name: str = "bucket"
) -> DataFrame:
    """Events per (time bucket, status bucket); no gap filling."""
    return events.groupBy(
        time_bucket("date_parsed", interval).alias(bucket_name),
        status_bucket("status", width).alias("status"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def status_table_with_total(
    events: DataFrame, interval: str = "day", width: int = 1, bucket_name: str = "day"
) -> DataFrame:
    """``status_over_time`` plus one grand-total row (bucket and status null).

    The total adds up the grouped counts, whose shuffle Spark reuses, and is 0
    when there are no events.
    """
    keyed = events.select(
        time_bucket("date_parsed", interval).alias(bucket_name),
        status_bucket("status", width).alias("status"),
    )
    return with_total(keyed.groupBy(bucket_name, "status").agg(F.count(F.lit(1)).alias("requests")))


def with_total(counts: DataFrame) -> DataFrame:
    """``counts`` with a last row that adds up ``requests``, flagged ``is_total``."""
    total = counts.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), F.lit(True).alias("is_total"))
    return counts.withColumn("is_total", F.lit(False)).unionByName(total, allowMissingColumns=True)


def top_values(events: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values with their share of all events.

    The per-value counts are computed once and feed both the ranking and
    the total (a scalar subquery over the same counts, whose shuffle Spark
    reuses).  The null value is dropped after taking the first ``n + 1``
    groups, not before: a filter on the counts would be pushed below the
    aggregate and make the two branches differ.
    """
    counts = events.groupBy(col).agg(F.count(F.lit(1)).alias("requests"))
    total = counts.select(F.sum("requests")).scalar()
    order = [F.desc("requests"), F.asc(col)]
    head = counts.orderBy(*order).limit(n + 1).where(F.col(col).isNotNull())
    ranked = top_n(head, order, n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        col,
        "requests",
        (F.col("requests") * F.lit(100.0) / total).alias("share_percent"),
    )


def top_stored_values(events: DataFrame, col: str, n: int = 10) -> DataFrame:
    """``top_values`` over stored events, which are cheap to read twice: where the
    commonest values stand out, only these are counted and shuffled."""
    head = frequent_values(events, col, n)
    if head is None:
        return top_values(events, col, n)
    total = events.count()
    ranked = top_n(head, [F.desc("requests"), F.asc(col)], n)
    share = F.col("requests") * F.lit(100.0) / F.lit(total)
    return ranked.select(F.col("rank").cast("int").alias("rank"), col, "requests", share.alias("share_percent"))


def event_listing(events: DataFrame, n: int = 500) -> DataFrame:
    """The oldest ``n`` events (ties by message), numbered from 1."""
    cols = ["message", "date_parsed", "ip", "http_method", "url", "http_version", "status"]
    head = top_n(events.select(*cols), [F.asc("date_parsed"), F.asc("message")], n, "row_no")
    return head.select(F.col("row_no").cast("int").alias("row_no"), *cols)


# ---------------------------------------------------- automatic bucketing

# Candidate time intervals, finest first: (name for ``time_bucket``, seconds).
AUTO_INTERVALS = (
    ("1 second", 1),
    ("5 seconds", 5),
    ("10 seconds", 10),
    ("30 seconds", 30),
    ("minute", 60),
    ("5 minutes", 300),
    ("10 minutes", 600),
    ("30 minutes", 1800),
    ("hour", 3600),
    ("3 hours", 10800),
    ("12 hours", 43200),
    ("day", 86400),
    ("week", 604800),
    ("month", 2592000),
    ("year", 31536000),
)


def auto_interval(start: dt.datetime, end: dt.datetime, bars: int = 50) -> str:
    """Finest candidate interval giving at most ``bars`` buckets over the range."""
    span = max((end - start).total_seconds(), 1.0)
    for name, seconds in AUTO_INTERVALS:
        if span / seconds <= bars:
            return name
    return AUTO_INTERVALS[-1][0]


def auto_width(lo: int | None, hi: int | None, bars: int = 50) -> int:
    """Smallest width of the form 1, 2 or 5 x 10^k giving at most ``bars``
    buckets between ``lo`` and ``hi``."""
    if lo is None or hi is None:
        return 1
    span = hi - lo + 1
    scale = 1
    while True:
        for step in (1, 2, 5):
            width = step * scale
            if -(-span // width) <= bars:
                return width
        scale *= 10


def auto_bucket_panels(
    events: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    time_bars: int = 50,
    status_bars: int = 50,
) -> DataFrame:
    """Status-over-time counts with interval and status width chosen for the
    viewer's range and panel size.

    The interval follows from the range alone; the status width from the
    smallest and largest status in range (one aggregate, two numbers to the
    driver).  Columns: bucket_start, status_bucket, requests, interval,
    status_width.
    """
    kept = in_range(events, start, end)
    lo_hi = kept.agg(F.min("status").alias("lo"), F.max("status").alias("hi")).first()
    interval = auto_interval(start, end, time_bars)
    width = auto_width(lo_hi["lo"], lo_hi["hi"], status_bars)
    counts = kept.groupBy(
        time_bucket("date_parsed", interval).cast("timestamp").alias("bucket_start"),
        status_bucket("status", width).alias("status_bucket"),
    ).agg(F.count(F.lit(1)).alias("requests"))
    return counts.select(
        "bucket_start",
        "status_bucket",
        "requests",
        F.lit(interval).alias("interval"),
        F.lit(width).alias("status_width"),
    )


# ---------------------------------------------------------- query functions


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return to_events(read_table(spark, base_dir, "weblog_lines"))


def _dashboard_events(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """Events in the dashboard range: from the event table at ``events_path``,
    of which only the dates in range are read, or else parsed from the log."""
    if events_path:
        return read_events(session.configure(spark), events_path, DASHBOARD_START, DASHBOARD_END)
    return in_range(_events(spark, base_dir), DASHBOARD_START, DASHBOARD_END)


def weblog_parse_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log line with its match flag and the six captured fields."""
    session.configure(spark)
    return parse_lines(read_table(spark, base_dir, "weblog_lines"))


def weblog_ingest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the log's events to a date-partitioned table and read it back.

    Without ``table_path`` a new table below the shared working folder is
    used, so the result holds exactly one ingestion of the log.
    """
    session.configure(spark)
    table_path = table_path or session.work_path(spark, "weblog_events", fresh=True)
    ingest(read_table(spark, base_dir, "weblog_lines"), table_path)
    return read_events(spark, table_path)


def weblog_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines, events kept, junk lines dropped, unreadable times."""
    session.configure(spark)
    return ingest_audit(read_table(spark, base_dir, "weblog_lines"))


def weblog_reshipped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines shipped more than once and their extra copies."""
    session.configure(spark)
    return reshipped_lines(read_table(spark, base_dir, "weblog_lines"))


def weblog_date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose request time could not be read."""
    ev = _events(spark, base_dir)
    return ev.where(F.col("date_parsed").isNull()).select("message", "weblogdate", "ip", "url", "status")


def weblog_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC day over the whole log."""
    return daily_counts(_events(spark, base_dir))


def weblog_status_counts(spark: SparkSession, base_dir: str, width: int = 1) -> DataFrame:
    """Events per status bucket over the whole log, null status included."""
    return status_counts(_events(spark, base_dir), width)


def weblog_weekly_status_counts(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """Events per Monday-starting week and status in the dashboard range."""
    return status_over_time(_dashboard_events(spark, base_dir, events_path), "week", 1, "week_start")


def weblog_hourly_status_counts(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """Events per UTC hour and status in the dashboard range."""
    return status_over_time(_dashboard_events(spark, base_dir, events_path), "hour", 1, "hour_start")


def weblog_dashboard(
    spark: SparkSession, base_dir: str, interval: str = "day", width: int = 1, events_path: str | None = None
) -> DataFrame:
    """Events per day and status in the dashboard range, plus the total tile."""
    return status_table_with_total(_dashboard_events(spark, base_dir, events_path), interval, width, "day")


def weblog_event_listing(spark: SparkSession, base_dir: str, n: int = 500, events_path: str | None = None) -> DataFrame:
    """The oldest events in the dashboard range with their parsed fields."""
    return event_listing(_dashboard_events(spark, base_dir, events_path), n)


def weblog_top_clients(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """The ten busiest client addresses in the dashboard range, with shares."""
    top = top_stored_values if events_path else top_values
    return top(_dashboard_events(spark, base_dir, events_path), "ip", 10)


def weblog_top_urls(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """The ten most requested URLs in the dashboard range, with shares."""
    top = top_stored_values if events_path else top_values
    return top(_dashboard_events(spark, base_dir, events_path), "url", 10)


def weblog_auto_bucket_panels(
    spark: SparkSession, base_dir: str, time_bars: int = 50, status_bars: int = 50
) -> DataFrame:
    """Status-over-time counts with automatically chosen time and status buckets."""
    return auto_bucket_panels(
        _events(spark, base_dir), DASHBOARD_START, DASHBOARD_END, time_bars, status_bars
    )


# ------------------------------------------- expected results in DuckDB SQL
# DuckDB statements over a view named ``weblog_lines``; the tests compare
# them with the jobs above.  The grammar text is shared; the time guard
# spells out what the Spark time format accepts (one- or two-digit day and
# hour, three-letter month, four-digit year, two-digit minute and second
# below 60).

EVENTS_SQL = f"""
parsed AS (
    SELECT path, line_no, message,
           regexp_extract(message, '{_P}', 1) AS ip,
           regexp_extract(message, '{_P}', 2) AS weblogdate,
           regexp_extract(message, '{_P}', 3) AS http_method,
           regexp_extract(message, '{_P}', 4) AS url,
           regexp_extract(message, '{_P}', 5) AS http_version,
           regexp_extract(message, '{_P}', 6) AS status_text,
           coalesce(regexp_matches(message, '{_P}'), false) AS matched
    FROM weblog_lines
),
events AS (
    SELECT message, 'weblog' AS type, ip, weblogdate, http_method, url, http_version,
           TRY_CAST(regexp_extract(status_text, '^([+-]?)', 1)
                    || CASE WHEN regexp_extract(status_text, '^[+-]?(\\d*)', 1) = '' THEN '0'
                            ELSE regexp_extract(status_text, '^[+-]?(\\d*)', 1) END AS INTEGER) AS status,
           CASE WHEN regexp_full_match(weblogdate, '\\d{{1,2}}/[A-Za-z]{{3}}/\\d{{4}}:\\d{{1,2}}:\\d{{2}}:[0-5]\\d')
                THEN try_strptime(weblogdate, '%d/%b/%Y:%H:%M:%S') END AS date_parsed
    FROM parsed WHERE matched
),
kept AS (
    SELECT * FROM events
    WHERE date_parsed BETWEEN TIMESTAMP '2017-11-07 00:00:00' AND TIMESTAMP '2018-03-02 23:59:00'
)"""

WEBLOG_PARSE_LINES_SQL = "WITH" + EVENTS_SQL + """
SELECT path, line_no, matched,
       CASE WHEN matched THEN ip END AS ip, CASE WHEN matched THEN weblogdate END AS weblogdate,
       CASE WHEN matched THEN http_method END AS http_method, CASE WHEN matched THEN url END AS url,
       CASE WHEN matched THEN http_version END AS http_version,
       CASE WHEN matched THEN status_text END AS status_text
FROM parsed
"""

WEBLOG_INGEST_SQL = "WITH" + EVENTS_SQL + """
SELECT message, type,
       CASE WHEN date_parsed IS NULL THEN ['Parsed', '_dateparsefailure'] ELSE ['Parsed'] END AS tags,
       ip, weblogdate, http_method, url, http_version, status, date_parsed,
       CAST(date_parsed AS DATE) AS event_date
FROM events
"""

WEBLOG_INGEST_AUDIT_SQL = "WITH" + EVENTS_SQL + """,
flagged AS (
    SELECT path, matched,
           matched AND (CASE WHEN regexp_full_match(weblogdate, '\\d{1,2}/[A-Za-z]{3}/\\d{4}:\\d{1,2}:\\d{2}:[0-5]\\d')
                             THEN try_strptime(weblogdate, '%d/%b/%Y:%H:%M:%S') END) IS NULL AS bad_time
    FROM parsed
)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE matched) AS events,
       count(*) FILTER (WHERE NOT matched) AS dropped_lines,
       count(*) FILTER (WHERE bad_time) AS date_parse_failures
FROM flagged GROUP BY path
"""

WEBLOG_RESHIPPED_LINES_SQL = """
SELECT path, count(*) AS reshipped_lines, CAST(sum(n - 1) AS BIGINT) AS extra_copies
FROM (SELECT path, line_no, count(*) AS n FROM weblog_lines GROUP BY ALL HAVING count(*) > 1)
GROUP BY path
"""

WEBLOG_DATE_PARSE_FAILURES_SQL = "WITH" + EVENTS_SQL + """
SELECT message, weblogdate, ip, url, status FROM events WHERE date_parsed IS NULL
"""

WEBLOG_DAILY_COUNTS_SQL = "WITH" + EVENTS_SQL + """
SELECT CAST(date_parsed AS DATE) AS day, count(*) AS requests
FROM events WHERE date_parsed IS NOT NULL GROUP BY 1
"""

WEBLOG_STATUS_COUNTS_SQL = "WITH" + EVENTS_SQL + """
SELECT status, count(*) AS requests FROM events GROUP BY status
"""

WEBLOG_WEEKLY_STATUS_COUNTS_SQL = "WITH" + EVENTS_SQL + """
SELECT CAST(date_trunc('week', date_parsed) AS DATE) AS week_start, status, count(*) AS requests
FROM kept GROUP BY 1, 2
"""

WEBLOG_HOURLY_STATUS_COUNTS_SQL = "WITH" + EVENTS_SQL + """
SELECT date_trunc('hour', date_parsed) AS hour_start, status, count(*) AS requests
FROM kept GROUP BY 1, 2
"""

WEBLOG_DASHBOARD_SQL = "WITH" + EVENTS_SQL + """
SELECT CAST(date_parsed AS DATE) AS day, status, count(*) AS requests, false AS is_total
FROM kept GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*), true FROM kept
"""

WEBLOG_EVENT_LISTING_SQL = "WITH" + EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY date_parsed, message) AS INTEGER) AS row_no,
       message, date_parsed, ip, http_method, url, http_version, status
FROM kept ORDER BY row_no LIMIT 500
"""

_TOP_SQL = "WITH" + EVENTS_SQL + """,
counts AS (SELECT {col}, count(*) AS requests FROM kept GROUP BY {col}),
total AS (SELECT count(*) AS n FROM kept)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, {col}) AS INTEGER) AS rank,
       {col}, requests, 100.0 * requests / (SELECT n FROM total) AS share_percent
FROM counts WHERE {col} IS NOT NULL ORDER BY rank LIMIT 10
"""

WEBLOG_TOP_CLIENTS_SQL = _TOP_SQL.replace("{col}", "ip")

WEBLOG_TOP_URLS_SQL = _TOP_SQL.replace("{col}", "url")
