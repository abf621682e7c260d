"""Visits of web clients, and the paths they take through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import session
from tidewater.plans.weblog import EVENTS_SQL, to_events
from tidewater.sources.tables import read_table


def _requests_and_spans(events: DataFrame, pause_minutes: int) -> tuple[DataFrame, DataFrame]:
    """Requests added up by client, second and URL; start and end of each client's visits."""
    spark = events.sparkSession
    path = session.work_path(spark, "client_requests", fresh=True)
    events.where("date_parsed is not null").groupBy("ip", "date_parsed", "url").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # A session window ends before its gap does; log times are whole seconds,
    # so half a second more includes a pause of exactly the limit.
    gap = F.session_window("date_parsed", f"{pause_minutes} minutes 500 milliseconds")
    spans = (
        stored.select("ip", "date_parsed")
        .distinct()
        .groupBy("ip", gap)
        .agg(F.min("date_parsed").alias("session_start"), F.max("date_parsed").alias("session_end"))
        .select("ip", "session_start", "session_end")
    )
    return stored, spans


def _in_visits(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Each request with the visit that it belongs to, found by client and day."""
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    return (
        stored.withColumn("day", F.to_date("date_parsed"))
        .join(spans.withColumn("day", F.explode(days)), ["ip", "day"])
        .where("date_parsed between session_start and session_end")
    )


def visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: a client's requests with no pause above ``pause_minutes``.

    Events without a time are left out.  Entry and exit URL are those at the
    first and last moment, the smallest if there are several.

    Requests are first added up by client, second and URL, so repeated ones
    cost nothing later.  Only the distinct seconds of a client meet to find its
    visits; the requests then find theirs by client and day, which spreads a
    busy client over many tasks.
    """
    stored, spans = _requests_and_spans(events, pause_minutes)
    by_url = (
        _in_visits(stored, spans)
        .groupBy("ip", "session_start", "session_end", "url")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.min("date_parsed").alias("first"),
            F.max("date_parsed").alias("last"),
        )
    )
    return by_url.groupBy("ip", "session_start", "session_end").agg(
        F.sum("requests").alias("requests"),
        F.count("url").alias("urls"),
        F.sum("errors").alias("errors"),
        F.min(F.when(F.col("first") == F.col("session_start"), F.col("url"))).alias("entry_url"),
        F.min(F.when(F.col("last") == F.col("session_end"), F.col("url"))).alias("exit_url"),
    )


def page_flow(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """How often one page is opened directly after another within a visit.

    A page is a URL up to its first ``?`` that ends in ``/`` or ``.php``; other
    requests only keep a visit going.  Pages follow each other by time, then by
    whole URL.  ``from_page`` is null where a visit begins and ``to_page`` where it
    ends; ``share`` is of all moves from the same page.

    Pages are ordered hour by hour, and the hours are then linked by their first
    and last page, so a client that never pauses still spreads over many tasks.
    """
    page = F.substring_index("url", "?", 1)
    stored, spans = _requests_and_spans(events, pause_minutes)
    opened = _in_visits(stored, spans).where(page.endswith("/") | page.endswith(".php"))
    visit = ["ip", "session_start"]
    pages = opened.select(*visit, F.date_trunc("hour", "date_parsed").alias("hour"), "date_parsed", "url", page.alias("page"), "requests")
    move = lambda a, b, n=F.lit(1): (F.col(a).alias("from_page") if a else F.lit(None).cast("string").alias("from_page"), F.col(b).alias("to_page") if b else F.lit(None).cast("string").alias("to_page"), n.cast("bigint").alias("moves"))

    again = pages.where("requests > 1").select(*move("page", "page", F.col("requests") - 1))
    inside = Window.partitionBy(*visit, "hour").orderBy("date_parsed", "url")
    following = pages.withColumn("next", F.lead("page").over(inside)).where("next is not null").select(*move("page", "next"))
    place = F.struct("date_parsed", "url", "page")
    hours = pages.groupBy(*visit, "hour").agg(F.min(place)["page"].alias("first"), F.max(place)["page"].alias("last"))
    along = Window.partitionBy(*visit).orderBy("hour")
    linked = hours.withColumns({"next": F.lead("first").over(along), "opens": F.row_number().over(along) == 1})
    moves = (
        again.union(following)
        .union(linked.select(*move("last", "next")))  # null after the last hour
        .union(linked.where("opens").select(*move(None, "first")))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )
    totals = moves.groupBy(F.col("from_page").alias("page")).agg(F.sum("moves").alias("total"))
    return moves.join(totals, F.col("from_page").eqNullSafe(F.col("page"))).select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("total")).alias("share")
    )


def weblog_page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths through the site; lines shipped twice count once."""
    session.configure(spark)
    return page_flow(to_events(read_table(spark, base_dir, "weblog_lines").dropDuplicates(["path", "line_no"])))


def weblog_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client's visits with length, pages, errors, entry and exit page."""
    session.configure(spark)
    return visits(to_events(read_table(spark, base_dir, "weblog_lines")))


# ------------------------------------------- expected results in DuckDB SQL

WEBLOG_SESSIONS_SQL = "WITH" + EVENTS_SQL + """,
paused AS (
    SELECT *, coalesce(date_parsed - lag(date_parsed) OVER w > INTERVAL 30 MINUTE, true) AS opens
    FROM events WHERE date_parsed IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY date_parsed)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY date_parsed ROWS UNBOUNDED PRECEDING) AS visit
    FROM (SELECT * FROM paused ORDER BY ip, date_parsed, opens DESC)
),
bounded AS (
    SELECT *, min(date_parsed) OVER v AS session_start, max(date_parsed) OVER v AS session_end
    FROM numbered WINDOW v AS (PARTITION BY ip, visit)
)
SELECT ip, session_start, session_end, count(*) AS requests, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE status >= 400) AS errors,
       min(url) FILTER (WHERE date_parsed = session_start) AS entry_url,
       min(url) FILTER (WHERE date_parsed = session_end) AS exit_url
FROM bounded GROUP BY ip, session_start, session_end
"""

_SINGLE_LINES = "WITH single_lines AS (SELECT DISTINCT path, line_no, message FROM weblog_lines)," + EVENTS_SQL.replace(
    "weblog_lines", "single_lines"
)

WEBLOG_PAGE_FLOW_SQL = _SINGLE_LINES + WEBLOG_SESSIONS_SQL[len("WITH" + EVENTS_SQL) :].split(",\nbounded")[0] + """,
pages AS (
    SELECT *, split_part(url, '?', 1) AS page FROM numbered
    WHERE split_part(url, '?', 1) LIKE '%/' OR split_part(url, '?', 1) LIKE '%.php'
),
linked AS (
    SELECT page, lead(page) OVER w AS next, row_number() OVER w AS place
    FROM pages WINDOW w AS (PARTITION BY ip, visit ORDER BY date_parsed, url)
),
moves AS (
    SELECT page AS from_page, next AS to_page FROM linked UNION ALL SELECT NULL, page FROM linked WHERE place = 1
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page)::DOUBLE AS share
FROM moves GROUP BY from_page, to_page
"""
