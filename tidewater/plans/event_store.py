"""One event table for batch loads, streams and corrected deliveries.

What counts is the log file: the table holds the latest version of each, whichever
way it came.  A delivery writes its events into a folder of its own, partitioned
by date, with a list of the files it brings and their requests added up by hour
and status.  One commit record then makes all of it visible.  Readers follow the
records: they take each file's events from the last delivery that brought it, so
a corrected file takes the place of all its old events, also on dates that it no
longer has, and a delivery that breaks off leaves nothing.

A file that comes again unchanged is not stored again.  Versions are compared by
their number of lines and two sums over the lines' hashes.

Lists of log files have one row for a whole file, so they are sent to the lines and
events they are joined with, which stay where they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater import session
from tidewater.plans.weblog import DASHBOARD_END, DASHBOARD_START, EVENT_SCHEMA, in_range, time_bucket, to_events, with_total
from tidewater.sources import commits

_FILES_SCHEMA = "path string, lines bigint, low bigint, high bigint, delivery string, part string"
_COUNTS_SCHEMA = "path string, hour timestamp, status int, requests bigint, part string"
_HOUR = dt.timedelta(hours=1)


def _versions(lines: DataFrame) -> DataFrame:
    """Number of lines and content of every log file; the order of lines plays no part."""
    keyed = lines.select("path", F.xxhash64("message").alias("h"))
    return keyed.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("h", 32)).alias("high"),
    )


def live_files(spark: SparkSession, table: str) -> DataFrame:
    """Every log file with the delivery that brought its latest version."""
    parts = [(r["part"], n) for n, r in commits.history(spark, table) if r["part"]]
    order = spark.createDataFrame(parts, "part string, number bigint")
    if not parts:
        return spark.createDataFrame([], _FILES_SCHEMA)
    files = spark.read.schema(_FILES_SCHEMA).parquet(f"{table}/files").join(F.broadcast(order), "part")
    latest = files.groupBy("path").agg(F.max_by(F.struct("lines", "low", "high", "delivery", "part"), "number").alias("f"))
    return latest.select("path", "f.*")


def deliver(lines: DataFrame, table: str, delivery: str | None = None, once: str | None = None) -> bool:
    """Store the events of whole log files (``path``, ``message``); true if that changed the table.

    New and changed files replace their earlier versions.  Where a named
    ``delivery`` comes again without some of its files, these are withdrawn.  A
    delivery with the token ``once`` of an earlier one is skipped.  Repeated lines
    of a version stay repeated.
    """
    spark = session.configure(lines.sparkSession)
    if once is not None and any(r["once"] == once for _, r in commits.history(spark, table)):
        return False
    part = f"p{uuid.uuid4().hex[:12]}"
    live, new = live_files(spark, table), _versions(lines)
    before = live.select("path", F.struct("lines", "low", "high").alias("was"))
    changed = (
        new.join(before, "path", "left")
        .where(F.col("was").isNull() | (F.col("was") != F.struct("lines", "low", "high")))
        .select("path", "lines", "low", "high")
    )
    if delivery is not None:
        withdrawn = live.where((F.col("delivery") == delivery) & (F.col("lines") > 0)).join(new, "path", "left_anti")
        nothing = [F.lit(0).cast("bigint").alias(c) for c in ("lines", "low", "high")]
        changed = changed.union(withdrawn.select("path", *nothing))
    changed.withColumn("delivery", F.lit(delivery).cast("string")).write.parquet(f"{table}/files/part={part}")
    files = spark.read.schema(_FILES_SCHEMA).parquet(f"{table}/files").where(F.col("part") == part)
    if files.isEmpty():
        if once is not None:
            commits.commit(spark, table, {"part": None, "once": once})
        return False
    events = to_events(lines.join(F.broadcast(files.select("path")), "path", "left_semi"), keep=("path",))
    folder = f"{table}/events/part={part}"
    events.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(folder)
    stored = spark.read.schema(f"path string, {EVENT_SCHEMA}").parquet(folder)
    hourly = stored.groupBy("path", F.date_trunc("hour", "date_parsed").alias("hour"), "status").agg(F.count("*").alias("requests"))
    hourly.write.parquet(f"{table}/counts/part={part}")
    commits.commit(spark, table, {"part": part, "once": once})
    return True


def _live_rows(spark: SparkSession, table: str, kind: str, schema: str) -> DataFrame:
    live = live_files(spark, table)
    if commits.latest(spark, table) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{kind}").join(F.broadcast(live.select("path", "part")), ["path", "part"], "left_semi")


def read_store(spark: SparkSession, table: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The latest events of every log file with its ``path``, limited to ``[start, end]`` when given."""
    events = _live_rows(spark, table, "events", f"path string, {EVENT_SCHEMA}, part string").drop("part")
    return events if start is None and end is None else in_range(events, start, end)


def stored_dashboard(
    spark: SparkSession, table: str, start: dt.datetime = DASHBOARD_START, end: dt.datetime = DASHBOARD_END, interval: str = "day"
) -> DataFrame:
    """Requests by time and status with their total, from stored deliveries alone.

    ``interval`` is ``hour`` or longer.  Whole hours come from the stored counts;
    only the parts of an hour at either end of the range are read as events.
    """
    session.configure(spark)
    start, end = (t.replace(tzinfo=t.tzinfo or dt.timezone.utc) for t in (start, end))
    floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
    last = floor(end)
    first = min(start if start == floor(start) else floor(start) + _HOUR, last)
    tick = dt.timedelta(microseconds=1)
    counts = _live_rows(spark, table, "counts", _COUNTS_SCHEMA).where((F.col("hour") >= F.lit(first)) & (F.col("hour") < F.lit(last)))
    counts = counts.select("hour", "status", "requests")
    # Where the range lies within one hour, the second edge is all of it.
    edges = [(start, min(first, end + tick) - tick), (max(last, start), end)]
    for a, b in edges:
        if a <= b:
            counts = counts.union(read_store(spark, table, a, b).select("date_parsed", "status", F.lit(1).cast("bigint")))
    added = counts.groupBy(time_bucket("hour", interval).alias("day"), "status").agg(F.sum("requests").alias("requests"))
    return with_total(added)


def start_deliveries(lines: DataFrame, table: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Deliver log files from a stream of ``path``, ``message`` and ``arrived``.

    ``arrived`` orders the versions of a file; of several in one batch the last
    counts.  Each batch is stored under the query's id and its number, so one that
    runs again after a stop adds nothing, even if a newer version came meanwhile.
    """

    def store(batch: DataFrame, number: int) -> None:
        last = batch.groupBy("path").agg(F.max("arrived").alias("arrived"))
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        deliver(batch.join(F.broadcast(last), ["path", "arrived"], "left_semi"), table, once=f"{query}/{number}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
