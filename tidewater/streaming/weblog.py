"""Access-log ingestion and running status counts as Structured Streaming jobs.

Log files arrive whole in a landing folder (a rotated file is moved in
once complete).  The file source picks up each new file once; progress is
recorded in the checkpoint, so a stopped job resumes where it left off with
no file read twice.

* ``start_ingest``: every line goes through the same stateless transform
  as the batch job (``plans.weblog.to_events``) and is appended to the
  date-partitioned event table.  The Parquet file sink commits each batch
  in its own log, so a batch replayed after a failure is not written twice.
  Late events (an old request time in a newer file) are stored like any
  other.
* ``start_status_counts``: one-day tumbling windows per status over the
  growing log.  There is no watermark by default, so late events are still
  counted; the state is one row per (day, status).  Each batch stores the
  counts that it changed; a reader sees them all at once or none of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater import session
from tidewater.plans.weblog import EVENTS_SQL, to_events
from tidewater.sources import commits

SNAPSHOT_EVERY = 50
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, status int, requests bigint"


def log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files in ``landing_dir`` as a stream of ``message`` rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("value").alias("message"))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append events of newly arrived log files to the event table."""
    session.configure(spark)
    events = to_events(log_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("event_date")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(table_path)


def daily_status_counts(events: DataFrame, window: str = "1 day", watermark: str | None = None) -> DataFrame:
    """Events per tumbling window of ``date_parsed`` and status.

    Null request times are not counted.  With ``watermark`` the state of
    windows older than the watermark is dropped (and so are events that
    late); without it every late event still counts.
    """
    timed = events.where(F.col("date_parsed").isNotNull())
    if watermark:
        timed = timed.withWatermark("date_parsed", watermark)
    counts = timed.groupBy(F.window("date_parsed", window).alias("w"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "requests"
    )


def start_status_counts(
    spark: SparkSession,
    landing_dir: str,
    counts_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    window: str = "1 day",
    watermark: str | None = None,
) -> StreamingQuery:
    """Maintain the window/status counts table as new log files arrive.

    Each batch stores only the counts that changed, as they stand after it, and
    one commit record then shows them to readers, who take the newest count of
    each window and status.  A replayed batch writes the same counts again.
    Every ``SNAPSHOT_EVERY`` batches all counts are stored together, so readers
    never open more than that.  With a watermark, windows are emitted once final.
    """
    session.configure(spark)
    counts = daily_status_counts(to_events(log_stream(spark, landing_dir)), window, watermark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _parts(batch.sparkSession, counts_path)
        whole = len(earlier) >= SNAPSHOT_EVERY
        if whole:
            keys = ["window_start", "window_end", "status"]
            old = read_counts(batch.sparkSession, counts_path).withColumn("new", F.lit(0))
            both = old.unionByName(batch.withColumn("new", F.lit(1)))
            batch = both.groupBy(*keys).agg(F.max_by("requests", "new").alias("requests"))
        part = f"p{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{counts_path}/part={part}")
        commits.commit(batch.sparkSession, counts_path, {"part": part, "whole": whole})

    writer = (
        counts.writeStream.outputMode("append" if watermark else "update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def _parts(spark: SparkSession, counts_path: str) -> list[tuple[str, int]]:
    """Committed parts with their numbers, from the last that holds all counts."""
    found = commits.history(spark, counts_path)
    start = max((n for n, r in found if r["whole"]), default=0)
    return [(r["part"], n) for n, r in found if n >= start]


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts kept by ``start_status_counts``, as after its last finished batch."""
    parts = _parts(spark, counts_path)
    if not parts:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    # One short row for each part.
    order = F.broadcast(spark.createDataFrame(parts, "part string, number bigint"))
    rows = spark.read.schema(COUNTS_SCHEMA).option("basePath", counts_path).parquet(*(f"{counts_path}/part={p}" for p, _ in parts))
    rows = rows.withColumn("part", F.regexp_extract("_metadata.file_path", "/part=([^/]+)/", 1)).join(order, "part")
    newest = rows.groupBy("window_start", "window_end", "status").agg(F.max_by("requests", "number").alias("requests"))
    return newest.select("window_start", "window_end", "status", "requests")


# DuckDB statement over a view named ``weblog_lines``: the counts the stream
# holds once every file has been processed (the batch counts over all lines).
DAILY_STATUS_COUNTS_SQL = "WITH" + EVENTS_SQL + """
SELECT date_trunc('day', date_parsed) AS window_start,
       date_trunc('day', date_parsed) + INTERVAL 1 DAY AS window_end,
       status, count(*) AS requests
FROM events WHERE date_parsed IS NOT NULL GROUP BY ALL
"""
