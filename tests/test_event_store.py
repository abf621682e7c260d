"""One event table for deliveries that repeat, change, break off or arrive through a stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import event_store, weblog
from tidewater.sources.tables import read_table

# Invented access-log lines of one client.
TIMES = ["29/Nov/2017:23:40:00", "30/Nov/2017:00:10:00", "30/Nov/2017:00:10:00", "30/Nov/2017:00:40:01"]


def _lines(spark, times, path="log-1"):
    rows = [(path, i, f"192.0.2.1,[{t},GET /p{i} HTTP/1.1,{200 + 204 * (i % 2)}") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "path string, line_no bigint, message string")


def _times(spark, table):
    return sorted((r.path, r.weblogdate) for r in event_store.read_store(spark, table).collect())


def test_a_repeated_delivery_adds_nothing(spark, tmp_path):
    table = str(tmp_path)
    a, b = _lines(spark, TIMES[:2], "a"), _lines(spark, TIMES[2:], "b")
    assert [event_store.deliver(x, table, n) for x, n in ((a, "1"), (b, "2"), (a, "1"), (a, "3"))] == [True, True, False, False]
    board = event_store.stored_dashboard(spark, table)
    assert [r.requests for r in board.where("is_total").collect()] == [4]
    plan = event_store.read_store(spark, table, weblog.DASHBOARD_START)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_events_are_read_where_they_are(spark, tmp_path):
    event_store.deliver(_lines(spark, TIMES), str(tmp_path))
    plan = event_store.read_store(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_corrected_file_replaces_all_its_events(spark, tmp_path):
    table = str(tmp_path)
    event_store.deliver(_lines(spark, TIMES).union(_lines(spark, TIMES[:1], "b")), table, "day")
    event_store.deliver(_lines(spark, TIMES[:1]), table)  # the second date is gone
    assert _times(spark, table) == [("b", TIMES[0]), ("log-1", TIMES[0])]
    event_store.deliver(_lines(spark, TIMES[1:3]), table)
    assert _times(spark, table) == [("b", TIMES[0]), ("log-1", TIMES[1]), ("log-1", TIMES[2])]
    event_store.deliver(_lines(spark, TIMES[3:], "c"), table, "day")  # its file b is withdrawn
    assert _times(spark, table) == [("c", TIMES[3]), ("log-1", TIMES[1]), ("log-1", TIMES[2])]
    event_store.deliver(_lines(spark, [], "c").union(spark.createDataFrame([("c", 1, "no request")], "path string, line_no bigint, message string")), table)
    assert _times(spark, table) == [("log-1", TIMES[1]), ("log-1", TIMES[2])]


def test_a_delivery_that_breaks_off_leaves_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path)
    event_store.deliver(_lines(spark, TIMES[:1]), table)

    def broken(*_):
        raise OSError("the network is down")

    with monkeypatch.context() as m:
        m.setattr(event_store.commits, "commit", broken)  # all else is written by then
        with pytest.raises(OSError):
            event_store.deliver(_lines(spark, TIMES), table)
    assert _times(spark, table) == [("log-1", TIMES[0])]
    assert event_store.deliver(_lines(spark, TIMES), table)
    assert len(_times(spark, table)) == 4


def test_stored_counts_equal_counting_the_events(spark, data_root, tmp_path):
    table = str(tmp_path)
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "weblog_lines")
    assert event_store.stored_dashboard(spark, table).collect()[0].requests == 0
    event_store.deliver(lines.where("path > 'm'"), table)
    event_store.deliver(lines, table)
    utc = dt.timezone.utc
    spans = [
        (weblog.DASHBOARD_START, weblog.DASHBOARD_END),
        (dt.datetime(2017, 12, 1, 3, 20, 7, tzinfo=utc), dt.datetime(2017, 12, 9, 4, 0, tzinfo=utc)),
        (dt.datetime(2017, 12, 1, 3, 10, tzinfo=utc), dt.datetime(2017, 12, 1, 3, 50, tzinfo=utc)),
    ]
    for start, end in spans:
        want = weblog.status_table_with_total(weblog.in_range(weblog.to_events(lines), start, end))
        got = event_store.stored_dashboard(spark, table, start, end)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_stream_and_batches_share_the_table(spark, tmp_path):
    table, landing, progress = (str(tmp_path / x) for x in ("table", "landing", "progress"))

    def arrive(*files):
        for lines in files:
            lines.coalesce(1).write.mode("append").parquet(landing)

    def run():
        arriving = spark.readStream.schema("path string, line_no bigint, message string").parquet(landing).select(
            "path", "message", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("arrived")
        )
        event_store.start_deliveries(arriving, table, progress, available_now=True).awaitTermination()

    event_store.deliver(_lines(spark, TIMES[:1], "batch"), table)
    arrive(_lines(spark, TIMES, "streamed"), _lines(spark, TIMES[1:2], "streamed"))  # two versions in one batch
    run()
    assert _times(spark, table) == [("batch", TIMES[0]), ("streamed", TIMES[1])]
    event_store.deliver(_lines(spark, TIMES[2:3], "streamed"), table)
    # The last batch runs again, as after a stop between storing it and noting its progress.
    os.remove(os.path.join(progress, "commits", "0"))
    os.remove(os.path.join(progress, "commits", ".0.crc"))
    arrive(_lines(spark, TIMES[:2], "later"))
    run()
    assert _times(spark, table) == [("batch", TIMES[0]), ("later", TIMES[0]), ("later", TIMES[1]), ("streamed", TIMES[2])]


def test_batches_into_a_stream_written_table_are_refused(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="stream"):
        weblog.ingest(_lines(spark, TIMES), str(tmp_path))
