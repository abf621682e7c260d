"""Stream ingestion and running counts equal the batch results, across a
restart, with a late event arriving in a later file."""

import os

from tests.oracle import normalize
from tidewater.plans import weblog
from tidewater.streaming import weblog as stream

# Invented log files; the second holds a late event (a request from the
# first day) and a repeated line.
FILE_1 = [
    "IP,Time,URL,Status",
    "10.0.0.1,[01/Nov/2017:10:00:00,GET /a HTTP/1.1,200",
    "10.0.0.2,[01/Nov/2017:11:00:00,GET /b HTTP/1.1,404",
    "junk line",
]
FILE_2 = [
    "IP,Time,URL,Status",
    "10.0.0.3,[02/Nov/2017:09:00:00,GET /c HTTP/1.1,200",
    "10.0.0.3,[02/Nov/2017:09:00:00,GET /c HTTP/1.1,200",
    "10.0.0.4,[01/Nov/2017:23:59:59,GET /late HTTP/1.1,200",
    "10.0.0.5,[31/Feb/2018:10:00:00,GET /bad HTTP/1.1,500",
]


def _drop(landing, name, lines):
    tmp = os.path.join(os.path.dirname(landing), name + ".tmp")
    with open(tmp, "w") as f:
        f.write("\n".join(lines) + "\n")
    os.replace(tmp, os.path.join(landing, name))  # arrives whole


def test_stream_equals_batch_across_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    table, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    counts, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")

    _drop(landing, "001.log", FILE_1)
    stream.start_ingest(spark, landing, table, ckpt, available_now=True).awaitTermination()
    stream.start_status_counts(spark, landing, counts, counts_ckpt, available_now=True).awaitTermination()
    first = {(r.window_start.day, r.status): r.requests for r in stream.read_counts(spark, counts).collect()}
    assert first == {(1, 200): 1, (1, 404): 1}

    _drop(landing, "002.log", FILE_2)
    # Restarted queries resume from their checkpoints; running them twice
    # more must not add anything.
    for _ in range(2):
        stream.start_ingest(spark, landing, table, ckpt, available_now=True).awaitTermination()
        stream.start_status_counts(spark, landing, counts, counts_ckpt, available_now=True).awaitTermination()

    lines = spark.createDataFrame([(m,) for m in FILE_1 + FILE_2], "message string")
    batch = weblog.to_events(lines)
    got = weblog.read_events(spark, table)
    assert normalize(tuple(r) for r in got.collect()) == normalize(tuple(r) for r in batch.collect())

    final = {(r.window_start.day, r.status): r.requests for r in stream.read_counts(spark, counts).collect()}
    assert final == {(1, 200): 2, (1, 404): 1, (2, 200): 2}  # the late event still counts


def test_watermarked_counts_emit_closed_windows_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    counts, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    # Invented files: day 1, then day 3, which moves the watermark past day 1.
    _drop(landing, "001.log", ["10.0.0.1,[01/Nov/2017:10:00:00,GET /a HTTP/1.1,200"] * 2)
    stream.start_status_counts(spark, landing, counts, ckpt, available_now=True, watermark="1 hour").awaitTermination()
    _drop(landing, "002.log", ["10.0.0.2,[03/Nov/2017:10:00:00,GET /b HTTP/1.1,200"])
    for _ in range(2):
        stream.start_status_counts(
            spark, landing, counts, ckpt, available_now=True, watermark="1 hour"
        ).awaitTermination()
    rows = [(r.window_start.day, r.status, r.requests) for r in stream.read_counts(spark, counts).collect()]
    assert rows == [(1, 200, 2)]  # day 3 is still open; day 1 is emitted exactly once


def test_a_reader_sees_whole_batches_only(spark, tmp_path, monkeypatch):
    landing, counts, ckpt = (str(tmp_path / x) for x in ("landing", "counts", "ckpt"))
    os.makedirs(landing)
    assert stream.read_counts(spark, counts).count() == 0
    monkeypatch.setattr(stream, "SNAPSHOT_EVERY", 2)
    # Invented lines: every file adds one request to the first day and one to a day of its own.
    seen = []
    for day in range(2, 6):
        _drop(landing, f"{day}.log", [f"10.0.0.1,[0{d}/Nov/2017:10:00:00,GET /a HTTP/1.1,200" for d in (1, day)])
        before = stream.read_counts(spark, counts)  # planned before the batch, read after it
        stream.start_status_counts(spark, landing, counts, ckpt, available_now=True).awaitTermination()
        assert sorted((r.window_start.day, r.requests) for r in before.collect()) == seen
        seen = [(1, day - 1), *((d, 1) for d in range(2, day + 1))]
        assert sorted((r.window_start.day, r.requests) for r in stream.read_counts(spark, counts).collect()) == seen
        assert len(stream._parts(spark, counts)) <= 2
