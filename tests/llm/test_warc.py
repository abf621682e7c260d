import base64
import hashlib
import heapq
import random
from pathlib import Path

import pytest

from tidewater import session
from tidewater.llm import warc


def test_round_trip_of_odd_captures(spark):
    """Invented pages, one of which holds the text of a record's end and start."""
    rows = [
        (1, "http://B.example.org/x", "same"), (2, "http://a.example.org/", "same"), (3, None, None), (4, "s://x/\r\ny", ""),
        (5, "http://a.example.org/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "no url", "été" * 50_000),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, payload string").selectExpr(
        "*", "timestamp_seconds(1000 - capture_id) as captured_at", "1 as digest", "2 as holder"
    )
    path = session.work_path(spark, "archives", fresh=True)
    warc.write_archives(captures.repartition(3), path)
    got = warc.merged_index(warc.read_archives(spark, path)).collect()
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    by_id = {r.capture_id: r for r in got}
    for i, _, payload in rows:
        raw = (payload or "").encode()
        assert by_id[i].payload_bytes == len(raw)
        assert by_id[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {i: r.refers_to for i, r in by_id.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert {i for i, r in by_id.items() if r.record_type == "revisit"} == {1, 3}


def test_damaged_payload_is_noticed(spark):
    """An invented page, one letter of which is altered on purpose after writing."""
    captures = spark.createDataFrame([(1, "http://a.example.org/", "whole page")], "capture_id long, url string, payload string")
    path, damaged = (session.work_path(spark, "archives", fresh=True) for _ in range(2))
    warc.write_archives(captures.selectExpr("*", "timestamp_seconds(0) as captured_at"), path)
    Path(damaged).mkdir()
    for part in Path(path).glob("part-*"):
        (Path(damaged) / part.name).write_bytes(part.read_bytes().replace(b"whole page", b"whale page"))
    assert warc.read_archives(spark, path).count() == 1
    with pytest.raises(Exception, match="payload of"):
        warc.read_archives(spark, damaged).collect()


def test_no_captures(spark):
    captures = spark.createDataFrame([], "capture_id long, url string, captured_at timestamp, payload string")
    path = session.work_path(spark, "archives", fresh=True)
    warc.write_archives(captures, path)
    assert warc.merged_index(warc.read_archives(spark, path)).count() == 0


def test_loser_tree_equals_sorting():
    rng = random.Random(4)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(30))) for _ in range(k)]
        assert list(warc.merge_runs([iter(r) for r in runs], lambda x: x)) == list(heapq.merge(*runs))


def test_payloads_that_occur_once_stay_where_they_are(spark):
    """Invented pages, all different."""
    pages = spark.range(0, 300, 1, 3).selectExpr("id AS capture_id", "concat('page ', id) AS payload", "spark_partition_id() AS part")
    got = warc.with_payload_holder(pages).selectExpr("capture_id = holder AS own", "part = spark_partition_id() AS stayed").collect()
    assert len(got) == 300 and all(r.own and r.stayed for r in got)
