"""Web archives: write captures as WARC files, read them back, merge their indexes.

Payloads are stored once: of captures with equal payloads that with the
greatest id is a response, the others are revisits that refer to it.  Reading
an archive gives a run of index entries sorted by URL key and time.  The runs
are merged by an external k-way merge: entries are dealt to key ranges, and in
each range a loser tree merges the slices of all runs, which gives every URL's
captures in order across all archives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.bloom import bloom_words, maybe_contains
from tidewater.llm.storage import materialize

# Records in one archive file; a file is read by one task.
FILE_RECORDS = 4_000

_RECORD_END = "\r\n\r\n"
_ID = "urn:capture:"
_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

INDEX = (
    "url_key string, captured_at string, capture_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, forty bits at a time."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX, _BASE32)


def with_payload_holder(captures: DataFrame) -> DataFrame:
    """Add ``digest`` and ``holder``, the greatest id among equal payloads.

    A filter of the digests that repeat tells which payloads surely occur once.
    These stay where they are; only the others are joined with their holders.
    """
    own = captures.withColumn("digest", payload_digest(F.coalesce("payload", F.lit(""))))
    groups = own.groupBy("digest").agg(F.max("capture_id").alias("holder"), F.count("*").alias("captures"))
    holders = materialize(groups.where("captures > 1").drop("captures"), "payload_holders")
    words = captures.sparkSession.sparkContext.broadcast(bloom_words(holders.select(F.xxhash64("digest").alias("key"))))

    @F.pandas_udf("boolean")
    def repeats(key: pd.Series) -> pd.Series:
        return pd.Series(maybe_contains(words.value, key.to_numpy()))

    marked = own.withColumn("repeats", repeats(F.xxhash64("digest")))
    once = marked.where(~F.col("repeats")).withColumn("holder", F.col("capture_id"))
    shared = marked.where("repeats").join(holders, "digest", "left").withColumn("holder", F.coalesce("holder", "capture_id"))
    return once.unionByName(shared).drop("repeats")


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``capture_id``, ``url``, ``captured_at`` and ``payload`` as WARC files.

    A null payload is empty; a null URL or time leaves out its header; line
    breaks in a URL are percent-encoded.  Rows that repeat an id are written
    each.  Other columns are ignored.
    """
    clean = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce("payload", F.lit(""))
    revisit = ~F.col("capture_id").eqNullSafe(F.col("holder"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def uri(value: Column) -> Column:
        return F.concat(F.lit(f"<{_ID}"), value, F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        header("WARC-Record-ID", uri(F.col("capture_id"))),
        header("WARC-Target-URI", clean),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, uri(F.col("holder")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    )
    (
        with_payload_holder(captures.select("capture_id", "url", "captured_at", "payload"))
        .select(record.alias("value"))
        .write.option("lineSep", _RECORD_END)
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def url_key(url: str) -> str:
    """Sort key of a URL: reversed host, then path, as in ``org,example)/a``."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = end + 4
        after = begin + int(headers["Content-Length"])
        yield at, headers, content[begin:after]
        at = after + len(_RECORD_END)


def _number(uri: str | None) -> int | None:
    return int(uri[len(_ID) + 1 : -1]) if uri else None


def _payload(headers: dict[str, str], block: bytes) -> tuple[int, str]:
    """Size and digest of a record's payload.

    A response's are taken from its body, which must match its headers; a
    revisit has no body, only the headers.
    """
    http, _, body = block.partition(b"\r\n\r\n")
    stated = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] != "response":
        return stated
    found = len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
    if found != stated:
        raise ValueError(f"payload of {headers.get('WARC-Record-ID')} has size and digest {found}, not {stated}")
    return found


def read_archives(spark, path: str) -> DataFrame:
    """Index entries of all archives below ``path``, each file a run in key order.

    Fails on a response whose payload is damaged.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                run = []
                for offset, headers, block in parse_records(content.as_py()):
                    run.append((
                        url_key(headers.get("WARC-Target-URI", "")), headers.get("WARC-Date", ""), _number(headers.get("WARC-Record-ID")),
                        headers["WARC-Type"], _number(headers.get("WARC-Refers-To")),
                        *_payload(headers, block), file.as_py(), offset,
                    ))
                if run:
                    run.sort(key=lambda e: (e[0], e[1], e[8]))
                    yield _batch(run)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(entries, INDEX)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields]
    )


def merge_runs(runs: list[Iterator], key) -> Iterator:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match, so a new item of the winning
    run plays only the matches on its way up.
    """
    k = len(runs)
    heads = [next(r, None) for r in runs]
    # An ended run loses every match; equal keys go by run.
    keys = [(h is None, () if h is None else key(h), i) for i, h in enumerate(heads)]
    losers = [-1] * k
    winner = -1
    for i in range(k):
        winner, node = i, (i + k) // 2
        while node and losers[node] >= 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
            winner = -1
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = next(runs[winner], None)
        keys[winner] = (head is None, () if head is None else key(head), winner)
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def merged_index(entries: DataFrame) -> DataFrame:
    """All archives' entries in the order of URL key, time, file and offset.

    Ranges are cut by the whole order, so one URL with very many captures is
    spread over several of them.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        columns = [table.column(n).to_pylist() for n in ("url_key", "captured_at", "file", "offset")]
        files, runs = columns[2], {}
        for i, f in enumerate(files):
            runs.setdefault(f, []).append(i)
        order = merge_runs([iter(r) for r in runs.values()], lambda i: tuple(c[i] for c in columns))
        yield from table.take(pa.array(list(order), pa.int64())).combine_chunks().to_batches()

    return (
        entries.repartitionByRange("url_key", "captured_at", "file", "offset")
        .sortWithinPartitions("file", "url_key", "captured_at", "offset")
        .mapInArrow(merge, INDEX)
    )
