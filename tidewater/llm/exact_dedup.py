"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are the same after all white space is deleted.  Every
row first gets a 64-bit hash of its text.  Only hashes that occur more than once
enter the index, so texts without a copy are never moved.  The directory starts
with one bucket and doubles, one more leading hash bit each time, until no
bucket holds more than ``capacity`` hashes.  Each bucket is a contiguous range
of hashes, and owner tasks write whole ranges.  Texts that share a hash form a
chain in their bucket, in which they are told apart by comparing their bytes.

A text with very many copies is folded where it is read, before any shuffle,
and afterwards costs one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.sieve import part_rows
from tidewater.llm.storage import materialize, table

# Hashes per bucket, and the leading hash bits that the directory starts with.
BUCKET_CAPACITY = 50_000
DIRECTORY_BITS = 16

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_LAST_ID = (1 << 63) - 1


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def text_hash(body: Column) -> Column:
    return F.xxhash64(body)


def build_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Split the hash range into buckets of at most ``capacity`` hashes.

    ``keys`` has distinct 64-bit numbers, ``key``.  Returns one row for every
    directory cell in use: ``cell`` (the leading bits of its hashes), the
    number of those ``bits``, its ``bucket`` (the first hash of the bucket's
    range, as a number of leading bits) and the bucket's ``depth`` in bits.
    Where ``bits`` leading bits don't separate enough, the directory is built
    with more, up to all 64.
    """
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).agg(F.count("*").alias("n"))
    # Each doubling of the directory halves the ranges; a cell belongs to the
    # widest of its ranges that is not overfull.
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    start = F.expr(f"CASE WHEN depth = 0 THEN 0L ELSE shiftleft(shiftrightunsigned(cell, {bits} - depth), {bits} - depth) END")
    ranges = materialize(cells, "hash_cells").select("cell", "n", depths).withColumn("bucket", start)
    held = ranges.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fitting = held.where((F.col("held") <= capacity) | (F.col("depth") == bits))
    owner = ranges.join(fitting, ["depth", "bucket"]).groupBy("cell").agg(F.min(F.struct("depth", "bucket", "held")).alias("o"))
    directory = materialize(
        owner.select("cell", F.lit(bits).alias("bits"), "o.bucket", "o.depth", "o.held"), "hash_directory"
    )
    if bits < 64 and not directory.where(F.col("held") > capacity).isEmpty():
        return build_directory(keys, capacity, min(bits + 8, 64))
    return directory.drop("held")


def build_index(docs: DataFrame, slots: DataFrame, capacity: int = BUCKET_CAPACITY, hashed=text_hash) -> DataFrame:
    """Write the index of texts whose hash occurs more than once, and return it.

    ``slots`` has the ``key`` of every row of ``docs``.  Columns: ``bucket``,
    ``key``, ``text_sha256``, ``keep_id`` (the row with the most code points in
    its original text, then the smallest id) and ``group_size``.
    """
    repeated = materialize(slots.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated_hashes")
    directory = build_directory(repeated, capacity)
    bits = (directory.select("bits").first() or [DIRECTORY_BITS])[0]
    owned = materialize(
        repeated.withColumn("cell", F.shiftrightunsigned("key", 64 - bits)).join(directory, "cell").select("bucket", "key"),
        "owned_hashes",
    )
    # One number orders the copies: length first, then the smaller id.  It is
    # of fixed size, so Spark folds copies by hashing instead of sorting texts.
    place = F.lit(_LAST_ID).cast("decimal(38,0)") - F.coalesce("doc_id", F.lit(_LAST_ID))
    length = F.char_length(F.coalesce("text", F.lit("")))
    span = F.lit(str(1 << 64)).cast("decimal(21,0)")
    rank = (length.cast("decimal(11,0)") * span + place).cast("decimal(38,0)")
    keep = (F.lit(_LAST_ID).cast("decimal(38,0)") - F.col("rank") % span).cast("long")
    body = squeezed(F.col("text"))
    # The chains: within one hash, only equal bytes fall into one entry.
    chained = (
        docs.select(hashed(body).alias("key"), body.alias("body"), rank.alias("rank"))
        .join(owned, "key")
        .groupBy("bucket", "key", "body")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), F.nullif(keep, F.lit(_LAST_ID)).alias("keep_id"), "group_size")
    )
    return materialize(chained.repartitionByRange("bucket").sortWithinPartitions("bucket", "key", "text_sha256"), "hash_index")


def exact_groups(docs: DataFrame, capacity: int = BUCKET_CAPACITY, hashed=text_hash) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  A null text is an empty one.  Rows that repeat both id
    and text are listed each, with the same values.  An empty table gives an
    empty result.  ``hashed`` gives the 64-bit hash of a text column.
    """
    body = squeezed(F.col("text"))
    slots = materialize(docs.select("doc_id", hashed(body).alias("key"), F.sha2(body, 256).alias("text_sha256")), "hash_slots")
    found = slots.join(build_index(docs, slots, capacity, hashed), ["key", "text_sha256"], "left")
    # A text outside the index has no copy.
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their text, exactly one for each text.

    All columns stay as they are, whatever their names.  A null text is an
    empty one.  Where an id occurs with several texts, each text is judged on
    its own.  Of rows that repeat both id and text, one stays.  An empty table
    stays empty.
    """
    copied = materialize(
        exact_groups(docs).where("group_size > 1").groupBy("text_sha256").agg(F.first("keep_id").alias("keep_id")), "copied_texts"
    )
    digest = F.sha2(squeezed(F.col("text")), 256)
    rows = docs.select(F.struct("*").alias("row"), digest.alias("text_sha256"), F.char_length("text").alias("length"))
    # Only texts that may have copies are moved.
    possible, alone = part_rows(rows, copied, "text_sha256")
    chosen = (
        possible.join(copied.withColumn("copied", F.lit(True)), "text_sha256", "left")
        .where(F.col("copied").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("text_sha256")
        .agg(F.max_by("row", F.coalesce("length", F.lit(-1))).alias("row"))
    )
    return alone.select("row.*").unionByName(chosen.select("row.*"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each of them."""
    return exact_groups(table(spark, base_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), g AS (
    SELECT doc_id, body,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM g
"""
