import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.llm import exact_dedup


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, bucket int")


def test_groups_of_small_rows(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, None), (7, ""), (8, " \n"), (2, "AB"), (1, "x" * 300_000), (6, "x" * 300_000)]
    got = {r.doc_id: r for r in exact_dedup.exact_groups(frame(spark, [(*r, None, "k", 1) for r in rows])).collect()}
    assert len(got) == len(rows)
    assert {i: r.keep_id for i, r in got.items()} == {5: 4, 3: 4, 4: 4, 9: 8, 7: 8, 8: 8, 2: 2, 1: 1, 6: 1}
    assert {i for i, r in got.items() if r.kept} == {4, 8, 2, 1}
    assert got[7].group_size == 3


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0
    docs = frame(spark, [(None, "q", "s", None, None), (1, "r", None, None, None), (1, "r", None, None, None)])
    assert exact_dedup.exact_groups(docs).where("kept").count() == 3
    assert sorted(r.text for r in exact_dedup.drop_exact_copies(docs).collect()) == ["q", "r"]


def test_directory_splits_only_overfull_ranges(spark):
    low = [(i << 40,) for i in range(64)]  # alike in the leading bits that the directory starts with
    high = [(-(1 << 62) + i,) for i in range(3)]
    cells = exact_dedup.build_directory(spark.createDataFrame(low + high, "key long"), capacity=10).collect()
    bits = cells[0].bits
    assert bits > exact_dedup.DIRECTORY_BITS
    assert {c.depth for c in cells if c.cell >> (bits - 1)} == {1}
    held = {}
    for c in cells:
        keys = sum((k % (1 << 64)) >> (64 - bits) == c.cell for (k,) in low + high)
        held[c.bucket, c.depth] = held.get((c.bucket, c.depth), 0) + keys
    assert max(held.values()) <= 10 and sum(held.values()) == len(low + high)


def test_colliding_hashes_are_told_apart_by_bytes(spark):
    rows = [(1, "a"), (2, "b"), (3, "a "), (4, "c"), (5, "b")]
    docs = frame(spark, [(*r, None, None, None) for r in rows])
    one_chain = exact_dedup.exact_groups(docs, hashed=lambda body: F.length(body).cast("long"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in one_chain.collect()} == {1: (3, 2), 2: (2, 2), 3: (3, 2), 4: (4, 1), 5: (2, 2)}


def test_one_row_of_each_text_stays(spark):
    """Ids with several texts, and columns named like those used inside."""
    rows = [(1, "a"), (1, "b"), (0, "b"), (0, "b"), (7, None), (6, "")]
    docs = spark.createDataFrame([(*r, 1, "k", "x") for r in rows], "doc_id long, text string, keep_id int, key string, text_sha256 string")
    docs = docs.withColumnRenamed("key", "kept_id")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(0, "b"), (1, "a"), (6, "")]
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(exact_dedup.document_copies(spark, base), duck(base), exact_dedup.DOCUMENT_COPIES_SQL)
