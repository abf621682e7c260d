import random

import pytest

from tidewater.llm.fingerprint import likeness, with_fingerprint


def text(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_likeness_falls_with_edits(spark):
    rng = random.Random(1)
    base = text(rng, 600)
    rows = [(base, base), (base, base[:2800] + text(rng, 60)), (base, text(rng, 600)), (base, None), (None, ""), ("", "é"), ("x" * 500_000, "x")]
    pairs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "text string, other string"), "text", "a"), "other", "b")
    near = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert near[0] == near[4] == 1
    assert near[0] > near[1] > near[2]
    assert all(0 <= x <= 1 for x in near)


def test_columns_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    got = with_fingerprint(df).collect()
    assert len(got) == 2 and got[0] == got[1]
    assert with_fingerprint(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        with_fingerprint(df, name="doc_id")
