import numpy as np
import pyarrow as pa

from tidewater.llm import quality
from tidewater.llm.textblocks import blocks


def test_attention_finds_the_bad_passage():
    """Invented bags: label 0 if one passage of several is marked."""
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 8, 1500)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    x = rng.normal(0, 1, (firsts[-1], quality.FEATURES))
    y = rng.integers(0, 2, len(counts)).astype(float)
    x[firsts[:-1][y == 0] + rng.integers(0, 99, (y == 0).sum()) % counts[y == 0], 0] += 6
    model = quality.fit(x[: firsts[1000]], firsts[:1001], y[:1000])
    scores = model.score(x[firsts[1000] :], firsts[1000:] - firsts[1000])
    assert np.mean((scores > 0.5) == y[1000:]) > 0.9


def test_a_passage_looks_the_same_in_a_text_of_any_length():
    """Invented text: one passage of signs among plain words."""
    signs, plain = "#" * quality.PASSAGE_BYTES, ("word " * quality.PASSAGE_BYTES)[: quality.PASSAGE_BYTES]
    rows = pa.RecordBatch.from_pydict({"text": [plain + signs + plain, plain * 500 + signs + plain * 500]})
    (block,) = blocks([rows], "text")
    x, firsts = quality.encode_passages(block)
    assert np.diff(firsts).tolist() == [3, 1001]
    assert np.array_equal(x[1], x[3 + 500])


def test_training_passages_are_bounded_together():
    assert quality._passages_each(np.array([1, 2, 900]), 1000) == 900
    assert quality._passages_each(np.array([1, 2, 900, 900]), 1003) == 500
    assert quality._passages_each(np.zeros(0, int), 10) == 1


def test_gradient_matches_differences():
    rng = np.random.default_rng(2)
    firsts, y = np.array([0, 2, 3, 7]), np.array([1.0, 0.0, 1.0])
    x = rng.normal(0, 1, (7, quality.FEATURES))
    w = {k: v + rng.normal(0, 0.1, v.shape) for k, v in quality.fit(x[:0], firsts[:1], y[:0]).weights.items()}

    def loss():
        p = quality._forward(w, x, firsts)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for k, g in quality._gradient(w, x, firsts, y).items():
        at = (0,) * w[k].ndim
        w[k][at] += 1e-6
        up = loss()
        w[k][at] -= 2e-6
        assert np.isclose((up - loss()) / 2e-6, g[at], atol=1e-6)
        w[k][at] += 1e-6


def test_held_out_accuracy(spark, sf_dir):
    scores = quality.document_quality(spark, sf_dir)
    rows = scores.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_without_labels(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "a" * 100_000), (3, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 as label", "1 as score")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality.score_documents(docs, quality.train(docs, labels)).collect()
    assert [r.score for r in got] == [0.5] * 5
    assert quality.keep_good(docs, labels, docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0), labels, docs).count() == 0
