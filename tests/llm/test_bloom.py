import numpy as np

from tidewater.llm.bloom import bloom_words, maybe_contains


def test_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 60_000)
    words = bloom_words(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert maybe_contains(words, keys).all()
    others = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 50_000)
    assert maybe_contains(words, others).mean() < 0.02


def test_empty_filter(spark):
    words = bloom_words(spark.createDataFrame([], "key long"))
    assert not maybe_contains(words, np.array([0, -1, 5])).any()
