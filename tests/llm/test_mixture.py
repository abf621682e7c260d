import numpy as np

from tidewater.llm import mixture


def test_rake_meets_all_marginals():
    rng = np.random.default_rng(0)
    levels = [rng.integers(0, k, 200) for k in (5, 3, 4)]
    tokens = rng.integers(100, 1000, 200).astype(float)
    targets = [t / t.sum() for t in (rng.uniform(0.8, 1.2, k) for k in (5, 3, 4))]
    p = mixture.rake(tokens, levels, targets, 0.5)
    for level, target in zip(levels, targets):
        assert np.allclose(np.bincount(level, tokens * p) / (tokens * p).sum(), target, atol=1e-6)
    assert p.max() <= 1 and np.isclose((tokens * p).sum(), 0.5 * tokens.sum())


def test_kept_tokens_follow_targets(spark):
    """Invented rows: one source holds three quarters of the words."""
    rows = [(i, f"word{i} " * 20, "big" if i % 4 else None, "en", 1) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic int")
    kept = mixture.mix(docs, {"source": {"big": 0.5, None: 0.5}}, keep=0.4)
    assert kept.columns == docs.columns
    share = np.mean([r.source is None for r in kept.collect()])
    assert abs(share - 0.5) < 0.03 and abs(kept.count() / 8000 - 0.4) < 0.03


def test_every_level_has_its_own_target(spark):
    """Invented rows: 700 sources of equal size."""
    docs = spark.range(1400).selectExpr("id as doc_id", "'a b c' as text", "concat('s', id % 700) as source", "'en' as lang")
    assert {round(r.probability, 6) for r in mixture.mixture_report(docs, keep=0.5).collect()} == {0.5}
    targets = {f"s{i}": 2.0 if i == 699 else 1.0 for i in range(700)}
    got = {r.source: r.probability for r in mixture.mixture_report(docs, {"source": targets}, keep=0.3).collect()}
    assert np.isclose(got["s699"], 2 * got["s698"]) and np.isclose(got["s0"], got["s698"])
    got = {r.source: r.probability for r in mixture.mixture_report(docs, {"source": {"s699": 0.002, "*": 0.998}}, keep=0.3).collect()}
    assert np.isclose(got["s699"], 0.3 * 0.002 * 700) and np.isclose(got["s5"], 0.3 * 0.998 * 700 / 699)


def test_table_of_cells_is_raked_like_arrays(spark):
    rows = [(i, "a b c " * (1 + i % 7), f"s{i % 5}" if i % 11 else None, "en" if i % 3 else "de") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    measured = mixture._measured(docs, with_rows=False)
    small, large = (
        {r[:3]: r.mix_probability for r in mixture.cell_probabilities(measured, {}, 0.4, driver_cells=n).collect()} for n in (100, 0)
    )
    assert small.keys() == large.keys() and all(np.isclose(small[k], large[k], atol=1e-7) for k in small)


def test_odd_rows_stay(spark):
    rows = [(i, "a b c", f"s{i}", None) for i in range(30)] + [(None, None, None, None), (1, "", "s1", "en"), (1, "", "s1", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert mixture.mixture_report(docs).count() == 33
    assert mixture.mixture_report(docs.limit(0)).count() == 0


def test_columns_named_like_inner_ones_stay(spark):
    rows = [(i, "a b c", "s", "en", i, "x", "y") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix_tokens int, mix_source string, extra_0 string")
    kept = mixture.mix(docs, keep=1.0)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
