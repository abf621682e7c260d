import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.llm import bloom, url_filter


def judged(spark, urls, rules, **more):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as rule", "2 as path")
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, rules), **more).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)]


def test_longest_rule_and_odd_urls(spark):
    rules = [("a.org/", "allow"), ("a.org/x", "block"), ("B.a.org/x/y", "allow"), ("org/x/y/z", "block")]
    urls = ["http://A.org/x?q", "s://b.a.org/x/y", "s://ba.org/x/y/z", "s://a.org", "a.org/x", None, "", "s://c.b.a.org/x/y/z#f", "s://a.org/://b.com/"]
    assert judged(spark, urls, rules) == [
        ("a.org", "/x", "a.org/x", "block"),
        ("b.a.org", "/x/y", "b.a.org/x/y", "allow"),
        ("ba.org", "/x/y/z", "org/x/y/z", "block"),
        ("a.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("c.b.a.org", "/x/y/z", "b.a.org/x/y", "allow"),
        ("a.org", "/://b.com/", "a.org/", "allow"),
    ]


def test_empty_list_and_empty_pages(spark):
    assert judged(spark, ["s://a.org/"], [("none", "block")], otherwise="block") == [("a.org", "/", None, "block")]
    assert judged(spark, [], [("a.org/", "block")]) == []


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(url_filter.page_verdicts(spark, base), duck(base), url_filter.PAGE_VERDICTS_SQL)


def test_listed_urls_decide_where_no_rule_fits(spark, monkeypatch):
    # A filter far too small for its list lets nearly everything through; the join must sort that out.
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1 << 10)
    listed = spark.range(300_000).select(F.concat(F.lit("http://Shop.example/item/"), "id", F.lit("/?from=list")).alias("url"))
    listed = listed.union(spark.createDataFrame([(None,), ("no url",), ("s://a.org/x/1",)], "url string"))
    keys = listed.select(F.xxhash64(url_filter.canonical(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")))).alias("key"))
    assert bloom.maybe_contains(bloom.bloom_words(keys), np.arange(1000) * 7919).mean() > 0.5
    urls = [f"https://shop.example/item/{i}#top" for i in (0, 299_999, 300_000, 400_000)] + ["https://shop.example/item/", None, "no url", "s://a.org/x/1", "s://a.org/y"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = url_filter.rule_table(spark, [("a.org/x", "allow")])
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed=listed).collect()}
    assert [got[i][1] for i in range(9)] == ["block", "block", *["allow"] * 7]
    assert got[0][0] is None and got[7][0] == "a.org/x"
