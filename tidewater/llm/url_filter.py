"""URL filtering by listed prefixes: a blocked Bloom filter, then an exact join.

A list entry is a canonical URL prefix such as ``example.org/en/``: it fits its
host, all subdomains, and every path that starts with its path.  For each URL
only the prefixes that have the shape of some entry (labels of the host,
characters of the path) can match.  The Bloom filter, in which each entry sets
bits of a single 512-bit block, sorts out nearly all of them; the rest meet the
list in a hash join, which removes false positives.

Whole URLs can be listed too.  They are compared in canonical form, without
scheme, query, fragment and closing slashes, through a filter and a join of their
own, and decide the URLs that no prefix fits.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.bloom import bloom_words, maybe_contains
from tidewater.llm.storage import materialize, table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _entries(rules: DataFrame) -> DataFrame:
    """One row per listed prefix; of contradicting ones, ``block`` holds."""
    host = F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER)
    return (
        rules.where("rule like '%/%'")
        .select(host.alias("rule_host"), F.expr("substr(rule, instr(rule, '/'))").alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("rule_verdict"))
    )


def canonical(host: Column, path: Column) -> Column:
    """What two spellings of a URL have in common."""
    return F.concat(host, F.regexp_replace(path, "/+$", ""))


def _possible(keys: DataFrame):
    """A test of 64-bit keys against the Bloom filter of ``keys``."""
    words = keys.sparkSession.sparkContext.broadcast(bloom_words(keys))

    @F.pandas_udf("boolean")
    def possible(key: pd.Series) -> pd.Series:
        return pd.Series(maybe_contains(words.value, key.to_numpy()))

    return possible


def _verdict(length: Column, host: Column, rule: Column, verdict: Column) -> Column:
    """Sorts after every verdict that gives way to it."""
    return F.struct(length.alias("n"), host.alias("h"), rule.alias("rule"), verdict.alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", listed: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id`` and ``url``.

    ``rules`` has ``rule`` (a prefix with at least one slash) and ``verdict``.
    The longest fitting rule wins; among equally long ones that with the longer
    host.  A URL that none fits has a null rule; it is blocked if its canonical
    form is that of a ``url`` in ``listed``, and has the verdict ``otherwise``
    if not.  Null URLs and those without ``://`` have an empty host and path and
    fit nothing, listed or not.  Repeated rows are judged each.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    entries = _entries(rules)
    shapes = entries.select(
        (F.length("rule_host") - F.length(F.translate("rule_host", ".", "")) + 1).alias("labels"), F.length("rule_path").alias("n")
    ).distinct()
    shape_list = sorted((r["labels"], r["n"]) for r in shapes.collect())
    found = []
    if shape_list:
        possible = _possible(entries.select(F.xxhash64("rule_host", "rule_path").alias("key")))
        prefixes = F.array(
            *(F.struct(F.substring_index("host", ".", -k).alias("rule_host"), F.substring("path", 1, n).alias("rule_path")) for k, n in shape_list)
        )
        hits = (
            parts.select("host", "path", F.explode(F.array_distinct(prefixes)).alias("p"))
            .select("host", "path", "p.*")
            .where(possible(F.xxhash64("rule_host", "rule_path")))
            .distinct()
        )
        length = F.length("rule_host") + F.length("rule_path")
        fitting = _verdict(length, F.length("rule_host"), F.concat("rule_host", "rule_path"), F.col("rule_verdict"))
        found.append(hits.join(entries, ["rule_host", "rule_path"]).select("host", "path", fitting.alias("v")))
    if listed is not None:
        whole = canonical(host_of(F.col("url")), path_of(F.col("url")))
        keys = materialize(listed.select(whole.alias("whole")).where("whole <> ''").distinct(), "listed_urls")
        possible = _possible(keys.select(F.xxhash64("whole").alias("key")))
        hits = parts.select("host", "path", canonical(F.col("host"), F.col("path")).alias("whole")).where(possible(F.xxhash64("whole"))).distinct()
        blocked = _verdict(F.lit(-1), F.lit(-1), F.lit(None).cast("string"), F.lit("block"))
        found.append(hits.join(keys, "whole").select("host", "path", blocked.alias("v")))
    if not found:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    best = reduce(DataFrame.union, found).groupBy("host", "path").agg(F.max("v").alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str, listed: DataFrame | None = None) -> DataFrame:
    """Which crawled pages the site rules and the listed URLs let through."""
    return judge_urls(table(spark, base_dir, "pages"), rule_table(spark, SITE_RULES), listed=listed)


PAGE_VERDICTS_SQL = r"""
WITH p AS (
    SELECT page_id, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), r(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT p.page_id, p.host, p.path,
       (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)) AS rule,
       coalesce((SELECT max_by(r.verdict, length(r.host || r.path)) FROM r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)), 'allow') AS verdict
FROM p
"""
