import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.collocations import cohesion, mine_collocations
from tidewater.llm.phrase_trie import PhraseTrie


def plain_collocations(rows, least, best):
    """Every phrase of every piece, counted in one table."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = {}
    for (lang, p), a in frequent.items():
        if len(p) == 2 and any(q[:2] == p or q[1:] == p for (o, q), b in frequent.items() if o == lang and len(q) == 3 and 100 * b >= 50 * a):
            continue
        cuts = [(10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, all_ in found.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(all_)[:best])
    )


def test_equals_counting_every_phrase(spark):
    draw = random.Random(2)
    words = [*"the a of in".split() * 4, *(f"w{i}" for i in range(12)), "Über", "日本", "x" * 300, "i n"]
    rows = [
        ("".join(draw.choice(words) + draw.choice([" "] * 12 + ["\t", ". ", ",", "\n", "  "]) for _ in range(draw.randint(0, 120))), draw.choice(["en", "de", None]))
        for _ in range(300)
    ]
    rows += [("Kept Together always. " * 40, "en"), (None, "en"), ("", None), (" .,;", "fr"), ("once only", "es")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, word int").repartition(6)
    for least, best in ((10, 2000), (30, 7)):
        got = sorted(map(tuple, mine_collocations(docs, least_count=least, best=best).collect()))
        assert got == plain_collocations(rows, least, best)
        assert got


def test_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    cases = [(10**12, 10**12 + 7, 10**12 + 9), (999_999_999_989, 10**15, 10**12), (3, 3, 3), (10, 10**9, 10**9)]
    df = spark.createDataFrame(cases, "a long, l long, r long")
    got = df.select("a", "l", "r", cohesion(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert [r["s"] for r in got] == [10**6 * r["a"] ** 2 // (r["l"] * r["r"]) for r in got]


def test_trie_keeps_counts_when_subtrees_leave():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 1 << 63, 40).astype(np.uint64) * np.uint64(2)
    trie, want, got, runs = PhraseTrie(capacity=300, container=16), Counter(), Counter(), 0
    for _ in range(50):
        words = np.stack([ids[np.minimum(draw.geometric(0.3, 400), 39)], ids[draw.integers(0, 40, 400)]], 1)
        want.update(map(tuple, words.tolist()))
        for run, n in trie.add(words):
            runs += 1
            assert len(np.unique(run, axis=0)) == len(run)
            got.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
        assert sum(c.held for c in trie.leaves) <= 300
    for run, n in trie.runs():
        got.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert got == want and runs > 10
