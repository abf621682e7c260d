import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.llm import jaccard_join

SPACE = " \t\n\x0b\x0c\r"


def shingles(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute(rows):
    """Components by comparing every pair that shares a shingle."""
    sets, lists = {i: shingles(t) for i, t in rows}, {}
    for i, own in sets.items():
        for s in own:
            lists.setdefault(s, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = set()
    for members in lists.values():
        for x in members:
            for y in members:
                if x < y and (x, y) not in seen:
                    seen.add((x, y))
                    both = len(sets[x] & sets[y])
                    if both * 100 >= 75 * len(sets[x] | sets[y]):
                        a, b = find(x), find(y)
                        root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as component", "0 as id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == brute(rows)


def test_edited_copies(spark):
    """Invented word lists with copies edited to a growing degree."""
    rng = random.Random(7)
    rows = []
    for size in (3, 5, 8, 12, 30, 30, 90, 400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(14):
            own = list(words)
            for _ in range(rng.randrange(1 + size // 25 + 1)):
                own[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows) * 3 + 1, " ".join(own)))
    rng.shuffle(rows)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "Été A b"), (906, "été a b")]
    check(spark, rows)


def test_chain_is_one_component(spark):
    """Each text shares enough only with its neighbours."""
    words = [f"w{i}" for i in range(400)]
    check(spark, [(i, " ".join(words[i * 8 : i * 8 + 100])) for i in range(20)])


def test_no_rows(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_brute_force(spark, sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.document_near_copies(spark, sf_dir).collect()}
    assert got == brute([(r["doc_id"], r["text"]) for r in rows])


@pytest.mark.parametrize("block", [512, 7])
def test_sets_near_the_threshold_miss_no_link(spark, monkeypatch, block):
    """Sets that differ from a common one by about as much as a link allows, and chains of them."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rng = np.random.default_rng(3)
    sets = []
    for family in range(3):
        base = rng.integers(1, 2**40, 60)
        for _ in range(45):
            own = base.copy()
            changed = rng.choice(60, rng.integers(5, 14), replace=False)
            own[changed] = rng.integers(1, 2**40, len(changed))
            sets.append(own)
    line = rng.integers(1, 2**40, 400)
    sets += [line[i : i + 60] for i in range(0, 340, 8)]
    sets = [frozenset(s.tolist()) for s in sets]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= 75 * (len(a) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, tokens array<long>")
    found = {r["id"]: r["component"] for r in jaccard_join.similar_components(rows).collect()}
    assert [found.get(i, i) for i in range(len(sets))] == root


def test_shingles_are_let_go_before_they_are_sent(monkeypatch):
    # Invented texts of 5,000 different words each; 8 bytes for each shingle make 4 MB.
    texts = [" ".join(f"w{i}x{j}" for j in range(5_000)) for i in range(100)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": texts})
    monkeypatch.setattr(jaccard_join.TaskContext, "get", staticmethod(lambda: SimpleNamespace(partitionId=lambda: 0)))
    del texts
    tracemalloc.start()
    try:
        held = [tracemalloc.get_traced_memory()[0] for _ in jaccard_join._send(5, 8)(iter([batch]))]
    finally:
        tracemalloc.stop()
    assert len(held) == 1 and held[0] < 1_000_000
