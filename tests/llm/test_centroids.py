import hashlib
import random

import numpy as np

from tidewater.llm.centroids import clustering_report, nearest


def plain_clusters(rows, clusters, rounds, dimensions):
    """Every vector against every centroid in every round."""
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    seeds = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]
    centroids = [v for _, v in seeds]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for r in range(rounds + 1):
        own = [min(range(len(centroids)), key=lambda k: (apart(v, centroids[k]), k)) for _, v in kept]
        if r < rounds:
            for k in range(len(centroids)):
                held = [v for (_, v), o in zip(kept, own) if o == k]
                if held:
                    centroids[k] = [sum(x) // len(held) for x in zip(*held)]
    distance = [apart(v, centroids[o]) for (_, v), o in zip(kept, own)]
    inertia = [sum(d for d, o in zip(distance, own) if o == k) for k in range(len(centroids))]
    return sorted(
        (i, o, d, inertia[o], sum(distance), hashlib.sha256(",".join(map(str, centroids[o])).encode()).hexdigest())
        for (i, _), o, d in zip(kept, own, distance)
    )


def test_equals_measuring_every_distance(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1, 0, 1]) + draw.random() / 8 for _ in range(4)]) for i in range(600)]
    rows += [(1000 + i, [0.5, 0.5, -0.25, 0.0]) for i in range(200)] + rows[:20]  # copies and repeated rows
    odd = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0, None, 1.0, 1.0]), (2004, [float("nan")] * 4), (2005, [float("inf")] * 4)]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(5)
    exact = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    for rounds in (0, 3, 6):
        got = sorted(map(tuple, clustering_report(df, clusters=9, rounds=rounds, dimensions=4).collect()))
        assert got == plain_clusters(exact, 9, rounds, 4)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = clustering_report(few, dimensions=2).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in sorted(got)] == [(1, 0, 0), (2, 0, 0)]
    none = clustering_report(few.where("vec_id > 5"), dimensions=2)
    assert none.count() == 0 and none.columns[0] == "vec_id"


def test_bounds_use_the_total_move():
    """A centroid that goes away and comes back leaves its bounds tight."""
    history = np.array([[[0], [100]], [[0], [60]], [[0], [100]]])
    vectors = np.array([[10], [40]])
    squared, measured = np.array([[100, 8100], [1600, 3600]]), np.zeros((2, 2), np.int64)
    cluster, computed = nearest(vectors, np.array([0, 0]), squared, measured, history)
    assert cluster.tolist() == [0, 0] and computed == 0
