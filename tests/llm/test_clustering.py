"""K-means with stored gaps against plain k-means over small made-up vectors."""

import hashlib
import math
import random

import pytest

from tillroll.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in first]

    def assigned():
        away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
        return [min((away(v, c), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assigned()
        for j in range(len(centres)):
            own = [v for (_, v), (_, k) in zip(kept, found) if k == j]
            if own:
                centres[j] = [sum(column) // len(own) for column in zip(*own)]
    found = assigned()
    total = {j: sum(d for d, k in found if k == j) for j in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, total[k], sum(total.values()), digest[k]) for (i, _), (d, k) in zip(kept, found))


def made_up_vectors(count, seed, spread=0.3):
    r = random.Random(seed)
    centres = [[r.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    as_float = lambda x: round(x * 256) / 256  # exact in single precision
    return [(i, [as_float(x + r.gauss(0, spread)) for x in r.choice(centres)]) for i in range(count)]


def run(spark, rows):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in clustering.cluster_report(frame).collect())


@pytest.mark.parametrize("count, spread", [(400, 0.3), (400, 0.02), (7, 0.3)])
def test_matches_plain_kmeans(spark, count, spread):
    rows = made_up_vectors(count, count, spread)
    assert run(spark, rows) == plain_kmeans(rows)


def test_odd_vectors(spark):
    rows = made_up_vectors(40, 3)
    same = rows[0][1]
    rows += [(100 + i, same) for i in range(60)] + [(7, rows[7][1])] * 2  # copies and repeated rows
    rows += [(200, None), (201, []), (202, same[:63]), (203, same + [0.0]), (204, [None] + same[1:]),
             (205, [float("nan")] + same[1:]), (206, [float("-inf")] + same[1:]), (207, [0.0] * 64), (208, [-0.001] * 64)]
    assert run(spark, rows) == plain_kmeans(rows)


def test_no_vectors(spark):
    got = clustering.cluster_report(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert got.collect() == []


def test_only_vectors_with_a_used_up_gap_are_compared_again(monkeypatch):
    import numpy as np

    points = np.array([[0.0], [1.0], [4.9], [9.0]])
    heaps = [[(8.0, 1), (0.2, 2), (10.0, 0)], [(8.0, 3)]]
    heaps[0].sort()
    seen = []
    real = clustering._nearest
    monkeypatch.setattr(clustering, "_nearest", lambda p, c: seen.extend(p[:, 0]) or real(p, c))
    places, old, new = clustering._rescanned(points, heaps, np.array([[0.0], [9.0]]), [1.0, 1.0])
    assert seen == [4.9] and places.tolist() == [2] and old.tolist() == [0] and new.tolist() == [1]
    assert sorted(p for _, p in heaps[1]) == [2, 3]
