import hashlib

import numpy as np

from tidemark.llm import zone_clusters
from tidemark.llm.zone_clusters import Directions, candidates, cluster_vectors, hilbert_places, squared_distances


def brute_force(rows, clusters, rounds):
    """The same clustering over (id, whole numbers), every vector against every centroid."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), list(r[1])))
    x, c = np.array([r[1] for r in rows]), np.array([r[1] for r in order[:clusters]])
    for last in range(rounds + 1):
        distance = ((x[:, None] - c[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        if last < rounds:
            c = np.array([x[nearest == i].sum(0) // (nearest == i).sum() if (nearest == i).any() else c[i]
                          for i in range(len(c))])
    least = distance.min(1)
    return sorted((r[0], int(n), int(d), int(least[nearest == n].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, c[n])).encode()).hexdigest())
                  for r, n, d in zip(rows, nearest, least, strict=True))


def test_a_hilbert_curve_visits_neighbours_and_every_cell_once():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    places = hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    random = np.random.default_rng(4)
    centroids = random.normal(size=(12, 5)) * 20
    kept = 0
    for _ in range(200):
        points = random.normal(size=(30, 5)) * random.uniform(0, 8) + centroids[random.integers(12)]
        near = candidates(points.min(0), points.max(0), centroids)
        kept += len(near)
        assert set(((points[:, None] - centroids) ** 2).sum(2).argmin(1)) <= set(near)
    assert kept < 200 * 9


def test_distances_of_large_numbers_are_exact():
    x, c = np.array([[2 ** 27, -3], [5, 7]]), np.array([[-2 ** 27, 1], [5, 7]])
    assert squared_distances(x, c).tolist() == [[2 ** 56 + 16, (2 ** 27 - 5) ** 2 + 100], [(2 ** 27 + 5) ** 2 + 36, 0]]


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(zone_clusters, "BLOCK_ROWS", 8)
    random = np.random.default_rng(5)
    middles = random.integers(-40, 40, size=(6, 4))
    rows = [(i, (middles[i % 6] + random.integers(-3, 4, size=4)).tolist()) for i in range(300)]
    rows += [(1000, [9, 9, 9, 9])] * 90 + [(1001, [0, 0, 0, 0])]
    data = [(i, [(x + 0.5) / 16 for x in v], "own") for i, v in rows]
    odd = [(2000, None), (2001, [1.0] * 3), (2002, [1.0, None, 1.0, 1.0]), (2003, [float("nan")] * 4),
           (2004, [float("inf")] * 4), (2005, [1e300] * 4), (2006, [])]
    vectors = spark.createDataFrame(data + [(*o, "own") for o in odd], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(vectors, size=4, scale=16, clusters=9, rounds=3)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 9, 3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in cluster_vectors(one, size=2, scale=1).collect()] == [(None, 0, 0, 0, 0)]
    assert cluster_vectors(one.limit(0), size=2).count() == 0


def test_neighbours_on_the_curve_share_a_block():
    random = np.random.default_rng(6)
    middles = random.normal(size=(8, 16)) * 100
    x = np.concatenate([m + random.normal(size=(64, 16)) for m in middles])
    directions = Directions.between(middles)
    order = np.argsort(directions.places(x), kind="stable")
    blocks = [directions.basis.T @ x[order[i:i + 32]].T for i in range(0, len(x), 32)]
    assert np.mean([len(candidates(b.min(1), b.max(1), middles @ directions.basis)) for b in blocks]) < 2
