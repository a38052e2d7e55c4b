import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goldsmith.llm import centroids as ce


def slow_nearest(v, places):
    return min((sum((a - b) ** 2 for a, b in zip(v, p)), i) for i, p in enumerate(places))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-4, 4)] * 2), min_size=1, max_size=12), st.lists(st.tuples(*[st.integers(-5, 5)] * 2), min_size=1, max_size=30))
def test_nearest_with_ties(places, vectors):
    best, distance = ce.Centroids(np.array(places)).nearest(np.array(vectors))
    assert list(zip(distance.tolist(), best.tolist())) == [slow_nearest(v, places) for v in vectors]


def test_the_search_skips_far_centroids():
    class Counted(np.ndarray):
        looked = 0

        def __getitem__(self, key):
            Counted.looked += np.size(key)
            return np.asarray(super().__getitem__(key))

    rng = np.random.default_rng(3)
    places = rng.integers(-100_000, 100_000, (200, 2))
    search = ce.Centroids(places)
    search.places = search.places.view(Counted)
    vectors = places[rng.integers(0, 200, 1000)] + rng.integers(-50, 50, (1000, 2))
    search.nearest(vectors)
    assert Counted.looked < 0.5 * 1000 * 200


def slow_clusters(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: sha256(f"2:{'null' if r[0] is None else r[0]}".encode()).hexdigest())
    places = [v for _, v in order[:k]]
    for _ in range(rounds):
        groups = [[] for _ in places]
        for _, v in kept:
            groups[slow_nearest(v, places)[1]].append(v)
        places = [[sum(x) // len(g) for x in zip(*g)] if g else p for g, p in zip(groups, places)]
    return sorted((i, *slow_nearest(v, places)[::-1]) for i, v in kept), places


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters(spark, k):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.3, 0.1, 0.5]) + rng.gauss(0, 0.05) for _ in range(6)]) for i in range(300)]
    rows += [(i + 300, rows[0][1]) for i in range(100)]  # repeated vectors
    odd = [(900, None), (901, []), (902, [0.1] * 5), (903, [0.1] * 5 + [None]), (904, [math.nan] * 6), (905, [0.1] * 5 + [-math.inf])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found, places = ce.cluster_vectors(data, clusters=k, dimensions=6)
    expected, slow_places = slow_clusters(rows + odd, k, 5, 6)
    assert places.tolist() == slow_places
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_odd_tables(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    for table in none, none.limit(0):
        found, places = ce.cluster_vectors(table)
        assert found.collect() == [] and places.tolist() == []
    rows = spark.createDataFrame([(None, [1.0], "x"), (None, [1.0], "x"), (4, [-0.001], "y")], "vec_id long, embedding array<float>, cluster string")
    found, places = ce.cluster_vectors(rows, clusters=2, dimensions=1)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0] and sorted(places.tolist()) == [[-1], [256]]


def test_embeddings_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, places = slow_clusters([tuple(r) for r in rows], 40, 5, 64)
    result = ce.clustered_embeddings(spark, small_dir).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in result) == expected
    for r in result:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()
