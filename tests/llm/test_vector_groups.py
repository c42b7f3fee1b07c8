"""Vector codes and clusters against plain loops over all distances, on vectors made up here."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.clustering import cluster_vectors
from starloom.llm.net_bounds import floor_components, group_entries, reassign, squared_distances
from starloom.llm.vector_codes import compress_vectors, restored_vectors


def nearest_of_all(points, entries):
    distances = np.array([[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in entries] for p in points])
    return distances.argmin(axis=1), distances.min(axis=1)


def settled(points, entries, rounds):
    entries = entries.copy()
    for _ in range(rounds):
        nearest, _ = nearest_of_all(points, entries)
        for i in set(nearest.tolist()):
            entries[i] = points[nearest == i].sum(axis=0) // (nearest == i).sum()
    return *nearest_of_all(points, entries), entries


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(8)
    centres = draw.integers(-300, 300, (6, 8))
    found = centres[draw.integers(0, 6, 400)] + draw.integers(-90, 90, (400, 8))
    found[350:] = found[:50]  # repeated vectors, and ties with them
    return found


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, p.tolist(), i % 3 or None, "own") for i, p in enumerate(points)] + [(900, None, 1, "own"), (901, [1, 2], 1, "own")]
    return spark.createDataFrame(rows, "vec_id int, vector array<bigint>, error int, row string")


def test_clusters_equal_all_distances(vectors, points):
    found, centroids = cluster_vectors(vectors, clusters=7, rounds=6)
    first = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:7]
    nearest, distance, expected = settled(points, points[first], 6)
    assert centroids.tolist() == expected.tolist()
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(points)), nearest.tolist(), distance.tolist()))


def test_codes_equal_all_distances(vectors, points):
    found, codebooks = compress_vectors(vectors, parts=2, entries=40, rounds=3)
    parts = [settled(points[:, own], points[:40, own], 3) for own in (slice(0, 4), slice(4, 8))]
    assert codebooks.tolist() == [entries.tolist() for _, _, entries in parts]
    rows = sorted(found.select("vec_id", "code", "error", restored_vectors(F.col("code"), codebooks).alias("restored")).collect())
    assert [tuple(r.code) for r in rows] == list(zip(*(nearest.tolist() for nearest, _, _ in parts)))
    assert [r.error for r in rows] == sum(distance for _, distance, _ in parts).tolist()
    assert [((np.array(r.restored) - p) ** 2).sum() for r, p in zip(rows, points)] == [r.error for r in rows]
    assert found.columns == ["vec_id", "row", "code", "error"] and found.first().row == "own"


def test_bounds_spare_distances_and_stay_exact():
    draw = np.random.default_rng(4)
    centres = draw.integers(-4_000, 4_000, (64, 6))
    points = centres[draw.integers(0, 64, 2_000)] + draw.integers(-200, 200, (2_000, 6))
    history = points[:64][None]
    groups = group_entries(history[0])
    assert sorted(np.concatenate(groups).tolist()) == list(range(64))
    nearest, bounds = np.zeros(2_000, np.int64), np.full((2_000, len(groups)), -1, np.float32)
    stamps, work = np.zeros(bounds.shape, np.int64), []
    for _ in range(8):
        error, computed = reassign(points, history, groups, nearest, bounds, stamps)
        distances = squared_distances(points, history[-1])
        assert (nearest == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()
        work.append(computed)
        following = [points[nearest == i].sum(axis=0) // max(1, (nearest == i).sum()) for i in range(64)]
        history = np.concatenate([history, np.array(following)[None]])
    assert work[0] == 2_000 * 64 and work[-1] < work[0] / 4


def test_large_components_stay_exact():
    points, entries = np.array([[2**29, 1], [5, -2**29]]), np.array([[2**29 - 1, 3], [-7, 2]])
    assert (squared_distances(points, entries).min(axis=1) == nearest_of_all(points, entries)[1]).all()
    with pytest.raises(ValueError):
        squared_distances(points * 4, entries)


def test_odd_vectors(spark, vectors):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]), (None, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>").select("vec_id", floor_components(F.col("embedding"), 1024).alias("vector"))
    assert [r.vector for r in table.collect()] == [[512, -1], None, None, None, None, [512, 0]]
    assert sorted(map(tuple, cluster_vectors(table, 8, 2)[0].collect()), key=str) == [(1, 0, 0), (None, 0, 1)]
    assert compress_vectors(table, 2, 4, 2)[0].count() == 2
    for empty in (table.limit(0), table.where("vec_id IS NULL")):
        assert cluster_vectors(empty, 8, 2)[0].collect() == compress_vectors(empty)[0].collect() == []
    with pytest.raises(ValueError):
        compress_vectors(table, 3)
