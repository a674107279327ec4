"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from voltmart.llm import hard_negatives as hn
from voltmart.llm.centroids import cluster_vectors
from voltmart.llm.vector_links import linked_vectors, unit

SCHEMA = "vec_id long, embedding array<float>, label int, key string, cell string, n int"


def near_copies(seed: int, groups: int, size: int, dims: int = 64, noise: float = 0.03) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=(groups, dims)) / np.sqrt(dims)
    return (np.repeat(centre, size, axis=0) + noise * rng.normal(size=(groups * size, dims))).astype(np.float32)


def table(spark, vectors, labels=None, ids=None):
    """Vectors with ids, labels and columns whose names the operators also use themselves."""
    ids = range(len(vectors)) if ids is None else ids
    labels = [0] * len(vectors) if labels is None else labels
    as_list = lambda v: None if v is None else [None if x is None else float(x) for x in v]
    return spark.createDataFrame([(i, as_list(v), l, "k", "c", 1) for i, v, l in zip(ids, vectors, labels)], SCHEMA)


#: Vectors that take no part: absent, empty, too short, with a null or with a non-finite component.
UNUSABLE = [None, [], [1.0], [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("inf")] * 64]


def test_links_and_groups_are_those_of_all_pairs(spark):
    vectors = near_copies(1, 60, 5)
    vectors = np.concatenate([vectors, vectors[:40], near_copies(2, 1, 150, noise=0.02)])
    cosine = unit(vectors) @ unit(vectors).T
    linked = cosine >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.minimum(component, np.where(linked, component, len(vectors)).min(axis=1))
    rows = linked_vectors(table(spark, vectors)).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == linked.sum(axis=1).tolist()
    assert [r.component_id for r in rows] == component.tolist()
    assert [r.kept for r in rows] == (component == np.arange(len(vectors))).tolist()


def test_a_crowded_cell_is_compared_in_slices(spark, monkeypatch):
    vectors = near_copies(3, 1, 200, noise=0.03)
    whole = linked_vectors(table(spark, vectors)).orderBy("vec_id").collect()
    monkeypatch.setattr("voltmart.llm.vector_links.SLICE", 40)
    assert linked_vectors(table(spark, vectors)).orderBy("vec_id").collect() == whole
    all_pairs = (unit(vectors) @ unit(vectors).T >= 0.95).sum() - len(vectors)
    assert 0.97 * all_pairs <= sum(r.n_links for r in whole) <= all_pairs


def test_recall_at_the_threshold(spark):
    """Pairs barely above the threshold, in random directions, are the hardest to find."""
    rng = np.random.default_rng(4)
    one = unit(rng.normal(size=(3000, 64)))
    side = rng.normal(size=one.shape)
    side = unit(side - (side * one).sum(axis=1, keepdims=True) * one)
    both = np.concatenate([one, 0.951 * one + np.sqrt(1 - 0.951**2) * side]).astype(np.float32)
    assert linked_vectors(table(spark, both)).where("n_links = 1").count() >= 0.97 * len(both)


def test_odd_vectors_link_with_nothing(spark):
    same = [0.5] * 64
    rows = linked_vectors(table(spark, UNUSABLE + [[0.0] * 64, same, same, same], ids=[0, 1, 2, 3, 4, 5, 6, 9, 9, None])).collect()
    assert [(r.n_links, r.component_id, r.kept) for r in rows[:7]] == [(0, i, True) for i in range(7)]
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in rows[7:]) == [("9", 2, 9, True), ("9", 2, 9, True), ("None", 2, 9, False)]


def brute_clusters(vectors, ids, clusters=8, rounds=10):
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    centre = whole[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:clusters]]
    away = lambda: ((whole[:, None] - centre[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        near = away().argmin(axis=1)
        centre = np.array([whole[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centre)])
    return away().argmin(axis=1), away().min(axis=1), centre


@pytest.mark.parametrize("groups,size", [(12, 40), (3, 30)])
def test_clusters_equal_plain_k_means(spark, groups, size):
    vectors = near_copies(5, groups, size, noise=0.2)
    vectors[7] = vectors[3]
    cluster, distance, centre = brute_clusters(vectors, range(len(vectors)))
    rows = cluster_vectors(table(spark, vectors)).orderBy("vec_id").collect()
    assert [r.cluster for r in rows] == cluster.tolist()
    assert [r.distance for r in rows] == distance.tolist()
    assert {r.inertia for r in rows} == {distance.sum()}
    for r in rows:
        assert r.cluster_inertia == distance[cluster == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centre[r.cluster])).encode()).hexdigest()


def test_few_and_unusable_vectors_cluster(spark):
    rows = cluster_vectors(table(spark, UNUSABLE + [[0.5] * 64, [0.5] * 64, [-0.5] * 64], ids=[0, 1, 2, 3, 4, 5, 7, 7, None])).collect()
    assert sorted((str(r.vec_id), r.distance) for r in rows) == [("7", 0), ("7", 0), ("None", 0)]


def brute_negatives(vectors, labels):
    whole, found = np.floor(vectors.astype(float) * 256).astype(int), set()
    for a in range(0, len(vectors), 100):
        score = whole @ whole[a]
        order = sorted(range(len(vectors)), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block", [20_000, 2])
def test_hard_negatives_are_those_of_all_pairs(spark, block):
    vectors = near_copies(6, 25, 24, noise=0.05)
    vectors[100:140] = vectors[99]  # ties
    labels = np.random.default_rng(7).integers(0, 4, len(vectors)).tolist()
    rows = hn.hard_negatives(table(spark, vectors, labels), anchor_block=block).collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == brute_negatives(vectors, labels)


def test_code_intervals_hold_the_inner_product():
    for dims in (64, 10):
        vectors = np.concatenate([near_copies(8, 20, 10, dims, 0.02), np.zeros((1, dims), np.float32)]).astype(float) * 256
        codes = hn.Codes(vectors)
        low, high = hn.intervals(codes, slice(None), codes)
        score = vectors @ vectors.T
        assert (low <= score).all() and (score <= high).all()
        assert (high < np.abs(score).max()).any()


def test_rows_that_cannot_be_scored_are_no_partners(spark):
    good = [0.5] * 64
    given = table(spark, UNUSABLE + [good] * 4, labels=[1] * 6 + [1, 1, 2, None], ids=[1, 2, 3, 4, 5, 6, 100, 7, 8, 9])
    assert [tuple(r)[:4] for r in hn.hard_negatives(given).collect()] == [(100, 7, 1, 8)]


@pytest.mark.parametrize("operator", [linked_vectors, cluster_vectors, hn.hard_negatives])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
    operator(table(spark, UNUSABLE)).count()
