from collections import Counter

import numpy as np
import pytest

from adrank.llm import cells, queries
from adrank.llm.crowds import find_dense_clusters
from adrank.llm.embedding_dedup import find_similar_vectors
from adrank.llm.quantisation import fit_quantiser, learn_rotation, l2_normalize
from tests.llm.corpus import (
    connected_components,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import INF, row_multiset

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_search(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    min_ids = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), min_ids[i], min_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def search(spark, vectors, **options):
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    return sorted(map(tuple, find_similar_vectors(df, **options).collect()))


def rotate_vectors(vectors, cosines, rng):
    unit_vectors = l2_normalize(vectors)
    noise = rng.standard_normal(vectors.shape)
    noise = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def test_learned_rotation_moves_points_towards_hypercube_vertices():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((1000, 8)) * np.arange(1, 9) ** 2
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    baselines = [np.linalg.qr(rng.standard_normal((8, 8)))[0] for _ in range(50)]
    assert np.abs(points @ rotation).sum() > max(
        np.abs(points @ baseline).sum() for baseline in baselines
    )


def test_hash_bits_are_balanced_for_vectors_with_nonzero_mean():
    unit_vectors = l2_normalize(
        np.random.default_rng(2).standard_normal((4000, 32)) + 0.7
    )
    quantiser = fit_quantiser(unit_vectors, 50_000, threshold=0.9, recall=0.99)
    bit_means = (
        quantiser.keys(unit_vectors)[:, :, None] >> np.arange(quantiser.key_bits) & 1
    ).mean(axis=0)
    assert quantiser.key_bits == 10 and 0.4 < bit_means.min() and bit_means.max() < 0.6


@pytest.mark.parametrize("length, lean", [(64, 0), (200, 0.6)])
def test_recall_of_pairs_just_above_threshold(spark, length, lean):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((1500, length)) + lean
    vectors = np.concatenate(
        [base, rotate_vectors(base, rng.uniform(0.89, 0.91, 1500), rng)]
    )
    actual_degrees = [row[1] for row in search(spark, vectors)]
    expected_degrees = [row[1] for row in brute_force_search(vectors)]
    assert all(
        actual <= expected
        for actual, expected in zip(actual_degrees, expected_degrees, strict=True)
    )
    assert sum(actual_degrees) >= 0.95 * sum(expected_degrees) > 1000


@pytest.mark.parametrize("cell_members", [40, 512])
def test_near_duplicate_clusters_are_counted_exactly(
    spark, without_broadcast, cell_members
):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 64))
    near_duplicates = rotate_vectors(
        np.repeat(base[:2], 120, axis=0), np.full(240, 0.995), rng
    )
    exact_duplicates = np.repeat(base[1:3], 150, axis=0)
    vectors = rng.permutation(np.concatenate([base, near_duplicates, exact_duplicates]))
    assert search(spark, vectors, cell_members=cell_members) == brute_force_search(
        vectors
    )


def sample_vectors_around(centre, cosines, rng):
    return rotate_vectors(np.tile(centre, (len(cosines), 1)), np.asarray(cosines), rng)


@pytest.mark.parametrize("length", [2, 3, 64])
def test_all_pairs_in_dense_cluster_meet_threshold(length):
    rng = np.random.default_rng(5)
    unit_vectors = sample_vectors_around(
        rng.standard_normal(length), rng.uniform(0.9, 1, 1000), rng
    )
    labels = find_dense_clusters(unit_vectors[:200], 0.9).names(
        unit_vectors, np.arange(1000)
    )
    assert (labels < 0).sum() > 100
    assert (unit_vectors @ unit_vectors.T)[labels[:, None] == labels].min() >= 0.9


@pytest.mark.parametrize("cell_members", [8, 512])
def test_dense_clusters_link_to_nearby_vectors_and_each_other(spark, cell_members):
    # With so few distinct vectors, all share one bucket and the search cannot miss a pair.
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(16)
    (neighbour,) = sample_vectors_around(centre, [0.88], rng)
    clusters = [
        sample_vectors_around(centroid, np.full(20, 0.99), rng)
        for centroid in (centre, neighbour)
    ]
    distinct = np.concatenate(
        [*clusters, sample_vectors_around(centre, rng.uniform(0.85, 0.96, 20), rng)]
    )
    assert {-1, -2} <= set(
        find_dense_clusters(distinct, 0.9).names(distinct, np.arange(60))
    )
    vectors = rng.permutation(np.concatenate([distinct, distinct[::3]]))
    assert search(spark, vectors, cell_members=cell_members) == brute_force_search(
        vectors
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tile_assignments, in_tiles = [], cells.in_tiles

    def spy_in_tiles(*args):
        tile_assignments.append(in_tiles(*args))
        return tile_assignments[-1]

    monkeypatch.setattr(cells, "in_tiles", spy_in_tiles)
    rng = np.random.default_rng(7)
    cluster = sample_vectors_around(rng.standard_normal(64), np.full(5000, 0.999), rng)
    result = search(spark, np.concatenate([cluster, rng.standard_normal((500, 64))]))
    assert result[:5000] == [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)]
    assert result[5000:] == [(vec_id, 0, vec_id, True) for vec_id in range(5000, 5500)]
    assignments_per_table = (
        tile_assignments[0].filter("crowd < 0").groupBy("item", "table").count()
    )
    assert set(row_multiset(assignments_per_table.select("count").distinct())) == {(1,)}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, INF],
        [-INF, 1],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [3e38, 1e37]),
    ]
    rows += [(22, [-1, 0]), (23, [1, 0, 0]), (24, [1e-30]), (25, [2]), (26, [-2])]
    result = find_similar_vectors(
        with_conflicting_columns(table(spark, rows, SCHEMA), "kept", "n_links")
    )
    assert row_multiset(result) == Counter(
        [
            *[
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), None, 22, 23, 26]
            ],
            *[(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)],
            *[(24, 1, 24, True), (25, 1, 24, False)],
        ]
    )


def test_handles_empty_input(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).isEmpty()


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = sorted(sample_rows(sample, "embeddings", "vec_id", "embedding"))
    valid_rows = [row for row in rows if row[1] and None not in row[1] and any(row[1])]
    expected = {vec_id: 0 for vec_id, _ in rows}
    for (vec_id, _), row in zip(
        valid_rows, brute_force_search(np.array([row[1] for row in valid_rows]))
    ):
        expected[vec_id] = row[1]
    result = queries.embedding_dedup(spark, sample)
    assert row_multiset(result, "vec_id", "n_links") == Counter(expected.items())
