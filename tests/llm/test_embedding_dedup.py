import math

import numpy as np
import pyarrow as pa

from dewline.llm import embedding_dedup, jobs
from dewline.llm.embedding_dedup import find_near_duplicate_vectors
from dewline.llm.lattice import LatticeHash, nearest_e8_points, probes, shortest_vectors
from tests.llm.corpus import (
    make_dataframe,
    compute_component_ids,
    read_table_rows,
    sort_rows,
)


def make_embeddings_df(spark, rows):
    return make_dataframe(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_pairs_with_cosine(cosine, count, seed, size=64):
    """Generate pairs of random unit vectors with exactly the given cosine similarity."""
    anchors, directions = np.random.default_rng(seed).normal(size=(2, count, size))
    anchors = units(anchors)
    directions = units(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions


def brute_force(rows):
    vectors_by_dim = {}
    for index, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            vectors_by_dim.setdefault(len(vector), {})[index] = np.divide(
                vector, np.abs(vector).max()
            )
    edges = []
    for vectors in vectors_by_dim.values():
        matrix, row_indices = units(np.array([*vectors.values()])), list(vectors)
        pairs = np.argwhere(np.triu(matrix @ matrix.T >= 0.9, 1))
        edges += [(row_indices[a], row_indices[b]) for a, b in pairs]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), None, len(rows))
    return list(zip(ids, degrees.tolist(), compute_component_ids(ids, edges)))


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    roots = shortest_vectors()
    nearest = nearest_e8_points(points)
    assert len(np.unique(roots, axis=0)) == 240 and ((roots**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ roots.T <= 1).all()


def test_lsh_tuned_for_large_input_maintains_recall_and_cell_size():
    lsh, (anchors, neighbours) = LatticeHash.tuned(
        10**6, 0.9, 0.98
    ), generate_pairs_with_cosine(0.9, 1000, seed=1)
    matched = np.zeros(len(anchors), bool)
    for table in range(lsh.tables):
        a = lsh.cells(anchors, table)
        b = lsh.cells(neighbours, table)
        matched |= probes(a, b) | probes(b, a)
        assert len(np.unique(a[:, 0])) > 800
    assert matched.mean() > 0.95


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    matrix = np.vstack(
        [
            *generate_pairs_with_cosine(0.9001, 500, seed=2),
            *generate_pairs_with_cosine(0.8999, 100, seed=3),
        ]
    )
    result = sorted(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(matrix.tolist()))
        ).collect()
    )
    assert sum(row.n_links for row in result[:500]) >= 0.95 * 500
    assert all(
        row.component_id == row.vec_id - 500 * row.n_links for row in result[500:1000]
    )
    assert not any(row.n_links for row in result[1000:])


def test_dense_cells_duplicates_chains_and_edge_cases(spark, many_slices, tiny_slices):
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=16) + rng.normal(0, 0.05, (150, 16))
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(6)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    extreme = [[1e200, 2e200, 0.0], [1e-200, 2e-200, 0.0], [-1.0, -2.0, 0.0]]
    rows = list(
        enumerate(
            [
                *cluster.tolist(),
                *[cluster[0].tolist()] * 40,
                *chain,
                *invalid * 2,
                *extreme,
            ]
        )
    )
    rows += [rows[3], (None, rows[5][1]), (None, None), (3, [5.0])]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), recall=0.9999, tile_side=20
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows))


def test_overlapping_dense_and_sparse_clusters(spark, many_slices):
    rng, (anchor, neighbour) = np.random.default_rng(5), generate_pairs_with_cosine(
        0.92, 1, seed=6, size=16
    )
    cluster_specs = [
        (anchor, 0.01, 120),
        (neighbour, 0.03, 80),
        (anchor, 0.09, 60),
        (-anchor, 0.02, 50),
    ]
    clusters = [
        centre + rng.normal(0, stddev, (size, 16))
        for centre, stddev, size in cluster_specs
    ]
    matrix = np.vstack([*clusters, clusters[0][:10], clusters[2][:5]])
    rows = list(
        enumerate([*matrix.tolist(), *(1 + rng.normal(0, 0.01, (60, 3))).tolist()])
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), recall=1 - 1e-9, tile_side=20
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows))


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    original_tiled = embedding_dedup._tiled
    rows_per_table = []

    def tiled_spy(distinct_df, lsh, tile_side):
        tiled_df = original_tiled(distinct_df, lsh, tile_side)
        rows_per_table.append(tiled_df.count() / lsh.tables)
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_tiled", tiled_spy)
    rng, size = np.random.default_rng(7), 3000
    cluster = rng.normal(size=64) + rng.normal(0, 0.1, (size, 64))
    rows = list(enumerate(np.vstack([cluster, rng.normal(size=(40, 64))]).tolist()))
    result = sorted(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, rows), tile_side=50
        ).collect()
    )
    assert result == [(n, size - 1, 0) if n < size else (n, 0, n) for n, _ in rows]
    # An all-pairs comparison would replicate every vector to 2 * size / 50 tiles per hash table.
    assert rows_per_table[0] < 10 * size


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(
        read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    )
    result = jobs.embedding_dedup(spark, small_dir).collect()
    assert sort_rows(result) == sort_rows((*row, row[0] == row[2]) for row in expected)
