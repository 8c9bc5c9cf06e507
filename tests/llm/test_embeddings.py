"""Test near-duplicate search by sorted projections against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from starmill.llm import embeddings
from starmill.llm.embeddings import find_near_duplicate_vectors, estimate_num_passes
from starmill.operators.staging import stage
from tests.llm.corpus import reference_connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "n_links": pa.string()}
)


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def brute_force_adjacency(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def generate_cluster_with_pairs(
    rng: np.random.Generator, n_pairs: int, n_dims: int
) -> np.ndarray:
    """Generate vectors with pairwise cosine similarity of about 0.78, each with one near duplicate at 0.901."""
    base, orthogonal = rng.normal(size=(2, n_pairs, n_dims - 1))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosine = (0.901 - 0.78) / 0.22
    residuals = np.concatenate(
        [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    )
    return np.column_stack(
        [np.full(2 * n_pairs, math.sqrt(0.78)), math.sqrt(0.22) * residuals]
    )


def test_finds_pairs_in_cluster_containing_a_third_of_rows(spark):
    rng = np.random.default_rng(5)
    matrix = np.concatenate(
        [generate_cluster_with_pairs(rng, 600, 64), rng.normal(size=(2400, 64))]
    )
    result = (
        find_near_duplicate_vectors(
            create_vectors_df(spark, enumerate(matrix.tolist())), window=32
        )
        .toArrow()
        .sort_by("vec_id")
    )
    degrees = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()

    expected_degrees = brute_force_adjacency(matrix).sum(axis=1)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.97 * expected_degrees.sum()
    assert (components[:600] == components[600:1200]).mean() >= 0.97


def test_multi_tile_prefix_is_searched_with_mean_centered_hyperplanes(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    matrix = generate_cluster_with_pairs(rng, 1000, 64) * rng.uniform(
        0.1, 10, (2000, 1)
    )
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    nodes_df = stage(
        vectors_df.selectExpr(
            "vec_id AS node",
            "embedding",
            "struct(xxhash64(embedding) AS high) AS digest",
        )
    )
    config = embeddings._SearchConfig(
        threshold=0.9, recall=0.99, window=8, tile_size=32, seed=0, rows_per_job=50_000
    )
    jobs = []
    original_sort_keys = embeddings._sort_keys
    monkeypatch.setattr(
        embeddings,
        "_sort_keys",
        lambda *args: jobs.append(args[1]) or original_sort_keys(*args),
    )
    edges = embeddings._find_prefix_edges(
        nodes_df, nodes_df.selectExpr("node", "1L AS cell"), config, stage
    ).collect()

    actual = {(edge.one, edge.other) for edge in edges}
    expected = set(zip(*np.nonzero(np.triu(brute_force_adjacency(matrix)))))
    assert actual <= expected and len(actual) >= 0.97 * len(expected)
    assert len(jobs) > 1 and sum(map(len, jobs)) < len(matrix) / config.tile_size


def test_finds_pairs_near_threshold_and_clusters_larger_than_window(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(1200, 32))
    near_duplicates = base_vectors[:400] + 0.45 * rng.normal(size=(400, 32))
    tight_cluster = base_vectors[500] + 0.02 * rng.normal(size=(500, 32))
    loose_cluster = base_vectors[501] + rng.uniform(0.05, 0.4, (400, 1)) * rng.normal(
        size=(400, 32)
    )
    matrix = np.concatenate(
        [
            base_vectors,
            near_duplicates,
            tight_cluster,
            loose_cluster,
            np.tile(loose_cluster[0], (100, 1)),
        ]
    )
    result = (
        find_near_duplicate_vectors(
            create_vectors_df(spark, enumerate(matrix.tolist())), window=32
        )
        .toArrow()
        .sort_by("vec_id")
    )
    degrees = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()

    adjacency = brute_force_adjacency(matrix)
    expected_degrees = adjacency.sum(axis=1)
    is_sparse = adjacency.sum(axis=1) < 5
    assert (degrees <= expected_degrees).all() and (
        degrees[1600:2100] == expected_degrees[1600:2100]
    ).all()
    assert (
        degrees[is_sparse].sum() >= 0.97 * expected_degrees[is_sparse].sum() > 300
        and degrees.sum() >= 0.995 * expected_degrees.sum()
    )
    expected_components = np.array(
        list(
            reference_connected_components(
                range(len(matrix)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (expected_components[components] == expected_components).all() and (
        components == expected_components
    ).mean() >= 0.995


def test_handles_edge_case_vectors_and_ids(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        (1, [1e300, 0.0]),
        (2, make_unit_vector(0.9001)),
        (3, [0.8999, -make_unit_vector(0.8999)[1]]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [2.0, 0.0, 0.0]),
        (None, [-1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, None, *range(100, 112))]
    expected += [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
    ]
    assert Counter(
        find_near_duplicate_vectors(create_vectors_df(spark, rows)).collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).collect() == []


def test_num_passes_increases_with_vector_count():
    assert [
        estimate_num_passes(n_vectors, 0.9, 256, 0.99)
        for n_vectors in (200, 10**4, 10**6)
    ] == [1, 8, 27]
