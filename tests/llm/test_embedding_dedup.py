"""Tests for near-duplicate embedding clustering, checked against brute-force cosine similarity."""

from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.embedding_dedup import CollisionSearch, cluster_embeddings
from tests.llm.corpus import reference_components, table, with_conflicting_columns
from tests.support import collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector whose cosine similarity to it is exactly ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal


def test_collision_count_is_calibrated_to_target_recall():
    rng, n_found = np.random.default_rng(0), 0
    for seed in range(10):
        vectors = l2_normalize(rng.standard_normal((300, 64)))
        constant_cols = dict.fromkeys(("block", "low", "high", "table"), [0] * 600)
        paired_vectors = [*vectors, *random_vectors_at_cosine(vectors, 0.9801, rng)]
        tile = pa.table(
            {
                "node": range(600),
                "copies": [1] * 600,
                "cells": [[0]] * 600,
                "vector": paired_vectors,
                **constant_cols,
            }
        )
        n_found += len(
            CollisionSearch.calibrate(0.98, 0.8, 32, 600, 2048, seed).link_blocks(tile)
        )
    assert 0.9 <= n_found / 6_000 < 0.99


def test_comparisons_per_vector_stay_bounded_for_large_labels():
    for label_size in (10**6, 10**10):
        search = CollisionSearch.calibrate(0.98, 0.99999, 32, label_size, 2048, 0)
        assert search.tables * label_size / 2**search.cell_bits < 20_000


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "block_size", [2048, 16], ids=["one cell", "crowded cells in several tables"]
)
def test_links_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((120, 24)))
    neighbors = random_vectors_at_cosine(base, 0.9805, rng)
    dense_cluster = np.vstack(
        [
            random_vectors_at_cosine(base[[0] * 50], cosine, rng)
            for cosine in (0.99, 0.9951, 0.999)
        ]
    )
    vectors = np.vstack(
        [
            base,
            neighbors,
            random_vectors_at_cosine(neighbors, 0.985, rng),
            random_vectors_at_cosine(base, 0.9795, rng),
            dense_cluster,
            base[[0] * 40],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = [
        (vec_id, (1 + vec_id % 2) * vector, label)
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    assert (
        CollisionSearch.calibrate(0.98, 0.99999, 32, 480, block_size, 0).tables > 1
    ) == (block_size == 16)

    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = reference_components(range(len(rows)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]
    assert (
        collect_rows(
            cluster_embeddings(
                table(spark, rows, EMBEDDINGS_SCHEMA), block_size=block_size
            )
        )
        == expected
    )


def test_links_dense_cluster_without_pairwise_block_comparison(spark):
    rng = np.random.default_rng(2)
    dense_cluster = random_vectors_at_cosine(
        l2_normalize(rng.standard_normal((1, 16)))[[0] * 6_000], 0.9999, rng
    )
    vectors = [
        *dense_cluster,
        dense_cluster[0],
        *random_vectors_at_cosine(dense_cluster[:1], 0.99, rng),
        -dense_cluster[0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    # Comparing blocks pairwise would take about 50,000 tiles.
    clustered_df = cluster_embeddings(
        table(spark, rows, EMBEDDINGS_SCHEMA), block_size=64
    )
    assert collect_rows(clustered_df.groupBy("component_id", "n_links").count()) == [
        (0, 6_001, 6_002),
        (6_002, 0, 1),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    rows += [
        (3, [1.0, 2.0, 0.0], 0),
        (4, [1.0, 2.0], 1),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
    ]
    actual = collect_rows(
        cluster_embeddings(
            with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        )
    )
    assert actual[:4] == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert actual[4:] == [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(100, 112))
    ]


def test_handles_empty_input(spark):
    assert (
        cluster_embeddings(
            table(spark, [], EMBEDDINGS_SCHEMA), label_col=None
        ).collect()
        == []
    )
