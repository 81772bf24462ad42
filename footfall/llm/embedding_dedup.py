"""Detect near-duplicate embeddings with collision-counting LSH over sorted random projections.

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors collide
in a projection if one falls in the window centred on the other. Similar pairs collide in most projections
and unrelated pairs in few, so cosine similarity is computed only for candidate pairs that reach a
collision threshold calibrated to the target recall (query-aware LSH: Huang et al., VLDB 2015).

Collision counting is quadratic in the number of vectors compared. Large labels are therefore partitioned
into cells by the sign bits of additional projections, using multiple hash tables to preserve recall. Cells
that are still oversized are split into blocks, and a task processes one block pair at a time. Tasks return
link counts and spanning edges, never the full set of pairs.

Hashing cannot split a dense cluster of near duplicates. The *core* of a label's largest cluster is the set
of vectors within half the threshold angle of its centroid. By the triangle inequality, core vectors all
link to each other, so they are compared only with vectors outside the core.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import acos, ceil, comb, cos, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.components import compute_star_links, with_components
from footfall.llm.frames import quoted_col
from footfall.operators.frames import hash_bucket
from footfall.operators.joins import lookup_join
from footfall.session import materialize

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_COLLISION_WINDOW = 2.0
_QUERY_BATCH_SIZE = 128
_MAX_CELL_BITS = 48
_ROW_BYTES = 64


def compute_collision_threshold(projections: int, max_miss_rate: float) -> int:
    """Return the highest collision threshold that meets ``max_miss_rate`` for pairs at the similarity threshold."""
    hit_prob = erf(_COLLISION_WINDOW / sqrt(2))
    pmf = (
        comb(projections, n) * hit_prob**n * (1 - hit_prob) ** (projections - n)
        for n in range(projections)
    )
    return sum(tail_prob <= max_miss_rate for tail_prob in accumulate(pmf))


@dataclass(frozen=True)
class CollisionSearch:
    """Calibrated LSH search with ``tables`` hash tables of ``cell_bits`` sign bits each and a collision threshold."""

    min_cosine: float
    projections: int
    min_collisions: int
    cell_bits: int
    tables: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        min_cosine: float,
        recall: float,
        projections: int,
        max_label_size: int,
        block_size: int,
        seed: int,
    ) -> CollisionSearch:
        """Pick the cheapest ``cell_bits``, splitting the false-negative budget evenly between hashing and counting."""
        miss_rate = (1 - recall) / 2

        def count_tables(bits: int) -> int:
            same_cell_prob = (1 - acos(min_cosine) / pi) ** bits
            return (
                1
                if same_cell_prob == 1
                else ceil(log(miss_rate) / log(1 - same_cell_prob))
            )

        bits = min(
            range(_MAX_CELL_BITS),
            key=lambda bits: count_tables(bits)
            * (max_label_size / 2**bits + block_size),
        )
        return cls(
            min_cosine,
            projections,
            compute_collision_threshold(projections, miss_rate),
            bits,
            count_tables(bits),
            seed,
        )

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's cell id in every hash table."""
        cells = np.zeros((len(vectors), self.tables), np.int64)
        bit_weights = 1 << np.arange(self.cell_bits)
        for mask in _iter_length_masks(vectors):
            unit_vectors = _normalize_rows(vectors.filter(mask))
            signs = (
                unit_vectors @ self._lines(unit_vectors.shape[1])[self.projections :].T
                > 0
            )
            cells[mask] = (
                signs.reshape(len(unit_vectors), self.tables, self.cell_bits)
                @ bit_weights
            )
        return pa.array(list(cells), pa.list_(pa.int64()))

    def in_core(self, vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        """Flag vectors that have a centroid and are close enough to it that any two are guaranteed to link."""
        is_core = np.zeros(len(vectors), bool)
        for mask in _iter_length_masks(centroids):
            cosines = (
                _normalize_rows(vectors.filter(mask))
                * _normalize_rows(centroids.filter(mask))
            ).sum(axis=1)
            is_core[mask] = cosines > cos(acos(self.min_cosine) / 2) + 1e-12
        return pa.array(is_core)

    def link_blocks(self, block_pair: pa.Table) -> pa.Table:
        """Compare two blocks, or a block with itself, and return each linked vector's star parent and link count."""
        node, copies, block = (
            block_pair[name].to_numpy() for name in ("node", "copies", "block")
        )
        prior_cells = _to_matrix(block_pair["cells"])[
            :, : block_pair["table"][0].as_py()
        ]
        link_counts = np.zeros(len(block_pair), np.int64)

        def count_and_yield_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            block_rows = np.flatnonzero(block == block.min()), np.flatnonzero(
                block == block.max()
            )
            is_self_join = block_pair["low"][0] == block_pair["high"][0]
            if not is_self_join and block.min() == block.max():
                return
            for left, right in self._near_pairs(
                _normalize_rows(block_pair["vector"]), *block_rows
            ):
                # Deduplicate across hash tables: count a pair only in the first table where it shares a cell.
                is_new = (prior_cells[left] != prior_cells[right]).all(axis=1) & (
                    (left < right) | (not is_self_join)
                )
                left, right = left[is_new], right[is_new]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                yield left, right

        child, centre = compute_star_links(count_and_yield_pairs())
        parent = node.copy()
        parent[child] = node[centre]
        return pa.table({"node": node, "parent": parent, "links": link_counts}).filter(
            link_counts > 0
        )

    def _lines(self, dimensions: int) -> np.ndarray:
        num_directions = self.projections + self.tables * self.cell_bits
        return np.random.default_rng([self.seed, dimensions]).standard_normal(
            (num_directions, dimensions)
        )

    def _near_pairs(
        self, unit_vectors: np.ndarray, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        radius = _COLLISION_WINDOW * sqrt(2 - 2 * self.min_cosine) + 1e-9
        windows = []
        for projected in (
            self._lines(unit_vectors.shape[1])[: self.projections] @ unit_vectors.T
        ):
            order = np.argsort(projected[targets])
            sorted_values = projected[targets][order]
            window_start = np.searchsorted(sorted_values, projected[queries] - radius)
            width = (
                np.searchsorted(
                    sorted_values, projected[queries] + radius, side="right"
                )
                - window_start
            )
            windows.append(
                [
                    array.astype(np.uint16)
                    for array in (np.argsort(order), window_start, width)
                ]
            )

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            collisions = np.zeros((len(queries[batch]), len(targets)), np.uint8)
            for rank, window_start, width in windows:
                # Ranks before the window wrap around to large unsigned values, so one comparison checks both bounds.
                collisions += (
                    rank - window_start[batch, None] < width[batch, None]
                ).view(np.uint8)
            is_candidate = collisions >= self.min_collisions
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            left = queries[batch][rows]
            right = targets[columns]
            matches = np.nonzero(
                is_candidate[np.ix_(rows, columns)]
                & (unit_vectors[left] @ unit_vectors[right].T >= self.min_cosine)
            )
            yield left[matches[0]], right[matches[1]]


def _iter_length_masks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean mask for each distinct vector length, skipping NULL and empty vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    return (lengths == length for length in np.unique(lengths) if length)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = _to_matrix(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.99999,
    projections: int = 32,
    block_size: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least
    ``min_cosine``. If ``label_col`` is None, all rows are compared. A pair exactly at the threshold is found
    with probability at least ``recall`` regardless of table size, and closer pairs with higher probability.

    A row has no links if its label is NULL, or if its vector is NULL, empty, all zeros, or contains a NULL
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows link to each other,
    and every row whose id equals its ``component_id`` is marked ``kept``. A component's id is NULL only if
    all of its ids are NULL. Empty input returns no rows. Other columns are ignored regardless of name.
    """
    if not (
        0 < min_cosine <= 1
        and 0 < recall < 1
        and 0 < projections < 2**8
        and 0 < block_size <= 2**14
    ):
        raise ValueError(
            "need min_cosine in (0, 1], recall in (0, 1), 1 to 255 projections and blocks of 1 to 16384"
        )
    label = quoted_col(label_col) if label_col else F.lit(0)
    input_df = embeddings.select(
        quoted_col(id_col).alias("id"),
        label.alias("label"),
        quoted_col(vector_col).alias("vector"),
    )
    digest = F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))
    input_df = input_df.withColumn(
        "key",
        F.when(
            F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector")), digest
        ),
    )
    distinct_df = materialize(
        input_df.filter(F.col("key").isNotNull())
        .groupBy("key", "label", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    max_label_size = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    search = CollisionSearch.calibrate(
        min_cosine, recall, projections, max_label_size, block_size, seed
    )
    links_df = materialize(_link_similar_vectors(distinct_df, search, block_size))

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes_df = distinct_df.join(degrees_df, "node", "left").select(
        "key", "node", n_links.alias("n_links")
    )
    joined_df = lookup_join(
        input_df.select("id", "key"), F.col("key"), nodes_df, "class", F.col("id")
    ).select("id", "class.*")
    return with_components(
        joined_df, links_df.filter(F.col("node") != F.col("parent"))
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )


def _link_similar_vectors(
    distinct_df: DataFrame, search: CollisionSearch, block_size: int
) -> DataFrame:
    """Return star graph edges from ``node`` to ``parent``, with the node's partial link count in ``links``."""

    def compute_cells(vectors: pa.Array) -> pa.Array:
        return search.cells(vectors)

    def link_blocks(block_pair: pa.Table) -> pa.Table:
        return search.link_blocks(block_pair)

    group_key = F.struct("label", F.size("vector").alias("length"))
    vectors_df = distinct_df.withColumns(
        {
            "family": group_key,
            "cells": F.arrow_udf(compute_cells, "array<long>")("vector"),
        }
    )
    vectors_df = materialize(_with_core_flag(vectors_df, search, block_size))
    links_df = _group_block_pairs(_assign_cells(vectors_df), block_size).applyInArrow(
        link_blocks, "node long, parent long, links long"
    )

    core_df = vectors_df.filter("is_core").select("family", "node", "copies")
    core_stats_df = core_df.groupBy(F.col("family").alias("key")).agg(
        F.min("node").alias("hub"), F.sum("copies").alias("rows")
    )
    core_links_df = lookup_join(
        core_df, F.col("family"), core_stats_df, "core", F.col("node")
    )
    return links_df.union(
        core_links_df.select("node", "core.hub", F.col("core.rows") - F.col("copies"))
    )


def _assign_cells(vectors_df: DataFrame) -> DataFrame:
    exploded_df = vectors_df.select(
        "*", F.posexplode_outer("cells").alias("table", "signs")
    )
    return exploded_df.withColumn("cell", F.struct("family", "table", "signs"))


def _with_core_flag(
    vectors_df: DataFrame, search: CollisionSearch, block_size: int
) -> DataFrame:
    """Add ``is_core`` using the centroid of each label's largest oversized cell. Links do not depend on the centroid."""

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return search.in_core(vectors, centroids)

    cells_df = _assign_cells(vectors_df)
    cell_key = F.xxhash64("cell")
    oversized_df = (
        cells_df.groupBy("family", cell_key.alias("key"))
        .count()
        .filter(F.col("count") > block_size)
    )
    largest_cells_df = materialize(
        oversized_df.groupBy("family").agg(
            F.max(F.struct("count", "key"))["key"].alias("key")
        )
    )
    lookup_bytes = largest_cells_df.agg(
        F.sum(
            F.octet_length(F.to_json("family"))
            + 8 * F.col("family.length")
            + _ROW_BYTES
        )
    ).first()[0]
    if lookup_bytes is None:
        return vectors_df.withColumn("is_core", F.lit(False))
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    centroids_df = (
        lookup_join(
            cells_df, cell_key, largest_cells_df, "largest", F.col("node"), lookup_bytes
        )
        .filter(F.col("largest").isNotNull())
        .select("family", scale, "vector")
        .select("family", "scale", F.posexplode("vector"))
        .groupBy("family", "pos")
        .agg(F.avg(F.col("col") / F.col("scale")).alias("mean"))
        .groupBy(F.col("family").alias("key"))
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
        .filter(_is_finite_nonzero(F.col("centre")))
    )
    joined_df = lookup_join(
        vectors_df,
        F.col("family"),
        materialize(centroids_df),
        "crowd",
        F.col("node"),
        lookup_bytes,
    )
    return joined_df.withColumn(
        "is_core", F.arrow_udf(is_in_core, "boolean")("vector", "crowd.centre")
    ).drop("crowd")


def _group_block_pairs(cells_df: DataFrame, block_size: int) -> GroupedData:
    """Group rows by cell and block pair, skipping pairs of two core blocks. Core blocks are numbered last."""
    is_core = F.col("is_core")
    cell_key = F.xxhash64("cell")
    block_counts = (
        F.greatest(F.ceil(F.count_if(condition) / block_size), F.lit(1))
        for condition in (~is_core, is_core)
    )
    oversized_df = materialize(
        cells_df.groupBy(cell_key)
        .agg(*block_counts)
        .toDF("key", "rest", "core")
        .filter("rest + core > 2")
    )
    num_non_core, num_core = (
        F.coalesce(f"crowd.{name}", F.lit(1)) for name in ("rest", "core")
    )
    return (
        lookup_join(
            cells_df,
            cell_key,
            oversized_df,
            "crowd",
            F.col("node"),
            _ROW_BYTES * oversized_df.count(),
        )
        .withColumn(
            "block",
            F.when(is_core, num_non_core + hash_bucket(num_core, "key")).otherwise(
                hash_bucket(num_non_core, "key")
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_core, num_non_core).otherwise(num_non_core + num_core)
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            "cell", "low", "high", "table", "block", "node", "copies", "cells", "vector"
        )
        .groupBy("cell", "low", "high")
    )
