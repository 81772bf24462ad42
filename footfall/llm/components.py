"""Connected components of a near-duplicate graph.

In each iteration, every task contracts its links into stars rooted at their smallest nodes, then
looks up the parents of those nodes. Path lengths halve with each iteration. A high-degree node
sends one message to each task and receives one from each, so a giant component does not cause skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import hash_bucket, shuffle_partitions
from footfall.operators.joins import lookup_join
from footfall.session import materialize

LINKS_SCHEMA = "node long, parent long"

Links = tuple[np.ndarray, np.ndarray]

_MAX_PENDING_LINKS = 2**20
_CELLS_PER_PARTITION = 4


def compute_star_links(link_batches: Iterable[Links]) -> Links:
    """Link each non-root node to the smallest node in its component. Memory scales with nodes, not links."""
    buffered = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pending_count = 0
    for batch in link_batches:
        buffered.append(batch)
        pending_count += len(batch[0])
        if pending_count > max(_MAX_PENDING_LINKS, len(buffered[0][0])):
            buffered = [_merge_links(buffered)]
            pending_count = 0
    return _merge_links(buffered)


def build_star_batch(link_batches: Iterable[Links]) -> pa.RecordBatch:
    """Return the result of ``compute_star_links`` as a record batch matching ``LINKS_SCHEMA``."""
    return pa.record_batch(
        list(compute_star_links(link_batches)), names=["node", "parent"]
    )


def _merge_links(link_batches: list[Links]) -> Links:
    left_batches, right_batches = zip(*link_batches)
    nodes, endpoint_idx = np.unique(
        np.concatenate(left_batches + right_batches), return_inverse=True
    )
    left, right = np.split(endpoint_idx, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield build_star_batch(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def roots(links: DataFrame) -> DataFrame:
    """Map each non-root node (``key``) in ``links`` to the smallest node in its component (``root``)."""
    node_bucket = hash_bucket(_CELLS_PER_PARTITION * shuffle_partitions(links), "node")
    bucketed_links = links.select("node", "parent", node_bucket.alias("cell"))
    while True:
        star_links = materialize(
            bucketed_links.repartition("cell").mapInArrow(
                _contract_partition, LINKS_SCHEMA
            )
        ).withColumn("cell", node_bucket)
        parent_requests = star_links.select(F.col("parent").alias("node"), "cell")
        unconverged = materialize(
            star_links.drop("cell")
            .unionByName(parent_requests, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("parent"),
                F.max("parent").alias("rival"),
                F.collect_set("cell").alias("askers"),
            )
            .filter(
                F.col("parent").isNotNull()
                & ((F.col("parent") != F.col("rival")) | (F.size("askers") > 0))
            )
        )
        if unconverged.isEmpty():
            return star_links.select(
                F.col("node").alias("key"), F.col("parent").alias("root")
            ).distinct()
        bucketed_links = star_links.union(
            unconverged.select("node", "parent", F.explode("askers"))
        )


def with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``: the smallest ``node`` and the smallest ``id`` in each row's component.

    Multiple rows may share a node. A row with a NULL node forms a singleton component.
    """
    joined = lookup_join(df, F.col("node"), roots(links), "found", F.col("id"))
    with_root = materialize(
        joined.withColumn("root", F.coalesce("found.root", "node")).drop("found")
    )
    min_ids = (
        with_root.filter(F.col("root").isNotNull())
        .groupBy(F.col("root").alias("key"))
        .agg(F.min("id").alias("id"))
    )
    with_min_id = lookup_join(
        with_root, F.col("root"), min_ids, "smallest", F.col("id")
    )
    return with_min_id.withColumn("component_id", F.coalesce("smallest.id", "id")).drop(
        "smallest"
    )
