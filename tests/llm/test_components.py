"""Tests for connected components and the underlying lookup join under heavy key skew."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.components import LINKS_SCHEMA, roots, compute_star_links
from footfall.operators.joins import lookup_join
from tests.llm.corpus import reference_components, table


def children(links: list[tuple[int, int]]) -> dict[int, int]:
    components = reference_components({node for link in links for node in link}, links)
    return {node: root for node, root in components.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_links_preserve_connectivity(links):
    nodes, parents = compute_star_links(
        (np.array([src]), np.array([dst])) for src, dst in links
    )
    assert dict(zip(nodes.tolist(), parents.tolist())) == children(links)


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_roots_of_long_paths_and_large_star(spark):
    shuffled = random.Random(1).sample(range(-3_000, 0), 3_000)
    links = [
        *pairwise(range(3_000)),
        *pairwise(shuffled),
        *((9_000, leaf) for leaf in range(4_000, 8_000)),
        (5, 5),
    ]
    assert dict(roots(table(spark, links, LINKS_SCHEMA)).collect()) == children(links)


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = table(
        spark,
        [(i, "hot") for i in range(2_000)] + [(-1, None), (-2, "absent")],
        "n long, k string",
    )
    lookup_df = table(spark, [("hot", 1), (None, 2)], "key string, value long")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    try:
        joined_df = lookup_join(
            skewed_df, F.col("k"), lookup_df, "found", F.col("n"), table_bytes=100
        )
        actual = joined_df.select(
            "k", "found.value", F.spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert len(actual) == 2_002 and {row[:2] for row in actual} == {
        ("hot", 1),
        (None, 2),
        ("absent", None),
    }
    assert np.bincount([row.task for row in actual]).max() < 700
