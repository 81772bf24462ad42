"""Tests for source mixing: target sizes, sampling accuracy, and that smaller mixes are subsets of larger ones."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import mix_sources, repeat_rows
from footfall.llm.queries import source_mix
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    stored,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return allocations | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_targets_met(rows: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= (max_doc_sizes[source] + 1) / 2
        for source in sizes
    )


def make_skewed_rows() -> list[tuple]:
    """Build rows with one dominant source and two sources that exceed the upsampling cap.

    The source names sort differently by code point than by UTF-16 code unit.
    """
    rng = random.Random(0)
    sources = (
        ["hot"] * 6_000
        + ["B", "a"] * 400
        + ["", "\uff5e", "\U0001f6d2", None] * 250
        + ["tiny", "z"]
    )
    return [
        (doc_id, None, None, source, rng.randint(0, 500))
        for doc_id, source in enumerate(sources)
    ]


def test_meets_targets_on_sample_dataset(spark, data_dir):
    mixed_df = source_mix(spark, str(data_dir / "sf0.01"))
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in stored(data_dir / "sf0.01", "documents")
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert_targets_met(rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_meets_targets_with_skewed_and_capped_sources(spark):
    assert_targets_met(
        mix_sources(
            make_documents(spark, make_skewed_rows()), (5, 2, 1), size=F.col("n_chars")
        ).collect()
    )


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(spark):
    def collect_copy_counts(budget: float, n_partitions: int) -> list[tuple]:
        docs_df = make_documents(spark, make_skewed_rows()[5_800:], n_partitions)
        mixed_df = mix_sources(
            docs_df, {"hot": 1, None: 3}, budget, size=F.col("n_chars")
        )
        return collect_rows(mixed_df, "doc_id", "source", "copies")

    smaller = collect_copy_counts(0.2, 2)
    larger = collect_copy_counts(0.21, 3)
    assert smaller != larger and all(
        smaller_row <= larger_row for smaller_row, larger_row in zip(smaller, larger)
    )
    assert {source for _, source, copies in larger if copies} == {"hot", None}


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, None, "few")
        for row in [(1, "a b"), (1, "a b"), (None, "c\x0bd\u00a0e"), (2, None)]
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*rows, (3, "w " * 300_000, None, "long"), (4, "", None, None)]
        )
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert_columns_preserved(
        mixed_df, docs_df, "size", "source_size", "target", "copies", "taken"
    )
    actual = Counter(collect_rows(repeat_rows(mixed_df), "doc_id", "size", "target"))
    assert actual == {
        (1, 2, 18): 6,
        (None, 2, 18): 3,
        (2, 0, 18): 3,
        (3, 300_000, 299_988): 1,
    }


def test_handles_empty_input(spark):
    assert mix_sources(make_documents(spark, []), (5, 2, 1)).collect() == []
