"""Tests for line-level deduplication and the Bloom filters that select candidate duplicates."""

import numpy as np
import pytest
from duckdb import connect

from footfall.llm.bloom import DuplicateBloomFilter
from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

NOTICE = "This notice is long enough to count as a line."


def assert_matches_sql(spark, data_dir) -> None:
    with connect() as conn:
        path = data_dir / "documents.parquet"
        conn.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view("documents")
        expected = sorted(conn.sql(REPEATED_LINES_SQL).fetchall())
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert collect_rows(repeated_lines(spark, str(data_dir))) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 42_000)
    duplicates = hashes[:2_000]
    uniques = hashes[2_000:]
    rows = [
        (chunk,)
        for chunk in [
            *np.split(uniques, 100),
            *np.split(duplicates, 10),
            *np.split(duplicates[::-1], 5),
        ]
    ]
    hashes_df = table(spark, rows, "hashes array<long>", 5)
    bloom_filter = DuplicateBloomFilter.build(
        hashes_df, lambda batch: batch.flatten().to_numpy().view(np.uint64), 2**20
    )
    assert bloom_filter.may_hold(duplicates.view(np.uint64)).all()
    assert bloom_filter.may_hold(uniques.view(np.uint64)).mean() < 0.02
    assert bloom_filter.words.nbytes < 10 * len(duplicates)


def test_matches_sql_on_sample_dataset(spark, data_dir):
    assert_matches_sql(spark, data_dir / "sf0.01")


def test_matches_sql_on_edge_case_lines(spark, tmp_path):
    lines = [NOTICE, "é" * 39, "é" * 40, "É" * 40, "x" * 200_000, "", "\u00a0" + NOTICE]
    notice_variants = [f"\t{NOTICE.upper()} \r", NOTICE, f"{NOTICE}\n{NOTICE}\n"]
    below_threshold_text = "\n".join(
        ["Only four documents have this line, but each has it twice."] * 2
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(lines)] * 5,
        *[below_threshold_text] * 4,
        *notice_variants,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(spark, tmp_path)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_duplicate_and_null_ids_with_saturated_bloom_filter(spark):
    single_doc_line = "Three rows have this line, but they are one document."
    rows = [
        (2, f"a\n{NOTICE}"),
        (2, f"a\n{NOTICE}"),
        (2, f"{NOTICE}\nb"),
        (1, NOTICE),
        (None, NOTICE),
        (3, None),
    ]
    filler_rows = [(100 + i, f"{i // 2:040d}") for i in range(400)]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, *[(4, single_doc_line)] * 3, *filler_rows])
    )
    cleaned_df = drop_repeated_lines(docs_df, min_documents=3, max_filter_bytes=8)
    assert_columns_preserved(cleaned_df, docs_df, "n_lines", "n_dropped")
    assert collect_rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, NOTICE, 1, 0),
        (1, "", 1, 1),
        *((2, text, 2, 1) for text in "aab"),
        (3, None, 1, 0),
        *((*row, 1, 0) for row in [(4, single_doc_line)] * 3 + filler_rows),
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
