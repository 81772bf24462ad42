"""Test the pipeline on a corpus with injected defects, checking that each stage's output feeds the next."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

PASSAGE = " ".join(prose(-1, 60).split())


def run_stages(spark, docs, input_dir: Path) -> list[list[dict]]:
    """Run the pipeline and return the rows written by each stage."""
    docs.write.parquet(str(input_dir / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(input_dir))
    workspace = Path(urlparse(packed_df.inputFiles()[0]).path).parents[1]
    stage_outputs = [
        pq.read_table(workspace / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        output.column_names == corpus_pipeline.COLUMNS for output in stage_outputs[:-1]
    )
    return [output.to_pylist() for output in stage_outputs]


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 100 + doc_id) for doc_id in range(90)} | {
        90: prose(90, 20_000),
        None: prose(91),
    }
    with_passage = {doc_id: f"{prose(doc_id)}\n{PASSAGE}" for doc_id in range(100, 106)}
    duplicates = [(5, clean[5]), (200, clean[1]), (201, f"{clean[90]} appended")]
    low_quality = [
        (300, prose(300).replace(" ", "### ")),
        (301, "buy now " * 90),
        *enumerate(EDGE_CASE_TEXTS, 310),
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            ("a", "b", None)[(doc_id or 0) % 3],
            None if text is None else len(text),
        )
        for doc_id, text in [
            *clean.items(),
            *with_passage.items(),
            *duplicates,
            *low_quality,
        ]
    ]
    filtered, trimmed, deduplicated, mixed, packed = run_stages(
        spark, with_conflicting_columns(make_documents(spark, rows)), tmp_path
    )

    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*clean, *with_passage, 5, 200, 201]
    )
    assert len(trimmed) == len(filtered) and all(
        row["n_chars"] == len(row["text"]) for row in trimmed
    )
    assert [row["doc_id"] for row in trimmed if PASSAGE in row["text"]] == [105]
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [*clean, *with_passage]
    )
    assert all(row in deduplicated for row in mixed)
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        len(sample_counts) < len(deduplicated) and 1 < max(sample_counts.values()) <= 3
    )

    expected_tokens = Counter()
    packed_tokens = Counter()
    for row in mixed:
        expected_tokens[row["doc_id"]] += len(row["text"].split())
    for row in packed:
        packed_tokens[row["doc_id"]] += row["n_tokens"]
    assert packed_tokens == expected_tokens
    assert len({(row["doc_id"], row["sequence_id"]) for row in packed}) == len(packed)


def test_every_stage_handles_nulls_without_upstream_filtering(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, None), (1, None), (2, ""), (None, None)])
    )
    row_counts = [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES]
    assert row_counts == [0, 4, 1, 0, 4]


def test_empty_input(spark, tmp_path):
    assert run_stages(spark, make_documents(spark, []), tmp_path) == [[]] * 5
