"""Test quality statistics against a reference implementation, and robust estimates against injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.covariance import (
    chi_squared_quantile,
    fit_estimates,
    squared_mahalanobis_distance,
)
from footfall.llm.quality import (
    STATISTICS,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from footfall.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_values

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(WORD.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a\n", "b ", "\n", "\r", "É#", "\x1c", "\u00a0", "\U0001f6d2"]
        )
    ).map("".join)
)
def test_statistics_match_reference(text):
    actual = dict(zip(STATISTICS, text_statistics(text.encode())))
    assert tuple(actual[name] for name in BASE_STAT_COLUMNS) == reference_statistics(
        text
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_location_and_correlation_are_robust_when_a_third_of_points_are_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 2_000)
    # These points are in range on each axis and are outliers only because they violate the correlation.
    outliers = rng.normal([2, -2], 0.2, (1_000, 2))
    rows = [
        (point_id, 7, point) for point_id, point in enumerate([*inliers, *outliers])
    ] + [(-1, 8, [0.0, 0.0])]
    points = table(spark, rows, "id long, key long, point array<double>")
    estimates = fit_estimates(points, [0.01, 0.01], support=0.6, min_rows=2)

    (model,) = estimates.models.collect()
    whitening_matrix = np.reshape(model.whitener, (2, 2))
    covariance = np.linalg.inv(whitening_matrix.T @ whitening_matrix)
    assert np.abs(model.centre).max() < 0.1
    assert covariance[0, 1] / np.sqrt(
        covariance[0, 0] * covariance[1, 1]
    ) == pytest.approx(0.9, abs=0.03)
    flagged_df = estimates.with_model(points, "key").filter(
        squared_mahalanobis_distance(2) > chi_squared_quantile(0.99999, 2)
    )
    assert collect_values(flagged_df, "id") == list(range(2_000, 3_000))


def test_stored_document_verdicts_match_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, str(dataset_dir)).collect()
    }
    for row in stored(dataset_dir, "documents"):
        counts = reference_statistics(row["text"])
        assert results_by_id[row["doc_id"]][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[-1] > counts[0],
        )
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in stored(dataset_dir, "labels")
    ]
    assert not any(row.kept for row, _ in labelled_results if row.base_failed)
    for quality in (0, 1):
        matches = [
            row.kept == quality
            for row, label in labelled_results
            if label == quality and not row.base_failed
        ]
        assert np.mean(matches) > 0.97


def test_scores_text_within_its_group_with_fallback_to_larger_group(spark):
    rows = [(i, prose(i), "en", "web") for i in range(200)]
    rows += [(1_000 + i, prose(i).upper(), "en", None) for i in range(60)]
    rows += [(-1, prose(-1).upper(), "en", "web"), (-2, prose(-2), "en", None)]
    rows += [(-3, prose(-3).upper(), None, "small"), (2_000, prose(-4), None, "small")]
    assert collect_values(
        evaluate_quality(make_documents(spark, rows)).filter("NOT kept"), "doc_id"
    ) == [-3, -2, -1]


def test_edge_case_rows_in_corpus_too_small_to_fit_model(spark):
    valid_rows = [
        (None, prose(1)),
        (1, prose(2)),
        (1, prose(2)),
        (2, prose(3, 100_000)),
        (3, prose(4, 50)),
    ]
    low_quality_rows = [
        (None, "short"),
        (1, "again and " * 50),
        (4, prose(4, 49)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, valid_rows + low_quality_rows)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "hashpartitioning" not in get_physical_plan(filtered_df)
    assert collect_rows(filtered_df, "doc_id", "text") == valid_rows


def test_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
