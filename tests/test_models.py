"""Tests for model accuracy on held-out data, look-ahead leakage, and handling of edge cases and missing data."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.models.quality import evaluate_classifier
from footfall.models.segments import SHARE_COLUMNS, SegmentModel, build_user_profiles
from footfall.plans import inputs
from footfall.plans.learning import (
    CUTOFF,
    branch_volume_forecast,
    exit_prediction,
    return_prediction,
    user_segments,
)
from footfall.sources.schemas import ARCHIVE_SCHEMA
from tests import plain, samples
from tests.support import (
    Archived,
    make_archive_row,
    make_df,
    collect_rows,
    read_table_rows,
    format_timestamp,
    write_tables,
)

WEEK = timedelta(weeks=1)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture
def past_dir(tmp_path):
    """Write the edge-case archive rows that arrived before the cutoff and return the directory."""
    return write_tables(
        tmp_path,
        web_log_archive=[row for row in samples.ARCHIVE if row.arrived_at < CUTOFF],
    )


def test_exit_prediction_quality_on_held_out_events(spark, data_dir):
    scored_pdf = exit_prediction(spark, str(data_dir / "sf0.01")).toPandas()
    assert area_under_roc(scored_pdf.is_exit, scored_pdf.exit_probability) >= 0.61
    assert scored_pdf.exit_probability.mean() == pytest.approx(
        scored_pdf.is_exit.mean(), abs=0.05
    )


def test_exit_probability_is_independent_of_future_events(spark, odd_dir, tmp_path):
    expected_labels = {
        row.event_id: row is session[-1]
        for session in plain.sessionize(samples.ARCHIVE)
        for row in session
        if plain.parse_timestamp(row.evt_time) >= CUTOFF
    }
    full_pdf = exit_prediction(spark, odd_dir).toPandas().set_index("event_id")
    assert full_pdf.is_exit.to_dict() == expected_labels
    assert full_pdf.exit_probability.between(0, 1).all()

    earlier_rows = [
        row
        for row in samples.ARCHIVE
        if (row.evt_time or "") < format_timestamp(CUTOFF + timedelta(hours=1))
    ]
    truncated_pdf = (
        exit_prediction(spark, write_tables(tmp_path, web_log_archive=earlier_rows))
        .toPandas()
        .set_index("event_id")
    )
    assert 0 < len(truncated_pdf) < len(full_pdf)
    assert truncated_pdf.exit_probability.tolist() == pytest.approx(
        full_pdf.exit_probability[truncated_pdf.index].tolist(), abs=1e-9
    )


def test_return_prediction_quality_on_held_out_week(spark, data_dir):
    scored_pdf = return_prediction(spark, str(data_dir / "sf0.01")).toPandas()
    assert area_under_roc(scored_pdf.returned, scored_pdf.return_probability) >= 0.70
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.returned.mean(), abs=0.12
    )


def test_return_probability_is_independent_of_held_out_week(spark, odd_dir, past_dir):
    rows = [row for row in set(samples.ARCHIVE) if row.uid is not None]
    past_event_counts = Counter(row.uid for row in rows if row.arrived_at < CUTOFF)
    returning_uids = {
        row.uid for row in rows if CUTOFF <= row.arrived_at < CUTOFF + WEEK
    }
    full_predictions = collect_rows(return_prediction(spark, odd_dir))
    past_only_predictions = collect_rows(return_prediction(spark, past_dir))
    assert [row[:3] for row in full_predictions] == [
        (uid, past_event_counts[uid], uid in returning_uids)
        for uid in sorted(past_event_counts)
    ]
    assert [row[3] for row in full_predictions] == pytest.approx(
        [row[3] for row in past_only_predictions], abs=1e-9
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    gender_branches = {"F": "female", "M": "male"}
    hourly_counts = Counter(
        (
            gender_branches.get(row.gender),
            row.arrived_at.replace(minute=0, second=0, microsecond=0),
        )
        for row in set(
            read_table_rows(data_dir / "sf0.01", "web_log_archive", Archived)
        )
    )
    rows = collect_rows(branch_volume_forecast(spark, str(data_dir / "sf0.01")))
    expected_keys = [
        (branch, CUTOFF + timedelta(hours=hour))
        for branch in gender_branches.values()
        for hour in range(168)
    ]
    assert [row[:3] for row in rows] == [
        (*key, hourly_counts[key]) for key in expected_keys
    ]
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < sum(
        (hourly_counts[branch, hour - WEEK] - actual) ** 2
        for branch, hour, actual, _ in rows
    )


def test_forecast_is_independent_of_held_out_week(spark, odd_dir, past_dir):
    full_forecast, past_only_forecast = (
        [row[3] for row in collect_rows(branch_volume_forecast(spark, path))]
        for path in (odd_dir, past_dir)
    )
    assert full_forecast == pytest.approx(past_only_forecast)
    assert min(full_forecast) >= 0


def test_segments_explain_most_profile_variance(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    profiles_df = build_user_profiles(inputs.read_archive(spark, input_dir))
    users_pdf = (
        user_segments(spark, input_dir)
        .select("uid", "segment")
        .join(profiles_df, "uid")
        .toPandas()
    )
    assert (users_pdf.segment.isna() == (users_pdf.events < 10)).all()
    shares_pdf = users_pdf.dropna().set_index("segment")[list(SHARE_COLUMNS)]
    assert set(shares_pdf.index) == {0, 1, 2, 3}
    squared_residuals = (
        shares_pdf - shares_pdf.groupby("segment").transform("mean")
    ) ** 2
    assert (
        squared_residuals.sum().sum()
        <= 0.45 * ((shares_pdf - shares_pdf.mean()) ** 2).sum().sum()
    )


def test_saved_centroids_assign_segments_to_new_users(spark, tmp_path):
    def make_profiles(**user_histories):
        user_events = [
            (uid, event_type)
            for uid, history in user_histories.items()
            for event_type in history
        ]
        rows = [
            make_archive_row(event_id, uid, 0, t=event_type, total_price=None)
            for event_id, (uid, event_type) in enumerate(user_events)
        ]
        return build_user_profiles(make_df(spark, rows * 2, ARCHIVE_SCHEMA))

    SegmentModel(spark, str(tmp_path)).train(
        make_profiles(viewer=["view"] * 10, buyer=["purchase"] * 10)
    )
    new_profiles_df = make_profiles(
        buys=["purchase"] * 9 + [None],
        rare=["view"] * 9,
        views=["view"] * 8 + ["cart"] * 2,
    )
    segments_df = new_profiles_df.select(
        "uid", SegmentModel(spark, str(tmp_path)).segment()
    )
    assert collect_rows(segments_df) == [("buys", 0), ("rare", None), ("views", 1)]


@pytest.mark.parametrize("query", [exit_prediction, return_prediction, user_segments])
def test_models_return_results_without_training_data(spark, tmp_path, query):
    rows = [
        make_archive_row(1, "a", 0, lag=-WEEK.total_seconds() - 1, t=None, intag=None)
    ]
    assert query(
        spark, write_tables(tmp_path, web_log_archive=rows)
    ).toPandas().uid.tolist() == ["a"]


def test_classifier_metrics_match_reference(spark):
    rng = np.random.default_rng(7)
    probabilities = pd.Series(rng.integers(0, 21, 300) / 20)
    labels = rng.random(300) < probabilities
    scored_df = make_df(
        spark, zip(labels, probabilities), "label boolean, guess double"
    )
    brier_score = ((probabilities - labels) ** 2).mean()
    expected = (
        300,
        labels.mean(),
        probabilities.mean(),
        brier_score,
        area_under_roc(labels, probabilities),
    )
    assert tuple(
        evaluate_classifier(scored_df, "label", "guess").first()
    ) == pytest.approx(expected)
