"""Tests that only rows with rare keys are shuffled when a count lookup table exceeds the broadcast limit."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.models.leaving import ExitModel, label_exit_events
from footfall.operators import joins
from footfall.session import materialize
from footfall.sources.schemas import ARCHIVE_SCHEMA
from tests.support import START_TIME, make_archive_row, make_df, collect_rows


def test_scoring_shuffles_only_rare_user_events(
    spark, tmp_path, configure, monkeypatch
):
    uids = ["busy"] * 90 + [f"rare{i}" for i in range(10)]
    archive_df = make_df(
        spark,
        [make_archive_row(i, uid, i * 60) for i, uid in enumerate(uids)],
        ARCHIVE_SCHEMA,
    )
    events_df = materialize(label_exit_events(archive_df))
    model = ExitModel(spark, str(tmp_path))
    model.train(events_df, START_TIME + timedelta(days=1))
    broadcast_scores = collect_rows(model.score(events_df))

    salted_row_counts = []
    monkeypatch.setattr(
        joins,
        "shuffle_partitions",
        lambda df: salted_row_counts.append(df.count()) or 2,
    )
    configure({joins.BROADCAST_SETTING: 200})
    assert collect_rows(model.score(events_df)) == broadcast_scores
    assert salted_row_counts == [10]


@pytest.mark.parametrize("limit", [0, 10, 20, 1_000])
def test_join_result_is_independent_of_broadcast_limit(spark, configure, limit):
    configure({joins.BROADCAST_SETTING: limit})
    key_counts = {"a": 100, None: 9, "b": 1, "c": 1}
    input_rows = [*enumerate(["a", "a", None, "b", "unknown"])] * 2
    input_df = make_df(spark, input_rows, "id bigint, name string")
    lookup_df = make_df(spark, key_counts.items(), "key string, uses bigint")
    joined_df = joins.skew_lookup_join(
        input_df,
        F.col("name"),
        lookup_df,
        "found",
        F.col("id"),
        F.col("uses"),
        F.lit(10),
    )
    assert collect_rows(joined_df, "id", "found.uses") == [
        (row_id, key_counts.get(name)) for row_id, name in sorted(input_rows)
    ]
