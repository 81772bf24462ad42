"""Large micro-batches are partitioned into many small tasks regardless of core count."""

from functools import partial

import pytest

from footfall.operators.joins import BROADCAST_SETTING
from footfall.plans import branching, exits
from tests.support import (
    START_TIME,
    timestamp_at,
    compact_json,
    make_event,
    make_record,
    collect_rows,
    collect_values,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        pytest.param(branching.branch_gender_job, 1_200, id="branch_gender_job"),
        pytest.param(branching.branch_price_job, 1_200, id="branch_price_job"),
        pytest.param(exits.exit_detection_job, 1_200, id="exit_detection_job"),
        pytest.param(branching.branch_start_stop, 1_200, id="branch_start_stop"),
        pytest.param(exits.exit_start_stop, 1_200, id="exit_start_stop"),
        pytest.param(exits.exit_resume, 1_200, id="exit_resume"),
        pytest.param(
            partial(exits.exit_wall_clock_job, tick_seconds=1),
            1_200,
            id="exit_wall_clock_job",
        ),
        pytest.param(exits.user_changelog, 1_200, id="user_changelog"),
    ],
)
def test_task_size_is_bounded_for_backlog(spark, backlog_dir, kept_rows, query, rows):
    assert query(spark, backlog_dir).count() == rows
    assert 0 < max(kept_rows) <= 400


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        pytest.param(branching.branch_gender_job, 600, id="branch_gender_job"),
        pytest.param(branching.branch_price_job, 600, id="branch_price_job"),
        pytest.param(exits.exit_detection_job, 600, id="exit_detection_job"),
        pytest.param(branching.branch_start_stop, 600, id="branch_start_stop"),
        pytest.param(exits.exit_start_stop, 600, id="exit_start_stop"),
        pytest.param(exits.exit_resume, 600, id="exit_resume"),
        pytest.param(
            partial(exits.exit_wall_clock_job, tick_seconds=1),
            600,
            id="exit_wall_clock_job",
        ),
        pytest.param(exits.user_changelog, 600, id="user_changelog"),
    ],
)
def test_task_size_is_bounded_for_highly_compressed_input(
    spark, dense_dir, kept_rows, query, rows
):
    assert query(spark, dense_dir).count() == rows
    assert 0 < max(kept_rows) <= 100


@pytest.mark.parametrize(
    ("value", "key", "split", "routed"),
    [
        # The long key is synthetic and compresses to almost nothing.
        pytest.param(make_event(), "k" * 4_000, "64k", 600, id="long_keys"),
        pytest.param(None, None, "1k", 0, id="empty_messages"),
    ],
)
def test_task_size_is_bounded_for_small_or_null_payloads(
    spark, tmp_path, configure, kept_rows, value, key, split, routed
):
    configure({"spark.footfall.splitBytes": split})
    data_dir = write_tables(
        tmp_path, web_log_topic=[make_record(i, value, i, key) for i in range(600)]
    )
    assert branching.branch_price_job(spark, data_dir).count() == routed
    assert 0 < max(kept_rows) <= 100


@pytest.fixture(params=[2**20, 0], ids=["few_calls", "too_many_calls_to_broadcast"])
def busy_hour_dir(request, backlog_dir, tmp_path, configure) -> str:
    """Add start and stop requests around the single-hour backlog and disable automatic broadcast joins."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_SETTING: request.param}
    )
    start_requests = [
        (1, START_TIME, "/branch/start", "gender", None),
        (2, START_TIME, "/exit/start", None, None),
    ]
    stop_requests = [
        (3, timestamp_at(7_200), "/branch/stop", None, None),
        (4, timestamp_at(7_200), "/exit/stop", None, None),
    ]
    return write_tables(tmp_path, job_requests=start_requests + stop_requests)


def test_branch_run_splits_skewed_hour_across_tasks(spark, busy_hour_dir, kept_rows):
    routed_rows = collect_rows(branching.branch_start_stop(spark, busy_hour_dir))
    assert routed_rows == [
        (record_id, 1, "female-topic") for record_id in range(4_000, 5_200)
    ]
    assert 0 < max(kept_rows) <= 400


def test_exit_run_splits_skewed_hour_across_tasks(spark, busy_hour_dir, kept_rows):
    exit_rows = collect_rows(
        exits.exit_start_stop(spark, busy_hour_dir), "record_id", "request_id"
    )
    assert exit_rows == [(record_id, 2) for record_id in range(4_000, 5_200)]
    assert 0 < max(kept_rows) <= 400


def test_task_size_is_bounded_for_saved_user_state(
    spark, tmp_path, configure, kept_rows
):
    configure({"spark.footfall.splitBytes": "64k"})
    user_ids = sorted(map(str, range(600)))
    # The long synthetic page tag makes the saved state much larger than the topic.
    saved_state = [
        (uid, compact_json(make_event(uid, intag="x" * 4_000)), True)
        for uid in user_ids
    ]
    data_dir = write_tables(
        tmp_path,
        web_log_topic=[make_record(1, make_event("new"))],
        saved_user_state=saved_state,
    )
    assert collect_values(exits.exit_resume(spark, data_dir), "uid") == [
        *user_ids,
        "new",
    ]
    assert 0 < max(kept_rows) <= 100


def test_exits_for_skewed_user_are_split_across_tasks(
    spark, tmp_path, configure, kept_rows
):
    configure({"spark.footfall.splitBytes": "64k"})
    seconds = range(0, 120_000, 200)
    # The long synthetic page tag gives one user far more data than a single task should process.
    records = [
        make_record(second, make_event("kiosk", second, intag="x" * 4_000), second)
        for second in seconds
    ]
    data_dir = write_tables(
        tmp_path,
        web_log_topic=records,
        job_requests=[(1, START_TIME, "/exit/start", None, None)],
    )
    exit_rows = collect_rows(exits.exit_start_stop(spark, data_dir))
    assert exit_rows == [
        (second, 1, "kiosk", timestamp_at(second + 150)) for second in seconds
    ]
    assert 0 < max(kept_rows) <= 100
