"""Stateful monitors produce the same output regardless of input batching and restarts."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from footfall.plans import sql
from footfall.sources.schemas import ARCHIVE_SCHEMA
from footfall.streaming.carts import CartFollowUpJob
from footfall.streaming.job import ClockedJob
from footfall.streaming.updates import OutOfOrderEventsJob
from footfall.streaming.windows import (
    ActiveUsersJob,
    BranchWindowsJob,
    BurstUsersJob,
    SessionExitsJob,
)
from tests import samples
from tests.support import (
    START_TIME,
    StreamInputDir,
    timestamp_at,
    make_archive_row,
    assert_matches_sql,
    make_event,
    split_into_batches,
    make_record,
    collect_rows,
    collect_values,
)


@pytest.fixture
def archive_inbox(tmp_path):
    return StreamInputDir(tmp_path / "archive", ARCHIVE_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_with_restarts(input_dir, rows, job_factory):
    """Process ``rows`` in three batches, each with a new job instance, and return the last job."""
    *initial_batches, last_batch = split_into_batches(rows, 3)
    for batch in initial_batches:
        input_dir.deliver(batch)
        job_factory().drain()
    input_dir.deliver(last_batch)
    job = job_factory()
    return job.finish() if isinstance(job, ClockedJob) else job.drain()


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("stream_active_users", ActiveUsersJob),
        ("stream_burst_users", BurstUsersJob),
        ("stream_cart_followup", CartFollowUpJob),
        ("stream_exit_sessions", SessionExitsJob),
        ("stream_overtaken_events", OutOfOrderEventsJob),
    ],
)
def test_archive_monitor_matches_sql_across_restarts(
    spark, odd_dir, archive_inbox, checkpoint, output, name, kind
):
    paths = {"output_path": output} | (
        {"side_output_path": f"{output}-side"} if kind is SessionExitsJob else {}
    )
    source = archive_inbox.source
    job = run_with_restarts(
        archive_inbox, samples.ARCHIVE, lambda: kind(spark, source, checkpoint, **paths)
    )
    assert_matches_sql(job.output.read(), sql.load_statement(name), odd_dir)


def test_branch_windows_match_sql_across_restarts(
    spark, odd_dir, inbox, checkpoint, output
):
    job = run_with_restarts(
        inbox,
        samples.RECORDS,
        lambda: BranchWindowsJob(spark, inbox.source, checkpoint, output_path=output),
    )
    assert_matches_sql(
        job.output.read(), sql.load_statement("stream_branch_windows"), odd_dir
    )


def test_session_is_emitted_once_no_valid_event_can_extend_it(
    spark, archive_inbox, checkpoint, output
):
    rejected_rows = [
        make_archive_row(3, "a", 0, lag=601),
        make_archive_row(4, "a", 9_000, lag=-8_900),
        make_archive_row(5, None, 0),
    ]
    archive_inbox.deliver(
        [
            make_archive_row(1, "closed", 0),
            make_archive_row(2, "open", 150),
            *rejected_rows,
        ]
    )
    paths = {"output_path": output, "side_output_path": f"{output}-side"}
    job = SessionExitsJob(spark, archive_inbox.source, checkpoint, **paths)
    assert collect_values(job.advance_to(timestamp_at(800)).output.read(), "uid") == [
        "closed"
    ]
    assert collect_rows(job.side_output.read(), "event_id", "reason") == [
        (3, "late"),
        (4, "ahead"),
        (5, "no_user"),
    ]

    archive_inbox.deliver(
        [
            make_archive_row(6, "open", 200, lag=600),
            make_archive_row(1, "closed", 0),
            make_archive_row(2, "open", 150),
        ]
    )
    sessions = collect_rows(job.finish().output.read(), "uid", "events", "exit_at")
    assert sessions == [
        ("closed", 1, timestamp_at(101)),
        ("open", 2, timestamp_at(301)),
    ]


def test_cart_is_emitted_only_when_outcome_is_final(
    spark, archive_inbox, checkpoint, output
):
    cart = make_archive_row(1, "a", 0, t="cart", total_price="50000")
    archive_inbox.deliver(
        [
            cart,
            make_archive_row(2, "a", 0, t="purchase"),
            make_archive_row(3, "a", 500, t="purchase"),
        ]
    )
    job = CartFollowUpJob(spark, archive_inbox.source, checkpoint, output_path=output)
    assert job.advance_to(timestamp_at(1_000)).output.read().isEmpty()

    archive_inbox.deliver([make_archive_row(4, "a", 400, lag=600, t="purchase")])
    assert collect_rows(
        job.advance_to(timestamp_at(1_001)).output.read(),
        "purchase_event_id",
        "wait_ms",
    ) == [(4, 400_000)]

    archive_inbox.deliver([cart])
    assert job.finish().output.read().count() == 1


def test_ignores_late_duplicates_but_processes_new_late_events(
    spark, archive_inbox, checkpoint, output
):
    rows = [
        make_archive_row(1, "a", 0),
        make_archive_row(2, "a", 50),
        make_archive_row(3, "a", 20, lag=40),
        make_archive_row(4, "a", 90),
    ]
    job = OutOfOrderEventsJob(
        spark, archive_inbox.source, checkpoint, output_path=output
    )
    archive_inbox.deliver(rows)
    job.drain()
    archive_inbox.deliver([*rows, make_archive_row(5, "a", 10)])
    assert collect_rows(job.finish().output.read(), "event_id", "behind_ms") == [
        (3, 30_000),
        (5, 40_000),
    ]


@pytest.mark.parametrize(
    ("kind", "options", "windows_per_event"),
    [
        (ActiveUsersJob, {}, 3),
        (BurstUsersJob, {"burst_events": 1}, 1),
        (SessionExitsJob, {}, 1),
    ],
)
def test_every_valid_event_is_counted_or_sent_to_side_output(
    spark, archive_inbox, checkpoint, output, kind, options, windows_per_event
):
    boundary_timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
    ]
    archive_inbox.deliver(
        make_archive_row(-i, "a", (ts - START_TIME).total_seconds())
        for i, ts in enumerate(boundary_timestamps)
    )
    archive_inbox.deliver([make_archive_row(1, "a", 6_601)])
    archive_inbox.deliver([make_archive_row(2, "a", 6_000)])
    # The watermark is now at second 6,000.
    archive_inbox.deliver(
        [
            make_archive_row(3, "a", 0),
            make_archive_row(4, "a", 5_999.999),
            make_archive_row(5, "a", 6_000.001),
        ]
    )
    source = replace(archive_inbox.source, files_per_batch=1)
    job = kind(spark, source, checkpoint, output_path=output, **options).finish()
    assert collect_rows(job.side_output.read(), "event_id", "reason") == [
        (3, "behind_watermark"),
        (4, "behind_watermark"),
    ]
    assert sum(collect_values(job.output.read(), "events")) == 6 * windows_per_event


def test_late_record_rewrites_only_its_date_partition(spark, inbox, checkpoint, output):
    job = BranchWindowsJob(spark, inbox.source, checkpoint, output_path=output)
    for days in (range(5), [1]):
        inbox.deliver([make_record(day, make_event(), day * 86_400) for day in days])
        job.drain()
    assert job.output.versions.latest().children() == ["date=2024-03-05"]
    assert [
        count for _, count in collect_rows(job.output.read(), "window_start", "records")
    ] == [1, 2, 1, 1, 1]
