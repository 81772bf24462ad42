"""Tests for the exit job running on wall-clock time."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from footfall.plans.exits import exit_wall_clock_job
from tests import plain, samples
from tests.support import (
    make_event,
    make_record,
    collect_rows,
    format_timestamp,
    write_tables,
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def test_ticks_emit_exits_for_all_inactive_users(spark, tmp_path):
    active_records = [
        make_record(
            -1,
            make_event(
                "just now", evt_time=format_timestamp(utc_now() + timedelta(minutes=10))
            ),
        )
    ]
    active_records.append(
        make_record(-2, make_event("far ahead", evt_time="9999-12-31 23:59:59.999"))
    )
    latest_by_user = {
        arrival.uid: arrival
        for arrival in sorted(plain.get_tracked_arrivals(samples.RECORDS))
    }
    data_dir = write_tables(tmp_path, web_log_topic=samples.RECORDS + active_records)
    result_df = exit_wall_clock_job(spark, data_dir, idle_ticks=1, tick_seconds=1)
    assert collect_rows(result_df, "record_id", "uid", "event_time") == sorted(
        arrival[1:] for arrival in latest_by_user.values()
    )
