"""Tests for batch exit detection and sessionization."""

import pytest

from footfall.operators.events import filter_tracked_events
from footfall.operators.exits import (
    ExitRule,
    detect_exits,
    get_presence_at,
    compute_tick_states,
)
from footfall.operators.sessions import aggregate_bucket_spans, get_session_events
from footfall.reports.exits import find_premature_exits
from footfall.reports.visits import build_sessions
from footfall.sources.schemas import ARCHIVE_SCHEMA
from tests import plain, samples
from tests.support import timestamp_at, make_archive_row, make_df, collect_rows


@pytest.mark.parametrize(
    ("idle_seconds", "tick_seconds"), [(100, 50), (0, 7), (600, 3_600)]
)
def test_exits_match_tick_by_tick_reference(spark, idle_seconds, tick_seconds):
    events = [
        plain.Arrival(
            row.arrived_at,
            row.event_id,
            row.uid,
            plain.parse_timestamp(row.evt_time, clamp=True) or plain.EPOCH,
        )
        for row in samples.ARCHIVE
        if row.uid is not None and row.evt_time is not None
    ]
    exits_df = detect_exits(
        filter_tracked_events(make_df(spark, samples.ARCHIVE, ARCHIVE_SCHEMA)),
        ExitRule(idle_seconds, tick_seconds),
    )
    assert collect_rows(exits_df, "event_id", "exit_at") == plain.exits(
        events, idle_seconds, tick_seconds
    )


def test_exit_rule_boundary_conditions(spark):
    rows = [
        make_archive_row(1, "101 seconds old at a tick", 49),
        make_archive_row(2, "100.999 seconds old at a tick", 49.001),
        make_archive_row(3, "back at the very tick", 0),
        make_archive_row(4, "back at the very tick", 150),
        make_archive_row(5, "back just after the tick", 0),
        make_archive_row(6, "back just after the tick", 150.001),
        make_archive_row(7, "unreadable time", 10, evt_time="soon"),
        make_archive_row(8, "time in the future", 1_000, lag=-990),
    ]
    exits_df = detect_exits(filter_tracked_events(make_df(spark, rows, ARCHIVE_SCHEMA)))
    expected_ticks = {1: 150, 2: 200, 4: 300, 5: 150, 6: 300, 7: 50, 8: 1_150}
    assert collect_rows(exits_df, "event_id", "exit_at") == [
        (event_id, timestamp_at(tick)) for event_id, tick in expected_ticks.items()
    ]


def test_late_event_overrides_newer_event(spark):
    archive_df = make_df(
        spark,
        [make_archive_row(1, "a", 1_000), make_archive_row(2, "a", 0, lag=1_010)],
        ARCHIVE_SCHEMA,
    )
    presence_df = get_presence_at(
        filter_tracked_events(archive_df), timestamp_at(1_020)
    )
    assert collect_rows(presence_df, "event_id", "idle_seconds", "exited") == [
        (2, 1_020, True)
    ]
    assert collect_rows(find_premature_exits(archive_df)) == [
        (2, "a", timestamp_at(1_050), timestamp_at(1_000), "late_event")
    ]


def test_idle_seconds_are_rounded_down(spark):
    rows = [
        make_archive_row(1, "a", 0),
        make_archive_row(2, "b", 0.001),
        make_archive_row(3, "c", 101.5, lag=-1),
        make_archive_row(4, "d", 101.001),
    ]
    presence_df = get_presence_at(
        filter_tracked_events(make_df(spark, rows, ARCHIVE_SCHEMA)), timestamp_at(101)
    )
    assert collect_rows(presence_df, "uid", "idle_seconds", "exited") == [
        ("a", 101, True),
        ("b", 100, False),
        ("c", -1, False),
    ]


@pytest.mark.parametrize("idle_seconds", [0, 30, 1_800])
def test_sessions_match_reference_with_custom_idle_timeout(spark, idle_seconds):
    expected = [
        (
            session[-1].event_id,
            len(session),
            len({row.intag for row in session} - {None}),
            session[0].intag,
        )
        for session in plain.sessionize(samples.ARCHIVE, idle_seconds)
    ]
    sessions_df = build_sessions(
        make_df(spark, samples.ARCHIVE, ARCHIVE_SCHEMA), idle_seconds
    )
    assert collect_rows(
        sessions_df, "exit_event_id", "events", "pages", "entry_page"
    ) == sorted(expected)


def test_hot_key_is_aggregated_to_one_row_per_tick_or_bucket(spark):
    archive_df = make_df(
        spark,
        [
            make_archive_row(event_id, "kiosk", event_id / 20)
            for event_id in range(1, 20_001)
        ],
        ARCHIVE_SCHEMA,
    )
    assert compute_tick_states(filter_tracked_events(archive_df)).count() == 1_000 // 50
    assert (
        aggregate_bucket_spans(get_session_events(archive_df)).count()
        <= 1_000 // 101 + 2
    )


@pytest.mark.parametrize(
    "keys", [["uid"], ["gender", "uid"]], ids=["by_user", "with_null_keys"]
)
def test_bulky_option_does_not_change_tick_states(spark, keys):
    null_gender_rows = [
        make_archive_row(-i, "a", 30 * i, gender=None) for i in range(1, 9)
    ]
    events_df = filter_tracked_events(
        make_df(
            spark,
            [*samples.ARCHIVE, *null_gender_rows, *null_gender_rows],
            ARCHIVE_SCHEMA,
        ),
        "gender",
        "intag",
    )
    assert collect_rows(
        compute_tick_states(events_df, keys=keys, bulky=True)
    ) == collect_rows(compute_tick_states(events_df, keys=keys))


@pytest.mark.parametrize(("idle_seconds", "tick_seconds"), [(-1, 50), (100, 0)])
def test_exit_rule_rejects_invalid_durations(idle_seconds, tick_seconds):
    with pytest.raises(ValueError, match="at least"):
        ExitRule(idle_seconds, tick_seconds)
