"""Tests for event time parsing, time zone conversion and tick rounding."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from footfall.functions.times import (
    timestamp_literal,
    clamped_time,
    event_time,
    format_time,
    ceil_to_interval,
    seconds_between,
    strict_time,
)
from footfall.plans.intake import event_time_zoned
from tests import plain, samples
from tests.support import (
    START_TIME,
    timestamp_at,
    evaluate_expression,
    make_event,
    make_record,
    format_timestamp,
    write_tables,
)

TIMESTAMP_STRINGS = [
    "2024-03-04 10:00:00.123",
    "2024-03-10 01:59:59.999",
    "2024-03-10 02:30:00.000",
    "2024-11-03 01:30:00.100",
    "2024-10-06 02:15:00.000",
    "2024-02-29 00:00:00.000",
    "2024-02-30 10:00:00.000",
    "2023-02-29 10:00:00.000",
    "2024-04-31 23:59:59.999",
    "1969-12-31 23:59:59.999",
    "2024-01-32 10:00:00.000",
    "2024-13-01 10:00:00.000",
    "2024-03-04 24:00:00.000",
    "2024-03-04 10:00:60.000",
    "2024-03-04 10:00:00",
    "2024-03-04 10:00:00.1",
    "2024-03-04 10:00:00.123456",
    "2024-03-04T10:00:00.123",
    " 2024-03-04 10:00:00.123",
    "2024-03-04 10:00:00.123\n",
    "２024-03-04 10:00:00.123",
    "1709546400123",
    "",
]
BOUNDARY_TIMESTAMPS = [
    "0000-01-01 00:00:00.000",
    "0001-01-01 00:00:00.000",
    "1582-10-10 00:00:00.000",
    "9999-12-31 23:59:59.999",
]


def test_strict_and_clamped_parsing(spark):
    inputs = [*TIMESTAMP_STRINGS, *BOUNDARY_TIMESTAMPS, None]
    assert evaluate_expression(spark, inputs, strict_time) == {
        text: plain.parse_timestamp(text) for text in inputs
    }
    assert evaluate_expression(spark, inputs, clamped_time) == {
        text: plain.parse_timestamp(text, clamp=True) for text in inputs
    }


def test_event_time_is_epoch_if_unparseable_and_null_if_missing(spark):
    assert evaluate_expression(spark, ["soon", None], event_time) == {
        "soon": plain.EPOCH,
        None: None,
    }


def test_parse_and_format_round_trip(spark):
    valid_inputs = [
        text
        for text in TIMESTAMP_STRINGS + BOUNDARY_TIMESTAMPS
        if plain.parse_timestamp(text)
    ]
    assert evaluate_expression(
        spark, valid_inputs, lambda col: format_time(strict_time(col))
    ) == dict(zip(valid_inputs, valid_inputs))


def test_ticks_round_up_and_seconds_round_down(spark):
    cases = {
        -50.001: (-50, -51),
        -0.001: (0, -1),
        0: (0, 0),
        0.001: (50, 0),
        100.999: (150, 100),
    }
    expected = {
        format_timestamp(timestamp_at(second)): outcome
        for second, outcome in cases.items()
    }
    ticks = evaluate_expression(
        spark,
        expected,
        lambda col: seconds_between(
            timestamp_literal(START_TIME), ceil_to_interval(strict_time(col), 50)
        ),
    )
    elapsed_seconds = evaluate_expression(
        spark,
        expected,
        lambda col: seconds_between(timestamp_literal(START_TIME), strict_time(col)),
    )
    assert {text: (ticks[text], elapsed_seconds[text]) for text in expected} == expected


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_literal(datetime.now(UTC))


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe"])
def test_local_times_across_dst_transitions(spark, tmp_path, zone):
    records = samples.RECORDS + [
        make_record(-i, make_event(evt_time=text))
        for i, text in enumerate(TIMESTAMP_STRINGS, 1)
    ]
    expected = set()
    for row in records:
        match plain.parse_json(row.msg_value):
            case {"evt_time": value}:
                local_time = plain.parse_timestamp(plain.as_text(value), clamp=True)
                utc_time = (
                    local_time - ZoneInfo(zone).utcoffset(local_time)
                    if local_time
                    else plain.EPOCH
                )
                round_trip_time = (
                    utc_time.replace(tzinfo=UTC)
                    .astimezone(ZoneInfo(zone))
                    .replace(tzinfo=None)
                )
                epoch_ms = (utc_time - plain.EPOCH) // timedelta(milliseconds=1)
                expected.add(
                    (
                        row.record_id,
                        local_time is not None,
                        epoch_ms,
                        format_timestamp(round_trip_time),
                    )
                )
    result_df = event_time_zoned(
        spark, write_tables(tmp_path, web_log_topic=records), zone
    )
    assert set(map(tuple, result_df.collect())) == expected
