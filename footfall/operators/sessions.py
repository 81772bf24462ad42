"""Event-time sessionization: a user's session ends when the gap between events exceeds the idle timeout.

Time is divided into buckets (the ``slot`` column) as wide as the shortest gap that ends a session, so
a user's events in one bucket always share a session. Events are pre-aggregated per user and bucket,
and the buckets are then sessionized. This limits skew: a user has at most 856 buckets a day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, interval_seconds, get_slot_index
from footfall.operators.events import deduplicate_events, filter_timed_events
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.ordering import split_skewed_slices, with_neighbours

TIME_ORDER = ("event_time", "event_id")


def get_session_events(archive_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the deduplicated archive events that have a user and a valid event time, including ``columns``."""
    return deduplicate_events(
        filter_timed_events(archive_df), "uid", "event_time", *columns
    )


def with_time_bucket(
    events_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Add each event's time bucket as the ``slot`` column."""
    return events_df.withColumn(
        "slot", get_slot_index(F.col("event_time"), idle_seconds + 1)
    )


def with_balanced_time_bucket(
    events_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Apply ``with_time_bucket`` and split skewed buckets, for operations that sort events per user and bucket."""
    bucketed_df = with_time_bucket(events_df, idle_seconds)
    return bucketed_df.withColumn(
        "slot", split_skewed_slices(bucketed_df, ["uid"], TIME_ORDER, F.col("slot"))
    )


def is_same_session(
    earlier: Column, later: Column, idle_seconds: int = IDLE_SECONDS
) -> Column:
    """Check that both timestamps are non-NULL and the gap between them is too short to end a session."""
    return F.coalesce(
        later < earlier + interval_seconds(idle_seconds + 1), F.lit(False)
    )


def aggregate_bucket_spans(
    events_df: DataFrame, *aggregates: Column, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return one row per user and time bucket with ``started_at``, ``ended_at`` and ``aggregates`` of its events."""
    return (
        with_time_bucket(events_df, idle_seconds)
        .groupBy("uid", "slot")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *aggregates,
        )
    )


def assign_session_numbers(
    spans_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Add ``session_no``, starting at 1 per user, to spans of continuous activity, which may overlap.

    A user's spans are sorted in one task, so pass a bounded number per time bucket and never raw events.
    """
    user_window = Window.partitionBy("uid").orderBy("started_at")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("_active_until", active_until)
        .withColumn(
            "session_no",
            F.count_if(
                ~is_same_session(
                    F.col("_active_until"), F.col("started_at"), idle_seconds
                )
            ).over(user_window),
        )
        .drop("_active_until")
    )


def aggregate_session_spans(
    events_df: DataFrame,
    idle_seconds: int = IDLE_SECONDS,
    earliest: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each session's start, end, and requested minima and maxima. Duplicate rows do not affect the result."""
    agg_specs = [
        *((F.min, name, value) for name, value in (earliest or {}).items()),
        *((F.max, name, value) for name, value in (latest or {}).items()),
    ]
    spans_df = aggregate_bucket_spans(
        events_df,
        *(agg_fn(value).alias(name) for agg_fn, name, value in agg_specs),
        idle_seconds=idle_seconds,
    )
    return (
        assign_session_numbers(spans_df, idle_seconds)
        .groupBy("uid", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(agg_fn(name).alias(name) for agg_fn, name, _ in agg_specs),
        )
    )


def get_session_numbers(
    events_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return the ``session_no`` of each ``uid`` and ``slot``. Duplicate rows do not affect the result."""
    spans_df = assign_session_numbers(
        aggregate_bucket_spans(events_df, idle_seconds=idle_seconds), idle_seconds
    )
    return spans_df.select("uid", "slot", "session_no")


def with_adjacent_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` with the time and ``columns`` of the user's adjacent events, across sessions."""
    slice_by = split_skewed_slices(
        events_df, ["uid"], TIME_ORDER, get_slot_index(F.col("event_time"), MINUTE)
    )
    return with_neighbours(
        events_df, ["uid"], TIME_ORDER, slice_by, ["event_time", *columns]
    )


def with_session_boundaries(
    events_df: DataFrame, *columns: str, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Apply ``with_adjacent_events`` and flag each session's first (``is_entry``) and last (``is_exit``) event."""
    event_time = F.col("event_time")
    return with_adjacent_events(events_df, *columns).withColumns(
        {
            "is_entry": ~is_same_session(
                F.col("previous.event_time"), event_time, idle_seconds
            ),
            "is_exit": ~is_same_session(
                event_time, F.col("next.event_time"), idle_seconds
            ),
        }
    )
