"""Exit detection: at each tick, users whose last-arrived event has expired exit and their state is evicted.

Ticks are not simulated. An event's exit tick is derived from its arrival time and event time, and the
exit fires unless a later arrival for the same user supersedes it. Only a user's last arrival in each
tick matters, so rows are pre-aggregated by user and tick before sorting. This limits skew: even a user
with a third of all events contributes at most 1,728 rows per day to the window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import (
    timestamp_literal,
    ceil_to_interval,
    interval_seconds,
    seconds_between,
)
from footfall.operators.ordering import last_per_key

# The output topic for exit events and its sink connector.
EXIT_TOPIC = "exit-event-topic"
EXIT_SINK = "exit_sink_connector"

# A user exits after more than 100 whole seconds of inactivity, checked every 50 seconds.
IDLE_SECONDS, TICK_SECONDS = 100, 50

ARCHIVE_ORDER = ("arrived_at", "event_id")


@dataclass(frozen=True)
class ExitRule:
    """Inactivity timeout of more than ``idle_seconds`` whole seconds, checked every ``tick_seconds`` (epoch-aligned)."""

    idle_seconds: int = IDLE_SECONDS
    tick_seconds: int = TICK_SECONDS

    def __post_init__(self) -> None:
        if self.idle_seconds < 0 or self.tick_seconds < 1:
            raise ValueError(
                f"the idle limit must be at least 0 seconds and the tick at least 1, got {self}"
            )

    def expiry(self, event_time: Column) -> Column:
        """Return the time at which an event expires. Idle time is truncated, so 100.999 seconds counts as 100."""
        return event_time + interval_seconds(self.idle_seconds + 1)

    def tick(self, timestamp: Column) -> Column:
        """Return the first tick at or after ``timestamp``."""
        return ceil_to_interval(timestamp, self.tick_seconds)


DEFAULT_RULE = ExitRule()


def compute_tick_states(
    events_df: DataFrame,
    rule: ExitRule = DEFAULT_RULE,
    order_by: Sequence[str] = ARCHIVE_ORDER,
    keys: Sequence[str] = ("uid",),
    not_before: Column | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Return each user's last arrival per tick, along with when it exits or is superseded.

    ``events_df`` must contain ``arrived_at``, ``event_time``, ``keys`` and ``order_by``; other columns pass
    through. Arrivals before ``not_before`` are assigned to the first tick at or after it. Adds:

    * ``seen_at``: the first tick that observes the event, and ``arrivals``: the user's event count in that tick;
    * ``exit_at``: the tick at which the exit is due;
    * ``replaced_at``: the tick at which a later arrival supersedes the event, or NULL if the exit fires.

    Set ``bulky`` for events that carry full message payloads. Only the ticks are then partitioned by user,
    while the events stay partitioned by user and tick, at the cost of reading ``events_df`` twice.
    """
    arrival_time = (
        F.col("arrived_at")
        if not_before is None
        else F.greatest("arrived_at", not_before)
    )
    arrivals_df = events_df.withColumn("seen_at", rule.tick(arrival_time))
    group_keys = [*keys, "seen_at"]
    next_tick = F.lead("seen_at").over(Window.partitionBy(*keys).orderBy("seen_at"))
    if bulky:
        # Add one marker row per group with the user's next tick. Its other columns are NULL, so it sorts before the events.
        ticks_df = (
            arrivals_df.select(*group_keys).distinct().withColumn("_next", next_tick)
        )
        aggregates = (F.count("*") - 1).alias("arrivals"), F.max("_next").alias(
            "_following"
        )
        latest_df = last_per_key(
            arrivals_df.unionByName(ticks_df, allowMissingColumns=True),
            group_keys,
            order_by,
            *aggregates,
        )
    else:
        latest_df = last_per_key(
            arrivals_df, group_keys, order_by, F.count("*").alias("arrivals")
        )
        latest_df = latest_df.withColumn("_following", next_tick)
    exit_at = F.greatest("seen_at", rule.tick(rule.expiry(F.col("event_time"))))
    replaced_at = F.when(F.col("_following") <= F.col("exit_at"), F.col("_following"))
    return (
        latest_df.withColumn("exit_at", exit_at)
        .withColumn("replaced_at", replaced_at)
        .drop("_next", "_following")
    )


def detect_exits(
    events_df: DataFrame,
    rule: ExitRule = DEFAULT_RULE,
    order_by: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return the events that trigger an exit, assuming no end time, with their exit tick and per-user sequence number."""
    exits_df = compute_tick_states(events_df, rule, order_by).filter(
        F.col("replaced_at").isNull()
    )
    exit_number = F.row_number().over(Window.partitionBy("uid").orderBy("seen_at"))
    return exits_df.select(
        *events_df.columns, "exit_at", exit_number.cast("bigint").alias("exit_no")
    )


def get_presence_at(
    events_df: DataFrame,
    as_of: datetime,
    idle_seconds: int = IDLE_SECONDS,
    order_by: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return each user's latest arrival at or before ``as_of``, with ``idle_seconds`` and an ``exited`` flag."""
    latest_df = last_per_key(
        events_df.filter(F.col("arrived_at") <= timestamp_literal(as_of)),
        ["uid"],
        order_by,
    )
    return latest_df.withColumn(
        "idle_seconds", seconds_between(F.col("event_time"), timestamp_literal(as_of))
    ).withColumn("exited", F.col("idle_seconds") > idle_seconds)
