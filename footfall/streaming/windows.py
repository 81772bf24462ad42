"""Windowed monitoring jobs built on Spark's native streaming aggregations.

The event-time jobs read archive rows and accept an event only if it arrives between zero and ten
minutes after its event time. This stops clock skew from advancing the watermark. As long as the
source preserves arrival order, no accepted event is late and results do not depend on batch
boundaries. Events that an out-of-order source delivers behind the watermark go to the side output.
"""

import json
from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.prices import price_in_range_or_zero
from footfall.functions.times import (
    MINUTE,
    WEEK,
    from_instant,
    ceil_to_interval,
    interval_seconds,
    strict_time,
    to_instant,
)
from footfall.operators.branches import DEFAULT_THRESHOLD, gender_branch, price_branch
from footfall.operators.events import with_event_price, with_fields
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.frames import (
    cached,
    collect_distinct_dates,
    spread,
    with_column_evaluated_once,
)
from footfall.operators.sessions import TIME_ORDER
from footfall.sinks.parquet import AppendTable, DatePartitionedTable
from footfall.sources.schemas import ARCHIVE_SCHEMA
from footfall.streaming.job import ClockedJob, StreamJob

MAX_LAG_SECONDS = 600

# Spark's watermark starts at the Unix epoch. Shift timestamps forward by whole weeks so that year 1 falls after it.
_SHIFT_SECONDS = 103_000 * WEEK


def rejection_reason(max_lag_seconds: int = MAX_LAG_SECONDS) -> Column:
    """Return why a row with ``event_time`` is rejected (``no_user``, ``bad_time``, ``ahead``, ``late``), or NULL."""
    event_time = F.col("event_time")
    arrived_at = F.col("arrived_at")
    return (
        F.when(F.col("uid").isNull(), "no_user")
        .when(event_time.isNull(), "bad_time")
        .when(arrived_at < event_time, "ahead")
        .when(arrived_at > event_time + interval_seconds(max_lag_seconds), "late")
    )


def _to_shifted_instant(timestamp: Column) -> Column:
    return to_instant(timestamp + interval_seconds(_SHIFT_SECONDS))


def _from_shifted_instant(instant_col: str) -> Column:
    return from_instant(F.col(instant_col)) - interval_seconds(_SHIFT_SECONDS)


@dataclass(kw_only=True)
class BranchWindowsJob(StreamJob):
    """Maintains record counts and amounts by arrival-time window, for each price branch and for rejected records.

    Each micro-batch merges its totals into the affected date partitions and leaves the others untouched.
    The job therefore needs no streaming state and never drops late records.
    """

    name = "branch_windows"
    schema = "window_start timestamp_ntz, outcome string, records bigint, amount bigint"

    output_path: str
    threshold: int = DEFAULT_THRESHOLD
    window: str = "10 minutes"

    @cached_property
    def output(self) -> DatePartitionedTable:
        """The table of totals, with one current row per window and outcome."""
        return DatePartitionedTable(
            self.spark, self.output_path, self.schema, "day", keep=10
        )

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        if self.output.versions.has(load_id):
            return
        price = F.col("price")
        day = F.col("window_start").cast("date")
        batch_totals_df = (
            with_event_price(with_fields(spread(batch_df, "record_id")))
            .groupBy(
                F.window(to_instant(F.col("arrived_at")), self.window),
                price_branch(price, self.threshold, missing="rejected").alias(
                    "outcome"
                ),
            )
            .agg(
                F.count("*").alias("records"),
                F.sum(price_in_range_or_zero(price)).alias("amount"),
            )
            .select(
                from_instant(F.col("window.start")).alias("window_start"),
                "outcome",
                "records",
                "amount",
            )
        )
        with cached(batch_totals_df):
            merged_totals_df = (
                batch_totals_df.unionByName(
                    self.output.read(collect_distinct_dates(batch_totals_df, day))
                )
                .groupBy("window_start", "outcome")
                .agg(F.sum("records").alias("records"), F.sum("amount").alias("amount"))
            )
            self.output.replace(merged_totals_df.withColumn("day", day), label=load_id)


@dataclass(kw_only=True)
class EventTimeJob(ClockedJob):
    """Appends each finalized window to ``output`` once, then evicts it from state.

    Rejected rows go to the table at ``side_output_path``, by default under the checkpoint directory.
    Their ``reason`` is either a ``rejection_reason`` value or ``behind_watermark``.
    """

    schema: ClassVar[str]

    output_path: str
    side_output_path: str | None = None
    max_lag_seconds: int = MAX_LAG_SECONDS

    @property
    def output(self) -> AppendTable:
        """The table of finalized windows."""
        return AppendTable(self.spark, self.output_path, self.schema)

    @property
    def side_output(self) -> AppendTable:
        """The table of rejected rows, each with its ``reason``."""
        path = self.side_output_path or (self.folder / "side-output").path
        return AppendTable(self.spark, path, f"{ARCHIVE_SCHEMA}, reason string")

    @abstractmethod
    def windows(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over the ``settled_events`` of ``df``."""

    def finished(self, windows_df: DataFrame) -> DataFrame:
        """Convert one micro-batch of finalized windows into ``output`` rows."""
        return windows_df

    def release_time(self) -> Column:
        """Return the watermark at which an event is emitted from state and from which it would be dropped as late."""
        return F.col("event_time")

    def transform(self, df: DataFrame) -> DataFrame:
        # Spark does not report which late rows it drops, so every row also bypasses the state to be checked in ``write``.
        original = F.struct(*StructType.fromDDL(ARCHIVE_SCHEMA).names).alias("original")
        passthrough_df = df.select(
            original,
            "reason",
            F.unix_millis(_to_shifted_instant(self.release_time())).alias("release_ms"),
        )
        return self.windows(df).unionByName(passthrough_df, allowMissingColumns=True)

    def read(self) -> DataFrame:
        parsed_df = with_column_evaluated_once(
            super().read(), "event_time", strict_time(F.col("evt_time"))
        )
        return parsed_df.withColumn(
            "reason", F.when(~F.col("is_clock"), rejection_reason(self.max_lag_seconds))
        )

    def settled_events(
        self, df: DataFrame, time_key: Column, *columns: str
    ) -> DataFrame:
        """Deduplicate accepted events and emit each once the watermark passes ``time_key``.

        ``time_key`` is the event's ``instant`` or a window over it. Unlike ``dropDuplicates``, an
        aggregation combines duplicates before the shuffle.
        """
        instant = _to_shifted_instant(
            F.when(F.col("is_clock"), F.col("arrived_at")).otherwise(
                F.col("event_time")
            )
        )
        return (
            df.filter(F.col("reason").isNull())
            .withColumn("instant", instant)
            .withWatermark("instant", f"{self.max_lag_seconds + 1} seconds")
            .groupBy(time_key, "uid", *TIME_ORDER, *columns)
            .agg(F.count("event_id").alias("copies"))
            .filter(F.col("copies") > 0)
        )

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        is_window = F.col("original").isNull()
        watermark_reason = F.when(
            F.col("release_ms") <= self._refusing_watermark_ms(load_id),
            "behind_watermark",
        )
        flagged_df = batch_df.withColumn(
            "reason", F.coalesce("reason", watermark_reason)
        )
        with cached(
            flagged_df.filter(is_window | F.col("reason").isNotNull())
        ) as output_df:
            self.output.append(self.finished(output_df.filter(is_window)), load_id)
            self.side_output.append(
                output_df.filter(~is_window).select("original.*", "reason"), load_id
            )

    def _refusing_watermark_ms(self, load_id: str) -> int:
        """Read the previous micro-batch's watermark from the offset log. Spark uses it to drop late rows."""
        batch_id = int(load_id.rpartition("-")[2])
        if batch_id == 0:
            return 0
        _, metadata, *_ = (
            (self.folder / "progress" / "offsets" / str(batch_id - 1))
            .read_text()
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]


@dataclass(kw_only=True)
class ActiveUsersJob(EventTimeJob):
    """Counts exact distinct users and events per gender branch in sliding windows. ``slide`` should divide a week."""

    name = "active_users"
    schema = (
        "window_start timestamp_ntz, gender_side string, users bigint, events bigint"
    )

    window: str = "15 minutes"
    slide: str = "5 minutes"

    def windows(self, df: DataFrame) -> DataFrame:
        labeled_df = df.withColumn("gender_side", gender_branch(F.col("gender")))
        routed_df = labeled_df.filter(
            F.col("is_clock") | F.col("gender_side").isNotNull()
        )
        return (
            self.settled_events(routed_df, F.col("instant"), "gender_side")
            .groupBy(F.window("instant", self.window, self.slide), "gender_side", "uid")
            .agg(F.count("*").alias("events"))
            .groupBy("window", "gender_side")
            .agg(F.count("*").alias("users"), F.sum("events").alias("events"))
            .withColumn("window_start", _from_shifted_instant("window.start"))
        )


@dataclass(kw_only=True)
class BurstUsersJob(EventTimeJob):
    """Alerts on users with at least ``burst_events`` events in one calendar minute, e.g. crawlers or shared accounts.

    State is keyed by event rather than by user, so these high-volume users cannot skew a task.
    """

    name = "burst_users"
    schema = "uid string, minute_start timestamp_ntz, events bigint, pages bigint, alert_event_id bigint"

    burst_events: int = 10

    def windows(self, df: DataFrame) -> DataFrame:
        closed_minutes_df = self.settled_events(
            df, F.window("instant", "1 minute"), "intag"
        )
        return closed_minutes_df.select(
            "uid",
            _from_shifted_instant("window.start").alias("minute_start"),
            *TIME_ORDER,
            "intag",
        )

    def release_time(self) -> Column:
        return ceil_to_interval(
            F.col("event_time") + F.expr("INTERVAL 1 MICROSECOND"), MINUTE
        )

    def finished(self, windows_df: DataFrame) -> DataFrame:
        group_keys = ["uid", "minute_start"]
        totals_df = windows_df.groupBy(*group_keys).agg(
            F.count("*").alias("events"), F.count_distinct("intag").alias("pages")
        )
        # Spark optimizes this into a per-partition top-k before the shuffle.
        event_rank = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*TIME_ORDER)
        )
        ranked_df = windows_df.select(
            *group_keys,
            F.col("event_id").alias("alert_event_id"),
            event_rank.alias("place"),
        )
        return totals_df.join(
            ranked_df.filter(F.col("place") == self.burst_events), group_keys
        )


@dataclass(kw_only=True)
class SessionExitsJob(EventTimeJob):
    """Detects exits in event time, emitting each session once it closes and never updating it.

    Unlike the exit job, it is robust to late events.
    """

    name = "session_exits"
    schema = (
        "uid string, started_at timestamp_ntz, exit_at timestamp_ntz, events bigint, exit_event_id bigint,"
        " exit_page string"
    )

    idle_seconds: int = IDLE_SECONDS

    def windows(self, df: DataFrame) -> DataFrame:
        # Spark still merges events that are exactly one gap apart, so the gap is one millisecond shorter.
        session_gap = f"{self.idle_seconds * 1_000 + 999} milliseconds"
        return (
            self.settled_events(df, F.col("instant"), "intag")
            .groupBy("uid", F.session_window("instant", session_gap))
            .agg(
                F.count("*").alias("events"),
                F.max(F.struct(*TIME_ORDER, "intag")).alias("last"),
            )
            .select(
                "uid",
                _from_shifted_instant("session_window.start").alias("started_at"),
                (
                    F.col("last.event_time") + interval_seconds(self.idle_seconds + 1)
                ).alias("exit_at"),
                "events",
                F.col("last.event_id").alias("exit_event_id"),
                F.col("last.intag").alias("exit_page"),
            )
        )
