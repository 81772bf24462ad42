"""Stateful streaming jobs for the user changelog, out-of-order event detection and resend deduplication."""

from dataclasses import dataclass

from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions.times import (
    MINUTE,
    millis_between,
    interval_seconds,
    get_slot_index,
)
from footfall.operators.events import ARRIVAL_ORDER, key_by_user
from footfall.operators.exits import ARCHIVE_ORDER
from footfall.operators.frames import cached
from footfall.operators.ordering import (
    last_per_key,
    split_skewed_slices,
    with_running_aggregates,
)
from footfall.operators.sessions import get_session_events
from footfall.sinks.parquet import AppendTable
from footfall.sinks.topics import Topics
from footfall.streaming.carrying import CarryingJob, PerUserJob, Step
from footfall.streaming.job import in_portions

CHANGELOG_TOPIC = "user-changelog-topic"
CHANGELOG_HEADERS_SCHEMA = "version bigint, replaced_record_id bigint, changed boolean"
CLEANED_TOPIC = "web-log-cleaned-topic"

OUT_OF_ORDER_SCHEMA = "event_id bigint, uid string, event_time timestamp_ntz, newest_time timestamp_ntz, behind_ms bigint"


@dataclass(kw_only=True)
class ChangelogJob(PerUserJob):
    """Publishes an uncompacted changelog of the latest-event-per-user table, keyed by user.

    Each update has a per-user ``version`` starting at 1, the ``replaced_record_id`` and a flag for whether
    the message value ``changed``. The job's ``state()`` returns the current table.
    """

    name = "user_changelog"
    every_seconds = 60
    carried_schema = "uid string, version bigint, record_id bigint, msg_value string"

    topics: Topics

    def step(self, step: Step) -> None:
        previous_record = F.struct(
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
            "record_id",
            "msg_value",
        )
        with (
            in_portions(step.rows, "record_id") as batch_df,
            cached(
                key_by_user(batch_df).select("uid", *ARRIVAL_ORDER, "msg_value")
            ) as events_df,
            cached(self.stored(step, events_df)) as state_df,
        ):
            updates_df = with_running_aggregates(
                events_df,
                ["uid"],
                ARRIVAL_ORDER,
                split_skewed_slices(
                    events_df,
                    ["uid"],
                    ARRIVAL_ORDER,
                    get_slot_index(F.col("arrived_at"), MINUTE),
                ),
                sums={"earlier": F.lit(1)},
                maxima={"replaced": F.struct(*ARRIVAL_ORDER, "msg_value")},
                starting_from=state_df.select(
                    "uid",
                    F.col("version").alias("earlier"),
                    previous_record.alias("replaced"),
                ),
            ).select(
                F.col("record_id").alias("message_id"),
                F.lit(CHANGELOG_TOPIC).alias("topic"),
                "arrived_at",
                F.col("uid").alias("msg_key"),
                "msg_value",
                (F.col("earlier") + 1).alias("version"),
                F.col("replaced.record_id").alias("replaced_record_id"),
                (~F.col("msg_value").eqNullSafe(F.col("replaced.msg_value"))).alias(
                    "changed"
                ),
            )
            self.topics.send(updates_df, step.load)
            combined_df = events_df.withColumn("updates", F.lit(1)).unionByName(
                state_df.withColumnRenamed("version", "updates"),
                allowMissingColumns=True,
            )
            self.store(
                step,
                last_per_key(
                    combined_df,
                    ["uid"],
                    ARRIVAL_ORDER,
                    F.sum("updates").alias("version"),
                ),
            )


@dataclass(kw_only=True)
class OutOfOrderEventsJob(PerUserJob):
    """Flags archive events that arrive after a newer event for the same user and would wrongly overwrite it.

    Events timestamped after their arrival are ignored, so clock skew cannot mark all later events as out of order.
    """

    name = "overtaken_events"
    every_seconds = 60
    carried_schema = "uid string, newest_time timestamp_ntz"
    id_column = "event_id"

    output_path: str

    @property
    def output(self) -> AppendTable:
        """The table of out-of-order events."""
        return AppendTable(self.spark, self.output_path, OUT_OF_ORDER_SCHEMA)

    def step(self, step: Step) -> None:
        event_time = F.col("event_time")
        max_event_time = F.col("newest_time")
        valid_df = get_session_events(step.rows, "arrived_at").filter(
            event_time <= F.col("arrived_at")
        )
        with (
            cached(valid_df) as events_df,
            cached(self.stored(step, events_df)) as state_df,
        ):
            running_max_df = with_running_aggregates(
                events_df,
                ["uid"],
                ARCHIVE_ORDER,
                split_skewed_slices(
                    events_df,
                    ["uid"],
                    ARCHIVE_ORDER,
                    get_slot_index(F.col("arrived_at"), MINUTE),
                ),
                maxima={"newest_time": event_time},
                starting_from=state_df,
            )
            out_of_order_df = running_max_df.filter(
                max_event_time > event_time
            ).withColumn("behind_ms", millis_between(event_time, max_event_time))
            self.output.append(out_of_order_df, step.load)
            event_times_df = events_df.select(
                "uid", event_time.alias("newest_time")
            ).unionByName(state_df)
            self.store(
                step,
                event_times_df.groupBy("uid").agg(
                    F.max(max_event_time).alias("newest_time")
                ),
            )


@dataclass(kw_only=True)
class ResendFilterJob(CarryingJob):
    """Forwards records to a cleaned topic, dropping any whose value was seen in the last ``within_seconds``.

    A dropped duplicate also resets the timer, so a continuously repeated value stays suppressed. A value is
    evicted from state once its deduplication window expires. Records with a NULL value are always forwarded.
    """

    name = "resend_filter"
    carried_schema = "msg_value string, arrived_at timestamp_ntz"

    topics: Topics
    within_seconds: int = 600

    def step(self, step: Step) -> None:
        has_value = F.col("msg_value").isNotNull()
        dedup_interval = interval_seconds(self.within_seconds)
        records_df = step.rows.select(*ARRIVAL_ORDER, "msg_key", "msg_value")
        # Each time slot spans one deduplication interval, so all but its first occurrence are duplicates.
        # Whether the first is also a duplicate depends only on the last occurrence in an earlier slot.
        slots_df = (
            records_df.filter(has_value)
            .unionByName(step.carried, allowMissingColumns=True)
            .groupBy(
                "msg_value",
                get_slot_index(F.col("arrived_at"), self.within_seconds).alias("slot"),
            )
            .agg(
                F.min(F.struct(*ARRIVAL_ORDER, "msg_key")).alias("first"),
                F.max("arrived_at").alias("last_at"),
            )
            .withColumn(
                "before_at",
                F.lag("last_at").over(Window.partitionBy("msg_value").orderBy("slot")),
            )
        )
        is_new = F.col("before_at").isNull() | (
            F.col("first.arrived_at") > F.col("before_at") + dedup_interval
        )
        deduplicated_df = slots_df.filter(
            is_new & F.col("first.record_id").isNotNull()
        ).select("first.*", "msg_value")
        messages_df = deduplicated_df.unionByName(
            records_df.filter(~has_value)
        ).withColumnRenamed("record_id", "message_id")
        self.topics.send(
            messages_df.withColumn("topic", F.lit(CLEANED_TOPIC)), step.load
        )

        seen_df = (
            records_df.filter(has_value)
            .select("msg_value", "arrived_at")
            .unionByName(step.carried)
        )
        unexpired_df = seen_df.filter(
            F.col("arrived_at") >= step.clock - dedup_interval
        )
        step.carry(
            unexpired_df.groupBy("msg_value").agg(
                F.max("arrived_at").alias("arrived_at")
            )
        )
