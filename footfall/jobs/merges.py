"""Tables maintained by merging incremental loads."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal, interval_seconds, get_week_start
from footfall.operators.events import ARRIVAL_ORDER, key_by_user, filter_timed_events
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.frames import collect_distinct_dates
from footfall.operators.ordering import last_per_key
from footfall.operators.sessions import (
    TIME_ORDER,
    assign_session_numbers,
    aggregate_bucket_spans,
    get_session_events,
)
from footfall.sinks.parquet import DatePartitionedTable, VersionedTable


class UserStateTable:
    """Stores the latest event for each user. A failed merge leaves the previous state in place.

    Rows track their arrival time, so merges are idempotent and a late load cannot overwrite newer events.
    """

    schema = (
        "uid string, arrived_at timestamp_ntz, record_id bigint, msg_value string, exit_pending boolean,"
        " was_saved boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.schema)

    def start_from(self, saved_state: DataFrame) -> None:
        """Initialize the table from an exit job's saved state. Does nothing if it is already initialized."""
        if self.table.versions.latest() is None:
            initial_state = saved_state.select(
                "uid", "msg_value", "exit_pending", F.lit(True).alias("was_saved")
            )
            self.table.replace(
                self.table.read().unionByName(initial_state, allowMissingColumns=True)
            )

    def merge(self, records: DataFrame) -> None:
        """Upsert the latest event for each user, setting ``exit_pending`` on upserted rows."""
        events = key_by_user(records).withColumns(
            {"exit_pending": F.lit(True), "was_saved": F.lit(False)}
        )
        existing = self.table.read()
        combined = existing.unionByName(
            events.select(*existing.columns)
        ).withColumnRenamed("was_saved", "saved")
        self.table.replace(
            last_per_key(
                combined, ["uid"], ARRIVAL_ORDER, F.max("saved").alias("was_saved")
            ).drop("saved")
        )

    def read(self) -> DataFrame:
        """Return each user with an ``outcome`` relative to the saved state: inserted, updated or kept."""
        outcome = (
            F.when(~F.col("was_saved"), "inserted")
            .when(F.col("record_id").isNull(), "kept")
            .otherwise("updated")
        )
        return self.table.read().select(
            "uid", "msg_value", "exit_pending", outcome.alias("outcome")
        )


class SessionTable:
    """Stores sessions for all events loaded so far. Late events can extend, merge or precede existing sessions.

    Existing sessions and time buckets of new events are both spans of continuous activity, so a merge
    sessionizes their union without rereading earlier events. The table is partitioned by session
    end date, and a load rewrites only the affected partitions.
    """

    schema = (
        "uid string, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, exit_event_id bigint,"
        " loads array<string>, end_date date"
    )

    def __init__(
        self, spark: SparkSession, path: str, idle_seconds: int = IDLE_SECONDS
    ):
        self.table = DatePartitionedTable(spark, path, self.schema, "end_date")
        self.idle_seconds = idle_seconds

    def merge(self, archive_rows: DataFrame, load_id: str) -> None:
        """Merge one load of archive rows, unless ``load_id`` was already merged. Loads must not share events."""
        if self.table.versions.has(load_id):
            return
        bucket_spans = aggregate_bucket_spans(
            get_session_events(archive_rows),
            F.count("*").alias("events"),
            F.max(F.struct(*TIME_ORDER))["event_id"].alias("exit_event_id"),
            idle_seconds=self.idle_seconds,
        )
        affected_dates = self._touched_dates(archive_rows)
        existing = self.table.read(affected_dates).drop("end_date")
        spans = existing.unionByName(
            bucket_spans.drop("slot").withColumn("loads", F.lit([load_id]))
        )
        sessions = (
            assign_session_numbers(spans, self.idle_seconds)
            .groupBy("uid", "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.max(F.struct("ended_at", "exit_event_id"))["exit_event_id"].alias(
                    "exit_event_id"
                ),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("loads")))).alias(
                    "loads"
                ),
            )
        )
        with_end_date = sessions.withColumn("end_date", F.col("ended_at").cast("date"))
        self.table.replace(
            with_end_date.hint("rebalance", "end_date"), affected_dates, load_id
        )

    def merge_weekly(self, archive: DataFrame) -> None:
        """Merge an archive by arrival week, oldest first, using each Monday's date as the load ID."""
        arrived_at = F.col("arrived_at")
        for monday in collect_distinct_dates(archive, get_week_start(arrived_at)):
            week_start = datetime.combine(monday, time())
            in_week = (arrived_at >= timestamp_literal(week_start)) & (
                arrived_at < timestamp_literal(week_start + timedelta(weeks=1))
            )
            self.merge(archive.filter(in_week), monday.isoformat())

    def read(self) -> DataFrame:
        """Return the sessions, each with the sorted IDs of the ``loads`` that contributed its events."""
        return self.table.read().drop("end_date")

    def _touched_dates(self, archive_rows: DataFrame) -> list[date]:
        """Return the end dates of existing sessions active on any day within the idle timeout of a new event."""
        event_time = F.col("event_time")
        margin = interval_seconds(self.idle_seconds + 1)
        new_days = (
            filter_timed_events(archive_rows)
            .select(_explode_date_range(event_time - margin, event_time + margin))
            .distinct()
        )
        session_days = (
            self.table.read()
            .select(F.col("started_at").cast("date").alias("start_date"), "end_date")
            .distinct()
            .select(
                "end_date", _explode_date_range(F.col("start_date"), F.col("end_date"))
            )
        )
        return collect_distinct_dates(
            session_days.join(new_days, "day", "left_semi"), F.col("end_date")
        )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(F.unix_date(start.cast("date")), F.unix_date(end.cast("date")))
    ).alias("day")
