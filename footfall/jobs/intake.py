"""Batch ingestion jobs: publish events as messages, validate records, and ingest them."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal, format_time
from footfall.operators.events import (
    raise_on_bad_records,
    find_record_errors,
    to_typed_events,
    with_rejection_reason,
)
from footfall.sinks.parquet import DatePartitionedTable, replace_table
from footfall.sources.schemas import EVENT_FIELDS

# Gender codes indexed by user ID modulo the list length, for sources without a gender field.
_GENDER_CODES = ["F", "M", "U"]
_MAX_RECORDS_PER_FILE = 250_000

STORED_EVENTS_SCHEMA = (
    "record_id bigint, arrived_at timestamp_ntz, arrival_date date, t string, intag string, uid string,"
    " gender string, event_time timestamp_ntz, price bigint, extras map<string,string>"
)
# Columns populated only for quarantined records.
_QUARANTINE_COLUMN_TYPES = {
    "partition_id": "bigint",
    "offset_no": "bigint",
    "msg_key": "string",
    "msg_value": "string",
}


def to_messages(events: DataFrame) -> DataFrame:
    """Convert typed events to web-log messages with a null key and a JSON value of six nullable string fields."""
    amount = F.col("value") * 1_000
    source_cols = (
        F.col("event_type"),
        F.col("props"),
        format_time(F.col("ts")),
        F.col("user_id"),
        F.get(F.lit(_GENDER_CODES), F.pmod("user_id", len(_GENDER_CODES)).cast("int")),
        F.when((amount >= -(2.0**63)) & (amount < 2.0**63), F.floor(amount)),
    )
    event = F.struct(
        *(
            col.cast("string").alias(name)
            for name, col in zip(EVENT_FIELDS, source_cols, strict=True)
        )
    )
    return events.select(
        "event_id",
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(event, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def publish(events: DataFrame, path: str) -> DataFrame:
    """Write ``to_messages(events)`` as JSON Lines to the new directory ``path`` and return the messages."""
    messages = to_messages(events)
    messages.select("msg_value").write.option(
        "maxRecordsPerFile", _MAX_RECORDS_PER_FILE
    ).text(path)
    return messages


def validate(records: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with all invalid records, partitioned by reason, and return it.

    In ``strict`` mode the table is still written, then ``BadRecordError`` is raised for its first record, if any.
    """
    quarantine = replace_table(find_record_errors(records), path, "reason")
    if strict:
        raise_on_bad_records(quarantine)
    return quarantine


class EventStore:
    """Typed events and quarantined records, stored as two sections of one table partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            [
                STORED_EVENTS_SCHEMA,
                *map(" ".join, _QUARANTINE_COLUMN_TYPES.items()),
                "reason string",
            ]
        )
        self.table = DatePartitionedTable(spark, path, schema, "arrival_date")

    def ingest(self, records: DataFrame, day: date | None = None) -> None:
        """Overwrite the partition for ``day`` from ``records``, or every arrival date in them if ``day`` is None.

        Uses a single scan and a single write, so events and quarantine are updated together.
        """
        if day is not None:
            day_start = datetime.combine(day, time())
            arrived_at = F.col("arrived_at")
            records = records.filter(
                (arrived_at >= timestamp_literal(day_start))
                & (arrived_at < timestamp_literal(day_start + timedelta(days=1)))
            )
        is_rejected = F.col("reason").isNotNull()
        quarantine_cols = (
            F.when(is_rejected, F.col(name)).alias(name)
            for name in _QUARANTINE_COLUMN_TYPES
        )
        typed_events = to_typed_events(
            with_rejection_reason(records, ()), *quarantine_cols, "reason"
        )
        self.table.replace(
            typed_events,
            [day] if day else [],
            section=F.when(is_rejected, "quarantine").otherwise("events"),
        )

    def events(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the typed events, optionally restricted to the given arrival dates."""
        return self.table.read(dates, "events").drop(
            *_QUARANTINE_COLUMN_TYPES, "reason"
        )

    def quarantine(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the rejected records in their original form, with the rejection ``reason``."""
        rejected = self.table.read(dates, "quarantine")
        return rejected.select(
            "record_id",
            "arrived_at",
            "arrival_date",
            *_QUARANTINE_COLUMN_TYPES,
            "reason",
        )
