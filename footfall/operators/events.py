"""Parse and validate events from raw records and archive rows.

A *record* is a row of the input topic. It contains an *event* if its ``msg_value`` is a single strict JSON
object. Field names are top-level and case-sensitive, and duplicate keys resolve to their last value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.json_outline import is_json
from footfall.functions.prices import lenient_long, price_text
from footfall.functions.times import event_time, matches_event_time_format, strict_time
from footfall.operators.frames import applied, with_column_evaluated_once
from footfall.operators.ordering import last_per_key
from footfall.sources.schemas import EVENT_FIELDS

ARRIVAL_ORDER = ("arrived_at", "record_id")

# Fields required by at least one job.
REQUIRED_FIELDS = ("Uid", "evt_time", "gender", "total_price")


class BadRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add the event's top-level fields as ``fields``, which is NULL if the record contains no event."""
    return with_column_evaluated_once(
        records_df, "fields", applied(J.object_fields, "msg_value")
    )


def parse_events(records_df: DataFrame) -> DataFrame:
    """Return the records that contain an event, with their parsed ``fields``."""
    return with_fields(records_df).filter(F.col("fields").isNotNull())


def field(name: str) -> Column:
    """Return the JSON value of ``name`` in ``fields``, or NULL if it is missing."""
    return J.get_value_by_name(F.col("fields"), name)


def with_field_values(
    events_df: DataFrame,
    field_names: Sequence[str],
    converter: Callable[[Column], Column],
) -> DataFrame:
    """Add each field under its lower-case name, then apply ``converter``. Separate steps avoid repeating the lookup."""
    extracted_df = events_df.withColumns(
        {name.lower(): field(name) for name in field_names}
    )
    return extracted_df.withColumns(
        {name.lower(): applied(converter, name.lower()) for name in field_names}
    )


def with_event_columns(events_df: DataFrame) -> DataFrame:
    """Add the six event fields as columns, converted to table cell values."""
    return with_field_values(events_df, EVENT_FIELDS, J.as_cell)


def with_event_price(events_df: DataFrame) -> DataFrame:
    """Add ``price``, parsed leniently from the ``total_price`` field, or NULL if the field is missing."""
    return with_price(with_field_values(events_df, ["total_price"], price_text)).drop(
        "total_price"
    )


def with_event_time(events_df: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``event_time``, parsed from the ``evt_time`` field as the exit rule expects, or NULL if the field is missing."""
    extracted_df = with_field_values(events_df, ["evt_time"], J.as_text)
    return extracted_df.withColumn(
        "event_time", event_time(F.col("evt_time"), time_zone)
    ).drop("evt_time")


def parse_error_reason(valid_json_reason: str) -> Column:
    """Classify an unusable ``msg_value`` as ``no_message``, ``malformed`` or, if it is valid JSON, ``valid_json_reason``."""
    null_case = F.when(F.col("msg_value").isNull(), "no_message")
    return null_case.when(applied(is_json, "msg_value"), valid_json_reason).otherwise(
        "malformed"
    )


def missing_reason(name: str) -> Column:
    """Return ``missing_<name>`` in lower case if the event lacks the field, otherwise NULL."""
    return F.when(field(name).isNull(), f"missing_{name.lower()}")


def with_rejection_reason(
    records_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Add ``fields`` and a rejection ``reason``, which is NULL for events that have all ``required_fields``."""
    parse_error = F.when(F.col("fields").isNull(), parse_error_reason("not_object"))
    return with_column_evaluated_once(
        with_fields(records_df),
        "reason",
        F.coalesce(parse_error, *map(missing_reason, required_fields)),
    )


def validate_for_exit_job(
    records_df: DataFrame, time_zone: str | None = None
) -> DataFrame:
    """Add ``uid`` and ``event_time``, plus a rejection ``reason`` for records the exit job cannot track."""
    validated_df = with_rejection_reason(records_df, ("Uid", "evt_time"))
    return with_event_time(
        with_field_values(validated_df, ["Uid"], J.as_text), time_zone
    ).drop("fields")


def find_record_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per record and error ``reason`` that would cause a job to reject or misinterpret it."""
    time_error = F.when(~matches_event_time_format(F.col("evt_time")), "bad_time")
    reasons = F.when(
        F.col("fields").isNull(), F.array(parse_error_reason("not_object"))
    ).otherwise(
        F.array_compact(F.array(*map(missing_reason, REQUIRED_FIELDS), time_error))
    )
    parsed_df = with_field_values(with_fields(records_df), ["evt_time"], J.as_text)
    return parsed_df.select(*records_df.columns, F.explode(reasons).alias("reason"))


def raise_on_bad_records(rejected_df: DataFrame) -> None:
    """Raise ``BadRecordError`` with the first rejected record and its ``reason``, unless ``rejected_df`` is empty."""
    if record := rejected_df.orderBy("record_id", "reason").first():
        location = f"partition {record.partition_id}, offset {record.offset_no}"
        raise BadRecordError(f"record {record.record_id} ({location}): {record.reason}")


def to_typed_events(
    events_df: DataFrame, *additional_columns: Column | str
) -> DataFrame:
    """Select typed event columns and ``additional_columns``. Unknown fields go to ``extras`` as JSON; missing ones are NULL."""
    extras = J.transform_fields(
        J.drop_fields(F.col("fields"), EVENT_FIELDS),
        lambda key, value: F.struct(J.unquoted(key), value),
    )
    string_fields = ("t", "intag", "Uid", "gender")
    return with_field_values(
        with_event_price(with_event_time(events_df)), string_fields, J.as_text
    ).select(
        "record_id",
        "arrived_at",
        F.col("arrived_at").cast("date").alias("arrival_date"),
        *map(str.lower, string_fields),
        "event_time",
        "price",
        F.map_from_entries(extras).alias("extras"),
        *additional_columns,
    )


def key_by_user(records_df: DataFrame) -> DataFrame:
    """Return the events that have a ``Uid`` field, with its text as ``uid``. The message key is ignored."""
    keyed_df = with_column_evaluated_once(
        records_df,
        "uid",
        J.get_value_by_name(applied(J.object_fields, "msg_value"), "Uid"),
    )
    return keyed_df.filter(F.col("uid").isNotNull()).withColumn(
        "uid", J.as_text(F.col("uid"))
    )


def get_latest_per_user(records_df: DataFrame) -> DataFrame:
    """Return each user's latest event by arrival time (not event time), with their event count as ``events``."""
    events_df = key_by_user(records_df).select("uid", *ARRIVAL_ORDER, "msg_value")
    latest_df = last_per_key(
        events_df, ["uid"], ARRIVAL_ORDER, F.count("*").alias("events")
    )
    return latest_df.select("uid", "record_id", "arrived_at", "msg_value", "events")


def with_price(df: DataFrame) -> DataFrame:
    """Add ``price``, parsed leniently from the string column ``total_price``."""
    return df.withColumn("price", applied(lenient_long, "total_price"))


def deduplicate_events(archive_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``event_id`` and ``columns`` from the archive and deduplicate. Only those columns are shuffled."""
    return archive_df.select("event_id", *columns).distinct()


def filter_timed_events(archive_df: DataFrame) -> DataFrame:
    """Return the archive rows that have a user ID and a valid timestamp, which is added as ``event_time``."""
    return archive_df.withColumn("event_time", strict_time(F.col("evt_time"))).filter(
        F.col("uid").isNotNull() & F.col("event_time").isNotNull()
    )


def filter_tracked_events(archive_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the archive rows the exit job would have tracked, with the exit rule's input columns and ``columns``."""
    return archive_df.filter(
        F.col("uid").isNotNull() & F.col("evt_time").isNotNull()
    ).select(
        "uid",
        "arrived_at",
        "event_id",
        event_time(F.col("evt_time")).alias("event_time"),
        *columns,
    )
