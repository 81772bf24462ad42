"""Data quality reports on the input topic: fields, prices, arrival lag and offset gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.prices import price_treatment
from footfall.functions.times import (
    epoch,
    event_time,
    format_time,
    matches_event_time_format,
    millis_between,
    strict_time,
)
from footfall.operators.events import (
    ARRIVAL_ORDER,
    deduplicate_events,
    parse_events,
    field,
    key_by_user,
    with_event_price,
    with_field_values,
)
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.ordering import with_neighbours
from footfall.operators.quantiles import exact_percentiles
from footfall.session import materialize

_OFFSET_BLOCK_BITS = 14


def profile_fields(records: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level field, by JSON type.

    ``type_conflict`` flags fields that appear with two or more types other than ``null``.
    """
    # Each event's fields start with a blank line, so the blank line count equals the event count.
    lines = parse_events(records).select(
        "arrived_at", F.explode(J.split_field_lines(F.col("fields"))).alias("line")
    )
    counts = materialize(
        lines.select("arrived_at", *J.parse_field_line(F.col("line")))
        .groupBy("key", J.kind(F.col("value")).alias("field_type"))
        .agg(
            F.count("*").alias("events"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    is_blank = F.col("key") == ""
    type_count = F.count_if(F.col("field_type") != "null").over(
        Window.partitionBy("key")
    )
    return counts.filter(~is_blank).select(
        J.unquoted(F.col("key")).alias("field_name"),
        "field_type",
        "events",
        (
            F.col("events") / counts.filter(is_blank).select(F.sum("events")).scalar()
        ).alias("share"),
        "first_seen",
        "last_seen",
        (type_count > 1).alias("type_conflict"),
    )


def track_schema_versions(records: DataFrame) -> DataFrame:
    """List each day's distinct envelope schemas as ``NAME:KIND,...`` in document order, flagging new ones."""
    field_signatures = J.transform_fields(
        F.col("fields"),
        lambda key, value: F.concat_ws(":", J.unquoted(key), J.kind(value)),
    )
    daily_schemas = (
        parse_events(records)
        .groupBy(
            F.col("arrived_at").cast("date").alias("arrival_date"),
            F.array_join(field_signatures, ",").alias("signature"),
        )
        .agg(
            F.count("*").alias("events"),
            F.min(F.struct(*ARRIVAL_ORDER))["record_id"].alias("example_record_id"),
        )
    )
    first_date = F.min("arrival_date").over(Window.partitionBy("signature"))
    return daily_schemas.withColumn("is_new", F.col("arrival_date") == first_date)


def audit_price_coercion(records: DataFrame) -> DataFrame:
    """Summarise lenient price parsing outcomes per day. ``defaulted`` events are silently routed to the lower branch."""
    return (
        with_event_price(
            parse_events(records).withColumn("value", field("total_price"))
        )
        .select(
            F.col("arrived_at").cast("date").alias("arrival_date"),
            price_treatment(F.col("value")).alias("treatment"),
            "price",
        )
        .groupBy("arrival_date", "treatment")
        .agg(
            F.count("*").alias("events"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def localize_event_times(records: DataFrame, timezone: str) -> DataFrame:
    """Parse ``evt_time`` as local time in ``timezone``, returning epoch milliseconds and the formatted local time."""
    raw_time = F.col("evt_time")
    return (
        with_field_values(
            parse_events(records).filter(field("evt_time").isNotNull()),
            ["evt_time"],
            J.as_text,
        )
        .select(
            "record_id",
            matches_event_time_format(raw_time).alias("parsed"),
            event_time(raw_time, timezone).alias("time"),
        )
        .select(
            "record_id",
            "parsed",
            millis_between(epoch(), F.col("time")).alias("epoch_ms"),
            format_time(F.col("time"), timezone).alias("local_text"),
        )
    )


def find_heavy_users(records: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find the heavy hitters: users who send at least ``1 / share_denominator`` of the events.

    The counts are exact. Parsing dominates the cost, and count aggregation is distributed across the cluster,
    whereas frequency sketches would all have to be merged in a single task.
    """
    counts = materialize(
        key_by_user(records).groupBy("uid").agg(F.count("*").alias("events"))
    )
    counts_with_total = counts.withColumn(
        "total_events", counts.select(F.sum("events")).scalar()
    )
    return counts_with_total.filter(
        F.col("events") * share_denominator >= F.col("total_events")
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    offset = F.col("offset_no")
    next_offset = F.col("next.offset_no")
    records_with_next = with_neighbours(
        records.select("partition_id", "offset_no", "arrived_at"),
        ["partition_id"],
        ["offset_no", "arrived_at"],
        F.shiftright(offset, _OFFSET_BLOCK_BITS),
        ["offset_no", "arrived_at"],
    )
    return records_with_next.filter(next_offset > F.try_add(offset, F.lit(1))).select(
        "partition_id",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - 1 - offset).alias("missing"),
        F.col("arrived_at").alias("before_at"),
        F.col("next.arrived_at").alias("after_at"),
    )


def profile_arrival_lag(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute exact arrival lag percentiles per day, and count events with unparseable, future or stale times."""
    lag = F.col("lag_ms")
    event_count = F.col("events")
    lags = deduplicate_events(
        archive,
        F.col("arrived_at").cast("date").alias("arrival_date"),
        millis_between(strict_time(F.col("evt_time")), F.col("arrived_at")).alias(
            "lag_ms"
        ),
    )
    histogram = materialize(
        lags.groupBy("arrival_date", "lag_ms").agg(F.count("*").alias("events"))
    )
    lag_conditions = {
        "unreadable": lag.isNull(),
        "ahead": lag < 0,
        "stale": lag >= (idle_seconds + 1) * 1_000,
    }
    totals = histogram.groupBy("arrival_date").agg(
        F.sum(event_count).alias("events"),
        *(
            F.sum(F.when(condition, event_count).otherwise(0)).alias(name)
            for name, condition in lag_conditions.items()
        ),
    )
    percentile_levels = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    percentiles = exact_percentiles(
        histogram, ["arrival_date"], "lag_ms", "events", percentile_levels
    )
    return totals.join(percentiles, "arrival_date", "left")
