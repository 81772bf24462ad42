"""Reports on message envelopes: contents, sink compatibility, routing and reconciliation with landed rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.envelopes import wrap
from footfall.functions.json_outline import is_json
from footfall.functions.prices import threshold_of
from footfall.operators.branches import (
    GENDER_BRANCHES,
    GENDER_TOPIC,
    PRICE_TOPIC_PATTERN,
    gender_topic,
    price_topic,
)
from footfall.operators.events import with_event_price, with_fields, with_field_values
from footfall.operators.exits import EXIT_TOPIC
from footfall.operators.frames import applied, with_column_evaluated_once
from footfall.operators.landing import (
    infer_column_type,
    parse_envelopes,
    lower_case,
    envelope_error_reason,
    with_envelope,
)
from footfall.operators.subscriptions import is_valid, subscribed
from footfall.session import materialize
from footfall.sources.schemas import EVENT_COLUMNS

# The only declared types that a strict sink can map to columns.
STRICT_SINK_TYPES = ("string", "boolean")


def wrap_in_envelopes(records: DataFrame) -> DataFrame:
    """Return the field names, field types and ``envelope`` of each valid JSON record, including non-objects."""
    fields = F.col("fields")
    return (
        with_fields(records)
        .filter(fields.isNotNull() | applied(is_json, "msg_value"))
        .select(
            "record_id",
            "msg_key",
            F.coalesce(
                J.transform_fields(fields, lambda key, _: J.unquoted(key)), F.array()
            ).alias("field_names"),
            F.coalesce(
                J.transform_fields(fields, lambda _, value: J.kind(value)), F.array()
            ).alias("field_types"),
            applied(wrap, "msg_value", "fields").alias("envelope"),
        )
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Explode envelopes to one row per declared field, with the value in the column for its type (no coercion)."""
    declared_type = F.col("entry.type")
    value = F.col("value")
    text = F.col("text")
    entries = (
        parse_envelopes(messages.distinct())
        .select(
            "message_id",
            "topic",
            "fields",
            F.posexplode("declared").alias("field_no", "entry"),
        )
        .withColumn("value", J.get_value_by_key(F.col("fields"), F.col("entry.key")))
        .withColumn("text", F.when(J.kind(value) == declared_type, J.as_cell(value)))
    )
    return entries.select(
        "message_id",
        "field_no",
        "topic",
        J.unquoted(F.col("entry.key")).alias("field_name"),
        declared_type.alias("declared_type"),
        F.when(declared_type.isin("string", "array", "object"), text).alias(
            "string_value"
        ),
        F.when(declared_type == "number", text).cast("double").alias("number_value"),
        F.when(declared_type == "boolean", text == "true").alias("boolean_value"),
    )


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages a strict sink would reject, unchanged, with the first ``reason`` and its ``field_name``."""

    def find_first_key(predicate: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("declared", predicate), 0)["key"]

    def has_type_mismatch(entry: Column) -> Column:
        return ~J.bind_once(
            J.get_value_by_key(F.col("fields"), entry["key"]), J.kind
        ).isin(entry["type"], "null")

    invalid_keys = F.struct(
        find_first_key(lambda entry: ~entry["type"].isin(*STRICT_SINK_TYPES)).alias(
            "unknown_type"
        ),
        find_first_key(has_type_mismatch).alias("type_mismatch"),
    )
    error_key = F.coalesce("faulty.unknown_type", "faulty.type_mismatch")
    error_reason = F.when(
        F.col("faulty.unknown_type").isNotNull(), "unknown_type"
    ).otherwise("type_mismatch")
    return (
        with_column_evaluated_once(
            with_envelope(messages.distinct()), "faulty", invalid_keys
        )
        .filter(F.col("fields").isNull() | error_key.isNotNull())
        .select(
            *messages.columns,
            F.coalesce(envelope_error_reason(), error_reason).alias("reason"),
            J.unquoted(error_key).alias("field_name"),
        )
    )


def detect_schema_changes(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the database columns that loading ``messages`` would create, given the existing tables in ``landed``."""
    declared_fields = parse_envelopes(messages.distinct()).select(
        "topic", "arrived_at", "message_id", F.inline("declared")
    )
    column_name = lower_case(J.unquoted(F.col("key"))).alias("column_name")
    columns = declared_fields.groupBy(
        F.col("topic").alias("table_name"), column_name
    ).agg(
        infer_column_type(F.col("type")).alias("column_type"),
        F.count_distinct("message_id").alias("messages"),
        F.min(F.struct("arrived_at", "message_id"))["message_id"].alias(
            "first_message_id"
        ),
    )
    existing_tables = landed.select(
        "table_name", F.lit("add_column").alias("change_kind")
    ).distinct()
    return (
        columns.join(existing_tables, "table_name", "left")
        .filter(
            F.col("change_kind").isNull() | ~F.col("column_name").isin(*EVENT_COLUMNS)
        )
        .fillna({"change_kind": "create_table"})
        .select(
            "table_name",
            "column_name",
            "change_kind",
            "column_type",
            "messages",
            "first_message_id",
        )
    )


def match_subscriptions(connectors: DataFrame, messages: DataFrame) -> DataFrame:
    """Match sinks to the topics they consume, including unsubscribed topics and idle or invalid sinks."""
    connector_name = F.col("connector_name")
    topics = materialize(
        messages.groupBy("topic").agg(F.count_distinct("message_id").alias("messages"))
    )
    subscriptions = subscribed(topics, connectors).select("topic", connector_name)
    status = (
        F.when(connector_name.isNull(), "unsubscribed")
        .when(~is_valid(F.col("topics_regex")), "invalid")
        .when(F.col("topic").isNull(), "idle")
        .when(F.col("count") > 1, "shared")
        .otherwise("single")
    )
    return (
        topics.join(
            subscriptions.join(subscriptions.groupBy("topic").count(), "topic"),
            "topic",
            "left",
        )
        .join(connectors, "connector_name", "full")
        .select(
            connector_name,
            "topic",
            F.coalesce("messages", F.lit(0)).alias("messages"),
            status.alias("status"),
        )
    )


def audit_routing(messages: DataFrame) -> DataFrame:
    """Count messages per topic and routing verdict, with the lowest message id as an example of each.

    A branch topic's name defines its routing rule, and exit messages must be keyed by user id. The verdicts are
    ``not_envelope``, ``unknown_topic``, ``correct`` and ``misrouted``. A missing field counts as ``misrouted``.
    """
    topic = F.col("topic")
    threshold_text = F.regexp_extract(topic, PRICE_TOPIC_PATTERN, 1)
    threshold = threshold_of(threshold_text)
    is_routed_correctly = (
        F.when(
            threshold.isNotNull(),
            topic.eqNullSafe(price_topic(threshold, threshold_text)),
        )
        .when(
            topic.isin([GENDER_TOPIC % branch for branch in GENDER_BRANCHES.values()]),
            topic.eqNullSafe(gender_topic()),
        )
        .when(
            topic == EXIT_TOPIC,
            F.coalesce(F.col("msg_key") == F.col("uid"), F.lit(False)),
        )
    )
    verdict = (
        F.when(F.col("fields").isNull(), "not_envelope")
        .when(F.col("belongs"), "correct")
        .when(~F.col("belongs"), "misrouted")
        .otherwise("unknown_topic")
    )
    return (
        with_field_values(
            with_event_price(with_envelope(messages.distinct())),
            ["gender", "Uid"],
            J.as_text,
        )
        .withColumn("belongs", is_routed_correctly)
        .groupBy(topic, verdict.alias("verdict"))
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("example_message_id"),
        )
    )


def reconcile_landed_rows(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Reconcile sent and landed row counts per table and event day, reporting ``missing`` and ``surplus`` rows.

    The tables have no primary key, so rows are compared as multisets on table, user and raw ``evt_time`` string.
    """
    payloads = with_field_values(
        parse_envelopes(messages.distinct()), ["Uid", "evt_time"], J.as_cell
    )
    sent = payloads.select("topic", "uid", "evt_time", F.lit(True))
    counts_by_key = (
        landed.select("table_name", "uid", "evt_time", F.lit(False).alias("is_sent"))
        .union(sent)
        .groupBy("table_name", "uid", "evt_time")
        .agg(
            F.count_if("is_sent").alias("sent"),
            F.count_if(~F.col("is_sent")).alias("landed"),
        )
    )
    event_day = F.coalesce(
        F.regexp_substr("evt_time", F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")),
        F.lit("unknown"),
    )
    return (
        counts_by_key.groupBy("table_name", event_day.alias("event_day"))
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("landed").alias("landed"),
            F.sum(F.least("sent", "landed")).alias("matched"),
        )
        .withColumns(
            {
                "missing": F.col("sent") - F.col("matched"),
                "surplus": F.col("landed") - F.col("matched"),
            }
        )
    )
