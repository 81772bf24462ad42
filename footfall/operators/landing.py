"""Convert enveloped messages to table rows.

A *landing row* is the input to a table sink: ``topic``, ``message_id``, ``arrived_at``, ``msg_key``,
the schema's keys and types in ``declared``, and the corresponding payload ``fields``.
"""

from collections.abc import Callable
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.envelopes import declarations, extract_standard_payload, unwrap
from footfall.operators.events import parse_error_reason
from footfall.operators.frames import applied, with_column_evaluated_once
from footfall.sources.schemas import EVENT_COLUMNS, EVENT_FIELDS

ColumnNaming = Callable[[Column], Column]

# Column types for fields whose declared types all agree, ignoring ``null``. All other columns are strings.
COLUMN_TYPES = {"number": "double", "boolean": "boolean"}

_DELIVERY_COLUMNS = ("topic", "message_id", "arrived_at", "msg_key")
_EVENT_FIELD_PATTERN = "|".join(EVENT_FIELDS)


def with_envelope(messages_df: DataFrame) -> DataFrame:
    """Add each envelope's ``declared`` keys and types and its payload ``fields``. Both are NULL for other messages."""
    payloads_df = messages_df.withColumn(
        "payload", extract_standard_payload(F.col("msg_value"))
    )
    parsed_df = payloads_df.withColumn("fields", applied(J.object_fields, "payload"))
    return (
        with_column_evaluated_once(
            parsed_df, "envelope", applied(unwrap, "msg_value", "fields")
        )
        .withColumns(
            {
                "declared": applied(declarations, "envelope.schema"),
                "fields": F.col("envelope.payload"),
            }
        )
        .drop("payload", "envelope")
    )


def parse_envelopes(messages_df: DataFrame) -> DataFrame:
    """Return the messages that are valid envelopes, with ``declared`` and ``fields`` added."""
    return with_envelope(messages_df).filter(F.col("fields").isNotNull())


def envelope_error_reason() -> Column:
    """Return ``no_message``, ``malformed`` or ``not_envelope``, or NULL for a valid envelope."""
    return F.when(F.col("fields").isNull(), parse_error_reason("not_envelope"))


def with_declared_fields(messages_df: DataFrame) -> DataFrame:
    """Apply ``with_envelope`` and project ``fields`` onto the declared schema, filling missing values with JSON null."""

    def encode_declared_field(key: Column) -> Column:
        return J.encode_field(
            key, F.coalesce(J.get_value_by_key(F.col("fields"), key), F.lit("null"))
        )

    return with_envelope(messages_df).withColumn(
        "fields", F.array_join(F.transform("declared.key", encode_declared_field), "")
    )


def to_landing_rows(messages_df: DataFrame) -> DataFrame:
    """Convert the output of ``with_declared_fields`` to landing rows, dropping messages that are not envelopes."""
    return messages_df.filter(F.col("fields").isNotNull()).select(
        *_DELIVERY_COLUMNS, "declared", "fields"
    )


def events_to_landing_rows(events_df: DataFrame) -> DataFrame:
    """Convert parsed events directly to the landing rows their envelopes would produce, avoiding a second parse."""
    declared = J.transform_fields(
        F.col("fields"),
        lambda key, value: F.struct(key.alias("key"), J.kind(value).alias("type")),
    )
    return events_df.select(*_DELIVERY_COLUMNS, declared.alias("declared"), "fields")


def infer_column_type(declared_type: Column) -> Column:
    """Return an aggregate expression that infers a column's type from the declared types of its fields."""
    non_null_type = F.nullif(declared_type, F.lit("null"))
    candidate_types = (
        F.when(F.bool_and(non_null_type == json_type), spark_type)
        for json_type, spark_type in COLUMN_TYPES.items()
    )
    return F.coalesce(*candidate_types, F.lit("string"))


def lower_case(field_name: Column) -> Column:
    """Lower-case a field name (the default naming). Spark's Unicode case tables load slowly, so use them only if needed."""
    has_non_ascii_uppercase = field_name.rlike(
        r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]"
    )
    return F.when(has_non_ascii_uppercase, F.lower(field_name)).otherwise(
        F.translate(field_name, ascii_uppercase, ascii_lowercase)
    )


def case_sensitive_event_naming(field_name: Column) -> Column:
    """Lower-case a field name, appending ``_`` if it could collide with an event field (``uid`` becomes ``uid_``)."""
    may_collide = field_name.rlike(
        rf"\A(?!(?:{_EVENT_FIELD_PATTERN})\z)(?i:{_EVENT_FIELD_PATTERN})_*\z"
    )
    return F.concat(lower_case(field_name), F.when(may_collide, "_").otherwise(""))


@cache
def avoiding(reserved_names: tuple[str, ...], naming: ColumnNaming) -> ColumnNaming:
    """Wrap ``naming`` to prepend an underscore to names that match ``reserved_names``, with any extra leading underscores."""
    return lambda field_name: F.regexp_replace(
        naming(field_name), rf"\A_*(?:{'|'.join(reserved_names)})\z", "_$0"
    )


def with_column_values(landing_df: DataFrame, naming: ColumnNaming) -> DataFrame:
    """Extract each event column's JSON value (NULL if undeclared) and the ``further`` map from landing rows.

    ``further`` maps the remaining column names to their field's ``key`` and ``value``, and may also include
    event columns. If several fields map to one column, the last is kept. Each row is processed independently.
    """
    extras_map, event_columns = _column_values(naming)
    mapped_df = with_column_evaluated_once(
        landing_df.withColumn("rest", J.drop_fields(F.col("fields"), EVENT_FIELDS)),
        "further",
        extras_map,
    )
    return mapped_df.select(*_DELIVERY_COLUMNS, *event_columns, "further")


@cache
def _column_values(naming: ColumnNaming) -> tuple[Column, list[Column]]:
    def parse_entry(line: Column, index: Column) -> Column:
        key, value = J.parse_field_line(line)
        return F.struct(
            J.bind_once(J.unquoted(key), naming).alias("name"),
            index,
            F.struct(key, value).alias("field"),
        )

    def build_map(sorted_entries: Column) -> Column:
        return J.bind_once(
            J.deduplicate_consecutive(sorted_entries, "name", 1),
            lambda entries: F.map_from_arrays(entries["name"], entries["field"]),
        )

    # Most rows contain only event fields, which can skip name mapping unless another field could collide with them.
    extra_fields = F.col("rest")
    fields_to_map = F.when(
        extra_fields.rlike(rf'(?i)\n"(?:{_EVENT_FIELD_PATTERN})"\t'), F.col("fields")
    ).otherwise(extra_fields)
    extras_map = J.bind_once(
        F.sort_array(
            F.transform(
                F.array_remove(J.split_field_lines(fields_to_map), ""), parse_entry
            )
        ),
        build_map,
    )
    event_columns = [
        F.coalesce(
            F.col("further")[column_name]["value"],
            J.get_value_by_name(F.col("fields"), field_name),
        ).alias(column_name)
        for column_name, field_name in zip(EVENT_COLUMNS, EVENT_FIELDS, strict=True)
    ]
    return (
        F.when(extra_fields != "", extras_map).otherwise(F.create_map()),
        event_columns,
    )
