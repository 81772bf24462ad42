"""Build and parse the self-describing ``{"schema": ..., "payload": ...}`` envelope used on output topics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.json_outline import (
    minify_json,
    get_elements,
    get_member,
    build_outline,
)
from footfall.functions.json_patterns import STRING, UNESCAPED_STRING
from footfall.sources.schemas import EVENT_FIELDS

# Constant parts of an envelope: the text before the field schemas, and the text between them and the payload.
_SCHEMA_PREFIX = '{"schema":{"type":"struct","fields":['
_PAYLOAD_PREFIX = '],"optional":false,"name":"log_data"},"payload":'

_DEFAULT_SCHEMA = _SCHEMA_PREFIX + ",".join(
    f'{{"type":"string","optional":true,"field":"{name}"}}' for name in EVENT_FIELDS
)
_DEFAULT_ENVELOPE_PREFIX = _DEFAULT_SCHEMA + _PAYLOAD_PREFIX

_FIELD_SCHEMA_TEMPLATE = r'\{{"type":({string}),"optional":true,"field":({string})\}}'
_FIELD_SCHEMA_PATTERN = _FIELD_SCHEMA_TEMPLATE.format(string=STRING)
_UNESCAPED_FIELD_SCHEMA_PATTERN = _FIELD_SCHEMA_TEMPLATE.format(string=UNESCAPED_STRING)

# Matches an envelope written by ``wrap``, provided no field name needs escaping. Group 5 is the payload.
_STANDARD_ENVELOPE_PATTERN = rf"(?s)\A\Q{_SCHEMA_PREFIX}\E{_UNESCAPED_FIELD_SCHEMA_PATTERN}(?:,{_UNESCAPED_FIELD_SCHEMA_PATTERN})*+\Q{_PAYLOAD_PREFIX}\E(.*)\}}\z"


def wrap(text: Column, fields: Column) -> Column:
    """Wrap valid JSON ``text`` in an envelope. ``fields`` must be ``object_fields(text)``.

    Each top-level field is declared as optional with its JSON type. Non-object values get an empty
    field list.
    """
    field_schemas = J.transform_fields(
        fields,
        lambda key, value: _build_field_schema(
            key, F.concat(F.lit('"'), J.kind(value), F.lit('"'))
        ),
    )
    envelope = F.concat(
        F.lit(_SCHEMA_PREFIX),
        F.concat_ws(",", field_schemas),
        F.lit(_PAYLOAD_PREFIX),
        F.coalesce(J.to_json_object(fields), minify_json(text)),
        F.lit("}"),
    )
    return F.when(
        J.is_standard_event(text),
        F.concat(F.lit(_DEFAULT_ENVELOPE_PREFIX), text, F.lit("}")),
    ).otherwise(envelope)


def extract_standard_payload(text: Column) -> Column:
    """Return the unvalidated payload of an envelope in the format ``wrap`` writes, or an empty string otherwise."""
    return F.regexp_extract(text, _STANDARD_ENVELOPE_PATTERN, 5)


def parse_payload_fields(text: Column) -> Column:
    """Return the fields of the ``payload`` object, ignoring other members.

    Returns NULL unless ``text`` is a strict JSON object with an object ``payload``.
    """
    fallback_fields = J.bind_once(
        build_outline(text, levels=2),
        lambda root: J.extract_outlined_fields(get_member(root, 1, "payload"), 2),
    )
    return F.coalesce(
        J.bind_once(extract_standard_payload(text), J.object_fields), fallback_fields
    )


def unwrap(text: Column, standard_fields: Column) -> Column:
    """Parse an envelope into a struct of its ``schema`` (the input to ``declarations``) and ``payload`` fields.

    Returns NULL unless ``text`` is a single strict JSON object with an object ``payload`` and an array
    ``schema.fields`` whose entries all have a string ``field`` and ``type``. ``standard_fields`` must be
    ``object_fields(extract_standard_payload(text))``; the full text is parsed only when that is NULL.
    """
    schema = F.substring_index(text, _PAYLOAD_PREFIX, 1)
    return F.when(standard_fields.isNull(), _parse_generic_envelope(text)).otherwise(
        _build_envelope_struct(schema, standard_fields)
    )


def declarations(schema: Column) -> Column:
    """Return the ``key`` and ``type`` of each field in an unwrapped envelope's ``schema``, including duplicates."""
    types, keys = (
        F.regexp_extract_all(schema, F.lit(_FIELD_SCHEMA_PATTERN), group)
        for group in (1, 2)
    )
    parsed_fields = F.arrays_zip(
        keys.alias("key"), F.transform(types, J.unquoted).alias("type")
    )
    default_fields = (
        F.struct(F.lit(f'"{name}"').alias("key"), F.lit("string").alias("type"))
        for name in EVENT_FIELDS
    )
    return F.when(schema == _DEFAULT_SCHEMA, F.array(*default_fields)).otherwise(
        parsed_fields
    )


def _build_field_schema(key: Column, quoted_type: Column) -> Column:
    return F.concat(
        F.lit('{"type":'),
        quoted_type,
        F.lit(',"optional":true,"field":'),
        key,
        F.lit("}"),
    )


def _build_envelope_struct(schema: Column, payload: Column) -> Column:
    return F.struct(schema.alias("schema"), payload.alias("payload"))


def _parse_generic_envelope(text: Column) -> Column:
    def normalize_field_schema(entry: Column) -> Column:
        key = get_member(entry, 4, "field")
        quoted_type = get_member(entry, 4, "type")
        return F.when(
            key.startswith('"') & quoted_type.startswith('"'),
            _build_field_schema(key, quoted_type),
        )

    def parse_outline(root: Column) -> Column:
        schema_fields = get_member(get_member(root, 1, "schema"), 2, "fields")
        payload = get_member(root, 1, "payload")
        normalized = F.transform(get_elements(schema_fields, 3), normalize_field_schema)
        is_valid = (
            payload.startswith("{")
            & schema_fields.startswith("[")
            & F.forall(normalized, lambda x: x.isNotNull())
        )
        return F.when(
            is_valid,
            _build_envelope_struct(
                F.concat_ws(",", normalized), J.extract_outlined_fields(payload, 2)
            ),
        )

    return J.bind_once(build_outline(text, levels=4), parse_outline)
