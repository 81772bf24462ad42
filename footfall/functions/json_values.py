"""Strict JSON parsing that preserves each value's type and original representation.

Spark's JSON readers lose whether a value was quoted, reformat numbers and ignore trailing content
after the first value. All three matter here: they determine a field's envelope type, a user's ID and
whether a message is quarantined.

``object_fields`` encodes a message as *fields*: a string with one line per top-level field, in
document order. Each line holds the *key* (the field name as a JSON string), a tab, and the *value*
as minified JSON. Minified JSON has no raw tabs or newlines, so field lookup is a substring search
that supports codegen. Missing fields are always SQL NULL.

No JSON parser is used, so there is no limit on nesting depth or on key or value length.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import json_patterns as P
from footfall.functions.json_outline import (
    bind_once,
    get_keys_and_values,
    build_outline,
    outline_to_json,
)
from footfall.sources.schemas import EVENT_FIELDS

# Regex replacement that encodes a standard event as fields, and its output when no values were captured.
_STANDARD_LINES_REPLACEMENT = "".join(
    f'\n"{name}"\t${group}' for group, name in enumerate(EVENT_FIELDS, start=1)
)
_EMPTY_STANDARD_LINES = "".join(f'\n"{name}"\t' for name in EVENT_FIELDS)

# Maps a field's remaining JSON escapes to URL encoding, which Spark can decode with codegen.
_JSON_TO_URL_ESCAPES = {
    "%": "%25",
    "+": "%2B",
    "\\\\": "%5C",
    '\\"': "%22",
    "\\u00": "%",
} | {f"\\{letter}": character for letter, character in zip("bfnrt", "\b\f\n\r\t")}
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def extract_outlined_fields(outline: Column, depth: int) -> Column:
    """Return an outlined object's fields, else NULL. Duplicate keys keep their first position and last value."""

    def merge_duplicate_keys(sorted_members: Column) -> Column:
        return F.zip_with(
            deduplicate_consecutive(sorted_members, "key", -1),
            deduplicate_consecutive(sorted_members, "key", 1),
            lambda first, last: F.struct(
                first["place"], encode_field(last["key"], last["value"]).alias("line")
            ),
        )

    keys, values = get_keys_and_values(outline, depth)
    positions = F.transform(keys, lambda _, position: position)
    members = F.arrays_zip(
        keys.alias("key"), positions.alias("place"), values.alias("value")
    )
    encoded_fields = F.array_join(
        F.sort_array(bind_once(F.sort_array(members), merge_duplicate_keys))["line"], ""
    )
    return F.when(outline.startswith("{"), outline_to_json(encoded_fields))


def deduplicate_consecutive(entries: Column, key_field: str, step: int) -> Column:
    """Deduplicate consecutive structs by ``key_field``, keeping the last if ``step`` is 1 or the first if it is -1."""
    return F.filter(
        entries,
        lambda entry, position: ~entry[key_field].eqNullSafe(
            F.get(entries, position + step)[key_field]
        ),
    )


def is_standard_event(text: Column) -> Column:
    """Check whether ``text`` exactly matches the producers' event template, as most messages do."""
    return text.rlike(P.STANDARD_EVENT)


def object_fields(text: Column) -> Column:
    """Return the fields of ``text`` if it is exactly one strict JSON object, or NULL otherwise.

    Standard and plain events take a fast path that is much cheaper than building an outline.
    """
    # Non-standard input matches the second alternative, which leaves all six values empty.
    standard_fields = F.nullif(
        F.regexp_replace(
            text, rf"(?s){P.STANDARD_EVENT}|\A.*", _STANDARD_LINES_REPLACEMENT
        ),
        F.lit(_EMPTY_STANDARD_LINES),
    )
    plain_fields = F.when(
        text.rlike(P.PLAIN_EVENT),
        F.regexp_replace(text, P.NEXT_PLAIN_FIELD, "\n$1\t$2"),
    )
    return F.coalesce(
        standard_fields,
        plain_fields,
        bind_once(
            build_outline(text), lambda outline: extract_outlined_fields(outline, 1)
        ),
    )


def encode_field(key: Column, value: Column) -> Column:
    """Encode one field as a line. Concatenating lines without a separator gives a valid fields string."""
    return F.concat(F.lit("\n"), key, F.lit("\t"), value)


def split_field_lines(fields: Column) -> Column:
    """Split ``fields`` into an array of lines. The first line is always empty."""
    return F.split(fields, "\n")


def parse_field_line(text: Column) -> tuple[Column, Column]:
    """Split a field line into its ``key`` and ``value``."""
    return F.substring_index(text, "\t", 1).alias("key"), F.substring_index(
        text, "\t", -1
    ).alias("value")


def transform_fields(
    fields: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(key, value)`` to each field and return the results as an array."""
    return F.transform(
        F.array_remove(split_field_lines(fields), ""),
        lambda line: func(*parse_field_line(line)),
    )


def get_value_by_key(fields: Column, key: Column) -> Column:
    """Return the value of the last field with the given ``key``."""
    suffix = F.call_function(
        "substring_index", fields, encode_field(key, F.lit("")), F.lit(-1)
    )
    return F.nullif(F.substring_index(suffix, "\n", 1), F.lit(""))


def get_value_by_name(fields: Column, name: str) -> Column:
    """Return the value of the field called ``name``."""
    return get_value_by_key(
        fields,
        F.lit(f'"{name}"') if name.isidentifier() else to_json_string(F.lit(name)),
    )


def drop_fields(fields: Column, names: Iterable[str]) -> Column:
    """Drop the fields listed in ``names``, which must be identifiers."""
    return F.regexp_replace(fields, rf'(?:\n"(?:{"|".join(names)})"\t[^\n]*)++', "")


def to_json_object(fields: Column) -> Column:
    """Serialize ``fields`` as a minified JSON object."""
    members = F.replace(
        F.replace(F.substr(fields, F.lit(2)), F.lit("\n"), F.lit(",")),
        F.lit("\t"),
        F.lit(":"),
    )
    return F.concat(F.lit("{"), members, F.lit("}"))


def to_json_string(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(
        text.rlike(r'\A[^"\\\x00-\x1f]*\z'), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(escaped)


def kind(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    json_type = F.when(value.isNull(), None)
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(character), type_name)
    return json_type.otherwise("number")


def unquoted(scalar: Column) -> Column:
    """Unquote and unescape a key or string value. Other scalars and unpaired surrogates are left unchanged."""
    encoded = scalar
    for escape, replacement in _JSON_TO_URL_ESCAPES.items():
        encoded = F.replace(encoded, F.lit(escape), F.lit(replacement))
    quote = F.lit('"')
    return F.when(
        scalar.contains("\\"), F.url_decode(F.replace(encoded, quote))
    ).otherwise(F.replace(scalar, quote))


def as_text(value: Column) -> Column:
    """Convert a value to a grouping key: strings are unquoted, other scalars unchanged, and containers empty."""
    return F.when(_is_container(value), "").otherwise(unquoted(value))


def as_cell(value: Column) -> Column:
    """Convert a value for table storage: strings are unquoted, JSON null is NULL, and the rest stay minified JSON."""
    return F.when(value.startswith('"'), unquoted(value)).when(value != "null", value)


def _is_container(value: Column) -> Column:
    return F.substring(value, 1, 1).isin("[", "{")
