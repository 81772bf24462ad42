"""Tests for strict JSON parsing and envelopes, using Python's parser as the reference. All malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.operators.events import with_fields, with_field_values
from footfall.operators.landing import with_envelope
from footfall.reports.envelopes import wrap_in_envelopes
from footfall.sources.schemas import RECORDS_SCHEMA
from tests import plain
from tests.support import (
    compact_json,
    evaluate_expression,
    make_event,
    make_df,
    make_record,
)

VALID_JSON = [
    "{}",
    " { } ",
    '{"":""}',
    '{"b":1,"a":1.50,"s":"x","n":null,"o":{"q":1E3},"l":[-0,2],"t":true,"we\\"ird k":"z"}',
    '{"a":1,"b":2,"a":"last"}',
    '{"Uid":"1","\\u0055id":"2","uid":"3"}',
    '{"a":"|","b":"1|","c":["|",1,"2|",{"|":"|"}],"|":null}',
    '{"a":"ends with \\\\","b":"\\",\\"c\\":\\"","d":"\\n\\t\\/\\ud83d\\uded2"}',
    '{\n\t"a" : [ 1 , { "b" : "two  spaces" } ]\r\n}',
    '{"Uid":"\\ud800","a\\uDC00":["\\udc00\\ud83d\\ude00\\ud83d","\\\\ud800"]}',
    '{"a":"100%25 + \\u0022\\u005c\\u0001\\u001f\\u000A\\b\\f\\r\\\\u0041","b":[[],{},[[]],{"c":{}}],",)":",)"}',
    '{"found":[null,1,null],"broken":"x"}',
    compact_json(make_event(intag=":", t="a,", gender="}", total_price="$1{")),
    compact_json(make_event(12, qty=1))[:-1] + ',"qty":"2","Uid":null}',
    "[1, 2]",
    '"text"',
    "-1.0e+2",
    "null",
    "true",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "bad",
    "{'a':1}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":+1}',
    '{"a":NaN}',
    '{"a":"\t"}',
    '{"a":"\\x"}',
    "{a:1}",
    "{1:1}",
    '{"a":1}{"a":1}',
    '{"a":1},{"a":1}',
    '{"a":1} // note',
    '{"a":1},null]}',
    '{"a":1},null],"other":[1',
    '{"a":1}],"other":[1',
    '{"a":1}],"found":[{"b":2}',
    '\ufeff{"a":1}',
    '{"a":[1,"b":2]}',
    '{"a":{"b":1,2}}',
    '{"a":[{"b":1]}}',
    "[1],[2]",
    "[[1]",
    "[],[]",
    '{"a":"\\u12"}',
]

_texts = st.text(
    st.sampled_from('ab1 ",:|{}[]\\/$\t\n\x00é\u2028\U0001f6d2'), max_size=5
)
_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _texts
)
_values = st.recursive(
    _scalars,
    lambda children: st.lists(children) | st.dictionaries(_texts, children),
    max_leaves=4,
)
_events = st.builds(
    lambda page, extra_fields: make_event(intag=page) | extra_fields,
    _values,
    st.dictionaries(_texts, _values, max_size=2),
)
_serializers = st.sampled_from(
    [compact_json, json.dumps, lambda value: json.dumps(value, indent=1)]
)
_documents = st.builds(
    lambda serialize, value: serialize(value), _serializers, _values | _events
)


def generate_mutations(text: str, insertions: str) -> list[str]:
    """Return variants of ``text`` with a truncation, single-character deletion or insertion at each position."""
    splits = [(text[:pos], text[pos:]) for pos in range(len(text) + 1)]
    return [
        variant
        for head, tail in splits
        for variant in (
            head,
            head + tail[1:],
            *(head + char + tail for char in insertions),
        )
    ]


def assert_wrapped(result_df, records) -> None:
    """Assert that field names, types and envelopes match the Python reference, and malformed records are dropped."""
    actual_by_id = {
        row.record_id: (
            row.field_names,
            row.field_types,
            plain.compact(plain.parse_json(row.envelope)),
        )
        for row in result_df.collect()
    }
    for row in records:
        value = plain.parse_json(row.msg_value)
        fields = value if isinstance(value, dict) else {}
        if value is plain.MALFORMED:
            assert row.record_id not in actual_by_id, row.msg_value
        else:
            field_names = [
                name.encode(errors="backslashreplace").decode() for name in fields
            ]
            expected = (
                field_names,
                list(map(plain.kind, fields.values())),
                plain.envelope(value),
            )
            assert actual_by_id.get(row.record_id) == expected, row.msg_value


def assert_parsed_like_python(spark, texts) -> None:
    records = [make_record(record_id, text) for record_id, text in enumerate(texts)]
    assert_wrapped(wrap_in_envelopes(make_df(spark, records, RECORDS_SCHEMA)), records)


def assert_unwrapped_like_python(spark, texts) -> None:
    envelopes_df = with_envelope(
        make_df(spark, [(text,) for text in texts], "msg_value string")
    )
    for text, declared_fields, payload in envelopes_df.select(
        "msg_value", "declared", J.to_json_object(F.col("fields"))
    ).collect():
        actual = payload and (
            [(json.loads(key), field_type) for key, field_type in declared_fields],
            plain.compact(plain.parse_json(payload)),
        )
        expected = plain.unwrap_envelope(text)
        assert actual == (expected and (expected[0], plain.compact(expected[1]))), text


def test_edge_cases_match_python_parser(spark):
    assert all(plain.parse_json(text) is plain.MALFORMED for text in MALFORMED_JSON)
    assert_parsed_like_python(spark, VALID_JSON + MALFORMED_JSON)


def test_mutated_documents_match_python_parser(spark):
    documents = [
        make_event(),
        make_event(7, tags=["a", 1], screen={"w": 1.5, "on": True}, none=[]),
        {"a": [{"b": 'c"'}], "d": None},
    ]
    assert_parsed_like_python(
        spark,
        [
            text
            for document in documents
            for text in generate_mutations(compact_json(document), '",:\\ 0]}\n')
        ],
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.lists(_documents, min_size=40, max_size=60))
def test_generated_documents_match_python_parser(spark, texts):
    assert_parsed_like_python(spark, texts)


def test_large_and_wide_events_are_not_truncated(spark):
    wide_event = make_event() | {f"field {i}": i for i in range(1_000)}
    large_events = [
        make_event(intag="x" * 300_000),
        make_event(intag='\\"' * 100_000),
        make_event(tags=list(range(50_000))),
        wide_event,
    ]
    assert_parsed_like_python(
        spark,
        [
            serialize(event)
            for event in large_events
            for serialize in (compact_json, json.dumps)
        ],
    )
    assert_unwrapped_like_python(spark, map(plain.envelope, large_events))


def test_deep_nesting_and_long_keys_parse_regardless_of_whitespace(spark):
    nested_field = '"deep":' + '[{"a":' * 3_000 + "1" + "}]" * 3_000
    event_prefix = compact_json(make_event("7"))[:-1]
    texts = [
        f"{event_prefix},{space}{extra_field}}}"
        for extra_field in (nested_field, f'"{"n" * 60_000}":1')
        for space in ("", " ")
    ]
    mismatched_brackets = f"{event_prefix},{nested_field[:-2]}]}}}}"
    wrapped_df = wrap_in_envelopes(
        make_df(
            spark,
            [
                make_record(record_id, text)
                for record_id, text in enumerate([*texts, mismatched_brackets])
            ],
            RECORDS_SCHEMA,
        )
    )
    unwrapped_df = with_envelope(
        wrapped_df.select(
            "record_id", F.concat(F.lit(" "), "envelope").alias("msg_value")
        )
    )
    actual = unwrapped_df.select(
        "record_id", J.to_json_object(F.col("fields"))
    ).collect()
    assert sorted(actual) == [
        (record_id, text.replace(', "', ',"')) for record_id, text in enumerate(texts)
    ]


def test_parses_strings_over_twenty_million_characters(spark):
    json_col = F.concat(F.lit('{"a":"\\n'), F.expr("repeat('x', int(id))"), F.lit('"}'))
    events_df = with_fields(
        spark.range(20_000_001, 20_000_002).select(json_col.alias("msg_value"))
    )
    assert with_field_values(events_df, ["a"], J.as_text).select(
        F.length("a")
    ).collect() == [(20_000_002,)]


def test_values_preserve_json_type_and_formatting(spark):
    expected = {
        '{"a":"12"}': ("string", "12", "12"),
        '{"a":12}': ("number", "12", "12"),
        '{"a":1.50e1}': ("number", "1.50e1", "1.50e1"),
        '{"a":"\\u0046\\"\\\\"}': ("string", 'F"\\', 'F"\\'),
        '{"a":"\\uD800?"}': ("string", "\\ud800?", "\\ud800?"),
        '{"a":"%41+\\u0001\\n\\\\n\\\\u0041é"}': (
            "string",
            "%41+\x01\n\\n\\u0041é",
            "%41+\x01\n\\n\\u0041é",
        ),
        '{"a":false}': ("boolean", "false", "false"),
        '{"a":null}': ("null", "null", None),
        '{"a":"null"}': ("string", "null", "null"),
        '{"a":"[1]"}': ("string", "[1]", "[1]"),
        '{"a": [1.0, "x y"]}': ("array", "", '[1.0,"x y"]'),
        '{"a": {"z": 1, "a": null}}': ("object", "", '{"z":1,"a":null}'),
        '{"A":1,"b":{"a":2},"c":"\\n\\"a\\"\\t3"}': (None, None, None),
    }

    def parse_field(json_col):
        value = J.get_value_by_name(J.object_fields(json_col), "a")
        return J.bind_once(
            value,
            lambda bound: F.struct(J.kind(bound), J.as_text(bound), J.as_cell(bound)),
        )

    assert evaluate_expression(spark, expected, parse_field) == expected


def test_invalid_utf8_decodes_to_replacement_character(spark):
    expected = {b"\xff broken".hex(): None, b'{"Uid":"a\xff"}'.hex(): "a\ufffd"}

    def extract_uid(hex_col):
        return J.as_text(
            J.get_value_by_name(J.object_fields(F.unhex(hex_col).cast("string")), "Uid")
        )

    assert evaluate_expression(spark, expected, extract_uid) == expected


def test_envelope_serialization(spark):
    (row,) = wrap_in_envelopes(
        make_df(spark, [make_record(1, '{ "b": 1.0, "a": null }')], RECORDS_SCHEMA)
    ).collect()
    assert row.envelope == (
        '{"schema":{"type":"struct","fields":['
        '{"type":"number","optional":true,"field":"b"},{"type":"null","optional":true,"field":"a"}'
        '],"optional":false,"name":"log_data"},"payload":{"b":1.0,"a":null}}'
    )


def test_envelope_round_trip(spark):
    wrapped_df = wrap_in_envelopes(
        make_df(
            spark,
            [make_record(record_id, text) for record_id, text in enumerate(VALID_JSON)],
            RECORDS_SCHEMA,
        )
    )
    unwrapped_df = with_envelope(
        wrapped_df.select("record_id", F.col("envelope").alias("msg_value"))
    )
    for record_id, payload in unwrapped_df.select(
        "record_id", J.to_json_object(F.col("fields"))
    ).collect():
        original = plain.parse_json(VALID_JSON[record_id])
        assert plain.parse_json(payload) == (
            original if isinstance(original, dict) else plain.MALFORMED
        )


def test_envelope_variants_match_python_parser(spark):
    texts = [
        '{"payload":{"a":1},"schema":{"fields":[{"field":"a","type":"int8","more":[1]}]}}',
        '{"schema":7,"payload":[],"schema":{"fields":1,"fields":[]},"payload":{}}',
        '{"schema":{"fields":[{"type":1,"field":"\\u0061","type":"string"}]},"payload":{"a":"x"}}',
        '{"schema":{"fields":[{"field":"a","type":1}]},"payload":{}}',
        '{"schema":{"fields":[{"field":"a"}]},"payload":{}}',
        '{"schema":{"fields":[{"field":"a","type":"string"},null]},"payload":{}}',
        '{"schema":{"fields":[[{"field":"a","type":"string"}]]},"payload":{}}',
        '{"schema":{"fields":{"field":"a","type":"string"}},"payload":{}}',
        '{"schema":{"fields":"[]"},"payload":{}}',
        '{"schema":{"fields":[]},"payload":"{}"}',
        '{"Schema":{"fields":[]},"payload":{}}',
        '[{"schema":{"fields":[]},"payload":{}}]',
        plain.envelope(make_event())[:-1] + ',"payload":{"a":2}}',
        plain.envelope(
            make_event(without=["t"], extra=1),
            [(name, "string") for name in make_event()],
        ),
    ]
    assert_unwrapped_like_python(
        spark,
        texts
        + MALFORMED_JSON
        + generate_mutations(plain.envelope(make_event()), '", }'),
    )
