"""Small sample tables that are far dirtier than real data. All values, including malformed text, are synthetic.

The data is skewed: one user sends a third of the events. It includes tied timestamps, gaps and delays
at every boundary value, duplicate rows and unordered ids.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests import plain
from tests.support import (
    START_TIME,
    Archived,
    Message,
    Record,
    timestamp_at,
    compact_json,
    make_event,
    format_timestamp,
)

HOT_USER = "700"

_USERS = [HOT_USER] * 5 + ["1", "01", " 1", "a", "A", "", "null", "2", "3", "사용자"]
_PAGES = [
    "home",
    "home",
    "shoes",
    "hats",
    "Home",
    'say "hi"',
    "a\\b",
    "é",
    "e\u0301",
    "\U0001f6d2",
    "\uffee",
    "",
]
_EVENT_TYPES = ["view", "click", "cart", "purchase"] * 4 + ["search", "VIEW", ""]
_EVENT_GAPS = [
    0,
    0,
    0.001,
    1,
    1,
    2,
    3,
    5,
    20,
    30.999,
    31,
    50,
    60,
    100,
    100.999,
    101,
    101.001,
    200,
    600,
    1_800,
]
_ARRIVAL_DELAYS = [0] * 8 + [
    0.000_4,
    0.25,
    1,
    49,
    101,
    600,
    600.001,
    86_400,
    700_000,
    -0.001,
    -300,
]
_PRICES = ["1000", "9999", "49999", "50000", "80000", "150000", "200000", "200001"]
_DIRTY_VALUES = {
    "t": [None],
    "intag": [None],
    "evt_time": [
        None,
        "",
        17,
        "2024-02-30 10:00:00.000",
        "2024-03-04 00:00:00",
        "2024-03-04T00:00:00.000",
    ],
    "Uid": [None, 1, True, ["1"], {"Uid": "2"}],
    "gender": [None, "f", " F", "Ｆ", ["F"], ""],
    "total_price": [
        None,
        True,
        60_000,
        "",
        " 50000\t",
        "49999.9",
        "5e4",
        "-3",
        "50,000",
        "NaN",
        "9" * 25,
        [1],
    ],
}
_EXTRA_FIELDS = {
    "qty": [1, 2, "3"],
    "scroll": [0.5, None],
    "logged_in": [True, False],
    "trace": [None],
    "tags": [[], ["a", "b"]],
    "screen": [{"w": 1, "inner": {"gender": "M"}}],
    "uid": ["look-alike"],
    'a.b "c"': ["x"],
}
_INVALID_PAYLOADS = [
    None,
    "",
    "{",
    "{}",
    "[1]",
    "null",
    '"text"',
    "7",
    "{'Uid':'1'}",
    '{"Uid":"1",}',
    '{"Uid":"1"} x',
]
_TOPICS = [
    "above-50000-topic",
    "below-50000-topic",
    "above--5-topic",
    "female-topic",
    "exit-event-topic",
    "a/b=c",
]


def _generate_events(
    seed: int, days: list[datetime]
) -> list[tuple[int, datetime, dict]]:
    """Generate (id, arrival time, fields) tuples for events in visits that start around each of ``days``."""
    rng, events = Random(seed), []
    for _ in range(100):
        uid = rng.choice(_USERS)
        gender = rng.choice("FFMMU")
        event_time = rng.choice(days) + timedelta(seconds=50 * rng.randrange(-20, 200))
        gaps, num_events = (
            (_EVENT_GAPS[:6], 24)
            if rng.random() < 0.06
            else (_EVENT_GAPS, rng.randint(1, 12))
        )
        for _ in range(num_events):
            event_time += timedelta(seconds=rng.choice(gaps))
            fields = make_event(
                uid,
                t=rng.choice(_EVENT_TYPES),
                intag=rng.choice(_PAGES),
                evt_time=format_timestamp(event_time),
            )
            fields |= {"gender": gender, "total_price": rng.choice(_PRICES)}
            fields |= {
                name: rng.choice(values)
                for name, values in (_DIRTY_VALUES | _EXTRA_FIELDS).items()
                if rng.random() < 0.06
            }
            fields = {
                name: value for name, value in fields.items() if rng.random() > 0.01
            }
            events.append(
                (event_time + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS)), fields)
            )
    return [
        (event_id, *event)
        for event_id, event in zip(rng.sample(range(10_000), len(events)), events)
    ]


def _to_column_values(fields: dict) -> list[str | None]:
    values = (fields.get(name) for name in _DIRTY_VALUES)
    return [
        value if value is None or isinstance(value, str) else compact_json(value)
        for value in values
    ]


def _generate_records() -> list[Record]:
    rng, rows = Random(1), []
    for event_id, arrived_at, fields in _generate_events(
        1, [START_TIME + timedelta(days=day) for day in (0, 3, 4, 6)]
    ):
        base_json = compact_json(fields)
        edge_cases = [
            json.dumps(fields, indent=1),
            '{"Uid":"overridden",' + base_json[1:],
            rng.choice(_INVALID_PAYLOADS),
        ]
        payload = rng.choice([base_json] * 17 + edge_cases)
        resend_delays = rng.choice(
            [[]] * 25 + [[0], [600], [600.001], [500, 1_000, 1_700]]
        )
        for attempt, delay in enumerate([0, *resend_delays]):
            partition_and_offset = (
                len(rows) % 3,
                len(rows) // 3 + len(rows) // 90 * 20_000 - 50,
            )
            key = rng.choice([None, None, "key"])
            rows.append(
                Record(
                    event_id + attempt * 10_000,
                    *partition_and_offset,
                    arrived_at + timedelta(seconds=delay),
                    key,
                    payload,
                )
            )
    return rows


def _generate_archive() -> list[Archived]:
    days = [datetime(2024, 2, day) for day in (5, 12, 13, 26)] + [
        datetime(2024, 2, 24, 20)
    ]
    rows = [
        Archived(event_id, arrived_at, *_to_column_values(fields))
        for event_id, arrived_at, fields in _generate_events(2, days)
    ]
    return rows + rows[::9] + rows[:1] * 30


def _generate_messages_and_landed_rows() -> tuple[list[Message], list[tuple]]:
    rng, messages, landed_rows = Random(3), [], []
    for event_id, arrived_at, fields in _generate_events(
        3, [datetime(2024, 1, 29), datetime(2024, 1, 31)]
    )[::2]:
        base_json = plain.envelope(fields)
        topic = rng.choice(_TOPICS)
        edge_cases = [
            json.dumps(json.loads(base_json), indent=1, sort_keys=True),
            plain.envelope(
                fields, [("Uid", "boolean"), ("absent", "string"), ("UID", "string")]
            ),
            plain.envelope(
                fields, [("t", "int32"), ("t", "string"), ("total_price", "number")]
            ),
            plain.envelope(fields, []),
            rng.choice(
                [
                    base_json[:-1],
                    compact_json(fields),
                    plain.envelope([1]),
                    *_INVALID_PAYLOADS,
                ]
            ),
        ]
        messages.append(
            Message(
                event_id,
                topic,
                arrived_at,
                rng.choice(_USERS),
                rng.choice([base_json] * 12 + edge_cases),
            )
        )
        if topic != "female-topic":
            landed_rows += [
                (
                    rng.choice([topic] * 5 + ["Above-1-topic"]),
                    *_to_column_values(fields),
                )
            ] * rng.choice([0, 1, 1, 3])
    return messages + messages[::7], landed_rows + [("below-+7-topic", *[None] * 6)] * 2


def _generate_requests(records: list[Record]) -> list[tuple]:
    """Generate job requests at exact record arrival times, with some pairs sharing a timestamp."""
    requests = [
        ("/branch/stop", None, None),
        ("/exit/start", None, None),
        ("/branch/start", "price", "+050000"),
        ("/branch/start", "gender", "7"),
        ("/exit/start", None, None),
        ("/branch/start", "price", " 5"),
        ("/exit/stop", None, None),
        ("/exit/stop", None, None),
        ("/branch/start", "Gender", None),
        ("/branch/start", "price", "-3"),
        ("/branch/pause", None, None),
        ("/exit/start", None, None),
        ("/branch/stop", None, None),
        ("/branch/start", "price", str(2**63)),
        ("/branch/start", None, None),
        ("/branch/start", "gender", None),
    ]
    timestamps = sorted(row.arrived_at for row in records)[
        20 :: len(records) // len(requests)
    ]
    return [
        (request_id, timestamps[request_id * 4 // 5], *request)
        for request_id, request in enumerate(requests)
    ]


def _generate_repair_attempts(records: list[Record]) -> list[tuple]:
    """Generate repair attempts for most invalid records, some valid ones and an unknown id.

    Many attempts share a timestamp, and some are still invalid.
    """
    rng = Random(4)
    record_ids = [
        row.record_id
        for row in records
        if rng.random() < (0.05 if "price" in (row.msg_value or "") else 0.8)
    ]
    payloads = [row.msg_value for row in records[:30]] + _INVALID_PAYLOADS * 2
    attempts = [
        record_id
        for record_id in [*record_ids, -1]
        for _ in range(rng.choice([1, 1, 2, 6]))
    ]
    rng.shuffle(attempts)
    return [
        (repair_id, record_id, timestamp_at(rng.randrange(3)), rng.choice(payloads))
        for repair_id, record_id in enumerate(attempts)
    ]


RECORDS = _generate_records()
ARCHIVE = _generate_archive()
MESSAGES, LANDED_ROWS = _generate_messages_and_landed_rows()

TABLES = {
    "web_log_topic": RECORDS,
    "web_log_archive": ARCHIVE,
    "envelope_topics": MESSAGES,
    "landed_rows": LANDED_ROWS,
    "job_requests": _generate_requests(RECORDS),
    "record_repairs": _generate_repair_attempts(RECORDS),
    "saved_user_state": [
        (HOT_USER, compact_json(make_event(HOT_USER, 86_400)), True),
        ("1", compact_json(make_event("someone else", -30)), True),
        ("2", compact_json(make_event("2", -500)), False),
        ("due", compact_json(make_event("due", -101)), True),
        ("nearly due", compact_json(make_event("nearly due", -100.999)), True),
        ("timeless", "{}", True),
        ("broken", "not JSON", True),
    ],
    "sink_connectors": [
        ("prices", r"(above|below)-\d+-topic"),
        ("above", "above-.*"),
        ("part of a name", "male-topic"),
        ("either", "female|exit-event-topic"),
        ("quoted", r"\Qfemale-topic"),
        ("upper case", "FEMALE-TOPIC"),
        ("unbalanced", "a)(b"),
    ],
    "events": [
        (1, timestamp_at(0.123_999), 3, "click", 12.3456, '{"k": 1}'),
        (1, timestamp_at(0.123_999), 3, "click", 12.3456, '{"k": 1}'),
        (2, datetime(2024, 3, 10, 2, 30), -1, "tab\t\x1f/é\\", -0.0005, ""),
        (3, None, None, None, None, None),
        (4, datetime(1969, 12, 31, 23, 59, 59, 999_999), 4, "view", float("nan"), "x"),
        (5, timestamp_at(0.1), -(2**63), "view", 1e16, "x"),
    ],
}
