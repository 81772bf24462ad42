"""Row-by-row Python reference implementations of the library's rules, used to verify the Spark code."""

import calendar
import json
import re
from collections import defaultdict, deque, namedtuple
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1)
MALFORMED = object()

Arrival = namedtuple("Arrival", "arrived_at id uid time")


class Number(str):
    """A JSON number that preserves its source text."""


def parse_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MALFORMED


def kind(value: object) -> str:
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def compact(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(member)}" for name, member in value.items()
            )
            + "}"
        )
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value: object) -> str:
    if isinstance(value, list | dict):
        return ""
    return value if isinstance(value, str) else compact(value)


def envelope(payload: object, declared: Iterable[tuple[str, str]] | None = None) -> str:
    """Wrap ``payload`` in a JSON envelope. By default, the schema declares every field with its JSON type."""
    if declared is None:
        declared = (
            [(name, kind(value)) for name, value in payload.items()]
            if isinstance(payload, dict)
            else []
        )
    fields = [
        {"type": field_type, "optional": True, "field": name}
        for name, field_type in declared
    ]
    schema = {"type": "struct", "fields": fields, "optional": False, "name": "log_data"}
    return compact({"schema": schema, "payload": payload})


def unwrap_envelope(text: str | None) -> tuple[list[tuple[str, str]], dict] | None:
    """Return an envelope's declared (name, type) pairs and payload, or None if it is malformed."""
    match parse_json(text):
        case {"schema": {"fields": list(entries)}, "payload": dict(payload)}:
            declared = [
                (entry.get("field"), entry.get("type"))
                for entry in entries
                if isinstance(entry, dict)
            ]
            if len(declared) == len(entries) and all(
                kind(part) == "string" for pair in declared for part in pair
            ):
                return declared, payload
    return None


def parse_price(text: str | None) -> int | None:
    if text is None:
        return None
    text = text.strip(" \t\n\v\f\r")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return 0
    return int(max(min(Decimal(text), 2**63 - 1), -(2**63)))


def parse_timestamp(text: str | None, clamp: bool = False) -> datetime | None:
    parts = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)\.(\d{3})", text or "", re.ASCII
    )
    if not parts:
        return None
    year, month, day, hour, minute, second, millisecond = map(int, parts.groups())
    try:
        if clamp and day <= 31:
            day = min(day, calendar.monthrange(year, month)[1])
        return datetime(year, month, day, hour, minute, second, millisecond * 1_000)
    except ValueError:
        return None


def get_tracked_arrivals(records: Iterable) -> list[Arrival]:
    """Return an ``Arrival`` for each record that the exit job tracks."""
    arrivals = []
    for row in records:
        match parse_json(row.msg_value):
            case {"Uid": uid, "evt_time": text}:
                event_time = parse_timestamp(as_text(text), clamp=True) or EPOCH
                arrivals.append(
                    Arrival(row.arrived_at, row.record_id, as_text(uid), event_time)
                )
    return arrivals


def exits(
    events: Iterable[Arrival], idle_seconds: int = 100, tick_seconds: int = 50
) -> list[tuple[int, datetime]]:
    """Return the record id and tick of every exit event by scanning a per-user state store at each tick."""
    pending = deque(sorted(events))
    state_store = {}
    emitted = []
    interval = timedelta(seconds=tick_seconds)
    tick = EPOCH
    while pending or state_store:
        tick = (
            tick + interval
            if state_store
            else pending[0].arrived_at + (EPOCH - pending[0].arrived_at) % interval
        )
        while pending and pending[0].arrived_at <= tick:
            event = pending.popleft()
            state_store[event.uid] = event
        for latest in list(state_store.values()):
            if (tick - latest.time) // timedelta(seconds=1) > idle_seconds:
                emitted.append((state_store.pop(latest.uid).id, tick))
    return sorted(emitted)


def get_user_histories(archive: Iterable) -> list[list]:
    """Return each user's deduplicated events with valid timestamps, sorted by event time and id."""
    events_by_user = defaultdict(list)
    for row in set(archive):
        if row.uid is not None and parse_timestamp(row.evt_time):
            events_by_user[row.uid].append(row)
    return [
        sorted(rows, key=lambda row: (row.evt_time, row.event_id))
        for rows in events_by_user.values()
    ]


def gap_ms(earlier, later) -> int:
    return (
        parse_timestamp(later.evt_time) - parse_timestamp(earlier.evt_time)
    ) // timedelta(milliseconds=1)


def sessionize(archive: Iterable, idle_seconds: int = 100) -> list[list]:
    sessions = []
    for history in get_user_histories(archive):
        for previous, row in zip([None, *history], history):
            if previous is None or gap_ms(previous, row) // 1_000 > idle_seconds:
                sessions.append([])
            sessions[-1].append(row)
    return sessions
