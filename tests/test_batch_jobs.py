"""Tests for batch jobs that write tables: partition layout, reruns and failure handling."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from footfall.jobs import history, intake, repairs
from footfall.jobs.merges import SessionTable, UserStateTable
from footfall.jobs.rebuild import EventHistory
from footfall.jobs.retention import PurgedStores, get_active_users, build_erasure_report
from footfall.operators.events import BadRecordError
from footfall.operators.exits import ExitRule
from footfall.sinks.tables import ParquetTables
from footfall.sources.schemas import (
    ARCHIVE_SCHEMA,
    LANDED_ROWS_SCHEMA,
    MESSAGES_SCHEMA,
    RECORDS_SCHEMA,
    SAVED_USERS_SCHEMA,
    TYPED_EVENTS_SCHEMA,
)
from tests import plain, samples
from tests.support import (
    Message,
    timestamp_at,
    make_archive_row,
    make_event,
    make_df,
    make_record,
    collect_rows,
    collect_values,
)

DAY = 86_400


def find_dir_names(path, pattern: str) -> set[str]:
    return {directory.name for directory in path.rglob(pattern)}


def test_published_messages_round_trip(spark, tmp_path):
    events = samples.TABLES["events"]
    intake.publish(make_df(spark, events, TYPED_EVENTS_SCHEMA), str(tmp_path / "topic"))
    messages = [
        json.loads(line)
        for file in tmp_path.glob("topic/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert len(messages) == len(events)
    assert all(list(message) == list(make_event()) for message in messages)
    assert {(message["t"], message["intag"]) for message in messages} == {
        (row[3], row[5]) for row in events
    }


def test_validate_reports_all_reasons_and_raises_in_strict_mode(spark, tmp_path):
    valid_record = make_record(1, make_event(None, evt_time="2024-02-31 00:00:00.000"))
    records_df = make_df(
        spark,
        [
            valid_record,
            make_record(2, make_event(without=["Uid"], evt_time=None)),
            make_record(3, ""),
        ],
        RECORDS_SCHEMA,
    )
    errors_df = intake.validate(records_df, str(tmp_path))
    assert collect_rows(errors_df, "record_id", "reason") == [
        (2, "bad_time"),
        (2, "missing_uid"),
        (3, "malformed"),
    ]
    assert find_dir_names(tmp_path, "reason=*") == {
        "reason=bad_time",
        "reason=missing_uid",
        "reason=malformed",
    }

    with pytest.raises(
        BadRecordError, match=r"record 2 \(partition 0, offset 2\): bad_time"
    ):
        intake.validate(records_df, str(tmp_path), strict=True)
    year_zero_record = make_record(4, make_event(evt_time="0000-01-01 00:00:00.000"))
    assert intake.validate(
        make_df(spark, [valid_record, year_zero_record], RECORDS_SCHEMA),
        str(tmp_path),
        strict=True,
    ).isEmpty()


def test_reingest_overwrites_only_target_date_partition(spark, tmp_path):
    store = intake.EventStore(spark, str(tmp_path))
    initial_records = [
        make_record(1, make_event(qty=2, note="a\tb")),
        make_record(2, None),
        make_record(3, make_event(), DAY),
        make_record(4, None, DAY),
    ]
    store.ingest(make_df(spark, initial_records, RECORDS_SCHEMA))
    store.ingest(
        make_df(
            spark,
            [make_record(5, make_event()), make_record(6, {}, DAY)],
            RECORDS_SCHEMA,
        ),
        day=date(2024, 3, 5),
    )

    stored_rows = collect_rows(store.events(), "record_id", "price", "extras")
    assert stored_rows == [(1, 1_000, {"qty": "2", "note": '"a\\tb"'}), (6, None, {})]
    assert collect_values(store.events([date(2024, 3, 5)]), "record_id") == [6]
    assert collect_values(store.quarantine(), "record_id") == [2]


def test_write_branches_partitions_by_branch(spark, tmp_path):
    conditions = {"007": F.col("id") < 1, "small": F.col("id") < 2}
    assert collect_rows(
        history.write_branches(spark.range(3), conditions, str(tmp_path))
    ) == [(0, "007"), (1, "small")]
    assert find_dir_names(tmp_path, "branch=*") == {"branch=007", "branch=small"}


def test_backfill_partitions_by_date_and_overwrites_on_rerun(spark, tmp_path):
    archive_df = make_df(
        spark,
        [make_archive_row(1, "a", DAY - 200), make_archive_row(2, "a", DAY - 10)],
        ARCHIVE_SCHEMA,
    )
    assert collect_rows(
        history.backfill_exits(archive_df, str(tmp_path)), "event_id", "exit_no"
    ) == [(1, 1), (2, 2)]
    assert find_dir_names(tmp_path, "exit_date=*") == {
        "exit_date=2024-03-04",
        "exit_date=2024-03-05",
    }
    assert collect_rows(
        history.backfill_exits(archive_df, str(tmp_path), ExitRule(600)),
        "event_id",
        "exit_no",
    ) == [(2, 1)]


def test_user_state_upsert_is_idempotent_and_atomic(spark, tmp_path):
    table = UserStateTable(spark, str(tmp_path))
    table.start_from(
        make_df(
            spark, [("kept", "{}", False), ("updated", "{}", False)], SAVED_USERS_SCHEMA
        )
    )
    older_batch = [
        make_record(1, make_event("updated", 9), 1),
        make_record(2, make_event("inserted"), 2),
    ]
    newer_batch = [make_record(3, make_event("updated", 0), 3)]
    for batch in (older_batch, newer_batch, older_batch):
        table.merge(make_df(spark, batch, RECORDS_SCHEMA))
    failing_filter = F.assert_true(F.col("record_id") < 0, "staged failure").isNull()
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.merge(
            make_df(
                spark, [make_record(4, make_event("kept"), 4)], RECORDS_SCHEMA
            ).filter(failing_filter)
        )

    assert collect_rows(table.read()) == [
        ("inserted", older_batch[1].msg_value, True, "inserted"),
        ("kept", "{}", False, "kept"),
        ("updated", newer_batch[0].msg_value, True, "updated"),
    ]


def test_late_events_merge_sessions_or_create_earlier_ones(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            [
                make_archive_row(1, "a", 0),
                make_archive_row(2, "a", 200),
                make_archive_row(3, "a", 290),
            ],
            ARCHIVE_SCHEMA,
        ),
        "first",
    )
    assert collect_values(table.read(), "events") == [1, 2]

    late_df = make_df(
        spark,
        [
            make_archive_row(4, "a", 100),
            make_archive_row(5, "a", 250),
            make_archive_row(6, "a", -101),
        ],
        ARCHIVE_SCHEMA,
    )
    table.merge(late_df, "second")
    table.merge(late_df, "second")
    assert collect_rows(table.read()) == [
        ("a", timestamp_at(-101), timestamp_at(-101), 1, 6, ["second"]),
        ("a", timestamp_at(0), timestamp_at(290), 5, 3, ["first", "second"]),
    ]


def test_session_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path))
    multi_day_rows = [
        make_archive_row(second, "kiosk", second) for second in range(0, 3 * DAY, 100)
    ]
    table.merge(
        make_df(
            spark,
            [
                *multi_day_rows,
                make_archive_row(-1, "a", 5 * DAY - 1),
                make_archive_row(-2, "b", 9 * DAY),
            ],
            ARCHIVE_SCHEMA,
        ),
        "first",
    )
    table.merge(
        make_df(
            spark,
            [
                make_archive_row(-3, "kiosk", 550),
                make_archive_row(-4, "a", 5 * DAY + 99),
            ],
            ARCHIVE_SCHEMA,
        ),
        "second",
    )

    assert collect_rows(table.read(), "uid", "events") == [
        ("a", 2),
        ("b", 1),
        ("kiosk", len(multi_day_rows) + 1),
    ]
    assert find_dir_names(tmp_path, "*-second/date=*") == {
        "date=2024-03-06",
        "date=2024-03-08",
        "date=2024-03-09",
    }


def test_insert_missing_is_idempotent(spark, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    messages_df = make_df(spark, samples.MESSAGES, MESSAGES_SCHEMA)
    tables.land_stacked(
        make_df(spark, samples.LANDED_ROWS, LANDED_ROWS_SCHEMA), "earlier"
    )
    repairs.insert_missing(messages_df, tables)
    repaired_rows = collect_rows(tables.read_stacked())
    assert len(repaired_rows) > len(samples.LANDED_ROWS)
    repairs.insert_missing(messages_df, tables)
    assert collect_rows(tables.read_stacked()) == repaired_rows


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    landed_df = make_df(spark, [("shop", *[None] * 6)] * 3, LANDED_ROWS_SCHEMA)
    original_check = repairs.check_row_counts
    monkeypatch.setattr(
        repairs,
        "check_row_counts",
        lambda source_df, written_df: original_check(
            source_df.union(source_df), written_df
        ),
    )
    with pytest.raises(repairs.RowCountError, match="'shop' is off by -3 rows"):
        repairs.deduplicate_tables(landed_df, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_resplit_price_tables_overwrites_on_rerun(spark, tmp_path):
    landed_df = make_df(
        spark,
        [(table, *[None] * 5, "70") for table in ("above-5-topic", "female-topic")],
        LANDED_ROWS_SCHEMA,
    )
    repairs.resplit_price_tables(landed_df, 10, str(tmp_path))
    resplit_df = repairs.resplit_price_tables(landed_df, 80, str(tmp_path))
    assert collect_rows(resplit_df, "table_name", "old_table", "changed_side") == [
        ("below-80-topic", "above-5-topic", True)
    ]


def test_history_rebuild_accounts_for_all_source_rows(spark, tmp_path):
    event_values = tuple(make_event().values())
    messages = [
        Message(1, "male-topic", timestamp_at(0), None, text)
        for text in (plain.envelope(make_event()), "{}")
    ]
    source_dfs = (
        make_df(spark, [("exit-event-topic", *event_values)] * 2, LANDED_ROWS_SCHEMA),
        make_df(
            spark,
            [
                *messages,
                messages[0]._replace(msg_value=json.dumps({"payload": make_event()})),
            ],
            MESSAGES_SCHEMA,
        ),
        make_df(
            spark,
            [
                make_archive_row(1, "2", DAY),
                make_archive_row(2, None, 0),
                make_archive_row(3, "1", 0, evt_time="soon"),
            ],
            ARCHIVE_SCHEMA,
        ),
        make_df(spark, [make_record(1, make_event(1))], RECORDS_SCHEMA),
    )
    event_history = EventHistory(spark, str(tmp_path))
    event_history.rebuild(*source_dfs)
    event_history.rebuild(*source_dfs)
    event_rows = collect_rows(
        event_history.events(), "uid", "sources", "copies", "was_exit"
    )
    assert event_rows == [
        ("1", ["envelope", "landed", "topic"], 5, True),
        ("2", ["archive"], 1, False),
    ]
    quarantined_rows = collect_rows(
        event_history.quarantine(), "reason", "sources", "copies"
    )
    assert quarantined_rows == [
        ("bad_time", ["archive"], 1),
        ("no_event", ["envelope"], 1),
        ("no_user", ["archive"], 1),
    ]
    assert find_dir_names(tmp_path, "outcome=event/*=*") == {
        "event_date=2024-03-04",
        "event_date=2024-03-05",
    }


def test_inactive_user_purge_is_idempotent_and_atomic(spark, tmp_path):
    rows = [
        make_archive_row(1, "dormant", DAY, lag=-1),
        make_archive_row(2, "late", 0, lag=DAY),
        make_archive_row(3, None, 0),
    ]
    archive_df = make_df(
        spark,
        [*rows, *[make_archive_row(4, "7", 0)] * 2, make_archive_row(5, "waiting", 0)],
        ARCHIVE_SCHEMA,
    )
    saved_users_df = make_df(
        spark, [("waiting", "{}", True), ("dormant", "{}", False)], SAVED_USERS_SCHEMA
    )
    active_users_df = get_active_users(
        archive_df,
        make_df(spark, [make_record(1, make_event(7), DAY)], RECORDS_SCHEMA),
        saved_users_df,
        timestamp_at(DAY),
    )
    stores = PurgedStores(spark, str(tmp_path))
    stores.replace({"archive": archive_df}, active_users_df)
    purged_dfs = {"archive": stores.read("archive")}
    assert collect_rows(build_erasure_report({"archive": archive_df}, purged_dfs)) == [
        ("archive", "archive", 5, 3, 1, 1)
    ]

    stores.replace(purged_dfs, active_users_df)
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        stores.replace(
            {"archive": archive_df.filter(F.raise_error("staged failure").isNull())},
            active_users_df,
        )
    assert collect_values(stores.read("archive"), "event_id") == [2, 3, 4, 4, 5]
