"""Helpers for building small test inputs and comparing results."""

import json
import os
import time
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.schemas import RECORDS_SCHEMA, TABLE_SCHEMAS
from footfall.sources.streams import FolderSource

Record = namedtuple(
    "Record", "record_id partition_id offset_no arrived_at msg_key msg_value"
)
Message = namedtuple("Message", "message_id topic arrived_at msg_key msg_value")
Archived = namedtuple(
    "Archived", "event_id arrived_at t intag evt_time uid gender total_price"
)

# A Monday, aligned with an exit-rule tick.
START_TIME = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "milliseconds")


def compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_event(
    uid: object = "1",
    second: float = 0,
    without: Iterable[str] = (),
    **overrides: object,
) -> dict:
    """Build an event for ``uid`` with an event time ``second`` seconds after ``START_TIME``."""
    defaults = {
        "t": "view",
        "intag": "home",
        "evt_time": format_timestamp(timestamp_at(second)),
        "Uid": uid,
    }
    event = defaults | {"gender": "F", "total_price": "1000"} | overrides
    return {name: value for name, value in event.items() if name not in without}


def make_record(
    record_id: int, value: dict | str | None, second: float = 0, key: str | None = None
) -> Record:
    """Build a record that arrives ``second`` seconds after ``START_TIME``."""
    payload = compact_json(value) if isinstance(value, dict) else value
    return Record(record_id, 0, record_id, timestamp_at(second), key, payload)


def make_archive_row(
    event_id: int, uid: str | None, second: float, lag: float = 0, **overrides: object
) -> Archived:
    """Build an archive row timestamped ``second`` seconds after ``START_TIME`` that arrives ``lag`` seconds later."""
    row = Archived(
        event_id,
        timestamp_at(second + lag),
        "view",
        "home",
        format_timestamp(timestamp_at(second)),
        uid,
        "F",
        "1000",
    )
    return row._replace(**overrides)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a repartitioned DataFrame so that expressions are evaluated in tasks rather than by the optimizer."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str | Path, name: str, row_type: type) -> list:
    return [
        row_type(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_expression(
    spark: SparkSession, texts: Iterable[str | None], expression: Callable
) -> dict:
    """Evaluate ``expression`` on each distinct text and return a mapping from text to result."""
    df = make_df(spark, [(text,) for text in set(texts)], "text string")
    return dict(df.select("text", expression(df["text"]).alias("result")).collect())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches DuckDB's result for ``query`` over ``data_dir``, ignoring row and column order."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected_table = connection.sql(query).to_arrow_table()
    assert sorted(df.columns) == sorted(expected_table.column_names)
    actual = _to_multiset(df.toArrow())
    expected = _to_multiset(expected_table.select(df.columns))
    assert expected, "the tables give this query nothing to find"
    assert {
        "surplus": list(actual - expected)[:5],
        "missing": list(expected - actual)[:5],
    } == {"surplus": [], "missing": []}


def _to_multiset(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def wait_for(condition: Callable[[], object], timeout_seconds: float = 180) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "gave up waiting"
        time.sleep(0.3)


def split_into_batches(rows: Sequence, num_batches: int) -> list[list]:
    """Sort ``rows`` by arrival time, then descending id, and split them between rows with equal arrival times."""
    ordered = sorted(rows, key=lambda row: (row.arrived_at, -row[0]))
    tie_indices = [
        i
        for i in range(1, len(ordered))
        if ordered[i].arrived_at == ordered[i - 1].arrived_at
    ]
    boundaries = [
        tie_indices[len(tie_indices) * batch // num_batches]
        for batch in range(1, num_batches)
    ]
    return [
        ordered[start:end] for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


class StreamInputDir:
    """An input directory that a job reads as a streaming file source."""

    def __init__(self, folder: Path, schema: str = RECORDS_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.source = FolderSource(str(folder), schema)

    def deliver(self, rows: Iterable[Sequence]) -> None:
        """Atomically add one file with a later modification time than all existing files."""
        time.sleep(0.02)
        staging_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(rows, self.source.schema), staging_path)
        staging_path.rename(self.folder / f"{len(os.listdir(self.folder)):04d}.parquet")
        time.sleep(0.02)


class FailingTables:
    """A sink that writes rows to ``tables`` and then raises, simulating a crash before the checkpoint commit."""

    message = "crash staged by the test"

    def __init__(self, tables):
        self.tables = tables

    def land(self, df: DataFrame, load_id: str) -> None:
        self.tables.land(df, load_id)
        raise RuntimeError(self.message)
