"""Shared fixtures for the Spark session and test input tables."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.session import build_session
from footfall.sources.schemas import TABLE_SCHEMAS
from tests import samples
from tests.support import (
    START_TIME,
    StreamInputDir,
    make_arrow_table,
    compact_json,
    make_event,
    get_physical_plan,
    make_record,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Inputs are tiny, so more partitions or the optimizing JIT compiler would only add overhead.
    cores = os.environ.get("TEST_CORES", "2")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
        "spark.driver.memory": "4g",
        # Keep the working directory off the Python workers' path to mimic executors without the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a non-UTC zone with a DST transition in the data: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", f"local[{cores}]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the small tables in ``samples`` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **samples.TABLES)


@pytest.fixture(params=["odd", "sf0.01"])
def tables_dir(request) -> str:
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture
def inbox(tmp_path) -> StreamInputDir:
    return StreamInputDir(tmp_path / "inbox")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark configs for one test. Teardown unsets them without restoring prior values."""
    keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            keys.append(key)

    yield apply_settings
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def backlog_dir(tmp_path, configure) -> str:
    """Write topics of about eight splits each (1,200 users, one event per user) and start requests for both jobs."""
    seconds = range(4_000, 5_200)
    records = [
        make_record(second, make_event(str(second), second), second)
        for second in seconds
    ]
    fields = [
        {"type": "string", "optional": True, "field": name} for name in make_event()
    ]
    schema = compact_json(
        {"type": "struct", "fields": fields, "optional": False, "name": "log_data"}
    )
    messages = [
        (
            row.record_id,
            "female-topic",
            row.arrived_at,
            None,
            f'{{"schema":{schema},"payload":{row.msg_value}}}',
        )
        for row in records
    ]
    requests = [
        (1, START_TIME, "/branch/start", "gender", None),
        (2, START_TIME, "/exit/start", None, None),
    ]
    for name, rows in (("web_log_topic", records), ("envelope_topics", messages)):
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
            row_group_size=50,
        )
    configure(
        {
            "spark.footfall.splitBytes": (tmp_path / "web_log_topic.parquet")
            .stat()
            .st_size
            // 8
            + 1
        }
    )
    return write_tables(
        tmp_path, job_requests=requests, landed_rows=(), saved_user_state=()
    )


@pytest.fixture
def dense_dir(tmp_path, configure) -> str:
    """Write highly compressed topics for 600 users and start requests for both jobs.

    Each topic is a single row group that fits in one split but is far larger once decompressed.
    """
    # The long page tag is synthetic and compresses to almost nothing.
    records = [
        make_record(second, make_event(str(second), second, intag="x" * 4_000), second)
        for second in range(4_000, 4_600)
    ]
    schema = compact_json(
        {"fields": [{"type": "string", "field": name} for name in make_event()]}
    )
    messages = [
        (
            row.record_id,
            "female-topic",
            row.arrived_at,
            None,
            f'{{"schema":{schema},"payload":{row.msg_value}}}',
        )
        for row in records
    ]
    requests = [
        (1, START_TIME, "/branch/start", "gender", None),
        (2, START_TIME, "/exit/start", None, None),
    ]
    for name, rows in (("web_log_topic", records), ("envelope_topics", messages)):
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
            compression="zstd",
        )
    configure({"spark.footfall.splitBytes": "64k"})
    return write_tables(
        tmp_path, job_requests=requests, landed_rows=(), saved_user_state=()
    )


@pytest.fixture
def kept_rows(spark, monkeypatch) -> list[int]:
    """Capture the per-partition row counts of every cached DataFrame that is unpersisted during the test."""
    df_class = type(spark.range(0))
    row_counts = []
    original_unpersist = df_class.unpersist

    def count_and_unpersist(df, *args, **kwargs):
        row_counts.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_unpersist(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "unpersist", count_and_unpersist)
    return row_counts
