"""Readers for the queries' input tables, and helpers for running a streaming job over a whole table."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import HadoopPath
from footfall.operators.frames import spread
from footfall.session import new_workspace_path
from footfall.sinks.destination import Destination
from footfall.sources.streams import FolderSource
from footfall.sources.tables import read_table, table_path, create_table_source
from footfall.streaming.job import ClockedJob, StreamJob
from footfall.streaming.replay import with_end_marker, write_in_arrival_order

Job = TypeVar("Job", bound=StreamJob)

BATCH_BYTES_SETTING = "spark.footfall.batchBytes"

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input topic, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, data_dir, "web_log_topic"), "record_id")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enveloped output topics of earlier runs, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, data_dir, "envelope_topics"), "message_id")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events as unvalidated string columns, including duplicates."""
    return read_table(spark, data_dir, "web_log_archive")


def read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the rows currently in the sink tables."""
    return read_table(spark, data_dir, "landed_rows")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of job start and stop requests."""
    return read_table(spark, data_dir, "job_requests")


def read_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered sink connectors and their topic patterns."""
    return read_table(spark, data_dir, "sink_connectors")


def create_scratch_destination(spark: SparkSession) -> Destination:
    """Create a destination with its topics, tables and quarantine in a new workspace."""
    return Destination.in_folder(spark, new_workspace_path(spark, "destination"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes: ``spark.footfall.batchBytes``, or 128 MiB per core by default."""
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or default)


def create_replay_source(
    spark: SparkSession, data_dir: str, table: str, ending: bool
) -> FolderSource:
    """Copy ``table`` for replay in bounded micro-batches in arrival order, adding an end marker if ``ending``."""
    df = read_table(spark, data_dir, table)
    df = with_end_marker(df) if ending else df
    replay_dir = HadoopPath(spark, new_workspace_path(spark, "replay"))
    table_bytes = HadoopPath(spark, table_path(data_dir, table)).size()
    write_in_arrival_order(df, replay_dir, table_bytes, get_batch_bytes(spark))
    return FolderSource(
        replay_dir.path, df.schema.toDDL(), bytes_per_batch=get_batch_bytes(spark)
    )


def run_job(
    spark: SparkSession, data_dir: str, table: str, kind: type[Job], **options
) -> Job:
    """Run a new streaming job over all of ``table`` in bounded micro-batches, and return the finished job."""
    if issubclass(kind, ClockedJob):
        source = create_replay_source(spark, data_dir, table, ending=True)
    else:
        source = create_table_source(data_dir, table, get_batch_bytes(spark))
    return kind(
        spark, source, new_workspace_path(spark, "checkpoint"), **options
    ).drain()


def run_topic_job(
    spark: SparkSession, data_dir: str, kind: type[Job], **options
) -> Job:
    """Run a branch or exit job over the input topic with ``run_job``, writing to a scratch destination."""
    return run_job(
        spark,
        data_dir,
        "web_log_topic",
        kind,
        destination=create_scratch_destination(spark),
        **options
    )
