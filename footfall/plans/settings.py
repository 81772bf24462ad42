"""Broker and database settings for the built-in queries, read from the Spark session configuration."""

import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from footfall.session import new_workspace_path, get_settings_by_prefix
from footfall.sinks.database import DEFAULT_WRITERS, DatabaseTables, register_database
from footfall.sinks.destination import Destination
from footfall.sinks.tables import TableSink
from footfall.sources.streams import DEFAULT_RECORDS_PER_BATCH, Source
from footfall.streaming.control import JobControl

BROKER_SETTING = "spark.footfall.source.broker"
BROKER_OPTIONS_PREFIX = "spark.footfall.source.option."
RECORDS_PER_BATCH_SETTING = "spark.footfall.source.recordsPerBatch"
FOLDER_SETTING = "spark.footfall.source.folder"
DISORDER_SECONDS_SETTING = "spark.footfall.source.disorderSeconds"
NAMESPACE_SETTING = "spark.footfall.landing.namespace"
WRITERS_SETTING = "spark.footfall.landing.writers"

_POLL_SECONDS = 0.1


def database(spark: SparkSession, **options) -> DatabaseTables:
    """Return the tables of the configured JDBC namespace. In local mode, default to an in-memory Derby database."""
    namespace = spark.conf.get(NAMESPACE_SETTING, None)
    if namespace is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {NAMESPACE_SETTING} to a JDBC catalog and schema that all executors can reach"
            )
        catalog = f"landing_{uuid.uuid4().hex}"
        register_database(spark, catalog, f"jdbc:derby:memory:{catalog};create=true")
        namespace = f"{catalog}.APP"
    return DatabaseTables(
        spark,
        namespace,
        int(spark.conf.get(WRITERS_SETTING, str(DEFAULT_WRITERS))),
        **options,
    )


def disorder_seconds(spark: SparkSession) -> int:
    """Return the maximum allowed lag between source partitions, in seconds."""
    return int(spark.conf.get(DISORDER_SECONDS_SETTING, "0"))


def create_broker_job_control(
    spark: SparkSession, table_sink: TableSink
) -> JobControl | None:
    """Create a controller for jobs that read and write broker topics and land in ``table_sink``; None if no broker."""
    servers = spark.conf.get(BROKER_SETTING, None)
    if servers is None:
        return None
    records_per_batch = int(
        spark.conf.get(RECORDS_PER_BATCH_SETTING, str(DEFAULT_RECORDS_PER_BATCH))
    )
    options = get_settings_by_prefix(spark, BROKER_OPTIONS_PREFIX)
    return JobControl.on_broker(
        spark,
        servers,
        new_workspace_path(spark, "jobs"),
        options,
        table_sink,
        records_per_batch,
    )


def create_folder_job_control(
    spark: SparkSession, source: Source, table_sink: TableSink
) -> JobControl:
    """Create a controller for jobs that read ``source``, write topics to a new workspace and land in ``table_sink``."""
    workspace = new_workspace_path(spark, "jobs")
    destination = replace(Destination.in_folder(spark, workspace), tables=table_sink)
    return JobControl(
        spark, source, destination, f"{workspace}/checkpoints", _POLL_SECONDS
    )
