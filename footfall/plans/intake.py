"""Queries for event ingestion and data quality checks on the input topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.intake import EventStore, publish, validate
from footfall.plans import inputs
from footfall.reports import intake
from footfall.session import new_workspace_path
from footfall.sources.tables import read_table


def web_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the typed event table to web-log messages and write them as JSON Lines."""
    return publish(
        read_table(spark, data_dir, "events"),
        new_workspace_path(spark, "web-log-topic"),
    )


def web_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic into a typed table partitioned by arrival date, quarantining invalid records."""
    store = EventStore(spark, new_workspace_path(spark, "ingest"))
    store.ingest(inputs.read_records(spark, data_dir))
    return (
        store.events()
        .withColumn("extra_fields", F.map_keys("extras"))
        .drop("arrived_at", "extras")
    )


def record_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine records that would crash a job or corrupt its results, with every reason, for repair and replay."""
    quarantine_df = validate(
        inputs.read_records(spark, data_dir),
        new_workspace_path(spark, "quarantine"),
        strict,
    )
    return quarantine_df.select(
        "record_id", "reason", "partition_id", "offset_no", "msg_value"
    )


def price_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of lenient price coercion per day."""
    return intake.audit_price_coercion(inputs.read_records(spark, data_dir))


def event_time_zoned(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Convert timezone-naive event times to instants in ``zone`` and back, across DST transitions."""
    return intake.localize_event_times(inputs.read_records(spark, data_dir), zone)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the stream, with its frequency and first occurrence."""
    return intake.profile_fields(inputs.read_records(spark, data_dir))


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by listing each day's distinct envelope schemas and flagging their first appearance."""
    return intake.track_schema_versions(inputs.read_records(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 0.5% of all events."""
    return intake.find_heavy_users(inputs.read_records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges to check that the copy of the topic is complete."""
    return intake.find_offset_gaps(read_table(spark, data_dir, "web_log_topic"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily arrival lag, and count the events that are stale on arrival or affected by clock skew."""
    return intake.profile_arrival_lag(inputs.read_archive(spark, data_dir))
