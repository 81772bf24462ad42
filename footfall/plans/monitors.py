"""Queries that run a streaming monitor over a whole table and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import inputs
from footfall.session import new_workspace_path
from footfall.sinks.topics import FolderTopics
from footfall.streaming.carts import CartFollowUpJob
from footfall.streaming.updates import OutOfOrderEventsJob, ResendFilterJob
from footfall.streaming.windows import (
    ActiveUsersJob,
    BranchWindowsJob,
    BurstUsersJob,
    SessionExitsJob,
)


def _run_archive_monitor(
    spark: SparkSession, data_dir: str, kind: type[inputs.Job], **options
) -> DataFrame:
    """Stream the whole archive through a monitor job and return its output."""
    path = new_workspace_path(spark, kind.name)
    return inputs.run_job(
        spark, data_dir, "web_log_archive", kind, output_path=path, **options
    ).output.read()


def stream_branch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count and value per price branch, plus rejected records, in ten-minute windows."""
    path = new_workspace_path(spark, "branch-totals")
    return inputs.run_job(
        spark, data_dir, "web_log_topic", BranchWindowsJob, output_path=path
    ).output.read()


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per gender branch in sliding event-time windows."""
    return _run_archive_monitor(spark, data_dir, ActiveUsersJob)


def stream_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users who send ten or more events within a calendar minute."""
    return _run_archive_monitor(spark, data_dir, BurstUsersJob)


def stream_exit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each session once it closes in event time, allowing events to arrive up to ten minutes out of order."""
    return _run_archive_monitor(
        spark,
        data_dir,
        SessionExitsJob,
        side_output_path=new_workspace_path(spark, "not-admitted"),
    )


def stream_cart_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart in the upper price branch to the user's next purchase within 30 minutes, if any."""
    return _run_archive_monitor(spark, data_dir, CartFollowUpJob)


def stream_overtaken_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-order events, which arrive after a newer event from the same user."""
    return _run_archive_monitor(spark, data_dir, OutOfOrderEventsJob)


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages that producers resent within ten minutes, and return the deduplicated topic."""
    topics = FolderTopics(spark, new_workspace_path(spark, "cleaned"))
    inputs.run_job(spark, data_dir, "web_log_topic", ResendFilterJob, topics=topics)
    return topics.read().select(
        F.col("message_id").alias("record_id"), "arrived_at", "msg_key", "msg_value"
    )
