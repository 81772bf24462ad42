"""Queries for exit detection and the latest event per user."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.history import backfill_exits
from footfall.jobs.merges import UserStateTable
from footfall.operators import events
from footfall.operators.exits import (
    IDLE_SECONDS,
    TICK_SECONDS,
    ExitRule,
    get_presence_at,
)
from footfall.operators.runs import refused_calls
from footfall.plans import inputs
from footfall.reports import exits
from footfall.session import new_workspace_path
from footfall.sinks.topics import FolderTopics
from footfall.sources.tables import read_table
from footfall.streaming.exits import ExitJob, SavedUsers, ScheduledExitJob
from footfall.streaming.updates import CHANGELOG_HEADERS_SCHEMA, ChangelogJob
from footfall.streaming.wall_clock import WallClockExitJob


def exit_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the exit job using arrival time, then land and return the exits."""
    job = inputs.run_topic_job(spark, data_dir, ExitJob)
    return job.destination.exits.read().drop("request_id")


def exit_wall_clock_job(
    spark: SparkSession,
    data_dir: str,
    idle_ticks: int = 1,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Run the exit job in wall-clock time over the topic and ``idle_ticks`` more empty ticks, and return the exits."""
    source = inputs.create_replay_source(spark, data_dir, "web_log_topic", ending=False)
    options = {
        "destination": inputs.create_scratch_destination(spark),
        "rule": ExitRule(tick_seconds=tick_seconds),
    }
    with WallClockExitJob(
        spark, source, new_workspace_path(spark, "checkpoint"), **options
    ).start() as job:
        job.catch_up(idle_ticks)
    return job.destination.exits.read().select(
        "record_id", "uid", "event_time", "msg_value"
    )


def exit_start_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect exits according to the logged start and stop requests, and write a report of rejected requests."""
    requests_df = inputs.read_requests(spark, data_dir)
    refused_calls(requests_df).filter(F.col("job") == "exit").write.parquet(
        new_workspace_path(spark, "refused-calls")
    )
    job = inputs.run_topic_job(spark, data_dir, ScheduledExitJob, requests=requests_df)
    return job.destination.exits.read().select(
        "record_id", "request_id", "uid", "exit_at"
    )


def exit_forgotten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending users whose state was lost when the exit job was stopped or replaced."""
    return exits.find_users_pending_at_stop(
        inputs.read_records(spark, data_dir), inputs.read_requests(spark, data_dir)
    )


def exit_resume(
    spark: SparkSession, data_dir: str, resume_at: datetime = datetime(2024, 3, 4)
) -> DataFrame:
    """Resume exit detection from saved user state. Pending users exit on timeout unless a new event arrives first."""
    saved_state = SavedUsers(read_table(spark, data_dir, "saved_user_state"), resume_at)
    job = inputs.run_topic_job(spark, data_dir, ExitJob, saved=saved_state)
    return job.destination.exits.read().select(
        "uid", "exit_at", "event_time", "record_id"
    )


def exit_history(
    spark: SparkSession,
    data_dir: str,
    idle_seconds: int = IDLE_SECONDS,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Backfill the exit table with every exit the streaming job would have emitted for the archived events."""
    rule = ExitRule(idle_seconds, tick_seconds)
    exits_df = backfill_exits(
        inputs.read_archive(spark, data_dir),
        new_workspace_path(spark, "exit-history"),
        rule,
    )
    return exits_df.select(
        "event_id", "uid", "event_time", "exit_at", "exit_no", "intag", "total_price"
    )


def exit_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 2, 24, 21),
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Return a point-in-time snapshot of which users had exited and which were still active."""
    presence_df = get_presence_at(
        events.filter_tracked_events(inputs.read_archive(spark, data_dir)),
        as_of,
        idle_seconds,
    )
    return presence_df.select("uid", "event_id", "event_time", "idle_seconds", "exited")


def premature_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users reported as exited only because a late or unparseable event overwrote a recent one."""
    return exits.find_premature_exits(inputs.read_archive(spark, data_dir))


def tracked_users_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, exits and tracked users at each tick of the exit job."""
    return exits.count_users_per_tick(inputs.read_archive(spark, data_dir))


def exits_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of exits by price and gender branch."""
    return exits.count_exits_by_branch(inputs.read_archive(spark, data_dir))


def latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each user, by arrival order."""
    return events.get_latest_per_user(inputs.read_records(spark, data_dir))


def user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a changelog of the latest event per user, where each update references the event it replaces."""
    topics = FolderTopics(spark, new_workspace_path(spark, "changelog"))
    inputs.run_job(spark, data_dir, "web_log_topic", ChangelogJob, topics=topics)
    updates_df = topics.read(headers=CHANGELOG_HEADERS_SCHEMA).withColumnsRenamed(
        {"message_id": "record_id", "msg_key": "uid"}
    )
    return updates_df.select(
        "record_id", "uid", "version", "replaced_record_id", "changed"
    )


def user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's records into a copy of the saved user state."""
    state_table = UserStateTable(spark, new_workspace_path(spark, "user-state"))
    state_table.start_from(read_table(spark, data_dir, "saved_user_state"))
    state_table.merge(inputs.read_records(spark, data_dir))
    return state_table.read()
