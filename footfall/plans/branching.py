"""Queries for routing the stream into branches by price and gender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.prices import lenient_long
from footfall.jobs.history import write_branches, store_user_sketches
from footfall.jobs.replays import QuarantineReplay
from footfall.operators.branches import DEFAULT_THRESHOLD, BranchRule
from footfall.operators.events import with_event_columns
from footfall.operators.landing import with_envelope
from footfall.operators.runs import refused_calls
from footfall.plans import inputs
from footfall.reports import branches
from footfall.session import new_workspace_path
from footfall.sources.schemas import EVENT_COLUMNS
from footfall.sources.tables import read_table
from footfall.streaming.branching import BranchJob, GapBackfillJob, ScheduledBranchJob


def _run_branch_job(spark: SparkSession, data_dir: str, rule: BranchRule) -> DataFrame:
    job = inputs.run_topic_job(spark, data_dir, BranchJob, rule=rule)
    return with_event_columns(with_envelope(job.destination.topics.read())).select(
        F.col("message_id").alias("record_id"), "topic", "msg_key", *EVENT_COLUMNS
    )


def _run_by_requests(
    spark: SparkSession, data_dir: str, kind: type[ScheduledBranchJob]
) -> DataFrame:
    job = inputs.run_topic_job(
        spark, data_dir, kind, requests=inputs.read_requests(spark, data_dir)
    )
    messages_df = job.destination.topics.read(headers="request_id bigint")
    return messages_df.select(
        F.col("message_id").alias("record_id"), "request_id", "topic"
    )


def branch_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the price split at 50000, land both branches, and return the published messages."""
    return _run_branch_job(spark, data_dir, BranchRule.by_price(DEFAULT_THRESHOLD))


def branch_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the gender split, land both branches, and return the published messages."""
    return _run_branch_job(spark, data_dir, BranchRule.by_gender())


def branch_start_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records according to the logged start and stop requests, and write a report of rejected requests."""
    rejected_df = refused_calls(inputs.read_requests(spark, data_dir)).filter(
        F.col("job") == "branch"
    )
    rejected_df.write.parquet(new_workspace_path(spark, "refused-calls"))
    return _run_by_requests(spark, data_dir, ScheduledBranchJob)


def branch_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the records that arrived while the branch job was stopped, using the previously active rule."""
    return _run_by_requests(spark, data_dir, GapBackfillJob)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay repaired records from the price job's quarantine to their branches once, and return the replay status."""
    destination = inputs.create_scratch_destination(spark)
    rule = BranchRule.by_price(DEFAULT_THRESHOLD)
    destination.set_aside(
        rule.route(inputs.read_records(spark, data_dir)), rule.job_name, "topic"
    )
    replay = QuarantineReplay(
        spark, new_workspace_path(spark, "replays"), destination, rule
    )
    repairs_df = read_table(spark, data_dir, "record_repairs")
    replay.run(repairs_df)
    return replay.status(repairs_df)


def job_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every job run with its active period, its sinks and the number of records that arrived during the run."""
    return branches.build_run_history(
        inputs.read_requests(spark, data_dir),
        read_table(spark, data_dir, "web_log_topic"),
    )


def job_missed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's downtime intervals and the records missed in them, giving the ranges to backfill."""
    return branches.count_missed_records(
        inputs.read_requests(spark, data_dir),
        read_table(spark, data_dir, "web_log_topic"),
    )


def branch_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per day that the price and gender jobs would route, drop and quarantine, without writing."""
    rules = [BranchRule.by_price(DEFAULT_THRESHOLD), BranchRule.by_gender()]
    return branches.count_rule_outcomes(inputs.read_records(spark, data_dir), rules)


def split_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived events by the first of five conditions they match, writing one directory per branch."""
    price = lenient_long(F.col("total_price"))
    gender = F.col("gender")
    conditions = {
        "checkout": F.col("t") == "purchase",
        "premium": price >= 150_000,
        "female_mid": (gender == "F") & (price >= 50_000),
        "male": gender == "M",
        "budget": price < 10_000,
    }
    routed_df = write_branches(
        inputs.read_archive(spark, data_dir),
        conditions,
        new_workspace_path(spark, "split"),
        "unmatched",
    )
    return routed_df.select("event_id", "branch", "uid", "total_price")


def price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and users each branch would receive at every candidate price threshold."""
    return branches.sweep_thresholds(inputs.read_archive(spark, data_dir))


def branch_cross_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily cube of price and gender branches, with all subtotals and the rows each split would drop."""
    return branches.build_branch_cube(inputs.read_archive(spark, data_dir))


def approx_branch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and branch, and estimate daily and weekly distinct users from the stored sketches."""
    sketches_df = store_user_sketches(
        inputs.read_archive(spark, data_dir), new_workspace_path(spark, "sketches")
    )
    return branches.estimate_rolling_users(sketches_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per gender branch, to help choose a threshold for a target branch size."""
    return branches.estimate_price_percentiles(inputs.read_archive(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by the price branch of each user's first event."""
    return branches.compute_weekly_retention(inputs.read_archive(spark, data_dir))
