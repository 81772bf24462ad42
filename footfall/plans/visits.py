"""Queries for session and page navigation analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.merges import SessionTable
from footfall.plans import inputs
from footfall.reports import pages, visits
from footfall.session import new_workspace_path


def exit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events in event time using the idle timeout."""
    return visits.build_sessions(inputs.read_archive(spark, data_dir))


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from weekly loads, where late events may extend, merge or precede stored sessions."""
    table = SessionTable(spark, new_workspace_path(spark, "sessions"))
    table.merge_weekly(inputs.read_archive(spark, data_dir))
    return table.read().withColumns(
        {"loads": F.size("loads"), "last_load": F.array_max("loads").cast("date")}
    )


def inactivity_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle timeouts by session count, session length and how often users return shortly after an exit."""
    return visits.sweep_idle_timeouts(inputs.read_archive(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the gap to the user's next event by event type, to help tune the idle timeout."""
    return visits.estimate_gap_percentiles(inputs.read_archive(spark, data_dir))


def exit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time until users return, by day and last event type."""
    return visits.compute_return_times(inputs.read_archive(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions that ended with a cart but no purchase, and whether the user purchased within a day."""
    return visits.find_abandoned_carts(inputs.read_archive(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion funnel from view to purchase for each gender branch."""
    return visits.compute_funnel(inputs.read_archive(spark, data_dir))


def exit_page_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits, bounces and dwell time per page."""
    return pages.compute_exit_rates(inputs.read_archive(spark, data_dir))


def exit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most common three-page paths that lead to an exit."""
    return pages.exit_paths(inputs.read_archive(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return pages.page_rank(inputs.read_archive(spark, data_dir))


def events_until_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected number of events remaining before exit for a user on each page."""
    return pages.estimate_events_until_exit(inputs.read_archive(spark, data_dir))
