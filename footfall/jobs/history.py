"""Batch jobs that build tables from the event archive. Rerunning a job overwrites its table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.branches import DEFAULT_THRESHOLD, split
from footfall.operators.events import filter_tracked_events
from footfall.operators.exits import DEFAULT_RULE, ExitRule, detect_exits
from footfall.reports.branches import build_user_sketches
from footfall.sinks.parquet import replace_table


def write_branches(
    df: DataFrame,
    conditions: Mapping[str, Column],
    path: str,
    default_branch: str | None = None,
) -> DataFrame:
    """Split ``df`` into branches, write it in one pass partitioned by ``branch``, and return the table."""
    return replace_table(split(df, conditions, default_branch), path, "branch")


def backfill_exits(
    archive_df: DataFrame, path: str, rule: ExitRule = DEFAULT_RULE
) -> DataFrame:
    """Write and return every exit the streaming job would have emitted, partitioned by ``exit_date``."""
    exits_df = detect_exits(
        filter_tracked_events(archive_df, "intag", "total_price"), rule
    )
    dated_exits_df = exits_df.withColumn("exit_date", F.col("exit_at").cast("date"))
    # Rebalance to write few files per date while still splitting skewed dates across tasks.
    return replace_table(
        dated_exits_df.hint("rebalance", "exit_date"), path, "exit_date"
    )


def store_user_sketches(
    archive_df: DataFrame, path: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Write and return one compact user sketch per day and branch."""
    return replace_table(build_user_sketches(archive_df, threshold), path)
