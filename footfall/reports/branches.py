"""Reports on traffic distribution across the price and gender splits, and on the records each job run received."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.prices import HIGHEST_PRICE, PRICE_STEP, price_in_range_or_zero
from footfall.functions.times import floor_div, get_week_start
from footfall.operators.branches import (
    DEFAULT_THRESHOLD,
    BranchRule,
    gender_branch,
    price_branch,
    with_routing_columns,
)
from footfall.operators.events import (
    deduplicate_events,
    missing_reason,
    with_price,
    with_rejection_reason,
)
from footfall.operators.quantiles import approx_percentiles
from footfall.operators.runs import during_runs, job_runs, pauses, sink_names
from footfall.session import materialize

# 2^14 registers: at most 8 KiB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_rule_outcomes(records: DataFrame, rules: Sequence[BranchRule]) -> DataFrame:
    """Dry-run ``rules`` in one scan, counting records per day and rule by topic, quarantine reason or ``dropped``."""

    def build_outcome_struct(rule: BranchRule) -> Column:
        outcome = F.coalesce(
            "reason", *map(missing_reason, rule.needed), rule.topic, F.lit("dropped")
        )
        return F.struct(F.lit(rule.name).alias("rule"), outcome.alias("outcome"))

    return (
        with_routing_columns(with_rejection_reason(records, ()))
        .select(
            F.col("arrived_at").cast("date").alias("arrival_date"),
            F.inline(F.array(*map(build_outcome_struct, rules))),
        )
        .groupBy("arrival_date", "rule", "outcome")
        .agg(F.count("*").alias("records"))
    )


def sweep_thresholds(
    archive: DataFrame, step: int = PRICE_STEP, highest: int = HIGHEST_PRICE
) -> DataFrame:
    """Count events and users per price branch, using each multiple of ``step`` up to ``highest`` as the threshold.

    To avoid a cross join with the thresholds, each event gets a *level*: the number of thresholds its price meets.
    A user counts as above up to their maximum level and as below past their minimum. Cumulative sums give the totals.
    """
    num_levels = highest // step
    level = floor_div(
        F.least(F.greatest("price", F.lit(0)), F.lit(highest)), step
    ).alias("level")
    events = deduplicate_events(
        with_price(archive.filter(F.col("total_price").isNotNull())), "uid", level
    )
    user_levels = (
        events.filter(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.min("level").alias("lowest"), F.max("level").alias("highest"))
    )
    tagged_levels = (
        events.select(F.lit("event").alias("mark"), "level")
        .union(user_levels.unpivot([], ["lowest", "highest"], "mark", "level"))
        .union(
            archive.sparkSession.range(1, num_levels + 1, numPartitions=1).select(
                F.lit("threshold"), "id"
            )
        )
    )
    count_exprs = (
        F.count_if(F.col("mark") == tag).alias(tag)
        for tag in ("event", "lowest", "highest")
    )
    # One row per level, so the two unpartitioned windows below stay small regardless of input size.
    histogram = tagged_levels.groupBy("level").agg(*count_exprs)
    above_window = Window.orderBy("level").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_window = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    return histogram.select(
        (F.col("level") * step).alias("threshold"),
        F.sum("event").over(above_window).alias("above_events"),
        F.coalesce(F.sum("event").over(below_window), F.lit(0)).alias("below_events"),
        F.sum("highest").over(above_window).alias("above_users"),
        F.coalesce(F.sum("lowest").over(below_window), F.lit(0)).alias("below_users"),
        F.sum(F.col("highest") - F.col("lowest"))
        .over(above_window)
        .alias("both_users"),
    ).filter(F.col("threshold") > 0)


def build_branch_cube(
    archive: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate events, users and amount by day, price branch and gender branch, labelling subtotals ``all``.

    The ``missing`` and ``dropped`` branches hold the rows that a split would quarantine or drop.
    """
    dimensions = ["arrival_day", "price_side", "gender_side"]
    gender = F.col("gender")
    events = deduplicate_events(
        with_price(archive),
        "uid",
        F.col("arrived_at").cast("date").alias("arrival_day"),
        price_branch(F.col("price"), threshold, "missing").alias("price_side"),
        F.when(gender.isNull(), "missing")
        .otherwise(gender_branch(gender, "dropped"))
        .alias("gender_side"),
        price_in_range_or_zero(F.col("price")).alias("amount"),
    )
    # Pre-aggregate per user, because the cube expands each input row into eight.
    user_totals = events.groupBy(*dimensions, "uid").agg(
        F.count("*").alias("events"), F.sum("amount").alias("amount")
    )
    totals = user_totals.cube(*dimensions).agg(
        F.sum("events").alias("events"),
        F.count_distinct("uid").alias("users"),
        F.sum("amount").alias("amount"),
    )
    # A cube over empty input has no grand total, so add a row of zeros.
    zero_row = archive.sparkSession.sql(
        "SELECT 0L AS events, 0L AS users, 0L AS amount"
    )
    return (
        totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(
            *(
                F.coalesce(F.col(name).cast("string"), F.lit("all")).alias(name)
                for name in dimensions
            )
        )
        .agg(*(F.sum(name).alias(name) for name in zero_row.columns))
    )


def build_user_sketches(
    archive: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per arrival date and branch, for the price and gender splits."""
    branches = F.array(
        price_branch(F.col("price"), threshold), gender_branch(F.col("gender"))
    )
    # Hash the id first: sketches ignore the empty string, which is a valid user id.
    user_hash = F.xxhash64("uid").alias("user")
    return (
        with_price(archive.filter(F.col("uid").isNotNull()))
        .select(
            F.col("arrived_at").cast("date").alias("arrival_date"),
            user_hash,
            F.explode(branches).alias("branch"),
        )
        .filter(F.col("branch").isNotNull())
        .groupBy("arrival_date", "branch")
        .agg(F.hll_sketch_agg("user", _SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``window_days`` distinct users per branch from ``build_user_sketches`` output."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("arrival_date", "age").alias("arrival_date"), "branch")
        .agg(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("sketch")), True)
            ).alias("day_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"),
        )
        .filter(F.col("day_users") > 0)
    )


def estimate_price_percentiles(
    archive: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per gender branch and overall (labelled ``all``)."""
    branches = F.explode(
        F.array(gender_branch(F.col("gender"), "other"), F.lit("all"))
    ).alias("gender_side")
    prices = with_price(archive.filter(F.col("total_price").isNotNull())).select(
        branches, "price"
    )
    return approx_percentiles(
        prices, "gender_side", "price", percentiles, count="events"
    )


def compute_weekly_retention(
    archive: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and price branch of each user's first arrival."""
    branch = price_branch(F.col("price"), threshold, "missing").alias("side")
    user_weeks = (
        with_price(archive.filter(F.col("uid").isNotNull()))
        .groupBy("uid", get_week_start(F.col("arrived_at")).alias("week"))
        .agg(F.min(F.struct("arrived_at", "event_id", branch))["side"].alias("side"))
    )
    user_window = Window.partitionBy("uid").orderBy("week")
    cohort_users = F.first("active_users").over(
        Window.partitionBy("cohort_week", "price_side").orderBy("weeks_later")
    )
    return (
        user_weeks.withColumn("cohort_week", F.first("week").over(user_window))
        .withColumn("price_side", F.first("side").over(user_window))
        .groupBy(
            "cohort_week",
            "price_side",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "price_side",
            "weeks_later",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def build_run_history(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each job run with its start and end, its sinks and the number of ``records`` that arrived during it."""
    return _with_arrival_counts(job_runs(requests), records).select(
        "request_id",
        "job",
        "started_at",
        "ended_at",
        "end_reason",
        "records",
        sink_names().alias("sink_names"),
    )


def count_missed_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count the ``records`` missed during each job pause. Jobs start from the latest offset and never read them."""
    return _with_arrival_counts(
        pauses(requests).drop("criterion_value", "threshold"), records
    )


def _with_arrival_counts(periods: DataFrame, records: DataFrame) -> DataFrame:
    """Add the number of ``records`` that arrived during each period."""
    periods = materialize(periods)
    intervals = periods.select("request_id", "started_at", "ended_at")
    counts = (
        during_runs(records.select("arrived_at"), intervals)
        .groupBy("request_id")
        .agg(F.count("*").alias("records"))
    )
    return periods.join(counts, "request_id", "left").fillna({"records": 0})
