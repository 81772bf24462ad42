"""Hourly event volume forecasts for the gender branches."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, timestamp_literal, floor_div, seconds_between
from footfall.operators.branches import GENDER_BRANCHES, gender_branch
from footfall.operators.events import deduplicate_events

_HOURS_A_DAY, _HOURS_A_WEEK = 24, 168


def forecast_week(
    archive_df: DataFrame, cutoff: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return actual and forecast event counts per branch and hour for the week starting at ``cutoff``.

    The forecast is the branch's mean over the previous ``history_weeks``, multiplied by hour-of-day and
    day-of-week seasonal factors. This averages out noise that a seasonal naive forecast would repeat.
    Historical counts are first capped at the 90th percentile for their hour of day to limit one-off spikes.
    """
    first_hour = -history_weeks * _HOURS_A_WEEK
    hour_offset = floor_div(
        seconds_between(timestamp_literal(cutoff), F.col("arrived_at")), HOUR
    )
    events_df = deduplicate_events(
        archive_df,
        gender_branch(F.col("gender")).alias("branch"),
        hour_offset.alias("hour"),
    ).filter(
        F.col("branch").isNotNull()
        & F.col("hour").between(first_hour, _HOURS_A_WEEK - 1)
    )
    calendar_df = archive_df.sparkSession.range(
        first_hour, _HOURS_A_WEEK, numPartitions=1
    ).select(
        F.col("id").alias("hour"),
        F.explode(F.lit(list(GENDER_BRANCHES.values()))).alias("branch"),
    )
    hourly_df = (
        events_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("branch", "hour")
        .agg(F.count("event_id").alias("actual_events"))
        .withColumn("past", F.when(F.col("hour") < 0, F.col("actual_events")))
        .repartition("branch")
    )

    branch_window = Window.partitionBy("branch")
    hour_of_day_window = Window.partitionBy("branch", F.pmod("hour", _HOURS_A_DAY))
    weekday_window = Window.partitionBy(
        "branch", F.pmod(floor_div(F.col("hour"), _HOURS_A_DAY), 7)
    )
    capped_count = F.when(
        F.col("hour") < 0,
        F.least("past", F.percentile("past", 0.9).over(hour_of_day_window)),
    )
    mean = F.avg("usual")
    forecast = F.try_divide(
        mean.over(hour_of_day_window) * mean.over(weekday_window),
        mean.over(branch_window),
    )
    hour_start = timestamp_literal(cutoff) + F.make_dt_interval(
        hours=F.col("hour").cast("int")
    )
    return (
        hourly_df.withColumn("usual", capped_count)
        .withColumn("forecast_events", F.coalesce(forecast, F.lit(0.0)))
        .filter(F.col("hour") >= 0)
        .select(
            "branch", hour_start.alias("hour_start"), "actual_events", "forecast_events"
        )
    )
