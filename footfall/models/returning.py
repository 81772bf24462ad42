"""Return prediction: whether a user returns within a week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.functions.times import DAY, timestamp_literal, floor_div, seconds_between
from footfall.models.logistic import LogisticModel
from footfall.operators.events import deduplicate_events

HORIZON = timedelta(weeks=1)

# Activity is counted over a fixed lookback window, so that features are consistent between training and scoring.
_LOOK_BACK_DAYS = 14
_FEATURES = ["absence", "active_days", "recent_events"]


def build_user_features(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per user seen before ``cutoff``: point-in-time features and whether they ``returned`` within a week."""
    arrived_at = F.col("arrived_at")
    age_days = F.col("days_ago")
    days_ago = F.when(
        arrived_at < timestamp_literal(cutoff),
        floor_div(seconds_between(arrived_at, timestamp_literal(cutoff)), DAY),
    )
    user_events = archive.filter(
        F.col("uid").isNotNull() & (arrived_at < timestamp_literal(cutoff + HORIZON))
    )
    is_recent = age_days < _LOOK_BACK_DAYS
    active_days = F.bit_count(
        F.bit_or(F.when(is_recent, F.expr("shiftleft(1, int(days_ago))")).otherwise(0))
    )
    return (
        deduplicate_events(user_events, "uid", days_ago.alias("days_ago"))
        .groupBy("uid")
        .agg(
            F.count(age_days).alias("past_events"),
            F.bool_or(age_days.isNull()).alias("returned"),
            F.log1p(F.least(F.min(age_days), F.lit(_LOOK_BACK_DAYS))).alias("absence"),
            F.log1p(active_days).alias("active_days"),
            F.log1p(F.count_if(is_recent)).alias("recent_events"),
        )
        .filter(F.col("past_events") > 0)
    )


class ReturnModel:
    """A logistic model of recency and frequency, stored under ``path``. Scoring always loads the saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.file = HadoopPath(spark, path) / "weights.json"

    def train(self, archive: DataFrame, cutoff: datetime) -> None:
        """Train on the latest week whose outcome is known at ``cutoff``; later rows are ignored."""
        LogisticModel.fit(
            build_user_features(archive, cutoff - HORIZON), "returned", _FEATURES
        ).save(self.file)

    def score(self, user_features: DataFrame) -> DataFrame:
        """Add ``return_probability`` to the output of ``build_user_features``."""
        return user_features.withColumn(
            "return_probability", LogisticModel.load(self.file).probability()
        )
