"""Queries that train models on archived events before a cutoff and evaluate them on later events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal
from footfall.models.leaving import ExitModel, label_exit_events
from footfall.models.quality import evaluate_classifier
from footfall.models.returning import ReturnModel, build_user_features
from footfall.models.segments import SegmentModel, build_user_profiles
from footfall.models.volume import forecast_week
from footfall.plans import inputs
from footfall.session import materialize, new_workspace_path

CUTOFF = datetime(2024, 2, 26)


def exit_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the exit probability of each event at or after the cutoff; save the model and its evaluation metrics."""
    workspace = new_workspace_path(spark, "exit-model")
    events_df = materialize(label_exit_events(inputs.read_archive(spark, data_dir)))
    model = ExitModel(spark, f"{workspace}/model")
    model.train(events_df, cutoff)
    holdout_df = events_df.filter(F.col("event_time") >= timestamp_literal(cutoff))
    scored_df = materialize(
        model.score(holdout_df).select("event_id", "uid", "is_exit", "exit_probability")
    )
    evaluate_classifier(scored_df, "is_exit", "exit_probability").write.json(
        f"{workspace}/quality"
    )
    return scored_df


def return_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict which users return in the week starting at the cutoff; save the model and its evaluation metrics."""
    workspace = new_workspace_path(spark, "return-model")
    archive_df = inputs.read_archive(spark, data_dir)
    model = ReturnModel(spark, f"{workspace}/model")
    model.train(archive_df, cutoff)
    scored_df = materialize(model.score(build_user_features(archive_df, cutoff)))
    evaluate_classifier(scored_df, "returned", "return_probability").write.json(
        f"{workspace}/quality"
    )
    return scored_df.select("uid", "past_events", "returned", "return_probability")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with enough events into four behavioural segments, and save the cluster centres."""
    profiles_df = materialize(build_user_profiles(inputs.read_archive(spark, data_dir)))
    model = SegmentModel(spark, new_workspace_path(spark, "segments"))
    model.train(profiles_df)
    return profiles_df.select(
        "uid", "events", "above_share", model.segment().alias("segment")
    )


def branch_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly volume per gender branch for the week starting at the cutoff, for sink capacity planning."""
    return forecast_week(inputs.read_archive(spark, data_dir), cutoff)
