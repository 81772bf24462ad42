"""Exit prediction: whether an event is the last in its user's session."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.functions.times import (
    timestamp_literal,
    interval_seconds,
    seconds_between,
)
from footfall.models.logistic import LogisticModel
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.joins import skew_lookup_join
from footfall.operators.sessions import get_session_events, with_session_boundaries
from footfall.sinks.parquet import read_folder

# Exit rates are learnt per event type, page and user, each smoothed toward the global rate with these
# pseudo-counts, so that the estimate for a rare page or a new user does not overfit one or two visits.
_PRIOR_EVENTS = {"t": 20, "intag": 40, "uid": 20}
_FEATURES = [*(f"{key}_odds" for key in _PRIOR_EVENTS), "is_entry", "pause"]
_COUNTS_SCHEMA = "level string, events bigint, exits bigint"
_COUNT_ROW_BYTES = 64


def label_exit_events(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return events with the ``is_exit`` label and features derived from the current and previous event."""
    gap_seconds = seconds_between(F.col("previous.event_time"), F.col("event_time"))
    return with_session_boundaries(
        get_session_events(archive, "t", "intag"), idle_seconds=idle_seconds
    ).select(
        "event_id",
        "event_time",
        *_PRIOR_EVENTS,
        "is_exit",
        "is_entry",
        F.when(F.col("is_entry"), 0)
        .otherwise(F.floor(F.log1p(gap_seconds)))
        .alias("pause"),
    )


class ExitModel:
    """A logistic model over smoothed exit rates, stored under ``path``. Scoring always loads the saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopPath(spark, path)

    def train(
        self, events: DataFrame, cutoff: datetime, idle_seconds: int = IDLE_SECONDS
    ) -> None:
        """Train on the rows from ``label_exit_events`` whose label was already final at ``cutoff``."""
        training_events = events.filter(
            F.col("event_time") + interval_seconds(idle_seconds + 1)
            <= timestamp_literal(cutoff)
        )
        levels = training_events.unpivot(
            "is_exit", list(_PRIOR_EVENTS), "factor", "level"
        )
        counts = levels.groupBy("factor", "level").agg(
            F.count("*").alias("events"), F.count_if("is_exit").alias("exits")
        )
        counts.write.partitionBy("factor").parquet((self.folder / "counts").path)
        # Use leave-one-out rates so that an example's own label does not leak into its features.
        examples = self._with_odds(
            training_events, own_events=F.lit(1), own_exits=F.col("is_exit").cast("int")
        )
        LogisticModel.fit(examples, "is_exit", _FEATURES).save(
            self.folder / "weights.json"
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``exit_probability`` to the output of ``label_exit_events``. Unseen and NULL values get the global rate."""
        probability = LogisticModel.load(self.folder / "weights.json").probability()
        encoded = self._with_odds(events, own_events=F.lit(0), own_exits=F.lit(0))
        return encoded.select(*events.columns, probability.alias("exit_probability"))

    def _counts(self, factor: str) -> DataFrame:
        return read_folder(
            self.folder / "counts" / f"factor={factor}", _COUNTS_SCHEMA
        ).withColumnRenamed("level", "key")

    def _with_odds(
        self, events: DataFrame, own_events: Column, own_exits: Column
    ) -> DataFrame:
        """Target-encode each factor, adding the smoothed log odds of an exit for the event's level."""
        total_exits, total_events = (
            self._counts("t").agg(F.sum("exits"), F.sum("events")).first()
        )
        global_rate = ((total_exits or 0) + 1) / ((total_events or 0) + 2)
        row_bytes = F.octet_length("key") + _COUNT_ROW_BYTES
        for factor, pseudo_count in _PRIOR_EVENTS.items():
            counts = self._counts(factor).filter(F.col("key").isNotNull())
            smoothed_exits = (
                F.coalesce(F.col("seen.exits") - own_exits, F.lit(0))
                + pseudo_count * global_rate
            )
            smoothed_total = (
                F.coalesce(F.col("seen.events") - own_events, F.lit(0)) + pseudo_count
            )
            events = (
                skew_lookup_join(
                    events,
                    F.col(factor),
                    counts,
                    "seen",
                    F.col("event_id"),
                    F.col("events"),
                    row_bytes,
                )
                .withColumn(
                    f"{factor}_odds",
                    F.log(smoothed_exits / (smoothed_total - smoothed_exits)),
                )
                .drop("seen")
            )
        return events
