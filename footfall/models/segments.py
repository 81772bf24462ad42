"""Behavioural user segmentation, a routing criterion in addition to price and gender."""

import json
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.operators.branches import DEFAULT_THRESHOLD
from footfall.operators.events import deduplicate_events, with_price
from footfall.session import materialize, run_concurrently

EVENT_TYPES = ("view", "click", "search", "cart", "purchase")
SHARE_COLUMNS = (*(f"{event_type}_share" for event_type in EVENT_TYPES), "above_share")
MIN_EVENTS = 10

_SEEDS = (1, 2, 3)


def build_user_profiles(
    archive_df: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each user's event count, share of each event type and share of events priced at or above ``threshold``."""
    events_df = deduplicate_events(
        with_price(archive_df.filter(F.col("uid").isNotNull())), "uid", "t", "price"
    )
    conditions = [
        *(F.col("t") == event_type for event_type in EVENT_TYPES),
        F.col("price") >= threshold,
    ]
    return events_df.groupBy("uid").agg(
        F.count("*").alias("events"),
        *(
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
        ),
    )


class SegmentModel:
    """K-means centroids of user profiles, persisted under ``path`` so that new users can be routed."""

    def __init__(self, spark: SparkSession, path: str):
        self.file = HadoopPath(spark, path) / "centres.json"

    def train(self, profiles_df: DataFrame, num_segments: int = 4) -> None:
        """Fit up to ``num_segments`` centroids on users with at least ``MIN_EVENTS`` events and save the lowest-cost run."""
        points_df = (
            profiles_df.filter(F.col("events") >= MIN_EVENTS)
            .groupBy(*SHARE_COLUMNS)
            .count()
            .sortWithinPartitions(*SHARE_COLUMNS)
        )
        training_df = materialize(
            points_df.select(
                array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "count"
            )
        )
        centroids = []
        if not training_df.isEmpty():
            # The default solver fails when it finds fewer than k distinct centroids.
            estimators = (
                KMeans(
                    k=num_segments, seed=seed, weightCol="count", tol=1e-3, solver="row"
                )
                for seed in _SEEDS
            )
            models = run_concurrently(
                self.file.spark,
                *(partial(estimator.fit, training_df) for estimator in estimators),
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            centroids = sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        self.file.write_text(
            json.dumps(
                [
                    dict(zip(SHARE_COLUMNS, centroid, strict=True))
                    for centroid in centroids
                ],
                indent=2,
            )
        )

    def segment(self) -> Column:
        """Return the index of the saved centroid nearest to a ``build_user_profiles`` row, or NULL below ``MIN_EVENTS``."""
        distances = F.array(
            *(
                sum(F.pow(F.col(name) - share, 2) for name, share in centroid.items())
                for centroid in json.loads(self.file.read_text())
            )
        ).cast("array<double>")
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return F.when(F.col("events") >= MIN_EVENTS, nearest_index).cast("int")
