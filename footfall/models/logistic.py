"""Logistic regression over named numeric columns, saved as readable JSON and scored as a column expression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.folders import HadoopPath

# Floating-point sums over partitions vary slightly between runs; rounding keeps the weights reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> LogisticModel:
        """Fit a model that predicts the boolean ``label_col``.

        Features are rounded to one decimal and identical examples are aggregated into one weighted row,
        so each optimiser iteration scans a small table. One pseudo-observation per class keeps the
        coefficients finite when there are few examples or only one class.
        """
        vector = F.array(
            *(F.rint(F.col(name).cast("double") * 10) / 10 for name in feature_cols)
        )
        weighted_examples = examples.groupBy(
            F.col(label_col).cast("double").alias("label"), vector.alias("features")
        ).count()
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double"),
            F.array_repeat(F.lit(0.0), len(feature_cols)),
            F.lit(1),
        )
        training = weighted_examples.union(pseudo_examples).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=50, family="binomial"
        ).fit(training)
        weights = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(
            round(model.intercept, _DECIMALS),
            dict(zip(feature_cols, weights, strict=True)),
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, file: HadoopPath) -> None:
        file.write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, file: HadoopPath) -> LogisticModel:
        return cls(**json.loads(file.read_text()))
