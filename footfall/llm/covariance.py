"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated subset of a group. It is computed by
concentration steps (Rousseeuw and Van Driessen, 1999): select the rows closest to the current estimate
and refit, until the determinant stops decreasing. The search starts from a smaller subset around
the medians, which is unlikely to include a tight cluster of outliers.

Each step is one aggregation over all rows. Moments are summed by group and narrow distance bin (``ring``),
then accumulated in order of increasing distance. No single task has to hold all the rows of a group.
"""

from collections.abc import Sequence
from math import ceil, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import materialize

_MODEL_SCHEMA = "centre array<double>, whitener array<double>, log_determinant double"

# Quantize coordinates to this grid so that sums are exact in any order and medians need little memory.
_GRID = 256
_RINGS_PER_DOUBLING = 8
_TOLERANCE = 0.05
_GROUPS_PER_TASK = 2000


class CovarianceEstimates(NamedTuple):
    """A table with one model per ``key``, and an upper bound on its size in bytes."""

    models: DataFrame
    table_bytes: int

    def with_model(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add the ``model`` for the first matching join key in ``keys``, or NULL. ``id`` is used to salt the join."""
        for key in keys:
            df = lookup_join(
                df,
                F.col(key),
                self.models,
                f"model_of_{key}",
                F.col("id"),
                self.table_bytes,
            )
        model_cols = [f"model_of_{key}" for key in keys]
        return df.withColumn("model", F.coalesce(*model_cols)).drop(*model_cols)


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` under ``model``."""
    deviations = [f"(point[{axis}] - model.centre[{axis}])" for axis in range(num_dims)]
    whitened = (
        " + ".join(
            f"model.whitener[{row * num_dims + axis}] * {deviations[axis]}"
            for axis in range(row + 1)
        )
        for row in range(num_dims)
    )
    return F.expr(" + ".join(f"pow({coord}, 2)" for coord in whitened))


def _wilson_hilferty_approximation(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of ``(X / dof) ** (1 / 3)`` for a chi-squared variable ``X``."""
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-squared quantile: the squared distance enclosing ``probability`` of a normal distribution."""
    return dof * _wilson_hilferty_approximation(dof).inv_cdf(probability) ** 3


def fit_estimates(
    points: DataFrame,
    min_stddev: Sequence[float],
    support: float,
    min_rows: int,
    max_steps: int = 30,
) -> CovarianceEstimates:
    """Fit an MCD model to the ``point`` arrays of each ``key`` (a long) that has at least ``min_rows`` rows.

    ``support`` is the fraction of rows in the most concentrated subset. The squares of ``min_stddev`` are
    added to the variances, so the covariance stays invertible when a coordinate is nearly constant.
    The ``id`` column is used as a salt to distribute large groups across tasks.
    """
    num_dims = len(min_stddev)
    coords = [F.col("point")[axis] for axis in range(num_dims)]
    points = points.select(
        "id",
        "key",
        F.array(*(F.rint(coord * _GRID) / _GRID for coord in coords)).alias("point"),
    )
    models = materialize(
        points.groupBy("key")
        .agg(
            F.count("*").alias("rows"), F.array(*map(F.median, coords)).alias("centre")
        )
        .filter(F.col("rows") >= min_rows)
        .select("key", "centre")
        .withColumn(
            "whitener", F.lit(np.diag(1 / np.array(min_stddev)).ravel().tolist())
        )
        .withColumn("log_determinant", F.lit(float("inf")))
    )
    num_groups = models.count()
    estimates = CovarianceEstimates(
        models, num_groups * 8 * (num_dims * num_dims + num_dims + 16)
    )

    terms = [F.lit(1.0), *coords]
    moments = [
        F.sum(terms[i] * terms[j]) for i, j in zip(*np.triu_indices(num_dims + 1))
    ]
    distance_bin = F.floor(
        F.log2(squared_mahalanobis_distance(num_dims) + 1 / _GRID) * _RINGS_PER_DOUBLING
    )
    for step in range(max_steps if num_groups else 0):
        models = materialize(
            estimates.with_model(points, "key")
            .filter(F.col("model").isNotNull())
            .groupBy("key", distance_bin.alias("ring"))
            .agg(F.array(*moments).alias("moments"))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("ring", "moments"))).alias("rings")
            )
            .coalesce(ceil(num_groups / _GROUPS_PER_TASK))
            .select(
                "key",
                _estimate_model_column(
                    F.col("rings.moments"), min_stddev, support if step else support / 2
                ).alias("model"),
            )
            .select("key", "model.*")
        )
        previous = estimates.models.select(
            "key", F.col("log_determinant").alias("before")
        )
        estimates = estimates._replace(models=models)
        unconverged = models.join(previous, "key").filter(
            F.col("before") - F.col("log_determinant") > _TOLERANCE
        )
        if step > 1 and unconverged.isEmpty():
            break
    return estimates


def _estimate_model_column(
    bin_moments: Column, min_stddev: Sequence[float], support: float
) -> Column:
    def estimate_models(groups: pa.Array) -> pa.Array:
        moment_matrices = (
            np.asarray(group.values.flatten()).reshape(len(group), -1)
            for group in groups
        )
        return pa.array(
            [_estimate_model(matrix, min_stddev, support) for matrix in moment_matrices]
        )

    return F.arrow_udf(estimate_models, _MODEL_SCHEMA)(bin_moments)


def _estimate_model(
    bin_moments: np.ndarray, min_stddev: Sequence[float], support: float
) -> dict:
    """Fit a model to the closest ``support`` fraction of rows. The bin at the cutoff gets a fractional weight."""
    num_dims = len(min_stddev)
    counts = bin_moments[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    upper = np.zeros((num_dims + 1, num_dims + 1))
    upper[np.triu_indices(num_dims + 1)] = weights @ bin_moments / (weights @ counts)
    raw_moments = upper + np.triu(upper, 1).T
    mean = raw_moments[0, 1:]
    # The consistency factor corrects for the reduced variance of a truncated normal distribution.
    cutoff = chi_squared_quantile(support, num_dims)
    consistency_factor = support / _wilson_hilferty_approximation(num_dims + 2).cdf(
        (cutoff / (num_dims + 2)) ** (1 / 3)
    )
    covariance = consistency_factor * (
        raw_moments[1:, 1:] - np.outer(mean, mean)
    ) + np.diag(np.square(min_stddev))
    cholesky_factor = np.linalg.cholesky(covariance)
    return {
        "centre": mean,
        "whitener": np.linalg.inv(cholesky_factor).ravel(),
        "log_determinant": 2 * np.log(np.diag(cholesky_factor)).sum(),
    }
