"""Exact percentiles of large groups without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's value at rank ``ceil(p * n / 100)`` for each named percentile ``p``.

    ``histogram_df`` has one row per group and integer ``value`` with its ``count``; NULL values are
    ignored and keys must not be NULL. Cumulative counts over buckets of width 65,536 locate the bucket
    containing each target rank, and only those buckets are sorted. ``histogram_df`` is read twice.
    """
    values_df = histogram_df.filter(F.col(value).isNotNull()).select(
        *keys, value, count, F.shiftright(value, _BUCKET_BITS).alias("_bucket")
    )

    def contains_percentile(
        percentile: int, cumulative_count: Column, size: Column
    ) -> Column:
        rank = F.call_function("div", F.col("_total") * percentile + 99, F.lit(100))
        return (cumulative_count - size < rank) & (rank <= cumulative_count)

    window = Window.partitionBy(*keys)
    buckets_df = (
        values_df.groupBy(*keys, "_bucket")
        .agg(F.sum(count).alias("_size"))
        .withColumns(
            {
                "_total": F.sum("_size").over(window),
                "_upto": F.sum("_size").over(window.orderBy("_bucket")),
            }
        )
    )
    bucket_matches = F.array(
        *(
            contains_percentile(p, F.col("_upto"), F.col("_size"))
            for p in percentiles.values()
        )
    )
    running_count = F.sum(count).over(
        Window.partitionBy(*keys, "_bucket").orderBy(value)
    )
    return (
        values_df.join(
            buckets_df.filter(F.array_contains(bucket_matches, True)),
            [*keys, "_bucket"],
        )
        .withColumn("_place", F.col("_upto") - F.col("_size") + running_count)
        .groupBy(*keys)
        .agg(
            *(
                F.max(
                    F.when(
                        contains_percentile(p, F.col("_place"), F.col(count)),
                        F.col(value),
                    )
                ).alias(name)
                for name, p in percentiles.items()
            )
        )
    )


def approx_percentiles(
    df: DataFrame, key: str, value: str, percentiles: Sequence[int], count: str
) -> DataFrame:
    """Return one row per group and ``pct``, with the exact group ``count`` and a ``value`` within 0.05% rank error."""
    summary_df = df.groupBy(key).agg(
        F.count("*").alias(count),
        F.percentile_approx(value, [p / 100 for p in percentiles], 2_000).alias(
            "estimates"
        ),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", value)
    return summary_df.select(key, count, by_percentile).select(key, "pct", count, value)
