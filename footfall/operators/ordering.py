"""Skew-resistant ordered operations per key.

A window partitioned by the key alone sorts all of a key's rows in one task. Here rows are first
sorted within *slices* (sub-partitions) of a key, such as one per minute, and only one or two rows per
slice are shuffled to the per-key task. ``slice_by`` must be non-decreasing in ``order_by``. If the
slice size is unbounded, pass ``slice_by`` through ``split_skewed_slices``.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sample one row in 1,024, capped at 2^11 rows. A slice with at least 8 sampled rows counts as skewed:
# about 8,000 rows or 0.4 percent of all rows, whichever is larger.
_SAMPLE_ONE_IN = 1_024
_SAMPLE_BITS = 11
_CROWD = 8


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row and any ``aggregates`` over all its rows, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row = F.max(F.struct(*order_by, *value_cols)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(last_row, *aggregates)
        .select("*", "_last.*")
        .drop("_last")
    )


def count_up_to(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of the ascending ``sorted_array`` that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )


def split_skewed_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> Column:
    """Refine ``slice_by`` so that no slice holds a large share of ``df``. ``order_by`` must end with an ID column.

    A stuck clock, or a micro-batch of a few seconds, puts all rows of a hot key in one slice. A
    bounded sample is collected eagerly to detect skewed slices, which are split at each sampled row.
    The split points only affect partitioning, never the results.
    """
    sort_key = F.struct(*order_by)
    id_hash = F.xxhash64(order_by[-1])
    sample = (
        df.filter(F.pmod(id_hash, _SAMPLE_ONE_IN) == 0)
        .groupBy(F.shiftright(id_hash, 64 - _SAMPLE_BITS))
        .agg(
            F.min_by(F.xxhash64(*keys, slice_by), id_hash).alias("slice"),
            F.min_by(F.to_json(sort_key), id_hash).alias("place"),
        )
        .collect()
    )
    slice_counts = Counter(row.slice for row in sample)
    split_points = [row.place for row in sample if slice_counts[row.slice] >= _CROWD]
    if not split_points:
        return slice_by
    split_array = F.from_json(
        F.lit(f"[{','.join(split_points)}]"),
        df.select(F.array(sort_key)).schema[0].dataType,
    )
    return slice_by + count_up_to(
        sort_key, F.sort_array(split_array), len(split_points)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` per key, NULL at either end."""
    payload = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced_df = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": F.lag(payload).over(slice_window),
            "next": F.lead(payload).over(slice_window),
        }
    )
    # Move the first and last row of every slice to one partition per key; interior rows stay in their slice.
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    return (
        sliced_df.withColumn("_slice", F.when(is_interior, F.col("_slice")))
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(payload).over(slice_window)),
                "next": F.coalesce("next", F.lead(payload).over(slice_window)),
            }
        )
        .drop("_slice")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    starting_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key over all preceding rows, excluding the current row.

    On a key's first row, sums are 0 and minima and maxima are NULL, unless ``starting_from`` provides
    that key's aggregates from earlier data. Keys and slices must not be NULL. ``df`` is read twice,
    so cache it if it is expensive to compute.
    """
    measures = [
        *(
            _RunningAggregate(name, value, F.sum, _null_safe_add)
            for name, value in (sums or {}).items()
        ),
        *(
            _RunningAggregate(name, value, F.max, F.greatest)
            for name, value in (maxima or {}).items()
        ),
        *(
            _RunningAggregate(name, value, F.min, F.least)
            for name, value in (minima or {}).items()
        ),
    ]
    sliced_df = df.withColumn("_slice", slice_by)
    slice_aggs_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(m.fold(m.value).alias(m.name) for m in measures)
    )
    if starting_from is not None:
        slice_aggs_df = slice_aggs_df.unionByName(
            starting_from, allowMissingColumns=True
        )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        m.fold(m.name).over(preceding_slices).alias(f"_{m.name}") for m in measures
    )
    prefix_df = slice_aggs_df.select(*keys, "_slice", *prefix_aggs)
    return (
        sliced_df.withColumns(
            {m.name: m.fold(m.value).over(preceding_rows) for m in measures}
        )
        .join(prefix_df, [*keys, "_slice"])
        .select(
            *df.columns,
            *(
                m.combine(F.col(m.name), F.col(f"_{m.name}")).alias(m.name)
                for m in measures
            ),
        )
    )


class _RunningAggregate(NamedTuple):
    name: str
    value: Column
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
