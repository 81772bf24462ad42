"""Mix sources to target weights by hash-based sampling, using only built-in Spark functions.

Each document is assigned a sampling hash. A source is repeated for as many full epochs as fit its target,
and documents that hash below the source's threshold get one extra copy. The threshold is found by summing
sizes per hash prefix and refining only the bucket in which the cumulative size reaches the budget.
Documents are never sorted, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import quoted_col, with_struct_fields
from footfall.llm.texts import word_count
from footfall.operators.frames import unused_column_name
from footfall.operators.joins import lookup_join
from footfall.session import materialize

_DRAW_BITS = 60
_BUCKET_BITS = 10
_PLAN_ROW_BYTES = 128
# Number of low bits monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Plan a mix, adding ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a list assigned
    round-robin to the sources in code point order. ``budget`` times the total size is allocated across the
    sources. Each target is capped at ``max_repeats`` times the source size, and any excess is redistributed
    by weight. ``size`` defaults to the word count of ``text``. Documents are never split, so a source may
    miss its target by up to half a document. The result depends on ids and ``seed``, not on row order or
    partitioning.

    All rows are returned. NULL is a valid source and sorts last. NULL or empty texts and NULL or negative
    sizes count as size 0. A source of size 0 gets no copies. Rows with the same id, including NULL, are all
    counted and sampled together. Empty input returns no rows. Other columns pass through, but the five
    output columns overwrite existing columns of the same name.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "need some weights, none of them or the budget negative, and max_repeats of at least 1"
        )
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    source = quoted_col(source_col).cast("string")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(quoted_col(id_col), F.lit(seed)), 64 - _DRAW_BITS
    )

    hashed_df = materialize(
        docs.select(source.alias("key"), size.alias("size"), sample_hash.alias("draw"))
    )
    sources_df = _with_weights(
        hashed_df.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    row_bytes = F.coalesce(F.octet_length("key"), F.lit(0)) + _PLAN_ROW_BYTES
    total_size, plan_bytes = (
        value or 0
        for value in sources_df.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )

    target_size = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    targets_df = sources_df.withColumn(
        "target", _allocate_budget(sources_df, budget * total_size, max_repeats)
    )
    targets_df = targets_df.withColumns(
        {"epochs": F.floor(target_size / epoch_size), "need": target_size % epoch_size}
    )
    thresholds_df = _compute_sampling_thresholds(
        hashed_df, targets_df, plan_bytes
    ).withColumnRenamed("key", "source")
    plans_df = targets_df.join(
        thresholds_df, F.col("key").eqNullSafe(F.col("source")), "left"
    ).drop("source")

    plan_col = unused_column_name(docs, "plan")
    size_col = unused_column_name(docs, "size")
    docs_with_plan = lookup_join(
        docs.withColumn(size_col, size),
        source,
        plans_df,
        plan_col,
        quoted_col(id_col),
        plan_bytes,
    )
    copies = F.col(plan_col)["epochs"] + F.when(
        sample_hash < F.col(plan_col)["threshold"], 1
    ).otherwise(0)
    results = F.struct(
        F.col(size_col).alias("size"),
        F.col(plan_col)["source_size"].alias("source_size"),
        F.col(plan_col)["target"].alias("target"),
        copies.alias("copies"),
        (copies * F.col(size_col)).alias("taken"),
    )
    return with_struct_fields(docs_with_plan, results).drop(plan_col, size_col)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` by repeating each row ``copies`` times."""
    copy_col = unused_column_name(mixed_df, "copy")
    return mixed_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(copy_col)


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column. Ranking uses range partitioning, so it scales to any number of sources."""
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("key").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(
            sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        )

    sort_order = F.col("key").asc_nulls_last()
    sorted_df = sources_df.repartitionByRange(sort_order).sortWithinPartitions(
        sort_order
    )
    indexed_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    partition_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_offsets = [
        0,
        *accumulate(
            partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))
        ),
    ]
    rank = F.lit(partition_offsets)[partition_id] + F.col("number") % 2**_ROW_BITS
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weight_array[(rank % len(weights)).cast("int")]
    ).drop("number")


def _allocate_budget(sources_df: DataFrame, budget: float, max_repeats: int) -> Column:
    """Allocate ``budget`` by weight, redistributing the excess until no source exceeds its cap."""
    max_size = F.col("source_size").cast("double") * max_repeats
    weight = F.col("weight")
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        n_capped, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return F.when(weight > 0, max_size).otherwise(0.0)
        allocation = weight * (budget - (capped_size or 0)) / uncapped_weight
        if n_capped <= prev_n_capped:
            return F.least(max_size, allocation)
        is_capped = allocation > max_size
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    hashed_df: DataFrame, targets_df: DataFrame, plan_bytes: int
) -> DataFrame:
    """For each source with a positive ``need``, find the hash threshold whose sample is closest to that size."""
    remaining, size = F.col("need"), F.col("size")
    boundaries_df = targets_df.filter(remaining > 0).select(
        "key", F.lit(0).alias("bucket"), "need"
    )
    candidates_df = hashed_df.filter(size > 0)
    threshold_dfs = []
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        candidates_df = (
            lookup_join(
                candidates_df,
                F.col("key"),
                boundaries_df,
                "boundary",
                F.col("draw"),
                plan_bytes,
            )
            .filter(F.shiftright("draw", shift) == F.col("boundary.bucket"))
            .select("key", "size", "draw", "boundary.need")
        )
        if shift < _DRAW_BITS:
            candidates_df = materialize(candidates_df)
        cutoff_buckets_df = materialize(
            candidates_df.groupBy(
                "key",
                "need",
                F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum(size).alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "need",
                remaining
                + size
                - F.sum(size).over(Window.partitionBy("key").orderBy("bucket")),
            )
            .filter((remaining > 0) & (remaining <= size))
        )
        has_single_hash = F.col("low") == F.col("high")
        threshold = F.col("low") + (2 * remaining >= size).cast("long")
        threshold_dfs.append(
            cutoff_buckets_df.filter(has_single_hash).select(
                "key", threshold.alias("threshold")
            )
        )
        boundaries_df = cutoff_buckets_df.filter(~has_single_hash).select(
            "key", "bucket", "need"
        )
        if boundaries_df.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)
