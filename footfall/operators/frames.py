"""Utilities for controlling how Spark evaluates a DataFrame."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import lru_cache
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_ROW_BYTES = 64


@lru_cache(maxsize=256)
def applied(build_expr: Callable[..., Column], *columns: str) -> Column:
    """Apply ``build_expr`` to the named columns. Cached because building a large expression takes thousands of JVM calls."""
    return build_expr(*map(F.col, columns))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but does
    not inline generator output. Filters on the other columns are still pushed down.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def spread(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan that would use at most half of the cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_columns)
        if 0 < 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context so that several outputs can reuse it. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def collect_distinct_dates(df: DataFrame, date_expr: Column) -> list[date]:
    """Collect sorted distinct dates for selecting loads or table partitions. The result is small: one row per day."""
    return sorted(
        row.day for row in df.select(date_expr.alias("day")).distinct().collect()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as the total bytes of all string columns, with a minimum to cover IDs and timestamps."""
    string_columns = (
        F.col(quoted_name(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    string_bytes = sum(
        (F.coalesce(F.octet_length(column), F.lit(0)) for column in string_columns),
        F.lit(0).cast("bigint"),
    )
    return F.greatest(string_bytes, F.lit(_MIN_ROW_BYTES))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket in ``[0, num_buckets)``. Deterministic, so task retries assign the same bucket."""
    return F.pmod(F.xxhash64(*columns), num_buckets)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def quoted_name(name: str) -> str:
    """Quote ``name`` as an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
