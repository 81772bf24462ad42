"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import (
    unused_column_name,
    hash_bucket,
    shuffle_partitions,
)

BROADCAST_SETTING = "spark.footfall.broadcastBytes"

_BROADCAST_BYTES = 32 * 2**20
_SALTS_PER_TASK = 4
_TIERS_PER_DOUBLING = 4


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_column: str,
    salt_by: Column,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join ``key`` to the unique ``key`` column of ``lookup_df``, adding its other columns as struct ``output_column``.

    The join is null-safe, and unmatched rows get NULL. ``lookup_df`` is broadcast if ``table_bytes``, an upper
    bound on its size, is within ``spark.footfall.broadcastBytes`` (default 32 MiB). Otherwise ``df`` is salted
    by ``salt_by`` and each lookup row is replicated to the salts in use, which distributes a hot key
    across all tasks. The salted path reads ``df`` twice.
    """
    key_column = unused_column_name(df, "key")
    salt_column = unused_column_name(df, "salt")
    entries_df = lookup_df.select(
        "key", F.struct(*lookup_df.drop("key").columns).alias(output_column)
    )
    keys_match = key.eqNullSafe(F.col(key_column))
    if table_bytes is not None and table_bytes <= _get_broadcast_threshold(df):
        return df.join(
            F.broadcast(entries_df.withColumnRenamed("key", key_column)),
            keys_match,
            "left",
        ).drop(key_column)

    salt = hash_bucket(shuffle_partitions(df), salt_by)
    salted_keys_df = df.select(
        key.alias(key_column), salt.alias(salt_column)
    ).distinct()
    salted_lookup_df = salted_keys_df.join(
        entries_df, F.col(key_column).eqNullSafe(F.col("key"))
    ).drop("key")
    return df.join(
        salted_lookup_df, keys_match & (salt == F.col(salt_column)), "left"
    ).drop(key_column, salt_column)


def skew_lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_column: str,
    salt_by: Column,
    key_frequency: Column,
    entry_bytes: Column,
) -> DataFrame:
    """Run ``lookup_join``, using ``key_frequency``, a positive count in ``lookup_df``, to identify hot keys.

    The most frequent entries are broadcast while their total ``entry_bytes`` fits the threshold, and only
    unmatched rows are shuffled to join the rest. ``key_frequency`` affects the join strategy, never the result.
    ``df`` is read three times unless the whole lookup table can be broadcast.
    """
    tier = F.floor(F.log2(key_frequency) * _TIERS_PER_DOUBLING)
    threshold = _get_broadcast_threshold(df)
    broadcast_bytes = 0
    for tier_number, tier_bytes in sorted(
        lookup_df.groupBy(tier).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        if broadcast_bytes + tier_bytes > threshold:
            hot_join_df = lookup_join(
                df,
                key,
                lookup_df.filter(tier > tier_number),
                output_column,
                salt_by,
                broadcast_bytes,
            )
            is_unmatched = F.col(output_column).isNull()
            cold_join_df = lookup_join(
                hot_join_df.filter(is_unmatched).drop(output_column),
                key,
                lookup_df.filter(tier <= tier_number),
                output_column,
                salt_by,
            )
            return hot_join_df.filter(~is_unmatched).unionByName(cold_join_df)
        broadcast_bytes += tier_bytes
    return lookup_join(df, key, lookup_df, output_column, salt_by, broadcast_bytes)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, table_bytes: int
) -> DataFrame:
    """Inner join on ``key``, which need not be unique in ``lookup_df``, without shuffling a hot key to a single task.

    As in ``lookup_join``, ``lookup_df`` is broadcast if ``table_bytes`` allows; otherwise ``df`` is salted and read twice.
    """
    if table_bytes <= _get_broadcast_threshold(df):
        return df.join(F.broadcast(lookup_df), key)
    salt_column = unused_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_column, hash_bucket(_SALTS_PER_TASK * shuffle_partitions(df), salt_by)
    )
    return salted_df.join(
        salted_df.select(key, salt_column).distinct().join(lookup_df, key),
        [key, salt_column],
    ).drop(salt_column)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
