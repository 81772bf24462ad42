"""Enforce a retention period on user event stores that would otherwise grow without bound."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.functions import json_values as J
from footfall.functions.times import timestamp_literal
from footfall.operators.events import with_fields, with_field_values
from footfall.operators.frames import unused_column_name, quoted_name
from footfall.operators.joins import lookup_join
from footfall.session import materialize
from footfall.sinks.parquet import VersionStore

_USER_ROW_BYTES = 48


def get_active_users(
    archive: DataFrame, records: DataFrame, saved_state: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each ``uid`` with an arrival at or after ``cutoff``, or a pending exit. Event time is ignored."""
    is_recent = F.col("arrived_at") >= timestamp_literal(cutoff)
    recent_records = with_field_values(
        with_fields(records.filter(is_recent)), ["Uid"], J.as_cell
    )
    source_dfs = [
        archive.filter(is_recent),
        recent_records,
        saved_state.filter("exit_pending"),
    ]
    return (
        reduce(DataFrame.union, (df.select("uid") for df in source_dfs))
        .dropna()
        .distinct()
    )


class PurgedStores:
    """Copies of stores with inactive users removed. All are replaced atomically, or none if the purge fails.

    Inputs and previous versions are not deleted, so erasure is complete only once their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(HadoopPath(spark, path))

    def replace(self, stores: Mapping[str, DataFrame], active_users: DataFrame) -> None:
        """Copy each store's rows whose ``uid`` is NULL or in ``active_users``, which must be distinct."""
        user_lookup = materialize(
            active_users.select(
                F.col("uid").alias("key"), F.lit(True).alias("is_active")
            )
        )
        lookup_bytes = (
            user_lookup.agg(F.sum(F.octet_length("key") + _USER_ROW_BYTES)).first()[0]
            or 0
        )
        with self.versions.publishing() as staging_dir:
            for name, df in stores.items():
                match_col, row_struct = unused_column_name(df, "user"), F.struct(
                    *map(quoted_name, df.columns)
                )
                joined = lookup_join(
                    df, F.col("uid"), user_lookup, match_col, row_struct, lookup_bytes
                )
                retained = joined.filter(
                    F.col("uid").isNull() | F.col(match_col).isNotNull()
                ).drop(match_col)
                retained.write.parquet((staging_dir / name).path)

    def read(self, store_name: str) -> DataFrame:
        """Read the latest purged version of a store."""
        return self.spark.read.parquet((self.versions.latest() / store_name).path)


def build_erasure_report(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count retained and erased rows and users per store, and per ``table_name`` where that column exists."""

    def label_rows(store_name: str, df: DataFrame, is_kept: bool) -> DataFrame:
        table_name = (
            F.col("table_name") if "table_name" in df.columns else F.lit(store_name)
        )
        return df.select(F.lit(store_name), table_name, "uid", F.lit(is_kept)).toDF(
            "store", "table_name", "uid", "is_kept"
        )

    labelled_dfs = [
        label_rows(name, snapshot[name], snapshot is after)
        for name in before
        for snapshot in (before, after)
    ]
    kept_count = F.col("kept")
    has_user = F.col("uid").isNotNull()
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("store", "table_name", "uid")
        .agg(
            F.count_if("is_kept").alias("kept"),
            F.count_if(~F.col("is_kept")).alias("given"),
        )
        .groupBy("store", "table_name")
        .agg(
            F.sum(kept_count).alias("rows_kept"),
            F.count_if(has_user & (kept_count > 0)).alias("users_kept"),
            F.sum(F.col("given") - kept_count).alias("rows_erased"),
            F.count_if(has_user & (kept_count == 0)).alias("users_erased"),
        )
    )
