"""Helpers for replaying a stored table as a stream, for jobs that depend on arrival order."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.functions.times import from_micros
from footfall.sources.streams import get_split_bytes
from footfall.streaming.job import END_OF_INPUT, estimate_partition_count

_ROW_GROUPS_PER_SPLIT = 4


def write_in_arrival_order(
    df: DataFrame, target_dir: HadoopPath, table_bytes: int, batch_bytes: int
) -> None:
    """Atomically write ``df``, about ``table_bytes`` of Parquet, to a new ``target_dir`` in arrival order.

    A table's files are unordered. The copy is range-partitioned by arrival time, and its files are given
    increasing modification times so a stream reads them in that order. A micro-batch of ``batch_bytes`` gets
    at least one file per core. Each file holds at most about one split (see ``get_split_bytes``), in row groups
    that several tasks can read in parallel. A single task writes each file, so its uncompressed size is also
    bounded, regardless of the compression ratio. The first column must be an ID: it breaks ties between rows
    with the same arrival time.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = get_split_bytes(df.sparkSession)
    num_files = num_cores * max(
        1,
        ceil(table_bytes / min(batch_bytes, num_cores * split_bytes)),
        ceil(estimate_partition_count(df) / num_cores),
    )
    partitioned_df = df.repartitionByRange(num_files, "arrived_at", df.columns[0])
    with target_dir.parent.staging() as staging_dir:
        partitioned_df.write.option(
            "parquet.block.size", ceil(split_bytes / _ROW_GROUPS_PER_SPLIT)
        ).parquet(staging_dir.path)
        part_files = [
            staging_dir / name
            for name in sorted(
                staging_dir.children(), key=lambda name: int(name.split("-")[1])
            )
        ]
        for modified_ms, part_file in enumerate(
            part_files, start=part_files[0].modified_ms()
        ):
            part_file.set_modified_ms(modified_ms)
        staging_dir.move_to(target_dir)


def with_end_marker(df: DataFrame) -> DataFrame:
    """Append a final clock marker to ``df`` that signals end of input to a ``ClockedJob``."""
    end_time = from_micros(F.lit(END_OF_INPUT)).alias("arrived_at")
    marker_df = df.sparkSession.range(1, numPartitions=1).select(
        end_time, F.lit(True).alias("is_clock")
    )
    return df.withColumn("is_clock", F.lit(False)).unionByName(
        marker_df, allowMissingColumns=True
    )
