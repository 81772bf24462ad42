"""Base classes and lifecycle management shared by all streaming jobs."""

import json
import logging
import time
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from math import ceil
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.folders import HadoopPath
from footfall.functions.times import from_micros, datetime_to_micros
from footfall.operators.frames import estimate_row_bytes, shuffle_partitions, spread
from footfall.session import default_settings, is_local
from footfall.sources.streams import Source, get_split_bytes

_log = logging.getLogger(__name__)

# Sentinel timestamp in epoch microseconds, later than any valid event time.
END_OF_INPUT = 300_000_000_000 * 1_000_000

# Maximum uncompressed message text per task, as a multiple of ``get_split_bytes``. A typical event split is smaller.
_TEXT_EXPANSION_FACTOR = 8

# Defaults, applied unless already set on the session.
STREAM_SETTINGS = {
    # Keep state off-heap, use changelog checkpointing, and skip the per-write lookup needed only for row counts.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions map-side before the shuffle to reduce skew from high-volume users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # The JVM does not JIT-compile larger methods, and generated code for a wide database table would exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass
class StreamJob(ABC):
    """A named streaming query over ``source`` that records its progress in the ``checkpoint`` directory.

    A job started on an existing checkpoint resumes where the previous run stopped. Each micro-batch is
    written under a *load ID*, ``STREAM-BATCH_ID``, that is unique across jobs and runs but stable when
    the batch is replayed after a crash. Sinks that skip known load IDs therefore get exactly-once
    semantics.
    """

    name: ClassVar[str]
    sink_names: ClassVar[tuple[str, ...]] = ()
    every_seconds: ClassVar[float] = 10

    spark: SparkSession
    source: Source
    checkpoint: str
    query: StreamingQuery | None = field(default=None, init=False)

    def read(self) -> DataFrame:
        """Return the input as a streaming DataFrame."""
        return self.source.stream(self.spark)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming plan."""
        return df

    @abstractmethod
    def write(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch. May be retried with the same batch and load ID; load IDs sort in batch order."""

    @property
    def folder(self) -> HadoopPath:
        """The checkpoint directory. Spark's own checkpoint files are in its ``progress`` subdirectory."""
        return HadoopPath(self.spark, self.checkpoint)

    @property
    def is_running(self) -> bool:
        """Whether the job has been started and has neither stopped nor failed."""
        return self.query is not None and self.query.isActive

    def start(self, trigger_seconds: float | None = None) -> Self:
        """Run in the background with a processing-time trigger until stopped."""
        interval = self.every_seconds if trigger_seconds is None else trigger_seconds
        self._launch(processingTime=f"{int(interval * 1000)} milliseconds")
        return self

    def stop(self, timeout_seconds: float = 60) -> bool:
        """Wait up to ``timeout_seconds`` for the active micro-batch, then stop. Return whether the job was running."""
        if not self.is_running:
            return False
        deadline = time.monotonic() + timeout_seconds
        last_batch_id = self._last_batch()
        while (
            self.query.status["isTriggerActive"]
            and self._last_batch() == last_batch_id
            and time.monotonic() < deadline
        ):
            time.sleep(0.02)
        self.query.stop()
        return True

    def drain(self) -> Self:
        """Process all available input, then stop. A later run can process new input."""
        return self._run(availableNow=True)

    def catch_up(self) -> Self:
        """Block until all available input has been processed, whether or not the job is running."""
        if not self.is_running:
            return self.drain()
        self.query.processAllAvailable()
        return self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def _last_batch(self) -> int | None:
        progress = self.query.lastProgress
        return progress.batchId if progress else None

    def _run(self, **trigger) -> Self:
        query = self._launch(**trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def _launch(self, **trigger) -> StreamingQuery:
        if self.is_running:
            raise RuntimeError(f"{self.name} is already running")
        settings = dict(STREAM_SETTINGS)
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        writer = (
            self.transform(self.read())
            .writeStream.queryName(
                f"{self.name}-{zlib.crc32(self.folder.path.encode()):08x}"
            )
            .option("checkpointLocation", (self.folder / "progress").path)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, settings):
            self.query = writer.start()
        return self.query

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((self.folder / "progress" / "metadata").read_text())["id"]
        load_id = f"{self.name}-{query_id}-{batch_id:09d}"
        start_time = time.monotonic()
        with _scale_shuffle_for_batch(batch_df):
            self.write(batch_df, load_id)
        _log.info("wrote %s in %.1f seconds", load_id, time.monotonic() - start_time)


class ClockedJob(StreamJob):
    """A job that emits output as a logical clock, driven by ``arrived_at``, advances.

    The clock only advances with the input, so the job also reads *clock markers* from its checkpoint:
    rows with ``is_clock`` set that act as watermarks, signaling that all earlier records have arrived.
    A source may also supply its own markers.
    """

    def read(self) -> DataFrame:
        markers_df = self.spark.readStream.text((self.folder / "clock").create().path)
        clock_df = markers_df.select(
            from_micros(F.col("value").cast("bigint")).alias("arrived_at")
        )
        df = super().read()
        if "is_clock" not in df.columns:
            df = df.withColumn("is_clock", F.lit(False))
        return df.unionByName(
            clock_df.withColumn("is_clock", F.lit(True)), allowMissingColumns=True
        )

    def advance_to(self, timestamp: datetime) -> Self:
        """Process all available input, then advance the clock to ``timestamp`` without further input."""
        return self._advance(datetime_to_micros(timestamp))

    def finish(self) -> Self:
        """Mark the input as complete and flush all pending output. The checkpoint cannot be reused afterwards."""
        return self._advance(END_OF_INPUT)

    def _advance(self, epoch_micros: int) -> Self:
        if self.is_running or self.source.paced:
            self.catch_up()
        marker_path = self.folder / "clock" / str(epoch_micros)
        if not marker_path.exists():
            with self.folder.staging() as staging_dir:
                (staging_dir / "mark").write_text(str(epoch_micros))
                (staging_dir / "mark").move_to(marker_path)
        return self.catch_up()


@contextmanager
def in_portions(batch_df: DataFrame, id_column: str) -> Iterator[DataFrame]:
    """Yield the micro-batch, partitioned so that each task parses and caches a bounded amount of text.

    The on-disk split size is not a reliable bound: row groups cannot be split, and text may be highly
    compressible. The uncompressed size of each partition is therefore measured first. If any is too large,
    the rows are repartitioned evenly by total size, and the shuffle partition count is raised to match
    within the block. Keys and empty messages are also cached, so they count toward the size.
    """
    spark = batch_df.sparkSession
    partition_sizes = _get_partition_sizes(batch_df)
    if max(partition_sizes, default=0) <= _max_partition_bytes(spark):
        yield spread(batch_df, id_column)
        return
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        _partition_count_for_size(spark, sum(partition_sizes)),
    )
    with _ensure_min_shuffle_partitions(batch_df, num_partitions):
        yield batch_df.repartition(num_partitions)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions ``df`` needs to bound the text size per task. Triggers a scan of ``df``."""
    return _partition_count_for_size(df.sparkSession, sum(_get_partition_sizes(df)))


def scale_shuffle_for_state(
    batch_df: DataFrame, state_df: DataFrame
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to fit ``state_df``, which may be much larger than ``batch_df``."""
    return _ensure_min_shuffle_partitions(batch_df, estimate_partition_count(state_df))


def _get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.sum(estimate_row_bytes(df)))
        .collect()
    ]


def _max_partition_bytes(spark: SparkSession) -> int:
    return _TEXT_EXPANSION_FACTOR * get_split_bytes(spark)


def _partition_count_for_size(spark: SparkSession, total_bytes: int) -> int:
    return ceil(2 * total_bytes / _max_partition_bytes(spark))


def _scale_shuffle_for_batch(batch_df: DataFrame) -> AbstractContextManager[None]:
    """Scale up the stream session's shuffle partitions so each gets fewer than two input splits of ``batch_df``."""
    base_partitions = shuffle_partitions(batch_df)
    return _ensure_min_shuffle_partitions(
        batch_df, base_partitions * (batch_df.rdd.getNumPartitions() // base_partitions)
    )


@contextmanager
def _ensure_min_shuffle_partitions(
    batch_df: DataFrame, min_partitions: int
) -> Iterator[None]:
    conf = batch_df.sparkSession.conf
    original_partitions = shuffle_partitions(batch_df)
    conf.set("spark.sql.shuffle.partitions", max(original_partitions, min_partitions))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", original_partitions)
