"""Streaming sources for Parquet directories, JSON Lines directories and Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.folders import HadoopPath
from footfall.functions.times import from_instant
from footfall.session import stream_with_settings
from footfall.sources.schemas import RECORDS_SCHEMA

INPUT_TOPIC = "web-log-topic"

DEFAULT_RECORDS_PER_BATCH = 10_000_000

SPLIT_BYTES_SETTING = "spark.footfall.splitBytes"

# Jobs cache parsed records, which are at least ten times the size of the compressed messages.
_SPLIT_BYTES = 16 * 2**20
_SPARK_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_PARTITION_BITS = 16


def get_split_bytes(spark: SparkSession) -> int:
    """How much of a stream's files one task takes: ``spark.footfall.splitBytes``, or Spark's split if that is less."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    configured_size = spark.conf.get(SPLIT_BYTES_SETTING, str(_SPLIT_BYTES))
    return min(
        map(
            java_utils.byteStringAsBytes,
            (configured_size, spark.conf.get(_SPARK_SPLIT_SETTING)),
        )
    )


class Source(Protocol):
    """An input source for a streaming job."""

    @property
    def paced(self) -> bool:
        """Whether the source is rate limited, so a backlog may span several micro-batches."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the source as a streaming DataFrame."""

    def from_newest(self, start_time_ms: int) -> Source:
        """Return a copy of this source that skips data from before ``start_time_ms``, the job's start time."""


@dataclass(frozen=True)
class FolderSource:
    """Streams Parquet files at or under ``path`` in modification time order.

    Jobs that depend on arrival order expect newer files to contain later arrivals. File and row order
    within a micro-batch does not matter. Set either ``files_per_batch`` or ``bytes_per_batch`` to limit
    the micro-batch size; the remaining backlog goes to later batches. Larger micro-batches get more tasks
    rather than larger ones: each task reads one split (see ``get_split_bytes``) of whole row groups.
    """

    path: str
    schema: str = RECORDS_SCHEMA
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    written_from_ms: int | None = None

    @property
    def paced(self) -> bool:
        return self.files_per_batch is not None or self.bytes_per_batch is not None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_with_settings(
            spark, {_SPARK_SPLIT_SETTING: str(get_split_bytes(spark))}, self._rows
        )

    def from_newest(self, start_time_ms: int) -> FolderSource:
        return replace(self, written_from_ms=start_time_ms)

    def _rows(self, spark: SparkSession) -> DataFrame:
        reader = self._reader(spark).option("recursiveFileLookup", True)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        location = HadoopPath(spark, self.path)
        # The file source rejects a direct path to a single file, but accepts a glob that matches it.
        df = reader.load(
            f"{location.parent.path}/{{{location.name}}}"
            if location.is_file()
            else self.path
        )
        if self.written_from_ms is None:
            return df
        return df.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_millis(F.lit(self.written_from_ms))
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.format("parquet").schema(self.schema)


class JsonLinesSource(FolderSource):
    """Streams text files with one message per line as records with NULL keys. Empty lines are skipped.

    A file's modification time is its arrival time. Each file acts as a partition with line numbers as
    offsets: ``file`` and ``offset_no`` identify a record, and ``partition_id`` is a hash of ``file``.
    ``record_id`` increases within a file of any length and is only a tiebreaker. Files are read whole
    to number their lines, so roll them at a few tens of megabytes.
    """

    def _rows(self, spark: SparkSession) -> DataFrame:
        files_df = super()._rows(spark)
        lines_df = files_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.xxhash64("_metadata.file_path").alias("partition_id"),
            from_instant(F.col("_metadata.file_modification_time")).alias("arrived_at"),
            F.posexplode(F.split("value", r"\r?\n")).alias("line", "msg_value"),
        )
        return lines_df.filter(F.col("msg_value") != "").select(
            (F.shiftright("partition_id", 1) + F.col("line")).alias("record_id"),
            "partition_id",
            F.col("line").cast("bigint").alias("offset_no"),
            "arrived_at",
            F.lit(None).cast("string").alias("msg_key"),
            "msg_value",
            "file",
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.format("text").option("wholetext", True)


@dataclass(frozen=True)
class KafkaSource:
    """Streams the Kafka topics matching the ``topics`` pattern. Requires the ``spark-sql-kafka-0-10`` package.

    The record timestamp is used as the arrival time, so let the broker set it (``LogAppendTime``).
    Micro-batches are capped at ``records_per_batch``, so a backlog after an outage is processed incrementally.
    """

    servers: str
    topics: str = INPUT_TOPIC
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_batch: int = DEFAULT_RECORDS_PER_BATCH

    paced = True

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka reader."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": self.topics,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def from_newest(self, start_time_ms: int) -> KafkaSource:
        return replace(self, starting_offsets="latest")


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka rows to the columns of both the input record and topic message schemas.

    The ID bit-packs the offset and partition, so it is unique within a topic and increases within a partition.
    """
    packed_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return kafka_df.select(
        packed_id.alias("record_id"),
        packed_id.alias("message_id"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("offset_no"),
        from_instant(F.col("timestamp")).alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
