"""Tests for Spark Kafka connector options and row schemas. No broker is contacted."""

from pyspark.sql import functions as F
from footfall.sources.schemas import MESSAGES_SCHEMA
from footfall.sources.streams import FolderSource, KafkaSource, from_kafka_rows

# Placeholder address.
BOOTSTRAP_SERVERS = "broker.example:9092"

KAFKA_SCHEMA = "topic string, partition bigint, offset bigint, timestamp bigint, key string, value string"


def test_new_run_starts_from_latest_offsets():
    source = KafkaSource(
        BOOTSTRAP_SERVERS,
        starting_offsets="earliest",
        options={"maxOffsetsPerTrigger": "10"},
    )
    assert source.paced
    assert source.from_newest(0).reader_options()["startingOffsets"] == "latest"


class FakeKafkaSource(FolderSource):
    """File-backed source that simulates rows from Spark's Kafka reader."""

    def stream(self, spark):
        return from_kafka_rows(
            super()
            .stream(spark)
            .withColumn("timestamp", F.timestamp_seconds("timestamp"))
        )
