"""Directories are streamed in small input splits without modifying the caller's Spark session."""

from pyspark.sql import functions as F

from footfall.operators.frames import shuffle_partitions
from footfall.plans.inputs import create_replay_source
from footfall.session import build_session
from footfall.streaming.job import in_portions
from tests.support import make_event, make_record, collect_values

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_split_size_applies_only_to_stream(spark, inbox, checkpoint, configure):
    configure({"spark.footfall.splitBytes": "1m", MAX_PARTITION_BYTES_KEY: "128m"})
    for record_id in range(20):
        inbox.deliver([make_record(record_id, make_event())])
    partition_counts = []
    writer = inbox.source.stream(spark).writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.processAllAvailable()
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"
    finally:
        query.stop()
    assert partition_counts == [20]
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


def test_session_rebuilt_with_spark_context_config_can_stream(spark, inbox):
    assert build_session(settings={"spark.task.maxFailures": "4"}) is spark
    assert inbox.source.stream(spark).isStreaming


def test_partitions_with_small_or_null_payloads_are_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    batch_df = df.withColumn("msg_value", F.when(F.col("id") < 10, "{}"))
    with in_portions(batch_df, "id") as partitioned_df:
        assert partitioned_df is batch_df


def test_distributes_duplicates_evenly_and_temporarily_increases_shuffle_partitions(
    spark, configure
):
    configure({"spark.footfall.splitBytes": 250})
    batch_df = spark.range(400, numPartitions=1).select(
        F.lit(1).alias("id"), F.lit("x" * 100).alias("msg_value")
    )
    original_partitions = shuffle_partitions(batch_df)
    with in_portions(batch_df, "id") as partitioned_df:
        assert [
            row_count
            for _, row_count in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ] == [10] * 40
        assert shuffle_partitions(batch_df) > 20
    assert shuffle_partitions(batch_df) == original_partitions


def test_replay_sort_bounds_task_size_for_highly_compressed_input(spark, dense_dir):
    replay_df = spark.read.parquet(
        create_replay_source(spark, dense_dir, "web_log_topic", ending=False).path
    )
    assert collect_values(replay_df, "record_id") == list(range(4_000, 4_600))
    rows_per_file = collect_values(
        replay_df.groupBy("_metadata.file_path").count(), "count"
    )
    assert max(rows_per_file) <= 100
