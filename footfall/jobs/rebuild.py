"""Rebuild a consolidated event history from all source stores."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.envelopes import parse_payload_fields
from footfall.functions.times import strict_time
from footfall.operators.events import with_event_columns, with_fields
from footfall.operators.exits import EXIT_TOPIC
from footfall.operators.frames import with_column_evaluated_once
from footfall.sinks.parquet import VersionedTable
from footfall.sources.schemas import EVENT_COLUMNS

_HISTORY_SCHEMA = ", ".join(
    [f"{name} string" for name in EVENT_COLUMNS]
    + [
        "event_date date, sources array<string>, copies bigint, was_exit boolean, content string, outcome string"
    ]
)


class EventHistory:
    """Deduplicated events partitioned by event date, stored alongside quarantined rows.

    The sources share no ID, so rows are deduplicated on all six event fields. A rebuild scans each
    source once, aggregates duplicates before the shuffle, and fully replaces the previous output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _HISTORY_SCHEMA)

    def rebuild(
        self,
        landed: DataFrame,
        messages: DataFrame,
        archive: DataFrame,
        records: DataFrame,
    ) -> None:
        """Rebuild from the unioned landed tables, the output topic payloads, the archive and the raw topic."""
        msg_value = F.col("msg_value")
        payloads = with_column_evaluated_once(
            messages, "fields", parse_payload_fields(msg_value)
        )
        source_dfs = [
            _normalize_source_rows(
                landed, "landed", F.to_json(F.struct("*")), F.col("table_name")
            ),
            _normalize_source_rows(
                with_event_columns(payloads), "envelope", msg_value, F.col("topic")
            ),
            _normalize_source_rows(
                archive, "archive", F.to_json(F.struct("*")), F.lit("")
            ),
            _normalize_source_rows(
                with_event_columns(with_fields(records)), "topic", msg_value, F.lit("")
            ),
        ]
        history = (
            reduce(DataFrame.union, source_dfs)
            .groupBy(*EVENT_COLUMNS, "outcome", "event_date", "content")
            .agg(
                F.sort_array(F.collect_set("source")).alias("sources"),
                F.count("*").alias("copies"),
                F.bool_or("was_exit").alias("was_exit"),
            )
        )
        self.table.replace(history, ["outcome", "event_date"])

    def events(self) -> DataFrame:
        """Return each distinct event with its ``sources``, total number of ``copies`` and ``was_exit`` flag."""
        return (
            self.table.read()
            .filter(F.col("outcome") == "event")
            .drop("content", "outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return ``sources``, ``content``, ``copies`` and ``reason`` for rows lacking a user or a valid timestamp."""
        rejected = self.table.read().filter(F.col("outcome") != "event")
        return rejected.select(
            "sources", "content", "copies", F.col("outcome").alias("reason")
        )


def _normalize_source_rows(
    df: DataFrame, source: str, content: Column, topic: Column
) -> DataFrame:
    event_date = strict_time(F.col("evt_time")).cast("date")
    is_malformed = F.col("fields").isNull() if "fields" in df.columns else F.lit(False)
    reason = (
        F.when(is_malformed, "no_event")
        .when(F.col("uid").isNull(), "no_user")
        .when(event_date.isNull(), "bad_time")
    )
    return df.select(
        *EVENT_COLUMNS,
        F.coalesce(reason, F.lit("event")).alias("outcome"),
        F.when(reason.isNull(), event_date).alias("event_date"),
        F.when(reason.isNotNull(), content).alias("content"),
        F.lit(source).alias("source"),
        (topic == EXIT_TOPIC).alias("was_exit"),
    )
