"""Maintenance jobs for the keyless landed tables, passed as a union with ``table_name`` and the event columns."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.prices import parse_threshold
from footfall.operators.branches import PRICE_TOPIC, PRICE_TOPIC_PATTERN, price_branch
from footfall.operators.events import with_event_columns, with_price
from footfall.operators.frames import quoted_name
from footfall.operators.landing import parse_envelopes
from footfall.sinks.parquet import folder_name_of, replace_table
from footfall.sinks.tables import ParquetTables
from footfall.sources.schemas import EVENT_COLUMNS

_ROW_COLUMNS = ["table_name", *EVENT_COLUMNS]


class RowCountError(RuntimeError):
    """Raised when a rewritten table's row counts do not reconcile with its input."""


def check_row_counts(landed: DataFrame, deduplicated: DataFrame) -> None:
    """Raise ``RowCountError`` unless each table's ``copies`` sum to its row count in ``landed``."""
    count_deltas = deduplicated.select("table_name", "copies").union(
        landed.select("table_name", F.lit(-1))
    )
    mismatch = (
        count_deltas.groupBy("table_name")
        .agg(F.sum("copies").alias("excess"))
        .filter("excess <> 0")
        .first()
    )
    if mismatch:
        raise RowCountError(
            f"table {mismatch.table_name!r} is off by {mismatch.excess:+d} rows"
        )


def deduplicate_tables(landed: DataFrame, path: str) -> DataFrame:
    """Write and return a deduplicated copy of each table, with each row's occurrence count in ``copies``.

    Any extra columns are preserved and included in the deduplication key. The output is published
    only after the row counts in the written files are reconciled with the input.
    """
    deduplicated = landed.groupBy(*map(quoted_name, landed.columns)).agg(
        F.count("*").alias("copies")
    )
    output = deduplicated.withColumn("table", folder_name_of(F.col("table_name")))
    return replace_table(
        output, path, "table", check=partial(check_row_counts, landed)
    ).drop("table")


def resplit_price_tables(
    landed: DataFrame, threshold: str | int, path: str
) -> DataFrame:
    """Re-split the rows of all price tables at ``threshold`` into two new tables at ``path`` and return them.

    A NULL in a landed table comes from a JSON null, which the branch job treats as 0.
    """
    branch = price_branch(F.coalesce("price", F.lit(0)), parse_threshold(threshold))
    old_table = F.col("table_name")
    rerouted = (
        with_price(landed.filter(old_table.rlike(PRICE_TOPIC_PATTERN)))
        .withColumn("side", branch)
        .select(
            F.format_string(PRICE_TOPIC, "side", F.lit(str(threshold))).alias(
                "table_name"
            ),
            old_table.alias("old_table"),
            (~old_table.startswith(F.col("side"))).alias("changed_side"),
            *EVENT_COLUMNS,
        )
    )
    return replace_table(rerouted, path, "table_name")


def insert_missing(messages: DataFrame, tables: ParquetTables) -> None:
    """Replay enveloped ``messages`` and insert each distinct event that is missing from its target table."""
    sent_events = with_event_columns(parse_envelopes(messages)).select(
        F.col("topic").alias("table_name"),
        "message_id",
        *EVENT_COLUMNS,
        F.lit(False).alias("is_landed"),
    )
    # A single groupBy over the union is null-safe and aggregates duplicates before the shuffle.
    missing_events = (
        sent_events.unionByName(
            tables.read_stacked().withColumn("is_landed", F.lit(True))
        )
        .groupBy(*_ROW_COLUMNS)
        .agg(
            F.min("message_id").alias("message_id"),
            F.max("is_landed").alias("is_landed"),
        )
        .filter(~F.col("is_landed"))
    )
    tables.land_stacked(missing_events, f"repair-{uuid.uuid4().hex}")
