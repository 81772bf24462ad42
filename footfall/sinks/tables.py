"""Landing tables: one append-only table per topic, created on demand with automatic schema evolution."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import HadoopPath
from footfall.functions import json_values as J
from footfall.operators.frames import applied
from footfall.operators.landing import (
    ColumnNaming,
    avoiding,
    lower_case,
    with_column_values,
)
from footfall.sinks.parquet import (
    safe_folder_name,
    folder_name_of,
    publish_parts,
    read_folder,
)
from footfall.sources.schemas import EVENT_COLUMNS

DELIVERY_COLUMN = "_delivery"

_DELIVERY_TYPE = "struct<topic: string, message_id: bigint, msg_key: string>"
_STORAGE_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in EVENT_COLUMNS),
        "declared int, further map<string,string>",
    ]
    + [f"{DELIVERY_COLUMN} {_DELIVERY_TYPE}"]
)
# Maps each event column to the bit in ``declared`` that is set when a row declares that column.
_COLUMN_BITMASKS = {name: 1 << index for index, name in enumerate(EVENT_COLUMNS)}


class TableSink(Protocol):
    """A sink that writes topics to landing tables."""

    def land(self, df: DataFrame, load_id: str) -> None:
        """Append landing rows to the tables named by their ``topic``. ``df`` may be evaluated more than once."""


class ParquetTables:
    """Landing tables stored as Parquet under ``path/TABLE/LOAD_ID/``. Writes are idempotent per load ID.

    ``naming`` maps field names to column names, so by default ``Uid`` and ``uid`` share a column. Every
    column is a nullable string, so no value is lost when a field changes its JSON type. The
    ``_delivery`` struct holds each row's source metadata.

    Producers choose the field names, so their number is unbounded. Files therefore store the six event
    columns plus a map of each row's extra fields, which ``read`` expands into columns. The cost of a row
    depends only on its own fields, not on the width of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, naming: ColumnNaming = lower_case
    ):
        self.folder = HadoopPath(spark, path)
        self.naming = avoiding((DELIVERY_COLUMN,), naming)

    def land(self, df: DataFrame, load_id: str) -> None:
        """Append landing rows to all their target tables in a single write."""
        output_df = with_column_values(df, self.naming).select(
            *(applied(J.as_cell, name).alias(name) for name in EVENT_COLUMNS),
            sum(
                F.when(F.col(name).isNull(), 0).otherwise(mask)
                for name, mask in _COLUMN_BITMASKS.items()
            ).alias("declared"),
            applied(_extra_column_values, "further").alias("further"),
            F.struct("topic", "message_id", "msg_key").alias(DELIVERY_COLUMN),
        )
        self._append(output_df, load_id)

    def land_stacked(self, df: DataFrame, load_id: str) -> None:
        """Append already flattened rows with ``table_name``, the event columns and an optional ``message_id``."""
        message_id = F.col("message_id") if "message_id" in df.columns else F.lit(None)
        delivery = (
            F.struct("table_name", message_id, F.lit(None))
            .cast(_DELIVERY_TYPE)
            .alias(DELIVERY_COLUMN)
        )
        self._append(
            df.select(
                *EVENT_COLUMNS,
                F.lit(sum(_COLUMN_BITMASKS.values())).alias("declared"),
                delivery,
            ),
            load_id,
        )

    def read(self, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read ``columns`` from a table, defaulting to all columns seen so far. Missing values are NULL."""
        stored_df = read_folder(
            self.folder / safe_folder_name(table_name), _STORAGE_SCHEMA
        )
        if columns is None:
            seen_columns = {
                row.key
                for row in stored_df.select(F.inline(_declared_column_values()))
                .select("key")
                .distinct()
                .collect()
            }
            columns = [
                *(name for name in EVENT_COLUMNS if name in seen_columns),
                *sorted(seen_columns.difference(EVENT_COLUMNS)),
            ]
        projection = (
            F.col(name) if name in EVENT_COLUMNS else F.col("further")[name].alias(name)
            for name in columns
        )
        return stored_df.select(*projection, DELIVERY_COLUMN)

    def read_stacked(self) -> DataFrame:
        """Read the union of all tables as ``table_name``, ``message_id`` and the event columns."""
        return self._read_all().select(
            "table_name", f"{DELIVERY_COLUMN}.message_id", *EVENT_COLUMNS
        )

    def profile(self) -> DataFrame:
        """Return one row per table and column, with the table's row count and the column's non-NULL count."""
        stored_df = self._read_all()
        return (
            stored_df.select("table_name", F.inline(_declared_column_values()))
            .groupBy("table_name", F.col("key").alias("column_name"))
            .agg(F.count("value").alias("filled_count"))
            .join(
                stored_df.groupBy("table_name").agg(F.count("*").alias("row_count")),
                "table_name",
            )
            .select(
                "table_name",
                "column_name",
                F.lit("string").alias("column_type"),
                "row_count",
                "filled_count",
            )
        )

    def _append(self, df: DataFrame, load_id: str) -> None:
        table_folder = folder_name_of(F.col(DELIVERY_COLUMN)["topic"])
        publish_parts(
            df, table_folder, self.folder, lambda name: self.folder / name / load_id
        )

    def _read_all(self) -> DataFrame:
        return read_folder(self.folder, _STORAGE_SCHEMA).withColumn(
            "table_name", F.col(DELIVERY_COLUMN)["topic"]
        )


def _extra_column_values(fields: Column) -> Column:
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(*EVENT_COLUMNS))
    return F.transform_values(extra_fields, lambda _, field: J.as_cell(field["value"]))


def _declared_column_values() -> Column:
    """Return an array of (``key``, ``value``) structs, one for each column a stored row declares."""
    event_entries = (
        F.when(
            F.col("declared").bitwiseAND(mask) > 0,
            F.struct(F.lit(name).alias("key"), F.col(name).alias("value")),
        )
        for name, mask in _COLUMN_BITMASKS.items()
    )
    return F.concat(
        F.array_compact(F.array(*event_entries)),
        F.coalesce(F.map_entries("further"), F.array()),
    )
