"""Readers for the tables in a data directory, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.schemas import TABLE_SCHEMAS
from footfall.sources.streams import FolderSource


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_table_source(
    data_dir: str, name: str, bytes_per_batch: int | None = None
) -> FolderSource:
    """Create a streaming source for a table.

    Its files are unordered, so set ``bytes_per_batch`` only if record order does not matter.
    """
    return FolderSource(
        table_path(data_dir, name), TABLE_SCHEMAS[name], bytes_per_batch=bytes_per_batch
    )
