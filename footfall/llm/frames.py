"""Helpers for referencing and adding columns on DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import unused_column_name, quoted_name


def quoted_col(name: str) -> Column:
    """Return a column reference with ``name`` quoted so that it is treated literally."""
    return F.col(quoted_name(name))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
