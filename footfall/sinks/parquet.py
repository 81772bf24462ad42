"""Append-only and versioned Parquet tables.

Data is never overwritten in place. Each load or version is committed with a single rename, so a failed
job leaves the previous data readable. Appends are idempotent: an existing load ID is skipped.
"""

import hashlib
import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.folders import HadoopPath, OwnedDirectory
from footfall.operators.frames import create_empty_df, quoted_name

PART_COLUMN = "_part"

_SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._+-]{0,199}"


def safe_folder_name(name: str) -> str:
    """Return ``name`` if it is a valid directory name on all file systems, otherwise a hash of it."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else "~" + hashlib.sha256(name.encode()).hexdigest()
    )


def folder_name_of(name: Column) -> Column:
    """Return the column expression equivalent of ``safe_folder_name``."""
    return F.when(name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256))
    )


def publish_parts(
    df: DataFrame,
    partition_key: Column,
    root: HadoopPath,
    get_target: Callable[[str], HadoopPath],
) -> None:
    """Stage ``df`` in one partitioned write, then move each partition to its target path unless that exists."""
    with root.staging() as staging_dir:
        df.withColumn(PART_COLUMN, partition_key).write.partitionBy(
            PART_COLUMN
        ).parquet(staging_dir.path)
        for partition_name in staging_dir.children():
            target_dir = get_target(partition_name.removeprefix(f"{PART_COLUMN}="))
            if not target_dir.exists():
                (staging_dir / partition_name).move_to(target_dir)


def read_folder(folder: HadoopPath, schema: str) -> DataFrame:
    """Read all Parquet files under ``folder``. Missing columns are NULL, and a missing folder yields no rows."""
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return (
        folder.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )


class AppendTable:
    """An append-only table with an explicit schema, stored as ``path/LOAD_ID/*.parquet``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = HadoopPath(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the table's columns from ``df`` unless ``load_id`` already exists. Empty input writes no files."""
        publish_parts(
            df.select(*_quoted_column_names(self.schema)),
            F.lit("all"),
            self.folder,
            lambda _: self.folder / load_id,
        )

    def read(self) -> DataFrame:
        """Read the rows from all loads."""
        return read_folder(self.folder, self.schema)


class DatePartitionedLog:
    """An append-only table partitioned by date for selective reads, stored as ``path/DATE/LOAD_ID/*.parquet``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self.folder = HadoopPath(spark, path)
        self.schema = schema
        self.time_column = time_column

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the table's columns from ``df``, skipping date partitions that already contain ``load_id``."""
        date_col = F.col(self.time_column).cast("date")
        publish_parts(
            df.select(*_quoted_column_names(self.schema)),
            date_col,
            self.folder,
            lambda day: self.folder / day / load_id,
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read stored rows within the time range of ``df``, listing only the partitions for dates in ``df``."""
        time_col = F.col(self.time_column)
        bounds_df = df.groupBy(time_col.cast("date").alias("day")).agg(
            F.min(time_col).alias("first"), F.max(time_col).alias("last")
        )
        bounds = (
            bounds_df.orderBy("day")
            .select(*(F.col(name).cast("string") for name in bounds_df.columns))
            .collect()
        )
        paths = [
            folder.path for row in bounds if (folder := self.folder / row.day).exists()
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        stored_df = self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return stored_df.filter(
            time_col.between(
                *(
                    F.lit(bound).cast("timestamp_ntz")
                    for bound in (bounds[0].first, bounds[-1].last)
                )
            )
        )


class VersionStore:
    """Manages version directories named ``vNNNNNNNNN`` with an optional ``-LABEL``. Assumes a single writer.

    If ``keep`` is set, only the latest ``keep`` versions published by this instance are retained.
    Versions from earlier runs are never deleted.
    """

    def __init__(self, folder: HadoopPath, keep: int | None = None):
        self.folder = folder
        self._keep = keep
        self._published: list[OwnedDirectory] = []

    def all(self) -> list[HadoopPath]:
        """List all versions, oldest first."""
        return [
            self.folder / name
            for name in self.folder.children()
            if re.match(r"v[0-9]{9}", name)
        ]

    def latest(self) -> HadoopPath | None:
        """Return the latest version, or None if there are no versions."""
        return next(reversed(self.all()), None)

    @staticmethod
    def number(version: HadoopPath | None) -> int:
        """Return the 1-based version number, or 0 if ``version`` is None."""
        return int(version.name[1:10]) if version else 0

    def has(self, label: str) -> bool:
        """Return whether a version with ``label`` exists."""
        return any(
            version.name.partition("-")[2] == safe_folder_name(label)
            for version in self.all()
        )

    @contextmanager
    def publishing(
        self, label: str = "", in_use: Collection[str] = ()
    ) -> Iterator[HadoopPath]:
        """Yield a staging path and commit it as the next version unless the block raises.

        Versions named in ``in_use`` when the block exits are exempt from retention cleanup.
        """
        next_number = self.number(self.latest()) + 1
        version = OwnedDirectory(
            self.folder
            / f"v{next_number:09d}{'-' + safe_folder_name(label) if label else ''}"
        )
        with self.folder.staging() as staging_dir:
            yield staging_dir / version.name
            (staging_dir / version.name).move_to(version)
        if self._keep is not None:
            self._published.append(version)
            for expired in [
                published
                for published in self._published
                if published.name not in in_use
            ][: -self._keep]:
                self._published.remove(expired)
                expired.remove()


class VersionedTable:
    """A table stored as full snapshots, where the highest version is current."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionStore(HadoopPath(spark, path), keep)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        label: str = "",
    ) -> None:
        """Publish ``df`` as a new version. ``check`` validates the staged data and may raise to abort the commit."""
        with self.versions.publishing(label) as staging_dir:
            df.write.partitionBy(*partition_by).parquet(staging_dir.path)
            if check is not None:
                check(self._read(staging_dir))

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        latest = self.versions.latest()
        return (
            self._read(latest) if latest else create_empty_df(self.spark, self.schema)
        )

    def _read(self, version: HadoopPath) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(version.path)
            .select(*_quoted_column_names(self.schema))
        )


def replace_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Publish ``df`` as the current version of the ``VersionedTable`` at ``path`` and read it back."""
    schema = ", ".join(f"{quoted_name(name)} {dtype}" for name, dtype in df.dtypes)
    table = VersionedTable(df.sparkSession, path, schema)
    table.replace(df, partition_by, check)
    return table.read()


class DatePartitionedTable:
    """A versioned table with per-date replacement, stored as ``path/VERSION/date=DATE/section=SECTION/``.

    Each version contains only the date partitions it replaces and commits them atomically. Its ``_dates``
    manifest maps every date to its current version. Sections are subpartitions for rows that are written
    together but read separately. ``keep`` controls retention as in ``VersionStore``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        keep: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.date_column = date_column
        self.versions = VersionStore(HadoopPath(spark, path), keep)

    def replace(
        self,
        df: DataFrame,
        dates: Collection[date] = (),
        label: str = "",
        section: Column | None = None,
    ) -> None:
        """Replace the date partitions present in ``df``, and clear any of ``dates`` that have no rows in it."""
        manifest = self._current()
        partition_cols = {
            "date": F.col(self.date_column),
            "section": F.lit("all") if section is None else section,
        }
        output_df = df.withColumns(partition_cols).select(
            *_quoted_column_names(self.schema), *partition_cols
        )
        with self.versions.publishing(label, in_use=manifest.values()) as staging_dir:
            output_df.write.partitionBy(*partition_cols).parquet(staging_dir.path)
            for day in dates:
                (staging_dir / f"date={day}").create()
            manifest.update(dict.fromkeys(staging_dir.children(), staging_dir.name))
            (staging_dir / "_dates").write_text(json.dumps(manifest))

    def read(
        self, dates: Collection[date] | None = None, section: str = "all"
    ) -> DataFrame:
        """Read the current rows of ``section``, optionally limited to ``dates``."""
        manifest = self._current()
        partitions = (
            manifest
            if dates is None
            else manifest.keys() & {f"date={day}" for day in dates}
        )
        folders = (
            self.versions.folder / manifest[name] / name / f"section={section}"
            for name in sorted(partitions)
        )
        paths = [folder.path for folder in folders if folder.exists()]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _current(self) -> dict[str, str]:
        latest = self.versions.latest()
        return json.loads((latest / "_dates").read_text()) if latest else {}


def _quoted_column_names(schema: str) -> list[str]:
    return [quoted_name(name) for name in StructType.fromDDL(schema).names]
