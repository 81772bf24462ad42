"""Path utilities and atomic writes for Hadoop-compatible file systems.

Output is written to a staging directory and then renamed into place, so readers never see partial
output and a retry can detect a completed write. Like Spark's streaming checkpoints, this requires
atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """Hadoop path wrapper exposing the file system operations the jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> HadoopPath:
        self._files.mkdirs(self._location)
        return self

    def modified_ms(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def set_modified_ms(self, timestamp_ms: int) -> None:
        self._files.setTimes(self._location, timestamp_ms, -1)
        if self.modified_ms() != timestamp_ms:
            raise OSError(
                f"the file system of {self.path} cannot date a file to the millisecond"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[OwnedDirectory]:
        """Yield a new hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = OwnedDirectory(self / f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnedDirectory(HadoopPath):
    """A directory that did not exist when this process claimed it. Only these directories may be deleted."""

    def __init__(self, directory: HadoopPath):
        super().__init__(directory.spark, directory.path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)
