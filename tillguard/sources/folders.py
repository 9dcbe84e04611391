"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from tillguard.errors import StorageError


class Folder:
    """A caller-supplied path that can be inspected and written to, but never deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = self._java("fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The location with glob characters escaped for Spark's readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.location)

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def modified_at(self) -> int | None:
        """Return the time an entry was last added or removed, in epoch milliseconds."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. For a file, list its own name."""
        if not self.exists():
            return []
        entry_names = (
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._path))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def matches(self, glob_pattern: str) -> list[list[str]]:
        """Return the relative path components of each entry matching a glob such as ``*/date=*``."""
        statuses = self._system.globStatus(
            self._java("fs.Path")(f"{self.pattern}/{glob_pattern}")
        )
        return [
            path.split("/")[-glob_pattern.count("/") - 1 :]
            for path in self._paths(statuses)
        ]

    def make(self) -> None:
        if not self._system.mkdirs(self._path):
            raise StorageError(f"cannot make the folder {self.location}")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        subfolder = ManagedFolder(
            self.spark, f"{self.location}/{prefix}-{uuid.uuid4().hex}"
        )
        subfolder.make()
        return subfolder

    def _paths(self, statuses) -> list[str]:
        # Streaming jobs create thousands of entries, so fetch the paths from the JVM as a single string.
        paths = self._java("fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return listing.split("\0") if listing else []

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


class ManagedFolder(Folder):
    """A folder that this process created with ``new_child`` and can therefore move or delete."""

    def part(self, name: str) -> ManagedFolder:
        """Return a managed handle to a subfolder written inside this folder."""
        return ManagedFolder(self.spark, f"{self.location}/{name}")

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its fully qualified URI."""
        stream = self._system.create(self.child(name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.address}/{name}"

    def move_to(self, target: Folder) -> ManagedFolder:
        """Move the folder with a single rename. The target must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise StorageError(
                f"cannot publish {target.location}: is another job writing there?"
            )
        return ManagedFolder(self.spark, target.location)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
