"""Path utilities for any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path backed by the Hadoop FileSystem API, with one interface for HDFS, object stores and local disks."""

    def __init__(self, spark: SparkSession, location: object) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def sibling(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self._location.removesuffix(self.name) + name)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def move_into(self, folder: SharedPath) -> None:
        """Move this file or folder into ``folder``. Fails if the target path already exists."""
        target = folder / self.name
        self._files.mkdirs(folder._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        """Create this folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[SharedPath]:
        """Create this folder, which must not already exist, and delete it when the context exits."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)


def save_parquet(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.parquet(str(folder))
    return folder.spark.read.schema(df.schema).parquet(str(folder))
