"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. The target must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        subfolder = self._path.suffix(f"/work-{uuid4().hex}")
        self._files.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)
