"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can access.
"""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; ``location`` is its fully qualified URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


def normalize_file_uri(spark: SparkSession, file_uri: str) -> str:
    """Convert a percent-encoded URI from a file scan to the format of ``Folder.location``."""
    return spark._jvm.org.apache.hadoop.fs.Path(
        spark._jvm.java.net.URI(file_uri)
    ).toString()


class TemporaryFolder(Folder):
    """A new, randomly named scratch folder. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)
