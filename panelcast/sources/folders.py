"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files in this directory."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def child_names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size_in_bytes(self) -> int:
        """Return the total size of all files under this path, or the file size if the path is a file."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in this directory."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it does not exist."""
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def commit(self) -> None:
        """Write the commit marker to mark the contents as complete. Readers ignore uncommitted directories."""
        file_system, marker_path = (self / COMMIT_MARKER)._resolve()
        file_system.create(marker_path, True).close()

    def is_committed(self) -> bool:
        return (self / COMMIT_MARKER).exists()

    def make_temporary_child(self, name: str) -> HadoopFolder:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self / name
        file_system, path = child._resolve()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
