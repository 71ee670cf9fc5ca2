"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop Files API, so they support any path that Spark can read.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folder renames are not atomic on these stores: files are copied one by one.
_OBJECT_STORES = {
    "cos",
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}


class Files:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, for APIs that treat a path without a scheme as local."""
        return self._system.makeQualified(self._to_path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._to_path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._to_path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._to_path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the names in a folder in sorted order, excluding the hidden entries that Spark ignores."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._to_path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._to_path(folder))

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or folder. The target must not exist."""
        if self.qualified(source).partition(":")[
            0
        ] in _OBJECT_STORES and not self.is_file(source):
            raise OSError(
                f"{source} is on a store without atomic renames, where half a batch could pass for a whole"
            )
        if self.exists(target) or not self._system.rename(
            self._to_path(source), self._to_path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a file or folder recursively. Only use this on paths that the caller created in the current run."""
        self._system.delete(self._to_path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._to_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fail if the file already exists."""
        with self.writing(path) as append:
            append(text.encode())

    @contextmanager
    def writing(self, path: str) -> Iterator[Callable[[bytes], None]]:
        """Create a file and yield a function that appends bytes to it. Fail if the file already exists."""
        stream = self._system.create(self._to_path(path), False)
        try:
            yield stream.write
        finally:
            stream.close()
