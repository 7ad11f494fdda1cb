"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for listing, renaming and small text file I/O on the file system of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the names of all entries matching a glob pattern, sorted by path."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [entry.getPath().getName() for entry in matches]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename a directory unless the target exists, and return whether it succeeded."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination):
            return False
        return self._system.rename(self._path(source), destination)
