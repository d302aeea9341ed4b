"""Read and write small marker files on the cluster's configured file system."""

import uuid

from pyspark.sql import SparkSession


class MarkerFolder:
    """A directory of marker files, accessed via the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system's scheme if the path has none."""
        return self._files.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether a glob pattern matches any path under the directory."""
        return bool(self._files.globStatus(self._child(pattern)))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def n_bytes(self) -> int:
        """Return the total size in bytes of the path, which may be a directory or a single file."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        self.create(temp_name, text)
        if not self._files.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"Could not publish {name} in {self.uri}")

    def modified_at(self, name: str) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._child(name)).getModificationTime() / 1000

    def _child(self, name: str):
        return self._new_path(self._path, name)
