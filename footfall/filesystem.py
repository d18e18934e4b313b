"""File and directory operations on any Hadoop file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_temporary(self, directory: str) -> "TemporaryFolder":
        """Create a new directory that is deleted on application exit, unless removed earlier."""
        if self.exists(directory):
            raise FileExistsError(directory)
        path = self._path(directory)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return TemporaryFolder(directory, self._fs, path)


class TemporaryFolder:
    """A temporary directory created by this process. The library deletes no other directories."""

    def __init__(self, location: str, hadoop_fs, hadoop_path):
        self.location = location
        self._fs = hadoop_fs
        self._path = hadoop_path

    def child(self, name: str) -> "TemporaryFolder":
        """Return a handle to a subdirectory that can be removed independently."""
        return TemporaryFolder(
            f"{self.location}/{name}", self._fs, self._path.suffix(f"/{name}")
        )

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
