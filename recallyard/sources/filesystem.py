"""File and directory operations on any file system Spark is configured to access.

This is the only module that calls the JVM directly. It never processes row data.
"""

import time

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(root).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def as_in_uri(self, path: str) -> str:
        """Return an absolute path in URI-encoded form, without scheme or host."""
        return self._path(path).toUri().getRawPath()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._hadoop.setTimes(self._path(path), int(time.time() * 1000), -1)

    def age(self, path: str) -> float:
        """Return the seconds since a path was last modified, or 0 if it does not exist."""
        statuses = self._hadoop.globStatus(self._path(path)) or []
        return max(
            (time.time() - status.getModificationTime() / 1000 for status in statuses),
            default=0,
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory unless the target exists. Return True on success."""
        if self.exists(target):
            return False
        return self._hadoop.rename(self._path(source), self._path(target))

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers pass only directories they created in this run."""
        self._hadoop.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Mark a directory created in this run for deletion when the Spark application exits."""
        self._hadoop.deleteOnExit(self._path(path))
