"""Access to small control files on any Hadoop file system (HDFS, object store, local disk)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths matching a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def has(self, name: str) -> bool:
        """Check whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "work"):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at(""))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._at(""))
