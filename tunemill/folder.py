"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether the named child exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``add_bytes``."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file without overwriting an existing one."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")

    def remove_on_exit(self) -> None:
        """Delete the folder on application exit. Use only for folders the caller created."""
        self._files.deleteOnExit(self._root)

    def make_temporary_child(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already.")
        child = self._child(name)
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return f"{self.path}/{name}"
