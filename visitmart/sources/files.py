"""Small-file I/O through the Hadoop FileSystem API, so it works on any storage Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str) -> JavaObject:
        return self._make_path(self._path, name)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"Another writer has added {name} to {self._path}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory. This library never deletes any other directory."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "visitmart"
    ) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Atomically move a file to ``new_name`` in ``target``, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        fs = self._files
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(self._entry(name), target._entry(new_name), options)

    def copy(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a small file to ``new_name`` in ``target``, overwriting any existing file."""
        fs = self._files
        source = self._entry(name)
        destination = target._entry(new_name)
        self._hadoop.FileUtil.copy(fs, source, fs, destination, False, fs.getConf())

    def remove(self) -> None:
        self._files.delete(self._path, True)
