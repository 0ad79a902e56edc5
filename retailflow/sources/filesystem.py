"""File system helpers for any storage that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop ``FileSystem`` for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, with scheme, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List this directory's non-hidden entries; empty if it does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_sibling(self) -> Location:
        """Return a unique hidden path in the same directory, which Spark's readers ignore."""
        parent, _, name = self.absolute().rpartition("/")
        return Location(self._spark, f"{parent}/.{name}.{uuid.uuid4().hex}")

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Fails if it already exists."""
        temp_file = self.hidden_sibling()
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
