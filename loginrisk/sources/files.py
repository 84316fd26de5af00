"""Small-file I/O and folder listings through the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self.file_system = self.hadoop_path().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def hadoop_path(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as ``*/rows/*``."""
        paths = [
            status.getPath().toString()
            for status in self.file_system.globStatus(self.hadoop_path(pattern)) or []
        ]
        return ["/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths]

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path())

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current process."""
        self.file_system.delete(self.hadoop_path(), True)

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a file atomically by writing and renaming a temporary file; fail if it already exists."""
        stream = self.file_system.create(self.hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self.file_system.rename(
            self.hadoop_path(temp_name), self.hadoop_path(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
