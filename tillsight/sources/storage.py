"""Small-file access through the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def files(self, pattern: str = "*") -> DataFrame:
        """Recursively load the data files at this path as binary files. ``content`` is read only if selected."""
        return self.spark.read.load(
            self.location,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes exactly when a file at or under this path is added, removed or modified."""
        file_hash = xxhash64("path", "length", "modificationTime")
        count, digest = self.files().agg(F.count("*"), bit_xor(file_hash)).first()
        return f"{self.location} files={count} digest={digest}"

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        file_system, path = self._resolve()
        temp_path = path.suffix(".pending")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"Could not create {self.location}")
