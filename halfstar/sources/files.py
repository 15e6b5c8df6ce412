"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``path`` and ``file_name`` for each input file, using Spark's file index without collecting to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, jvm.Encoders.STRING()).toDF(), spark
    )
    paths_df = uris_df.selectExpr("url_decode(replace(value, '+', '%2B')) AS path")
    return paths_df.selectExpr("path", "substring_index(path, '/', -1) AS file_name")


class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def _entries(self, pattern: str) -> Sequence:
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            self._files.listStatus(self._path, glob_filter)
            if self._files.exists(self._path)
            else []
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob without fetching their names from the JVM."""
        return len(self._entries(pattern))

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a file containing ``text``. Raise FileExistsError rather than overwrite."""
        temp_path = HadoopPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.location = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)
