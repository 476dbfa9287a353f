"""File system helpers for any location that Spark can access (HDFS, object stores, mounts)."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, used for listings and control files that Spark doesn't write.

    ``options`` are Hadoop configuration overrides that apply only to this location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        if options:
            hadoop_conf = getattr(self._jvm, "org.apache.hadoop.conf.Configuration")(
                hadoop_conf
            )
            for name, value in options.items():
                hadoop_conf.set(name, value)
        root = self._path(location)
        self._fs = root.getFileSystem(hadoop_conf)
        self.url: str = self._fs.makeQualified(root).toString().rstrip("/")

    def _child(self, name: str):
        return self._path(f"{self.url}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._child(name))

    def uri(self, name: str = "") -> str:
        """Return the URI of the folder or of a child path, with special characters escaped."""
        return self._child(name).toUri().toString()

    def entries(self, name: str) -> list[str]:
        """List the relative paths of the files and folders directly inside a subfolder."""
        return self._relative_paths(self._fs.listStatus(self._child(name)))

    def files_under(self, name: str) -> list[str]:
        """Recursively list relative file paths under ``name``, including hidden files that Spark's readers skip."""
        hadoop_util = getattr(
            self._jvm, "org.apache.spark.deploy.SparkHadoopUtil"
        ).get()
        root_status = self._fs.getFileStatus(self._child(name))
        status_class = getattr(
            self._jvm, "org.apache.hadoop.fs.FileStatus"
        )._java_lang_class
        class_tag = getattr(self._jvm, "scala.reflect.ClassTag").apply(status_class)
        return self._relative_paths(
            hadoop_util.listLeafStatuses(self._fs, root_status).toArray(class_tag)
        )

    def _relative_paths(self, statuses) -> list[str]:
        """Convert file statuses to relative paths.

        The paths are concatenated in the JVM because a Py4J call costs more than listing a file.
        """
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0\0")
        )
        return [
            path[len(self.url) + 1 :] for path in joined_paths.split("\0\0") if path
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` rather than overwriting an existing one."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.url}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit, or earlier by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._child(""))
        self._fs.deleteOnExit(self._child(""))

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._child(""), True)
        self._fs.cancelDeleteOnExit(self._child(""))


def load_paths(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load ``paths`` like ``reader.load(paths)``, but pass them to the JVM in one call instead of one per path."""
    if not paths:
        return reader.load([])
    separator = getattr(reader._spark._jvm, "java.util.regex.Pattern").compile("\0\0")
    return reader._df(reader._jreader.load(separator.split("\0\0".join(paths))))
