"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, parse_url, replace, split, url_decode, when


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def extract_top_level_folder(
    spark: SparkSession, root: str, file_uri: Column
) -> Column:
    """Extract the first directory name below ``root`` from a file URI, or null if there is none."""
    file_system, path = resolve_hadoop_path(spark, root)
    segments = split(parse_url(file_uri, lit("PATH")), "/")
    dir_index = file_system.makeQualified(path).depth() + 1
    return when(F.size(segments) > dir_index + 1, percent_decode(segments[dir_index]))


def percent_decode(component: Column) -> Column:
    """Decode a percent-encoded URI component, preserving literal plus signs."""
    return url_decode(replace(component, lit("+"), lit("%2B")))


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._fs, self._root = resolve_hadoop_path(spark, path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory is missing."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by renaming a temporary file; fail if the target exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )

    def _child(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
