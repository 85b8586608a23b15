"""Small file-system operations through the session's Hadoop configuration.

Used for what Spark's readers and writers do not cover: tiny commit-log
entries, listing a log folder, and telling a file from a folder.  Paths may
be on any file system Spark is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Minimal file access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._io = jvm.org.apache.commons.io.IOUtils
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        p = self._path(path)
        return self._fs.exists(p) and self._fs.getFileStatus(p).isFile()

    def names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text_atomically(self, path: str, text: str) -> None:
        final = self._path(path)
        tmp = self._path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish {path}; another writer committed it first")
