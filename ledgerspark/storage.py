"""Directory listing and small-file I/O on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import posixpath
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self.path = self._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, location: str) -> str:
        return self.fs.makeQualified(self.path(location)).toString()

    def exists(self, location: str) -> bool:
        return self.fs.exists(self.path(location))

    def is_file(self, location: str) -> bool:
        return self.fs.isFile(self.path(location))

    def make_folder(self, dir_path: str) -> None:
        self.fs.mkdirs(self.path(dir_path))

    def names(self, dir_path: str) -> list[str]:
        """List sorted entry names, skipping those Spark treats as hidden. Return [] if the directory is missing."""
        if not self.exists(dir_path):
            return []
        names = (
            status.getPath().getName()
            for status in self.fs.listStatus(self.path(dir_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, file_path: str) -> bytes:
        """Read a file's first line as bytes, without the line terminator."""
        java_io = self._jvm.java.io
        with closing(self.fs.open(self.path(file_path))) as stream:
            line = java_io.BufferedReader(
                java_io.InputStreamReader(stream, "ISO-8859-1")
            ).readLine()
        return (line or "").encode("latin-1")

    def bytes_at(self, file_path: str, offset: int, length: int) -> bytes:
        """Read `length` bytes starting at `offset`, or fewer at the end of the file."""
        with closing(self.fs.open(self.path(file_path))) as stream:
            return bytes(stream.readNBytes(offset + length))[offset:]

    def write_line(self, file_path: str, line: str) -> None:
        """Atomically create a single-line file. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self.path(f"{posixpath.dirname(file_path)}/_{uuid4().hex}")
        target_path = self.path(file_path)
        with closing(self.fs.create(temp_path, False)) as stream:
            stream.write(f"{line}\n".encode())
        if self.fs.exists(target_path) or not self.fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{file_path} was written by someone else in the meantime"
            )

    def move_file(self, source: str, target: str) -> None:
        """Rename `source` to `target` in a single operation, overwriting any existing file."""
        hadoop = self._jvm.org.apache.hadoop.fs
        rename = hadoop.Options.Rename
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename.OVERWRITE.getClass(), 1
        )
        options[0] = rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf())
        context.rename(self.path(source), self.path(target), options)
