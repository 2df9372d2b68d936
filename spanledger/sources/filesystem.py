"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the absolute, Arrow-compatible URI with mount points resolved."""
        path = self._system.makeQualified(self._path)
        resolved = self._system.resolvePath(path) if self.exists() else path
        return re.sub(r"\As3[an]:", "s3:", resolved.toUri().toASCIIString())

    def exists(self) -> bool:
        """Return whether this file or directory exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._statuses()]

    def change_times(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        return {
            s.getPath().getName(): s.getModificationTime() / 1000
            for s in self._statuses()
        }

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create or overwrite this file as an empty file, updating its modification time."""
        self._system.create(self._path, True).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Atomically create a small file if absent. Only one concurrent writer succeeds."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        try:
            temp_file.write_text(text)
            temp_uri = self._system.resolvePath(temp_file._path).toUri()
            if temp_uri.getScheme() != "file":
                return not self.exists() and self._system.rename(
                    temp_file._path, self._path
                )
            # Use a hard link: unlike on a distributed file system, a local rename can overwrite.
            source = temp_uri.getPath()
            os.link(source, os.path.join(os.path.dirname(source), self._path.getName()))
            return True
        except FileExistsError:
            return False
        finally:
            temp_file.remove()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, failing if it already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete recursively. Use only on uniquely named paths that the current run created."""
        self._system.delete(self._path, True)

    def relative(self, file_uri: Column) -> Column:
        """The path below this folder of a file that Spark reports as ``_metadata.file_path``."""
        base_path = self._system.makeQualified(self._path).toUri().getPath().rstrip("/")
        encoded = regexp_replace(file_uri, r"\A[\w+.-]+:(?://[^/]*)?", "")
        path = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return substr(path, lit(len(base_path) + 2))

    def _statuses(self) -> Sequence:
        return self._system.listStatus(self._path) if self.exists() else ()
