"""Read and write load manifests: JSON documents that list the files in a batch."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lead,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from spanledger.sources import file_tasks
from spanledger.sources.file_store import FileStore
from spanledger.sources.filesystem import Location

_OPENING, _CLOSING = '{"entries":[', "]}"


class ManifestFolder:
    """A directory of immutable manifests, each stored as ``<name>.json``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    def store(self, files: DataFrame) -> None:
        """Write one manifest per ``name``, listing each of its ``url`` values as mandatory.

        Names may contain letters, digits, ``-``, ``.`` and ``_``. Existing manifests are left
        unchanged, so retries are idempotent. Entries are streamed to a staging directory, one per
        line, and each manifest is moved into place only once complete.
        """
        window = Window.partitionBy("name").orderBy("url")
        line = concat(
            when(lag("url").over(window).isNull(), _OPENING).otherwise(","),
            to_json(struct("url", lit(True).alias("mandatory"))),
            when(lead("url").over(window).isNull(), _CLOSING).otherwise(""),
        )
        lines = files.select("name", "url").distinct().withColumn("line", line)
        staging_dir = self.root / f"_drafts-{uuid.uuid4().hex}"
        try:
            writer = (
                lines.sortWithinPartitions("name", "url").select("name", "line").write
            )
            writer.partitionBy("name").option("maxRecordsPerFile", 0).text(
                staging_dir.uri
            )
            for folder in staging_dir.names():
                _, is_partition, name = folder.partition("=")
                if is_partition and not self._file(name).exists():
                    (part_file,) = (staging_dir / folder).names()
                    (staging_dir / folder / part_file).move_to(self._file(name))
        finally:
            staging_dir.remove()

    @staticmethod
    def key(name: str) -> str:
        """Return the ``manifest_key`` for a manifest name."""
        return f"{name}.json"

    def has(self, name: str) -> bool:
        """Return whether a manifest with this name exists."""
        return self._file(name).exists()

    def read(self) -> DataFrame:
        """Read all ``*.json`` files, from any writer, as ``manifest_key`` (the path) and ``body``."""
        store = FileStore(self.spark, self.root.uri)
        path = col("path")
        listing = (
            store.listing()
            .filter(path.endswith(".json"))
            .withColumn("manifest_key", path)
        )
        df = store.files(listing).read(
            partial(file_tasks.whole_text, store.folder()), "text string"
        )
        return df.withColumnRenamed("text", "body")

    def read_stored(self, *names: str) -> DataFrame:
        """Read the named manifests written by :meth:`store`, or all of them if no names are given.

        Each line becomes its own ``body`` under the manifest's key, so no manifest is held in memory.
        """
        entry = regexp_extract("value", r'(?s)\{"url":.*"mandatory":true\}', 0)
        body = concat(lit(_OPENING), entry, lit(_CLOSING))
        paths = [location.uri for location in map(self._file, names)] or self.root.uri
        lines = self.spark.read.text(paths, pathGlobFilter="*.json")
        key = self.root.relative(col("_metadata.file_path"))
        return lines.select(key.alias("manifest_key"), body.alias("body"))

    def _file(self, name: str) -> Location:
        return self.root / self.key(name)
