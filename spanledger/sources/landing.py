"""Read gzipped files of concatenated JSON objects from the landing area.

Each reader returns one row per object: ``url``, ``object_no``, ``object_text`` and
``is_complete``. A file that cannot be fully read adds an error row with ``problem`` set. Files
are streamed, so only one object at a time has to fit in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, raise_error, substr, when

from spanledger.sources import file_tasks
from spanledger.sources.file_store import Files, FileStore

_OBJECT_SCHEMA = "object_no bigint, text string, is_complete boolean, problem string"


def require_readable(objects: DataFrame) -> DataFrame:
    """Drop the ``problem`` column, failing the job if any file has a read error."""
    failure = raise_error(concat_ws(": ", "problem", "url"))
    return objects.filter(when(col("problem").isNull(), True).otherwise(failure)).drop(
        "problem"
    )


class LandingArea(FileStore):
    """Landed files under one root.

    Args:
        root: The directory that Spark reads the files from.
        url_prefix: The root's URL prefix in notifications and manifests. Defaults to ``root``. With
            ``s3://``, the URL ``s3://bucket/key`` resolves to ``<root>/bucket/key``.

    Attributes:
        max_object_bytes: An object still unterminated past this size is reported as oversized.
    """

    max_object_bytes = 256 << 20

    def __init__(
        self, spark: SparkSession, root: str, url_prefix: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.url_prefix = f"{self.root.uri}/" if url_prefix is None else url_prefix

    def url_of(self, path: Column) -> Column:
        """Convert a root-relative path to a URL."""
        return concat(lit(self.url_prefix), path)

    def path_of(self, url: Column) -> Column:
        """Convert a URL to a root-relative path, or null if it points outside the root."""
        path = substr(url, lit(len(self.url_prefix) + 1))
        return when(
            url.startswith(self.url_prefix) & ~path.rlike(r"(\A|/)\.\.(/|\z)"), path
        )

    def read(self, listing: DataFrame | None = None) -> DataFrame:
        """Read objects from all files, regardless of name, or from a subset of :meth:`listing`."""
        listing = self.listing() if listing is None else listing
        return self.objects(
            self.files(listing.withColumn("url", self.url_of(col("path"))))
        )

    def find(self, entries: DataFrame) -> Files:
        """Look up the file at each row's ``url``, without listing the landing area."""
        return self.files(entries.withColumn("path", self.path_of(col("url"))))

    def objects(self, files: Files) -> DataFrame:
        """Explode each file's row into one row per JSON object.

        ``problem`` reports ``missing_file``, ``corrupt_file`` or ``oversized_object``. Any other
        error fails the task so that it can be retried.
        """
        reader = partial(file_tasks.gzip_objects, self.folder(), self.max_object_bytes)
        return files.read(reader, _OBJECT_SCHEMA).withColumnRenamed(
            "text", "object_text"
        )
