"""List and read files as DataFrames on the executors, never collecting a listing to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get_json_object, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanledger.session import materialize_observed
from spanledger.sources import file_tasks
from spanledger.sources.filesystem import Location

cloudpickle.register_pickle_by_value(file_tasks)

# Artifacts of Spark and Hadoop writers: temporary output, metadata logs, markers and checksums.
_WRITER_ARTIFACT_PATTERN = (
    r"(\A|/)(_temporary/\d+/|\.spark-staging-[^/]+/|_spark_metadata/"
    r"|(_SUCCESS|\.[^/]+\.crc|[^/]+\._COPYING_)\z)"
)

# Maps Hadoop S3A configuration keys to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# Estimated cost of opening a file, as the bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
# Enough tasks to balance the open cost across cores. More would only add task startup overhead.
_OPENING_TASKS_PER_CORE = 3

Expander = Callable[[dict], Iterable[dict]]


def get_storage_options(spark: SparkSession, uri: str) -> dict:
    """Convert the session's Hadoop configuration for ``uri`` to Arrow file system options."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "hdfs":
        return {"extra_conf": dict(conf.getValByRegex(r"^(dfs|hadoop\.security)\."))}
    options = {
        option: conf.get(f"fs.s3a.bucket.{parsed_uri.netloc}.{name}")
        or conf.get(f"fs.s3a.{name}")
        for name, option in _S3_OPTIONS.items()
        if parsed_uri.scheme == "s3"
    }
    return {option: value for option, value in options.items() if value}


def _expand(df: DataFrame, expand: Expander, extra_ddl: str = "") -> DataFrame:
    schema = StructType(
        [*df.schema, *(StructType.fromDDL(extra_ddl) if extra_ddl else ())]
    ).toNullable()
    return df.mapInArrow(
        partial(file_tasks.expand_rows, expand, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Files:
    """A materialized file listing with ``path`` and ``size`` (null for missing files) columns."""

    rows: DataFrame
    missing: int
    tasks: int
    large: int
    task_bytes: int

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Files:
        """Return a copy with a filter or projection applied to the listing."""
        return replace(self, rows=transform(self.rows))

    def read(self, reader: Expander, schema_ddl: str) -> DataFrame:
        """Read each file, replacing ``path`` and ``size`` with the reader's ``schema_ddl`` columns.

        Tasks are sized by total bytes and file count. Compressed files are not splittable, so rows
        from files larger than ``task_bytes`` are repartitioned by path and the first reader column.
        Each task reads its files in sorted order, which keeps the rows of one manifest together.
        """

        def read_files(files: DataFrame, num_tasks: int) -> DataFrame:
            partitioned = files.repartition(
                num_tasks, *files.columns
            ).sortWithinPartitions(*files.columns)
            return _expand(partitioned, reader, schema_ddl)

        is_large = (col("size") > self.task_bytes).eqNullSafe(True)
        df = read_files(self.rows.where(~is_large), self.tasks)
        if self.large:
            large_file_rows = read_files(self.rows.where(is_large), self.large)
            df = df.union(large_file_rows.repartition("path", schema_ddl.split()[0]))
        return df.drop("path", "size")


class FileStore:
    """Distributed access to the files under one root, regardless of name or size.

    Attributes:
        task_bytes: Target number of compressed bytes per task.
    """

    task_bytes = 16 << 20

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    def folder(self) -> file_tasks.Folder:
        """Return an executor-side handle to the root, with the session's mounts and storage options."""
        uri = self.root.qualified()
        return file_tasks.Folder(uri, get_storage_options(self.spark, uri))

    def listing(self) -> DataFrame:
        """List each file's ``path`` and ``size``, excluding writer artifacts and uncommitted files."""
        return self._finished(
            self._walk().where(~col("path").rlike(_WRITER_ARTIFACT_PATTERN))
        )

    def files(self, df: DataFrame) -> Files:
        """Plan read tasks for the files in ``path``, looking up ``size`` if that column is absent."""
        cores = self.spark.sparkContext.defaultParallelism
        if "size" not in df.columns:
            look_up_size = partial(file_tasks.look_up, self.folder())
            df = _expand(
                df.repartition(cores, *df.columns), look_up_size, "size bigint"
            )
        size = col("size")
        df, metrics = materialize_observed(
            df,
            missing=count_if(size.isNull()),
            large=count_if(size > self.task_bytes),
            small=count_if(size <= self.task_bytes),
            small_bytes=F.sum(when(size <= self.task_bytes, size)),
        )
        read_tasks = (metrics["small_bytes"] or 0) / self.task_bytes
        open_tasks = metrics["small"] * _OPEN_COST_BYTES / self.task_bytes
        target_tasks = max(
            read_tasks,
            min(read_tasks + open_tasks, _OPENING_TASKS_PER_CORE * cores),
            cores,
        )
        num_tasks = min(int(target_tasks), metrics["small"]) or 1
        return Files(
            df, metrics["missing"], num_tasks, metrics["large"], self.task_bytes
        )

    def _walk(self) -> DataFrame:
        """List files in one task until enough directories are found, then list those in parallel."""
        folder = self.folder()
        num_tasks = self.spark.sparkContext.defaultParallelism
        seed = self.spark.range(1, numPartitions=1).selectExpr(
            "'' path", "bigint(NULL) size"
        )
        entries = _expand(
            seed, partial(file_tasks.walk, folder, 4 * num_tasks)
        ).repartition(num_tasks, "path")
        return _expand(entries, partial(file_tasks.walk, folder, math.inf))

    def _finished(self, files: DataFrame) -> DataFrame:
        """Drop uncommitted files. A streaming sink writes in place, so only its log shows commits."""
        for root in (
            self.root,
            Location(self.spark, self.root.uri.rpartition("/")[0] or "."),
        ):
            if (root / "_spark_metadata").exists():
                log = FileStore(self.spark, (root / "_spark_metadata").uri)
                batches = log.files(
                    log._walk().where(col("path").rlike(r"\A\d+(\.compact)?\z"))
                )
                lines = batches.read(
                    partial(file_tasks.plain_lines, log.folder()), "text string"
                )
                committed_path = self.root.relative(get_json_object("text", "$.path"))
                return files.join(
                    lines.select(committed_path.alias("path")), "path", "left_semi"
                )
        return files
