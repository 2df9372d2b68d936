"""Catalog tables bucketed by join key to avoid shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from spanledger.operators.skew import compute_salt_counts, row_salt


def write_clustered(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    sort_columns: Sequence[str],
    num_buckets: int,
) -> None:
    """Create ``table`` at ``path``: Zstandard Parquet, bucketed by ``key`` and sorted within files.

    Tables with the same number of buckets are co-partitioned. Each bucket is written by one task
    as one file, except that hot keys are salted to spread them across several tasks.
    """
    bucket_id = pmod(F.hash(key), lit(num_buckets))
    salt_counts = compute_salt_counts(df, [key])
    salted = df.withColumn(
        "_salt", lit(0) if salt_counts is None else row_salt(df, salt_counts)
    )
    (
        salted.repartition(bucket_id, "_salt")
        .drop("_salt")
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_columns)
        .saveAsTable(table, format="parquet", path=path, compression="zstd")
    )


def read_bucket_files(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the bucketed table at ``path`` as plain Parquet, with input splits based on size.

    A bucketed scan reads each bucket in one task. This avoids a shuffle in joins, but aggregations
    gain little from it, and the task reading a hot key's bucket would become a straggler.
    """
    return spark.read.schema(spark.table(table).schema).parquet(path)
