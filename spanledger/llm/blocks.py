"""Run NumPy functions over text columns on executors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

BLOCK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at one block, unless it is already configured.

    Spark's default batch spans many blocks, and each batch is held in both JVM and Python memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def _blocks(texts: pa.Array, other_columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield column slices for rows whose texts start in the same block. Texts are never split."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy()
    _, block_starts = np.unique(
        (np.cumsum(sizes) - sizes) // BLOCK_BYTES, return_index=True
    )
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)]):
        yield [column[start:end].to_pylist() for column in (encoded, *other_columns)]


def block_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` for each block.

    ``func`` receives each column as a list and must return one value per row. Texts are passed as
    UTF-8 bytes, with nulls replaced by empty bytes.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*block), arrow_type)
            for block in _blocks(texts, other_columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    apply.__name__ = getattr(func, "func", func).__name__
    # Marked nondeterministic only to stop the optimizer duplicating the call in downstream filters.
    return arrow_udf(apply, spark_type).asNondeterministic()


def map_blocks(
    df: DataFrame, func: Callable[..., Sequence], output_schema: str
) -> DataFrame:
    """Like :func:`block_udf`, but ``func`` returns columns with any number of rows.

    The first column of ``df`` must be the text column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(0), batch.columns[1:]):
                yield pa.record_batch(list(func(*block)), schema=arrow_schema)

    apply.__name__ = getattr(func, "func", func).__name__
    return df.mapInArrow(apply, output_schema)
