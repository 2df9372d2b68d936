"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LOAD_INTERVAL = timedelta(minutes=5)


@contextmanager
def running(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits.

    Args:
        every: The trigger interval. If None, the query processes all available data and stops.
    """
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        yield query
    finally:
        query.stop()


def run(writer: DataStreamWriter, checkpoint: str, every: timedelta | None) -> None:
    """Run a query until all available data is processed or, if ``every`` is set, until stopped."""
    with running(writer, checkpoint, every) as query:
        query.awaitTermination()


def run_update_stream(
    aggregated_df: DataFrame,
    write_fn: Callable[[DataFrame, str], bool],
    root: str,
    every: timedelta | None,
) -> None:
    """Run a streaming aggregation, passing each batch's updated rows and label to ``write_fn``.

    Args:
        write_fn: Returns False, without evaluating the rows, if the label is already committed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_fn(batch_df, f"batch-{batch_id}"):
            # Force evaluation: Spark updates the state store only if the batch runs, even on a retry.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    run(writer, f"{root}/checkpoint", every)
