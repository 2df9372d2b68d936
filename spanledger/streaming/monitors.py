"""Live tables maintained incrementally from the event and record streams.

Each job stores its table and checkpoint under one ``root`` and returns the table's rows when it
terminates. No watermarks are set, since events must be counted however late they arrive. State is
therefore unbounded, and long-running jobs should use Spark's RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from spanledger.functions.text import normalize_status, all_not_null
from spanledger.functions.times import instant, window_start
from spanledger.operators.history import filter_valid_events
from spanledger.operators.ingest import filter_accepted_rows, conform_events
from spanledger.plans.serving import CurrentState
from spanledger.schemas import BIKES, EVENT, EVENT_COLUMNS
from spanledger.sources.batches import split_batches
from spanledger.sources.partitioned import KeyedTable
from spanledger.sources.tables import AppendTable
from spanledger.streaming.runner import run, run_update_stream


def _deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Deduplicate a stream by aggregation, emitting each key only in its first micro-batch.

    ``dropDuplicates`` would keep an arbitrary row, and would send all duplicates to one task instead
    of partially aggregating them before the shuffle. In a stream, ``current_timestamp`` is the
    micro-batch timestamp, which is stable across retries.
    """
    return (
        df.withColumn("batch", current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"), *agg_exprs)
        .filter("is_new")
        .drop("is_new")
    )


def _create_daily_table(
    df: DataFrame, root: str, schema: str, key: str, time: str
) -> KeyedTable:
    """Create a table keyed by ``key`` and ``time``, where a batch reads only the days it affects."""
    return KeyedTable(
        df.sparkSession, root, schema, [key], col(time), [time], timedelta(days=1)
    )


def distinct_events(
    records: DataFrame, root: str, every: timedelta | None = None
) -> DataFrame:
    """Deduplicate valid events, keeping the first ``sequence_no`` of each.

    Events are compared by their typed values, so a correction is a new event but a formatting
    difference is not.
    """
    table = AppendTable(records.sparkSession, root, f"sequence_no bigint, {EVENT}")
    events = filter_accepted_rows(conform_events(records, "payload"))
    new_events = _deduplicate_stream(
        events, EVENT_COLUMNS, F.min("sequence_no").alias("sequence_no")
    )
    run_update_stream(new_events, table.append, root, every)
    return table.read()


def latest_states(
    events: DataFrame, root: str, every: timedelta | None = None
) -> DataFrame:
    """Track each bike's latest status, last known station and event count."""
    order_cols = ("activity_timestamp", "seq")
    station_event = when(all_not_null("station_id"), struct(*order_cols, "station_id"))
    states = (
        filter_valid_events(events, BIKES)
        .groupBy("bikeid")
        .agg(
            F.max(struct(*order_cols, "activity_type")).alias("latest"),
            F.max(station_event).alias("latest_at_station"),
            count("*").alias("events_seen"),
        )
        .select(
            "bikeid",
            col("latest.activity_timestamp").alias("since_timestamp"),
            col("latest.activity_type").alias("status"),
            "latest.seq",
            col("latest_at_station.station_id").alias("last_station_id"),
            "events_seen",
        )
    )
    table = KeyedTable(events.sparkSession, root, states.schema, ["bikeid"])
    run_update_stream(states, table.upsert, root, every)
    return table.read()


def station_activity(
    events: DataFrame, root: str, every: timedelta | None = None
) -> DataFrame:
    """Aggregate departures, arrivals and net flow per station and hour, ignoring duplicate events."""
    count_cols = ("departures", "arrivals", "net_flow")
    schema = (
        "station_id bigint, hour_start timestamp_ntz, departures bigint, arrivals bigint, "
        "net_flow bigint"
    )
    table = _create_daily_table(events, root, schema, "station_id", "hour_start")
    status = normalize_status("activity_type")
    flow = when(status == "start", -1).when(status == "stop", 1)
    dedup_cols = ("bikeid", "activity_timestamp", "station_id", "net_flow")
    movements = events.withColumn("net_flow", flow).filter(all_not_null(*dedup_cols))

    def merge_hourly_counts(batch_df: DataFrame, label: str) -> bool:
        hour_start = window_start("activity_timestamp", timedelta(hours=1)).alias(
            "hour_start"
        )
        hourly = batch_df.groupBy("station_id", hour_start).agg(
            count_if(col("net_flow") < 0).alias("departures"),
            count_if(col("net_flow") > 0).alias("arrivals"),
            F.sum("net_flow").alias("net_flow"),
        )
        return table.combine(
            hourly, [F.sum(name).alias(name) for name in count_cols], label
        )

    run_update_stream(
        _deduplicate_stream(movements, dedup_cols), merge_hourly_counts, root, every
    )
    return table.read()


def station_occupancy(
    events: DataFrame, root: str, every: timedelta | None = None
) -> DataFrame:
    """Count the bikes parked at each station after every load, including those with no new events."""
    spark = events.sparkSession
    states = CurrentState(spark, f"{root}/bikes")
    table = AppendTable(
        spark, root, "loaded_at timestamp_ntz, station_id bigint, bikes bigint"
    )
    is_parked = all_not_null("station_id") & (normalize_status("status") == "stop")

    def write_occupancy(batch_df: DataFrame, batch_id: int) -> None:
        with split_batches(batch_df, col("loaded_at")) as loads:
            for load in loads:
                label = f"batch-{batch_id}-{load.start.isoformat()}"
                states.apply_events(load.rows, label)
                parked = states.read().filter(is_parked)
                occupancy = parked.groupBy("station_id").agg(count("*").alias("bikes"))
                table.append(
                    occupancy.withColumn("loaded_at", instant(load.start)), label
                )

    projected_df = events.select(
        "seq",
        "loaded_at",
        "bikeid",
        "activity_timestamp",
        "activity_type",
        "station_id",
    )
    run(
        projected_df.writeStream.foreachBatch(write_occupancy),
        f"{root}/checkpoint",
        every,
    )
    return table.read()


def shard_throughput(
    records: DataFrame, root: str, every: timedelta | None = None
) -> DataFrame:
    """Track the record count, payload bytes and most frequent key per shard and minute.

    The state holds a total per key, plus the minute's overall total under a null key. Totals only
    increase, so the new top key is either the stored one or a key updated in the current batch.
    """
    group_cols = ["shard", "minute_start"]
    schema = (
        "shard string, minute_start timestamp_ntz, records bigint, payload_bytes bigint, "
        "top_key string, top_key_records bigint"
    )
    table = _create_daily_table(records, root, schema, *group_cols)
    totals = (
        records.withColumn(
            "minute_start", window_start("arrived_at", timedelta(minutes=1))
        )
        .withColumn("top_key", explode(array("record_key", lit(None))))
        .groupBy(*group_cols, "top_key")
        .agg(
            count("*").alias("records"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
        )
        .withColumn("top_key_records", col("records"))
    )
    sort_key = when(all_not_null("top_key"), struct(-col("top_key_records"), "top_key"))
    agg_exprs = [
        F.max("records").alias("records"),
        F.max("payload_bytes").alias("payload_bytes"),
        min_by("top_key", sort_key).alias("top_key"),
        min_by("top_key_records", sort_key).alias("top_key_records"),
    ]
    run_update_stream(
        totals, lambda df, label: table.combine(df, agg_exprs, label), root, every
    )
    return table.read()
