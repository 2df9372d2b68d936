"""A serving table with one row per bike, for consumers that only need the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from spanledger.functions.text import all_not_null
from spanledger.operators.history import filter_valid_events
from spanledger.operators.skew import keep_first_per_group
from spanledger.schemas import BIKES
from spanledger.sources.batches import split_batches
from spanledger.sources.partitioned import KeyedTable
from spanledger.spec import END, START

_STATE = "bikeid bigint, since_timestamp timestamp_ntz, status string, station_id bigint, seq bigint"


class CurrentState(KeyedTable):
    """Each bike's latest status and station. A late event never overwrites a newer state."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, _STATE, BIKES.key)

    def start_from(self, history: DataFrame) -> None:
        """Seed the table once with each bike's latest version from the history."""
        latest_first = [
            desc_nulls_last(name) for name in (START, END, "status", "station_id")
        ]
        latest = keep_first_per_group(
            history.filter(all_not_null("bikeid", START)), self.key, latest_first
        )
        states = latest.withColumns({"since_timestamp": col(START), "seq": lit(None)})
        self.replace(states, "history")

    def apply_events(self, events: DataFrame, label: str) -> bool:
        """Upsert each bike's latest event in the batch, unless its stored state is newer."""
        latest_first = [desc("activity_timestamp"), desc("seq")]
        latest = keep_first_per_group(
            filter_valid_events(events, BIKES), self.key, latest_first
        )
        states = latest.withColumnsRenamed(
            {"activity_timestamp": "since_timestamp", "activity_type": "status"}
        )

        def merge_states(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(
                updates.withColumn("is_new", lit(True)), True
            )
            return keep_first_per_group(
                combined, self.key, [desc("since_timestamp"), desc("is_new")]
            )

        return self.update(self._conform(states), merge_states, label)

    def apply_loads(self, events: DataFrame) -> None:
        """Apply one batch per ``loaded_at`` in order, skipping loads that were already applied."""
        with split_batches(events, col("loaded_at")) as loads:
            for load in loads:
                self.apply_events(load.rows, f"load-{load.start.isoformat()}")
