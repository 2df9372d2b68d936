"""The bike-share pipeline's tables, stored under a single root path."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import SparkSession

from spanledger import schemas
from spanledger.session import new_scratch_folder
from spanledger.sources.filesystem import Location
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.lease import run_lease
from spanledger.sources.quarantine import Quarantine
from spanledger.sources.staging_table import StagingTable
from spanledger.sources.tables import AppendTable

LOAD_FAILURE = "manifest_key string, url string, cause string"
LOAD_ATTEMPT = (
    "manifest_key string, load_label string, attempt_no bigint, listed_files bigint, "
    "missing_files bigint, is_loaded boolean"
)


class Warehouse:
    """One pipeline's staging, history and quarantine tables, manifests and stream checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return self.path(f"checkpoints/{stream_name}")

    def lease(self) -> AbstractContextManager[bool]:
        """Acquire the write lease for staging and history. Yields False if another run holds it."""
        return run_lease(Location(self.spark, self.path("leases")))

    @cached_property
    def history(self) -> HistoryTable:
        """The SCD Type 2 history of all bikes."""
        return HistoryTable(
            self.spark, self.path("history"), schemas.HISTORY, schemas.BIKES
        )

    @cached_property
    def staging(self) -> StagingTable:
        """Typed events staged between the load and merge steps."""
        return StagingTable(self.spark, self.path("staging"))

    @cached_property
    def quarantine(self) -> Quarantine:
        """Rejected records from all jobs."""
        return Quarantine(self.spark, self.path("quarantine"))

    @cached_property
    def load_failures(self) -> AppendTable:
        """One row per cause of a failed manifest load."""
        return AppendTable(self.spark, self.path("load_failures"), LOAD_FAILURE)

    @cached_property
    def load_attempts(self) -> AppendTable:
        """One row per attempt to load a manifest."""
        return AppendTable(self.spark, self.path("load_attempts"), LOAD_ATTEMPT)

    @cached_property
    def cold(self) -> AppendTable:
        """Old closed versions archived from the history table."""
        return AppendTable(self.spark, self.path("cold"), schemas.HISTORY)

    @cached_property
    def withdrawn(self) -> AppendTable:
        """Versions removed from the history table, with the timestamp of their source load."""
        schema = f"{schemas.HISTORY}, loaded_at timestamp_ntz"
        return AppendTable(self.spark, self.path("withdrawn"), schema)
