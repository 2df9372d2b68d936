"""Test helpers for building event and history rows, writing landing files and injecting failures."""

from __future__ import annotations

import gzip
import json
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from spanledger import schemas
from spanledger.functions.times import OPEN_END
from spanledger.sources import commits
from spanledger.sources.filesystem import Location
from tests.support import create_df

LOADED_AT = datetime(2024, 5, 6, 9)


def at(time_of_day: str | None) -> datetime | None:
    """Parse a time on 2024-01-01. Return ``OPEN_END`` for ``"open"`` and pass ``None`` through."""
    if time_of_day in (None, "open"):
        return time_of_day and OPEN_END
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}")


def station(station_id: int | None) -> tuple:
    """Build the four station fields, all null if the ID is ``None``."""
    return (
        (None,) * 4
        if station_id is None
        else (station_id, Decimal("40.71"), Decimal("-174.01"), f"Station {station_id}")
    )


def event(
    time_of_day: str | None, status: str, station_id: int | None, bike: int | None = 1
) -> tuple:
    """Build a seven-column event row."""
    return bike, at(time_of_day), status, *station(station_id)


def version(
    start: str | None,
    end: str | None,
    status: str,
    station_id: int | None,
    bike: int | None = 1,
) -> tuple:
    """Build an eight-column history row."""
    return bike, at(start), at(end), status, *station(station_id)


def make_staging_df(
    spark: SparkSession, events: list[tuple], first_seq: int = 0
) -> DataFrame:
    """Create a staging DataFrame of unflagged events, with sequence numbers in input order."""
    rows = [(seq, LOADED_AT, *row, None) for seq, row in enumerate(events, first_seq)]
    return create_df(spark, rows, schemas.STAGED_EVENT)


def as_json(row: tuple) -> str:
    """Serialize an event row as a JSON object."""
    return json.dumps(dict(zip(schemas.EVENT_COLUMNS, row)), default=str)


def write_landing_file(path: Path, *parts: tuple | str) -> None:
    """Write JSON events and raw text to a gzip file, concatenated without delimiters."""
    path.parent.mkdir(parents=True, exist_ok=True)
    body = "".join(part if isinstance(part, str) else as_json(part) for part in parts)
    path.write_bytes(gzip.compress(body.encode()))


def simulate_previous_run():
    """Return a context manager whose writes are treated as coming from another process."""
    return patch.object(commits, "_written_in_this_run", set())


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds and return the number of injected failures.

    Each commit fails twice: once after the data is written but before the commit marker is
    created, and once immediately after the marker is created.
    """
    original_create_once = Location.create_once
    attempted_uris = set()

    def failing_create_once(marker: Location, text: str) -> bool:
        if marker.uri in attempted_uris:
            original_create_once(marker, text)
        attempted_uris.add(marker.uri)
        raise InjectedFailure("made up for the test")

    failure_count = 0
    with patch.object(Location, "create_once", failing_create_once):
        while True:
            try:
                job()
                return failure_count
            except (InjectedFailure, StreamingQueryException) as error:
                if "made up for the test" not in str(error) or failure_count > 100:
                    raise
                failure_count += 1
