"""A file-based lease that prevents concurrent runs from writing to the same tables."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from spanledger.sources.filesystem import Location

logger = logging.getLogger(__name__)


@contextmanager
def run_lease(
    folder: Location, lifetime: timedelta = timedelta(minutes=2)
) -> Iterator[bool]:
    """Try to acquire an exclusive lease and yield whether it was acquired.

    Each run creates its own lease file before checking for others, so two runs that start together
    can never both proceed. A heartbeat thread renews the file while the run is active. If a run is
    killed, its lease expires after ``lifetime`` and is then ignored.
    """
    lease_id = uuid.uuid4().hex
    lease_file = folder / lease_id
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lifetime.total_seconds() / 4):
            lease_file.touch()

    lease_file.touch()
    heartbeat = threading.Thread(target=renew_lease, name="run-lease", daemon=True)
    heartbeat.start()
    try:
        renewal_times = folder.change_times()
        stale_before = renewal_times.pop(lease_id) - lifetime.total_seconds()
        conflicts = [
            name
            for name, renewed_at in renewal_times.items()
            if renewed_at >= stale_before
        ]
        if conflicts:
            logger.warning(
                "doing nothing: %s holds the active claims %s", folder.uri, conflicts
            )
        yield not conflicts
    finally:
        stop_event.set()
        heartbeat.join()
        lease_file.remove()
