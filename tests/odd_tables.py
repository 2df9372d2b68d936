"""Small tables full of nulls, ties, copies and overlaps. All content is made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from spanledger.functions.times import OPEN_END
from spanledger.schemas import EVENT_COLUMNS
from spanledger.sources.datasets import SCHEMAS
from tests.support import write_rows

BIKE_IDS = [7] * 8 + [1, 1, 2, 2, 3, 0, -5, 2**63 - 1, None]
STATUSES = ["start"] * 4 + ["stop"] * 4 + ["STOP", " start", "repair", "", None]
STATION_IDS = [10, 10, 10, 11, 12, 13, None]
STATION_NAMES = ["Quay", "Quay", 'a "{b}" \\', "駅 🚲", "ｚ", "", None]
COORDINATES = [
    Decimal("40.12345678"),
    Decimal("40.12345678"),
    Decimal("-74.5"),
    Decimal(0),
    None,
]
LOAD_TIMESTAMPS = [datetime(2024, 5, 6, 9, minute) for minute in (0, 5, 10)]

# Cover the timestamps used by the queries, a daylight-saving gap and some bad clock values.
_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2023, 12, 30),
    *(datetime(2024, 1, day) for day in (1, 2, 15, 17, 22, 29)),
    *(datetime(2024, 1, day, 8, 30) for day in (8, 22)),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 12),
    datetime(2024, 3, 9),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
]
_OFFSETS = [
    timedelta(),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(minutes=95),
]
TIMESTAMPS = sorted(base + offset for base in _BASE_TIMESTAMPS for offset in _OFFSETS)


def make_s3_notification(*keys: str) -> str:
    """Build an S3 event notification body for the given object keys in bucket ``b``."""
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}
                for key in keys
            ]
        }
    )


class EdgeCaseRowGenerator(random.Random):
    """Generate random rows from low-cardinality value sets to force collisions."""

    def time(self) -> datetime | None:
        return self.choice([*TIMESTAMPS, None, None])

    def station(self) -> tuple:
        if self.random() < 0.5:
            return (
                self.choice(STATION_IDS),
                COORDINATES[0],
                COORDINATES[2],
                STATION_NAMES[0],
            )
        return tuple(
            map(self.choice, (STATION_IDS, COORDINATES, COORDINATES, STATION_NAMES))
        )

    def event(self) -> tuple:
        return (
            self.choice(BIKE_IDS),
            self.time(),
            self.choice(STATUSES),
            *self.station(),
        )

    def period(self) -> tuple:
        if self.random() < 0.15:
            return self.time(), self.time()
        start_index = self.randrange(len(TIMESTAMPS))
        return (
            TIMESTAMPS[start_index],
            TIMESTAMPS[
                min(start_index + self.choice([0, 1, 1, 2, 5]), len(TIMESTAMPS) - 1)
            ],
        )

    def version(self) -> tuple:
        start, end = self.period()
        bike_id = self.choice([*BIKE_IDS, *self.sample(range(20, 40), 3)])
        return (
            bike_id,
            start,
            OPEN_END if self.random() < 0.08 else end,
            *self.event()[2:],
        )

    def trip(self, trip_id: int) -> tuple:
        start, stop = self.period()
        base_station_id = self.choice([0, 0, 0, 100, 200])
        origin, destination = (
            self.choice([None, *range(base_station_id, base_station_id + 9)])
            for _ in range(2)
        )
        return (
            trip_id,
            self.choice(BIKE_IDS),
            start,
            origin,
            *self.station()[1:],
            stop,
            destination,
            *self.station()[1:],
        )

    def payload(self) -> str:
        record = dict(zip(EVENT_COLUMNS, self.event()))
        if self.random() < 0.2:
            record[self.choice(EVENT_COLUMNS)] = self.choice(
                ["", "n/a", 12.5, "x" * 65, 1000]
            )
        text = json.dumps(record, default=str, ensure_ascii=self.random() < 0.5)
        return self.choice(
            [text] * 12 + [f" {text}\t", text[:25], text + text, "", "null", "[]"]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows plus a few random duplicates and many copies of the first row for skew."""
        return (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = EdgeCaseRowGenerator(seed)
    hot_key_event = (
        7,
        TIMESTAMPS[20],
        "stop",
        10,
        COORDINATES[0],
        COORDINATES[2],
        STATION_NAMES[0],
    )
    events = rng.with_copies([hot_key_event, *(rng.event() for _ in range(300))])
    rng.shuffle(events)
    versions = [
        (*hot_key_event[:2], TIMESTAMPS[23], *hot_key_event[2:]),
        *(rng.version() for _ in range(250)),
    ]
    lookups = [
        (7, *TIMESTAMPS[21:23]),
        *((rng.choice(BIKE_IDS), *rng.period()) for _ in range(200)),
    ]
    payloads = [rng.payload() for _ in range(120)]
    keys = ["a.gz", "b+c%20d.gz", "r%C3%A9.gz", "100%-.gz", "gone.gz"]
    bodies = [
        make_s3_notification(*rng.choices(keys, k=size)) for size in (0, 1, 1, 2, 3)
    ]
    bodies += [
        "ping",
        '{"Records":[{"s3":{}},5,' + bodies[1][13:],
        bodies[1][:-3],
        "{}",
    ]
    numeric_values = [1.0, 2.0, 7.5, 0.0, -1.0, float("nan"), float("inf"), None]

    def generate_arrival_time() -> datetime:
        return rng.choice(LOAD_TIMESTAMPS) + timedelta(
            seconds=rng.choice([0, 61, 299.999999])
        )

    return {
        "staged_events": [
            (seq, rng.choice(LOAD_TIMESTAMPS), *event, rng.choice([None, False, True]))
            for seq, event in enumerate(events)
        ],
        "bike_history": rng.with_copies(versions),
        "status_lookups": [
            (lookup_id, *row) for lookup_id, row in enumerate(rng.with_copies(lookups))
        ],
        "bike_trips": rng.with_copies([rng.trip(trip_id) for trip_id in range(250)]),
        "archive_lines": [
            (f"archive/d/{i % 3}.json.snappy", i // 3 + 1, text)
            for i, text in enumerate(payloads)
        ],
        "stream_records": rng.with_copies(
            [
                (
                    i,
                    rng.choice("ab"),
                    generate_arrival_time(),
                    rng.choice(["7", "10", "é"]),
                    text,
                )
                for i, text in enumerate(
                    [*rng.choices(payloads, k=200), '{"bikeid":\r\n1}']
                )
            ]
        ),
        "landed_files": [
            (f"s3://b/{key}", generate_arrival_time(), "")
            for key in [*keys[:-1], "quiet.gz"]
        ],
        "queue_messages": rng.with_copies(
            [(f"m{i}", generate_arrival_time(), body) for i, body in enumerate(bodies)]
        ),
        "load_manifests": [],
        "events": rng.with_copies(
            [
                (
                    rng.randrange(9),
                    rng.time(),
                    rng.choice(BIKE_IDS),
                    rng.choice(STATUSES),
                    rng.choice(STATION_NAMES),
                )
                for _ in range(300)
            ]
        ),
        "orders": [
            (i, rng.choice(BIKE_IDS), rng.time(), rng.choice(STATUSES))
            for i in range(80)
        ],
        "lineitem": rng.with_copies(
            [
                (
                    rng.randrange(90),
                    *rng.choices(STATION_IDS, k=2),
                    *rng.choices(numeric_values, k=2),
                    rng.time(),
                )
                for _ in range(500)
            ]
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write each table as a directory of three Parquet files."""
    for name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            write_rows(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                SCHEMAS[name],
                rows[part::3],
            )
