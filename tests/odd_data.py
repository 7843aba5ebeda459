"""Synthetic dataset with a high concentration of edge cases that are rare in real data.

Trips cluster on a few zones and timestamps, chosen to fall exactly on hour, window and tolerance
boundaries. Every column has nulls, amounts include NaN, and many rows are duplicates.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from tests.support import NAN, RAW_COLUMNS, at, trip, write_file
from tripmart.plans.corrections import CORRECTION_COLUMNS
from tripmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_KEY
from tripmart.sources.feed import MESSAGE_COLUMNS

LOOKUP_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

_BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:59:55",
        "2022-12-31 23:30",
        "2023-01-15 12:00",
        "2023-01-22 12:00",
        "2023-01-31 23:55",
        "2023-02-06 00:00",
        "2023-02-12 23:00",
        "2023-03-12 01:30",
        "2023-03-31 23:00",
    )
]
_OFFSETS = (
    0,
    0,
    1e-6,
    4,
    5,
    5.000001,
    10,
    14.5,
    300,
    300.000001,
    600,
    1800,
    1801,
    3600,
    7200,
)
_DURATIONS = (
    -60,
    0,
    0.5,
    59.999999,
    60,
    300,
    305,
    305.000001,
    310,
    1800,
    3600,
    21601,
    200_000,
)
_ZONES = (1, 1, 1, 12, 23, 3, 50, 101, 150, 201, -1)
_AMOUNTS = (0.0, 1.0, 2.0, 7.5, 7.5, 8.0, 8.25, 9.0, 16.0, 64.0)
_FLAGS = ("N", "Y", " n", "", "Ｎ")


def generate_records(count: int, seed: int) -> list[dict]:
    """Generate raw trip records for the source months of Q1 2023."""
    rng, records = random.Random(seed), []
    while len(records) < count:
        record = trip(
            rng.choice(_BASE_TIMESTAMPS) + dt.timedelta(seconds=rng.choice(_OFFSETS)),
            rng.choice(_DURATIONS),
            source_month=rng.choice(("2023-01", "2023-02", "2023-03")),
            vendorid=rng.choice((1, 1, 2)),
            pulocationid=rng.choice(_ZONES),
            dolocationid=rng.choice(_ZONES[:6]),
            payment_type=rng.choice((1, 2)),
            store_and_fwd_flag=rng.choice(_FLAGS),
            trip_distance=rng.choice((0.0, 0.5, 1.0, 1.5, 1.75, 2.0, 50.0)),
            fare_amount=rng.choice(_AMOUNTS),
            tip_amount=rng.choice(_AMOUNTS) - 1,
            total_amount=rng.choice(_AMOUNTS),
            extra=rng.choice((0.0, -0.0, -1.0)),
            airport_fee=rng.choice((0.0, 1.25)),
        )
        for name, dtype in list(RAW_COLUMNS.items())[1:]:
            if rng.random() < 0.03:
                record[name] = rng.choice((None, NAN)) if dtype == "double" else None
        records += [record] * rng.choice((1, 1, 1, 2, 3))
        if rng.random() < 0.1 and record["fare_amount"] and record["total_amount"]:
            negated = {name: -record[name] for name in ("fare_amount", "total_amount")}
            records += [record | negated] * rng.choice((1, 2))
    return records


def corrections(targets: list[dict], seed: int) -> list[dict]:
    """Generate upserts, deletes and invalid changes, several per trip, often tied on `issued_at`."""
    rng = random.Random(seed)
    records = generate_records(150, seed)
    return [
        records[correction_id]
        | {name: target[name] for name in TRIP_KEY}
        | {
            "correction_id": correction_id,
            "issued_at": at("2023-04-01") + dt.timedelta(days=rng.randrange(3)),
            "change_type": rng.choice(("upsert", "upsert", "delete", "UPSERT", None)),
        }
        for correction_id, target in enumerate(rng.choices(targets[:80], k=150))
    ]


def generate_messages(trips: list[dict], seed: int) -> list[dict]:
    """Generate out-of-order feed messages with redeliveries and deliberately malformed payloads."""
    rng, messages = random.Random(seed), []
    for message_id, record in enumerate(trips):
        values = {name: record.get(name) for name in TRIP_COLUMNS}
        values = {
            name: None if value != value else value for name, value in values.items()
        }
        if rng.random() < 0.2:
            invalid_value = rng.choice(("7", 2.0, True, [1], "2023-02-30 10:00:00"))
            values[rng.choice(list(values))] = invalid_value
        payload = json.dumps(values | {"device": {"vendorid": 9}}, default=str)
        if rng.random() < 0.1:
            payload = rng.choice(
                (None, "", "{}", "[]", "17", payload[:-1], payload + "x")
            )
        event_time = record[rng.choice((PICKUP, DROPOFF))] or _BASE_TIMESTAMPS[2]
        delay = dt.timedelta(seconds=rng.choice((-0.5, 3, 3600, 3601, 10_800, 90_000)))
        message = {
            "message_id": message_id,
            "published_at": event_time + delay,
            "sender_id": rng.choice((1, 2, None)),
            "payload": payload,
        }
        messages += [message] * rng.choice((1, 1, 2, 3))
    rng.shuffle(messages)
    return messages


def write_dataset(output_dir: Path, is_empty: bool = False) -> None:
    """Write all six tables as Parquet. If `is_empty`, write the schemas with no rows."""
    raw = generate_records(2500, seed=1)
    february = [record for record in raw if record["source_month"] == "2023-02"]
    reissued = [
        record | {"source_month": "2023-02"}
        for record in february[50:] + generate_records(60, 2)
    ]
    legacy_schema = {
        name: dtype for name, dtype in RAW_COLUMNS.items() if name in trip()
    } | {
        "passenger_count": "double",
        "ratecodeid": "double",
        "payment_type": "int",
        "meter_note": "string",
        **dict.fromkeys(
            ("extra", "mta_tax", "tolls_amount", "improvement_surcharge"), "double"
        ),
        "store_and_fwd_flag": "string",
    }
    passenger_counts = (1.0, 1.5, NAN, None, -2.0, 1e30)
    archive = [
        trip("2022-12-01 10:00", passenger_count=count) for count in passenger_counts
    ]
    zones = [
        (1, "East", "Pier", "Core"),
        (12, "EAST", "Pier", None),
        (23, None, " Hill", "Outer"),
    ]
    zones += [(3, "Unknown", None, "Outer"), (77, "West", "Unused", "Airport")]

    tables = {
        "raw_trips": (raw, RAW_COLUMNS),
        "archive_trips": (archive, legacy_schema),
        "reissued_trips": (reissued, RAW_COLUMNS),
        "trip_corrections": (corrections(raw, seed=3), CORRECTION_COLUMNS),
        "trip_feed": (
            generate_messages(raw[:300] + generate_records(100, seed=4), seed=5),
            MESSAGE_COLUMNS,
        ),
        "zone_lookup": (
            [dict(zip(LOOKUP_COLUMNS, zone)) for zone in zones],
            LOOKUP_COLUMNS,
        ),
    }
    for name, (records, columns) in tables.items():
        write_file(output_dir / f"{name}.parquet", [] if is_empty else records, columns)
