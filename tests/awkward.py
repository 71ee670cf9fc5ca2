"""Edge-case input tables: boundary time gaps, ties, nulls, extreme IDs and malformed payloads.

All rows, including the corrupted payloads, are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    START,
    make_car,
    make_car_change,
    make_reading,
    make_topic_record,
)

MICROSECOND = 1e-6
DAY = 86_400
HOT_KEY_CAR = 7
CAR_IDS = [
    -(2**63),
    -5,
    0,
    1,
    2,
    HOT_KEY_CAR,
    2**22 - 1,
    2**22,
    2**44,
    40_000_000_001,
    2**63 - 1,
]
UNREGISTERED_CAR = 99

# Gaps between readings in seconds: mostly short, otherwise at or near a threshold used by one of the jobs.
SHORT_GAPS = [
    0,
    0.001,
    0.5 - MICROSECOND,
    0.5,
    1,
    1,
    1,
    1,
    1,
    1,
    2,
    3,
    3 + MICROSECOND,
    9,
    10,
    10 + MICROSECOND,
]
LONG_GAP_SECONDS = [
    11,
    19,
    20,
    60 - MICROSECOND,
    60,
    60 + MICROSECOND,
    300,
    300 + MICROSECOND,
    3600,
    4 * 3600,
]
SPEEDS = [None, -(2**31), -47, 0, 0, 29, 30, 120, 121, 121, 150, 199, 200, 2**31 - 1]
RPMS = [None, -1, 0, 500, 6000, 6001, 7999, 8000, 2**31 - 1]
GEARS = [None, -(2**31), 0, 1, 7, 8]
PRE_EPOCH_OFFSET_SECONDS = (
    datetime(1969, 12, 31, 23, 59, 20, tzinfo=UTC) - START
) / timedelta(seconds=1)

MODELS = [
    {"model_id": 1, "car_brand": "Alpha", "car_model": "007"},
    {"model_id": 2, "car_brand": "Alpha ", "car_model": 'Ø "4\\4" 電'},
    {"model_id": 3, "car_brand": None, "car_model": ""},
    {"model_id": 4, "car_brand": "Alpha", "car_model": None},
    {"model_id": 5, "car_brand": "Alpha", "car_model": "007"},
    {"model_id": 6, "car_brand": "Unused", "car_model": "Unused"},
]
COLORS = [
    {"color_id": 1, "color_name": "Grün"},
    {"color_id": 2, "color_name": None},
    {"color_id": 3, "color_name": "Unused"},
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b"{}",
    b"[]",
    b"plain text",
    b"\xff\xfe\x00",
    b'[{"car_id":1,"speed":150}]',
    b'{"car_id":1,"speed":150,"event_id":"cut',
    b'{"car_id":1,"speed":150,"event_id":"\xc3"}',
    b'{"car_id":1,"speed":"150","rpm":6001.0,"gear":false,"event_id":12345}',
    b'{"car_id":1,"speed":4294967295,"rpm":7000,"gear":null,"event_time":"no fix"}',
    b'{"car_id":18446744073709551616,"speed":150}',
    b' {"Car_Id":2, "car_id":1, "unit":{"speed":999}, "trace":[1,"a"], "a.b c":1e3, "":true}\n',
    b'{"car_id":1,"event_id":"zone","event_time":"2024-01-01T05:45:00+05:45","speed":1,"rpm":1,"gear":1}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    resent_readings = [
        {**row, "speed": rng.choice([row["speed"], 77])}
        for row in rng.sample(readings, 150)
    ]
    enrichments = [
        {
            "driver_id": rng.choice([None, 1, 100, 101]),
            "brand_name": model["car_brand"],
            "model_name": model["car_model"],
            "color_name": rng.choice(COLORS[:2])["color_name"],
            "expected_gear": rng.choice([None, 2, 4]),
        }
        for model in rng.choices(MODELS[:4], k=40)
    ]
    return {
        "car_models": MODELS,
        "car_colors": COLORS,
        "cars": _generate_cars(rng),
        "car_changes": _generate_car_changes(rng, readings),
        "sensor_readings": readings,
        "sensor_messages": _generate_topic_records(
            rng, resent_readings + _generate_readings(rng)[:400]
        ),
        "enriched_messages": _generate_topic_records(
            rng, [row | rng.choice(enrichments) for row in _generate_readings(rng)]
        ),
    }


def _generate_car_attributes(rng: random.Random) -> dict:
    return {
        "driver_id": rng.choice([None, 1, *range(100, 160)]),
        "car_model": rng.choice([1, 1, 1, 2, 2, 3, 4, 5, None, 55]),
        "color_id": rng.choice([1, 1, 1, 1, 2, 2, None, 55]),
    }


def _generate_cars(rng: random.Random) -> list[dict]:
    rows = [
        make_car(car_id, **_generate_car_attributes(rng))
        for car_id in [*CAR_IDS, *CAR_IDS[:4], 1234]
    ]
    return [
        *rows,
        *rows[:3],
        make_car(HOT_KEY_CAR),
        make_car(HOT_KEY_CAR, driver_id=101),
        make_car(1, driver_id=None),
    ]


def _generate_car_changes(rng: random.Random, readings: list[dict]) -> list[dict]:
    """Generate out-of-order change records whose timestamps exactly match readings, including some ties."""
    eligible_readings = [
        row for row in readings if row["car_id"] is not None and row["event_time"]
    ]
    sampled_readings = rng.sample(eligible_readings, 25)
    sampled_readings += rng.choices(sampled_readings, k=8)
    rng.shuffle(sampled_readings)
    rows = [
        make_car_change(
            change_id,
            0,
            row["car_id"],
            rng.random() < 0.3,
            **_generate_car_attributes(rng),
        )
        | {"changed_at": row["event_time"]}
        for change_id, row in enumerate(sampled_readings)
    ]
    return [
        *rows,
        *rows[:3],
        make_car_change(900, 9 * DAY, UNREGISTERED_CAR),
        make_car_change(901, 9 * DAY, 2, removed=True),
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for car_id in [*CAR_IDS, *[HOT_KEY_CAR] * 6, UNREGISTERED_CAR, None]:
        for _ in range(2):
            boundary = rng.choice([0, 300, 3600, DAY, DAY, 4 * DAY, 4 * DAY + 3600])
            start_second = (
                PRE_EPOCH_OFFSET_SECONDS
                if rng.random() < 0.1
                else boundary - rng.randrange(40)
            )
            rows += _generate_reading_burst(rng, car_id, start_second)
    rows += [
        {**row, "ingest_time": START + timedelta(days=4)}
        for row in rng.sample(rows, 40)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_reading_burst(
    rng: random.Random, car_id: int | None, start_second: float
) -> list[dict]:
    rows = []
    time = START + timedelta(seconds=start_second)
    speed = rng.randrange(160)
    is_frozen = rng.random() < 0.25
    for _ in range(50):
        time += timedelta(
            seconds=rng.choice(LONG_GAP_SECONDS if rng.random() < 0.06 else SHORT_GAPS)
        )
        speed = (
            speed
            if is_frozen
            else min(199, max(0, speed + rng.choice([-13, -12, -6, 0, 6, 12, 13])))
        )
        gear = 1 + speed // 40
        values = [
            speed,
            speed * 90 // gear + (0 if is_frozen else rng.randrange(50)),
            gear,
        ]
        if rng.random() < (0.03 if is_frozen else 0.15):
            field_index = rng.randrange(3)
            values[field_index] = rng.choice([SPEEDS, RPMS, GEARS][field_index])
        ingest_time = max(
            START,
            time
            + timedelta(seconds=rng.choice([-1, 0, 0, 1, 10, 10 + MICROSECOND, 600])),
        )
        event_id = None if rng.random() < 0.03 else f"{car_id}_{int(time.timestamp())}"
        event_time = None if rng.random() < 0.02 else time
        rows.append(
            make_reading(car_id, 0, *values, event_id)
            | {"event_time": event_time, "ingest_time": ingest_time}
        )
    return rows


def _generate_topic_records(rng: random.Random, values: list[dict]) -> list[dict]:
    offsets = {0: 2**16 - 60, 1: 2**40 - 60, 2**40: -20}
    rows = []
    for value in [*MALFORMED_PAYLOADS, *values]:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choices([1, 2, 2**16, 2**41], [200, 6, 1, 1])[0]
        rows.append(
            make_topic_record(
                offsets[partition],
                value,
                partition,
                rng.choice([0, DAY - MICROSECOND, DAY, 4 * DAY]),
            )
        )
    return rows
