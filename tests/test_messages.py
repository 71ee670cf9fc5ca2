"""Tests for message encoding, decoding and validation. The malformed payloads are synthetic."""

import json
import random

import pytest

from roadpulse import schemas
from roadpulse.operators import messages
from roadpulse.operators.salvage import recover_readings
from roadpulse.reports.audits import profile_fields
from tests.builders import (
    at,
    make_car,
    frame,
    make_reading,
    make_topic_record,
    collect_sorted_rows,
    collect_sorted_values,
)

ALL_NULL_ROW = (None,) * 6
VALID_PAYLOAD = {
    "event_id": "a",
    "event_time": "2024-01-01T00:00:00Z",
    "car_id": 1,
    "speed": 0,
    "rpm": 7999,
    "gear": 7,
}

DECODING_CASES = [
    (None, ALL_NULL_ROW),
    (b"", ALL_NULL_ROW),
    (b"{bad", ALL_NULL_ROW),
    (b"{}", ALL_NULL_ROW),
    (b'[{"gear":3}]', ALL_NULL_ROW),
    (b'{"speed":1,"gear":3', ALL_NULL_ROW),
    (b'{"speed":1,"event_id":"\xff"}', ALL_NULL_ROW),
    (b'{"event_id":"a\n,"speed":1}', ALL_NULL_ROW),
    (b'{"speed":1,"event_time":{"a","gear":4}', ALL_NULL_ROW),
    (b'{"gear":"3","Speed":5,"rpm":false}', ALL_NULL_ROW),
    (b'{"gear":3.7,"event_id":5}', ("5", None, None, None, None, None)),
    (b'{"speed":1,"gear":"x","event_id":"k"}', ("k", None, None, 1, None, None)),
    (
        b'{"speed":2147483648,"car_id":2147483648}',
        (None, None, 2**31, None, None, None),
    ),
    (b'{"speed":{"rpm":9},"rpm":[1],"gear":2}', (None, None, None, None, None, 2)),
    (
        b'{"event_time":"2024-01-01T02:00:01.5+02:00"}',
        (None, at(1.5), None, None, None, None),
    ),
    (
        b'{"event_time":"2024-02-30T00:00:00Z","gear":1}',
        (None, None, None, None, None, 1),
    ),
    (b'{"event_time":"now"}', ALL_NULL_ROW),
]

VALIDATION_CASES = [
    (None, "empty"),
    (b"", "empty"),
    (b" ", "unreadable"),
    (b"[]", "unreadable"),
    (b'{"gear":"x","car_id":1', "unreadable"),
    (b"{}", "missing_identity"),
    (VALID_PAYLOAD | {"car_id": "1"}, "missing_identity"),
    (VALID_PAYLOAD | {"rpm": 1.5}, "missing_value"),
    (VALID_PAYLOAD | {"gear": 8}, "out_of_range"),
    (VALID_PAYLOAD, "ok"),
]


@pytest.mark.parametrize(("payload", "expected"), DECODING_CASES)
def test_decode_preserves_parseable_fields(spark, payload, expected):
    records_df = frame(spark, [make_topic_record(0, payload)], schemas.TOPIC_RECORD)
    assert collect_sorted_rows(messages.decode(records_df, schemas.READING)) == [
        expected
    ]


@pytest.mark.parametrize(("payload", "verdict"), VALIDATION_CASES)
def test_validate_reports_first_failed_check(spark, payload, verdict):
    records_df = frame(spark, [make_topic_record(0, payload)], schemas.TOPIC_RECORD)
    assert collect_sorted_values(messages.validate(records_df), "verdict") == [verdict]


def test_values_exceeding_parser_limits_do_not_affect_other_fields(spark):
    long_number = "7" * 1100
    nested_json = '[{"a]":' * 600 + "1" + "}]" * 600
    boundary_sizes = range(998, 1003)
    cases = [
        (
            f'{{"speed":9,"rpm":{long_number},"gear":-0.{long_number}e1 ,"car_id":3}}',
            (None, 3, 9, None),
        ),
        (
            f'{{"extra":{nested_json},"speed":9,"event_id":{long_number}}}',
            (long_number, None, 9, None),
        ),
        (
            f'{{"event_id":"\\":{long_number},{"[" * 1100}","speed":9}}',
            (f'":{long_number},{"[" * 1100}', None, 9, None),
        ),
        *(
            (
                f'{{"speed":9,"rpm":{long_number[:n]},"x":{"[" * n}{"]" * n}}}',
                (None, None, 9, None),
            )
            for n in boundary_sizes
        ),
        (f'{{"speed":9,"extra":{nested_json[:-1]}}}', (None,) * 4),
        (f'{{"speed":9,"rpm":0{long_number}}}', (None,) * 4),
        (f'{{"speed":9,{long_number}:1}}', (None,) * 4),
    ]
    records = [
        make_topic_record(offset, payload.encode())
        for offset, (payload, _) in enumerate(cases)
    ]
    decoded_df = messages.decode(
        frame(spark, records, schemas.TOPIC_RECORD), schemas.READING, ["msg_offset"]
    )
    decoded_rows = collect_sorted_rows(
        decoded_df, "msg_offset", "event_id", "car_id", "speed", "rpm"
    )
    assert [row[1:] for row in decoded_rows] == [expected for _, expected in cases]
    field_types = collect_sorted_rows(
        profile_fields(frame(spark, records[1:2], schemas.TOPIC_RECORD)),
        "field_name",
        "json_kind",
    )
    assert field_types == [
        ("event_id", "number"),
        ("extra", "array"),
        ("speed", "number"),
    ]


def test_decode_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid_json = json.dumps({"extra": {"rpm": [1, "é"]}, **VALID_PAYLOAD}).encode()
    payloads = [valid_json[:length] for length in range(len(valid_json))]
    for _ in range(5000):
        position = rng.randrange(len(valid_json))
        injected_byte = rng.choice(b'{[]",:\\ \n\x00\xff09-.e')
        payloads.append(
            valid_json[:position]
            + bytes([injected_byte])
            + valid_json[position + rng.randrange(3) :]
        )

    def parse_strict(payload):
        try:
            fields = json.loads(payload.decode())
        except ValueError:
            return None, None
        return tuple(
            fields[name] if type(fields.get(name)) is int else None
            for name in ("car_id", "rpm")
        )

    records_df = frame(
        spark,
        [
            make_topic_record(*indexed_payload)
            for indexed_payload in enumerate(payloads)
        ],
        schemas.TOPIC_RECORD,
    )
    decoded_rows = collect_sorted_rows(
        messages.decode(records_df, schemas.READING, ["msg_offset"]),
        "msg_offset",
        "car_id",
        "rpm",
    )
    assert [row[1:] for row in decoded_rows] == list(map(parse_strict, payloads))


def test_recover_readings_repairs_only_unambiguous_errors(spark):
    title_case_payload = {name.title(): value for name, value in VALID_PAYLOAD.items()}
    recoverable = [
        json.dumps([VALID_PAYLOAD]).encode(),
        title_case_payload | {"Rpm": "7999", "gear": 7.0},
        VALID_PAYLOAD
        | {"event_id": "1_1704067200", "car_id": "fault", "event_time": "no fix"},
        VALID_PAYLOAD | {"event_id": None},
    ]
    unrecoverable = [
        json.dumps([VALID_PAYLOAD, VALID_PAYLOAD]).encode(),
        VALID_PAYLOAD | {"speed": 1.5},
        VALID_PAYLOAD | {"car_id": None},
        VALID_PAYLOAD | {"speed": None, "Speed": 50, "SPEED": 130},
        VALID_PAYLOAD | {"event_id": "1_1704067200", "car_id": "2"},
        VALID_PAYLOAD
        | {"event_id": "1_1704067200", "event_time": "2024-06-01T00:00:00"},
        VALID_PAYLOAD | {"event_id": "1_1704067201", "gear": "7"},
        b"{",
        None,
    ]
    records_df = frame(
        spark,
        [
            make_topic_record(*indexed_payload)
            for indexed_payload in enumerate(recoverable + unrecoverable)
        ],
        schemas.TOPIC_RECORD,
    )
    event_ids = ["a", "a", "1_1704067200", "1_1704067200"]
    expected = [
        (offset, event_id, at(0), 1, 0, 7999, 7)
        for offset, event_id in enumerate(event_ids)
    ]
    assert collect_sorted_rows(recover_readings(records_df, ["msg_offset"])) == expected


def test_sensor_messages_have_generated_ids_and_millisecond_timestamps(spark):
    readings_df = frame(
        spark,
        [
            make_reading(1, 1.123999, rpm=None),
            make_reading(1, None),
            make_reading(2, 0),
            make_reading(None, 0),
        ],
    )
    cars_df = frame(spark, [make_car(1), make_car(1, driver_id=101)], schemas.CAR)
    assert collect_sorted_rows(messages.sensor_messages(readings_df, cars_df)) == [
        (None, '{"car_id":1,"speed":60,"rpm":2000,"gear":2}'),
        (
            "1_1704067201",
            '{"event_id":"1_1704067201","event_time":"2024-01-01T00:00:01.123Z","car_id":1,"speed":60,"gear":2}',
        ),
    ]


def test_enriched_messages_survive_a_round_trip(spark):
    car_attributes = {
        "driver_id": 2**63 - 1,
        "brand_name": 'Ø "4\\4" 電\n',
        "model_name": "007",
        "color_name": "",
    }
    rows = [
        make_reading(1, 0.000001) | car_attributes,
        make_reading(-1, 0.12, event_id=None),
        make_reading(None, None, None, None, None),
    ]
    enriched_df = frame(spark, rows, schemas.ENRICHED_READING)
    decoded_df = messages.decode(
        messages.enriched_messages(enriched_df), schemas.ENRICHED_READING
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(enriched_df)


def test_extract_car_ids_falls_back_from_key_to_value(spark):
    readings_df = frame(spark, [make_reading(-5, 0), make_reading(7, None)])
    messages_df = messages.sensor_messages(
        readings_df, frame(spark, [make_car(-5), make_car(7)], schemas.CAR)
    )
    assert collect_sorted_values(messages.extract_car_ids(messages_df), "car_id") == [
        -5,
        7,
    ]
