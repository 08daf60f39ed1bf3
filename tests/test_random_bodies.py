"""Fuzz response validation and extraction with synthetic JSON, comparing to Python's strict parser."""

import json
import random

import pytest

from dugout.sources.datasets import DIVISIONS
from dugout.sources.leaves import flatten_records
from dugout.sources.responses import (
    parse_json_records,
    judge_responses,
    extract_record_ids,
)
from dugout.sources.tables import read_table
from tests.support import make_response, collect_sorted_rows, write_data

FIELD_NAMES = [
    "id",
    "id",
    "league",
    "sport",
    "active",
    "divisions",
    "ID",
    "seal",
    "other",
]
SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**63 - 1,
    2**63,
    1.0,
    1e30,
    "",
    "7",
    "true",
    "[]",
    "{}",
    "é",
]


def random_value(rng, depth):
    draw = rng.random()
    if depth == 0 or draw < 0.5:
        return rng.choice(SCALARS)
    if draw < 0.65:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return random_object(rng, depth - 1)


def random_object(rng, depth):
    return {
        rng.choice(FIELD_NAMES): random_value(rng, depth)
        for _ in range(rng.randrange(5))
    }


def random_body(rng):
    records = [
        random_object(rng, 3) if rng.random() < 0.9 else random_value(rng, 2)
        for _ in range(rng.randrange(4))
    ]
    body = json.dumps(
        random_object(rng, 2) | {"divisions": records} | random_object(rng, 2)
    )
    if rng.random() < 0.4:
        offset = rng.randrange(len(body) + 1)
        inserted_char = rng.choice(["", *'{}[]",:0 \t\0\\'])
        body = body[:offset] + inserted_char + body[offset + rng.randrange(2) :]
    return body


def parse_body(body):
    """Return (None, records) for a valid response body, or (error code, []) for an invalid one."""
    try:
        document = json.loads(body)
    except ValueError:
        return "not_json", []
    records = document.get("divisions") if isinstance(document, dict) else None
    return (None, records) if isinstance(records, list) else ("no_list", [])


def field(value, expected_type, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) is expected_type and -(2**63) <= value < 2**63 else None


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(0)
    nested_json = "[" + '{"a": ' * 900 + "1" + "}" * 900 + "]"
    return [random_body(rng) for _ in range(5000)] + [
        f'{{"divisions": [{{"x": {nested_json}}}]}}'
    ]


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory, bodies):
    responses = [
        make_response(n, "divisions", body=body) for n, body in enumerate(bodies)
    ]
    data_dir = write_data(tmp_path_factory.mktemp("bodies"), api_responses=responses)
    return judge_responses(read_table(spark, data_dir, "api_responses"))


def test_response_validation_matches_python_parser(judged, bodies):
    for response_id, error_code in collect_sorted_rows(judged, "response_id", "fault"):
        assert error_code == parse_body(bodies[response_id])[0], bodies[response_id]


def test_extracted_fields_match_python_parser(judged, bodies):
    records_df = parse_json_records(judged.filter("fault IS NULL"), DIVISIONS)
    expected = [
        (
            n,
            record_no,
            field(r, int, "id"),
            field(r, int, "league", "id"),
            field(r, bool, "active"),
        )
        for n, body in enumerate(bodies)
        for record_no, r in enumerate(parse_body(body)[1])
    ]
    actual = collect_sorted_rows(
        records_df, "response_id", "record_no", "id", "league_id", "active"
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row, bodies[expected_row[0]]


def test_record_ids_and_object_count_match_python_parser(judged, bodies):
    usable_df = judged.filter("fault IS NULL")
    for response_id, ids in usable_df.select(
        "response_id", extract_record_ids()
    ).collect():
        expected = {
            field(record, int, "id") for record in parse_body(bodies[response_id])[1]
        } - {None}
        assert sorted(ids) == sorted(expected), bodies[response_id]
    n_objects = sum(
        isinstance(record, dict) for body in bodies for record in parse_body(body)[1]
    )
    assert flatten_records(usable_df, ["response_id"]).count() == n_objects
