"""Fuzz parsing and timestamping with random payloads, using Python's JSON parser as a reference."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from firstlight.functions.json_text import (
    get_field_types,
    is_json_object,
    get_string_field,
)
from firstlight.operators.parsing import parse_launches
from firstlight.operators.routing import route_requests
from firstlight.schemas import REQUEST_SCHEMA
from tests.awkward_data import epoch_ms_to_datetime
from tests.helpers import make_dataframe

FIELD_NAMES = [
    "mid",
    "mid",
    "ts",
    "type",
    "",
    "a,b",
    "t\\u0073",
    "startup",
    "seal",
    'q\\"',
    "é",
]
STRINGS = [
    "startup",
    "st\\u0061rtup",
    "\\\\u0073tartup",
    "",
    "17",
    "}",
    "[,",
    "\\\\",
    "+ %41🛒",
]
SCALARS = ["0", "17", "-3", "2.50", "1e400", "1" * 40, "true", "false", "null"]
WHITESPACE = ["", "", "", "", "", "", " ", "\n", "\t", "\r\n"]
CORRUPTION_CHARS = ["", "", *'{}[],:"\\ 0-.\x00\x0b\ufeff']
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def generate_json_object(
    rng: random.Random, whitespace: list[str], depth: int = 0
) -> str:
    def pad(text: str) -> str:
        return rng.choice(whitespace) + text + rng.choice(whitespace)

    def generate_value() -> str:
        sample = rng.random()
        if sample < 0.2 and depth < 2:
            nested = generate_json_object(rng, whitespace, depth + 1)
            return rng.choice([nested, f"[{nested},{rng.choice(SCALARS)}]", "[]"])
        return rng.choice(SCALARS) if sample < 0.5 else f'"{rng.choice(STRINGS)}"'

    names = (
        rng.choices(FIELD_NAMES, k=rng.randrange(6))
        if depth == 0
        else rng.sample(FIELD_NAMES[3:], 2)
    )
    fields = [pad(f'"{name}"') + ":" + pad(generate_value()) for name in names]
    return pad("{" + pad(",".join(fields)) + "}")


def generate_payload(rng: random.Random) -> str:
    payload = generate_json_object(rng, rng.choice([[""], WHITESPACE]))
    if rng.random() < 0.6:
        return payload
    offset = rng.randrange(len(payload) + 1)
    return (
        payload[:offset]
        + rng.choice(CORRUPTION_CHARS)
        + payload[offset + rng.randrange(2) :]
    )


def parse_json_object(payload: str | None) -> dict | None:
    """Parse a JSON object or return None. Floats are kept verbatim to detect changed digits."""
    try:
        value = json.loads(payload or "", parse_float=str.encode)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def requests(spark):
    rng = random.Random(7)
    rows = [
        {"received_at": epoch_ms_to_datetime(99), "log_string": generate_payload(rng)}
        for _ in range(20_000)
    ]
    return make_dataframe(spark, REQUEST_SCHEMA, rows).repartition(8)


def test_timestamping_and_routing_match_reference(requests):
    routed_df = route_requests(requests).withColumn(
        "kind", get_string_field(col("message"), "type")
    )
    for row in routed_df.collect():
        body = parse_json_object(row.log_string)
        if body is None:
            assert (row.topic, row.message) == ("rejected", None), row
            continue
        expected = body | {"ts": 99}
        log_type = body.get("type")
        assert parse_json_object(row.message) == expected and not re.search(
            "[\r\n]", row.message
        ), row
        assert (row.topic == "startup") == ("startup" in repr(expected)), row
        assert row.kind == (log_type if isinstance(log_type, str) else None), row


def test_parse_statuses_match_reference(requests):
    for row in parse_launches(requests, "log_string").collect():
        body = parse_json_object(row.log_string)
        if body is None:
            assert row.status == "bad_json", row
        elif body.get("mid") in (None, ""):
            assert row.status == "no_mid", row
        else:
            has_valid_timestamp = re.fullmatch("[0-9]{1,14}", str(body.get("ts")))
            assert row.status == ("ok" if has_valid_timestamp else "bad_ts"), row


def test_field_types_match_reference(requests):
    json_col = col("log_string")
    for payload, fields in (
        requests.filter(is_json_object(json_col))
        .select(json_col, get_field_types(json_col))
        .collect()
    ):
        body = parse_json_object(payload)
        expected = [
            (name, JSON_TYPES.get(type(value), "number"))
            for name, value in body.items()
        ]
        assert sorted(map(tuple, fields)) == sorted(expected), payload
