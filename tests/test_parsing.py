"""Test parsing, timestamping and routing on synthetic JSON, including malformed payloads."""

import json

import pytest
from pyspark.sql.functions import inline, lit

from firstlight.functions import clock
from firstlight.functions.json_text import get_field_types
from firstlight.operators.parsing import add_log_date_hour, parse_events, parse_launches
from firstlight.operators.routing import route_requests
from firstlight.schemas import REQUEST_SCHEMA
from tests.awkward_data import epoch_ms_to_datetime
from tests.helpers import make_dataframe

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"mid":"a","ts":1}]',
    '{"mid":"a","ts":1',
    '{"mid":"a","ts":1} tail',
    '{"mid":"a","ts":1}{"mid":"b","ts":2}',
    '{"mid":"a","ts":1},{"mid":"b"}',
    '{"mid":"a","ts":1},{"mid":"b"}]',
    '{"mid":"a","ts":1}],"items":[{},{"mid":"b","ts":2}',
    '{"ts":1,"mid":"a","uid":"torn\n}',
    '{"mid":"a","ts":1,}',
    "{'mid':'a','ts':1}",
    '{"mid":"a","ts":1,"x":NaN}',
    '{"mid":"a","ts":01}',
    '{"mid":"a","ts":1,"x":"raw\ttab"}',
]


def parse_texts(spark, payloads, parser=parse_launches) -> list:
    df = make_dataframe(spark, "n BIGINT, text STRING", enumerate(payloads))
    return parser(df, "text").orderBy("n").collect()


def routed(spark, payloads, **options) -> list:
    requests = [
        {
            "request_id": n,
            "received_at": epoch_ms_to_datetime(99, 999),
            "log_string": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    routed_df = route_requests(
        make_dataframe(spark, REQUEST_SCHEMA, requests), **options
    )
    return routed_df.orderBy("request_id").collect()


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    assert {
        (row.status, row.mid, row.ts)
        for row in parse_texts(spark, INVALID_JSON_OBJECTS)
    } == {("bad_json", None, None)}
    requests = routed(spark, INVALID_JSON_OBJECTS)
    assert {(row.topic, row.message) for row in requests} == {("rejected", None)}


def test_status_reports_first_validation_failure(spark):
    cases = {
        "{}": "no_mid",
        '{"mid":"","ts":"x"}': "no_mid",
        '{"MID":"a","ext":{"mid":"a"},"ts":1}': "no_mid",
        '{"mid":"a","mid":null,"ts":1}': "no_mid",
        '{"mid":"a"}': "bad_ts",
        '{"mid":"a","ts":-1}': "bad_ts",
        '{"mid":"a","ts":1.0}': "bad_ts",
        '{"mid":"a","ts":1e3}': "bad_ts",
        '{"mid":"a","ts":"12\\n"}': "bad_ts",
        '{"mid":"a","ts":"١٢"}': "bad_ts",
        '{"mid":"a","ts":100000000000000}': "bad_ts",
        '{"mid":" ","ts":99999999999999}': "ok",
        ' \n{"mid":0,"ts":"007"}\t': "ok",
    }
    assert [row.status for row in parse_texts(spark, cases)] == list(cases.values())


def test_fields_are_decoded_but_not_normalized(spark):
    payload = '{"mid":"x","m\\u0069d":" \\u00e9 ","uid":12,"os":true,"area":[1, "b"],"ts":"0"}'
    (row,) = parse_texts(spark, [payload])
    assert (row.mid, row.uid, row.os, row.area, row.ch) == (
        " é ",
        "12",
        "true",
        '[1,"b"]',
        None,
    )
    assert (row.log_date, row.log_hour, row.ts) == ("1970-01-01", "00", 0)


def test_numeric_literals_are_preserved_verbatim(spark):
    payload = '{"mid":1.10,"uid": 1e3 ,"vs":2.10,"os":-0,"ch":1e400,"area":{"a":[2.50,"2.50"]},"ts":1}'
    (row,) = parse_texts(spark, [payload])
    assert (row.mid, row.uid, row.vs, row.os, row.ch) == (
        "1.10",
        "1e3",
        "2.10",
        "-0",
        "1e400",
    )
    assert row.area == '{"a":[2.50,"2.50"]}'
    malformed = [
        '{"mid":01.5,"ts":1}',
        '{"mid":1.,"ts":1}',
        '{"mid":"a",2.5:1}',
        '{"mid":1e,"ts":1}',
    ]
    assert {row.status for row in parse_texts(spark, malformed)} == {"bad_json"}


def test_invalid_page_id_becomes_null_without_rejecting_event(spark):
    values = [
        "-3",
        '"12"',
        "2.5",
        '"home"',
        '""',
        "9223372036854775808",
        '"+1"',
        '" 1"',
    ]
    payloads = [f'{{"mid":"a","ts":1,"pgid":{value}}}' for value in values]
    events = parse_texts(spark, payloads, parse_events)
    assert [row.pgid for row in events] == [-3, 12, *[None] * 6]
    assert {row.status for row in events} == {"ok"}


def test_log_date_and_hour_use_given_time_zone(spark):
    df = make_dataframe(spark, "ts BIGINT", [(1_704_067_199_000,), (-1,)])
    utc, shanghai = (
        add_log_date_hour(df, zone).collect() for zone in ("UTC", "Asia/Shanghai")
    )
    assert [row[1:] for row in utc] == [("2023-12-31", "23"), ("1969-12-31", "23")]
    assert [row[1:] for row in shanghai] == [("2024-01-01", "07"), ("1970-01-01", "07")]
    assert (
        clock.epoch_ms_to_date(clock.date_to_epoch_ms("2024-02-29") - 1) == "2024-02-28"
    )


def test_timestamping_sets_ts_and_preserves_other_fields(spark):
    payloads = [
        "{}",
        " {\r\n}\n",
        '{"ts":1}',
        '{"ts":"now","a":1,"ts":null}',
        '{"a":"x","t\\u0073":{"deep":["}",{"ts":2}]},"b":2}',
        '{\n\t"a": "line\\nbreak \\"ts\\":1}",\n\t"ext": {"ts": 7}\n}',
        '{"a":"\\ud83d\\uded2 \\\\","":0,"n":null,"list":[1,[],{}],"ts":[1]}',
        '{"exact":12345678901234567890.123456789,"big":1e400,"whole":3.0}',
        '{"ts":1,"exact":1234567890123456789012345678901234567890123,"big":1e400,"whole":3.0}',
        '{"ts":"startup","ext":{"k":1,"k":2}}',
        '{"trace":"' + "at line\\n" * 5000 + '","ts":1}',
    ]
    for payload, row in zip(payloads, routed(spark, payloads), strict=True):
        assert "\n" not in row.message and "\r" not in row.message
        expected = json.loads(payload, parse_float=str) | {"ts": 99}
        assert json.loads(row.message, parse_float=str) == expected
        fields = json.loads(row.message, object_pairs_hook=list)
        assert [name for name, _ in fields].count("ts") == 1


def test_routing_by_text_and_by_type(spark):
    cases = {
        '{"type":"startup"}': ("startup", "startup"),
        '{"type":"st\\u0061rtup"}': ("startup", "startup"),
        '{"type":"event","evid":"startup_banner"}': ("startup", "event"),
        '{"ext":[{"cold_startup":1}]}': ("startup", "event"),
        '{"note":"\\\\u0073tartup"}': ("event", "event"),
        '{"type":"Startup"}': ("event", "event"),
        '{"type":"event","ts":"startup"}': ("event", "event"),
        '{"type":"startup","type":"event"}': ("event", "event"),
        '{"a":"start","up":1}': ("event", "event"),
        "{}": ("event", "event"),
    }
    by_text, by_type = (routed(spark, cases, rule=rule) for rule in ("text", "type"))
    assert [(a.topic, b.topic) for a, b in zip(by_text, by_type, strict=True)] == [
        *cases.values()
    ]
    with pytest.raises(ValueError, match="routing rule"):
        routed(spark, cases, rule="guess")


def test_field_types_match_source_json(spark):
    payload = '{"a":"1","b":-1.5,"c":"{","d":{"k":1,"k":2},"e":[],"f":null,'
    payload += '"\\u0067":false,"a":2,"":""}'
    fields = spark.range(1).select(inline(get_field_types(lit(payload)))).collect()
    assert {field.name: field.json_type for field in fields} == {
        "a": "number",
        "b": "number",
        "c": "string",
        "d": "object",
        "e": "array",
        "f": "null",
        "g": "boolean",
        "": "string",
    }
    assert len(fields) == 8
