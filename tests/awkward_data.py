"""Small edge-case input tables with many ties, nulls, duplicates and boundary values.

All rows, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firstlight.sources.tables import INPUT_SCHEMAS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
START_MS = 1_708_300_800_000  # 2024-02-19 00:00 UTC

# Covers gaps of exactly a week, days with no activity, and the start of DST in New York.
DAY_OFFSETS = [0, 1, 2, 3, 7, 8, 10, 14, 15, 20, 21, 29, 30, 31, 38]
TIME_OF_DAY_OFFSETS_MS = [
    0,
    0,
    0,
    5 * HOUR,
    7 * HOUR,
    16 * HOUR,
    18 * HOUR + 30 * MINUTE,
]
EVENT_GAPS_MS = [
    -1,
    0,
    0,
    1,
    4999,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + 1,
    30 * MINUTE,
    HOUR + 1,
]
ARRIVAL_DELAYS_MS = [
    -900,
    0,
    0,
    0,
    10,
    10,
    5000,
    20 * MINUTE,
    HOUR,
    HOUR + 1,
    DAY,
    2 * DAY,
    16 * DAY,
]
MIDS = [None, "", "A", "a ", "é", "é", "￮", "😀", "7", *"abcdef", *["hot"] * 8]
UIDS = [None, "", " ", "7", "a", *map(str, range(1, 5))]
ACTIONS = [
    None,
    "ClickItem",
    "addFavor",
    "addComment",
    *["clickItem", "addCart", "coupon"] * 3,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"startup"',
    "[1]",
    '[{"mid":"a","ts":1}]',
    "startup failed",
]
EXTRA_FIELDS = [
    {"ext": {"mid": "inner", "ts": 7, "from": ["startup"]}},
    {"tags": [], "load_s": 9.75, "cold": False, "net": None},
    {"note": 'ölm "q"\t\\ 🛒', "Mid": "x"},
    {"startup_ms": 12},
    {"mid": 7, "uid": 12},
    {"type": 5, "area": {"a": [1, "b"]}},
    {"pgid": "12", "npgid": 2.5, "itemid": "99999999999999999999"},
    {"pgid": "-3", "npgid": "", "itemid": "4\n"},
]
EDGE_CASE_TIMESTAMPS = [None, -1, "n/a", "startup", 1.5, 10**18, "17\n", "0005"]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def epoch_ms_to_datetime(ms: int, micros: int = 0) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=ms, microseconds=micros
    )


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in fields])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_log(rng: random.Random, log_id: int) -> dict:
    pick = rng.choice
    ts = (
        START_MS
        + pick(DAY_OFFSETS) * DAY
        + pick(TIME_OF_DAY_OFFSETS_MS)
        + pick(EVENT_GAPS_MS)
    )
    return {
        "log_id": log_id,
        "mid": pick(MIDS) if rng.random() < 0.9 else f"rare-{rng.randrange(60)}",
        "uid": pick(UIDS) if rng.random() < 0.6 else f"user-{rng.randrange(400)}",
        "appid": pick([None, "shop"]),
        "area": pick([None, "", "north", "North", "雾"]),
        "os": pick([None, "ios", "other"]),
        "ch": pick([None, "store", "web"]),
        "log_type": pick([None, "event", "Startup", "startup", "startup"]),
        "vs": pick([None, "", "1.0", "1.0", "1.0", "2.0"]),
        "evid": pick(ACTIONS),
        "pgid": pick([None, 0, 1, 1, 1, 1, 2, 2, 3, rng.randrange(4, 40)]),
        "npgid": pick([None, 0, 1, 1, 1, 1, 2, 2, 3, rng.randrange(20, 60)]),
        "itemid": pick([None, 0, 0, 0, 1, 1, rng.randrange(2, 30)]),
        "ts": ts if rng.random() < 0.97 else None,
        "arrived_at": epoch_ms_to_datetime(
            ts + pick(ARRIVAL_DELAYS_MS), pick([0, 0, 999])
        ),
    }


def _make_payload(rng: random.Random, log: dict, stamped: bool = True) -> str | None:
    fields = [
        "mid",
        "uid",
        "appid",
        "area",
        "os",
        "ch",
        "vs",
        "evid",
        "pgid",
        "npgid",
        "itemid",
    ]
    body = {"type": log["log_type"]} | {
        name: log[name] for name in fields if rng.random() < 0.95
    }
    if stamped:
        body["ts"] = rng.choice([log["ts"], log["ts"], str(log["ts"])])
    if rng.random() < 0.08:
        body["ts"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.3:
        body |= rng.choice(EXTRA_FIELDS)
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() < 0.85:
        return text
    escaped = text.replace("startup", "st\\u0061rtup")
    return rng.choice(
        [
            rng.choice(MALFORMED_PAYLOADS),
            "{}",
            text[:-3],
            text + text,
            f" {text}\r\n",
            escaped,
        ]
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_logs(rng: random.Random, count: int) -> list[dict]:
    return [_make_log(rng, log_id) for log_id in range(count)]


def _make_requests(rng: random.Random) -> list[dict]:
    uploads = [
        {
            "received_at": log["arrived_at"],
            "client_time": rng.choice([None, 0, log["ts"], log["ts"], -(2**60), 2**60]),
            "log_string": _make_payload(rng, log, stamped=False),
        }
        for log in _make_logs(rng, 500)
    ]
    retries = [
        upload
        | {
            "received_at": upload["received_at"]
            + timedelta(milliseconds=rng.choice(EVENT_GAPS_MS))
        }
        for upload in rng.choices(uploads, k=200)
    ]
    shuffled = rng.sample(uploads + retries, len(uploads) + len(retries))
    return [
        row | {"request_id": i, "collector": f"node{i % 2}"}
        for i, row in enumerate(shuffled)
    ]


def _make_log_history(rng: random.Random) -> list[dict]:
    rows = [
        log
        for log in _make_logs(rng, 400)
        if log["mid"] is not None and log["ts"] is not None
    ]
    return [
        log
        | {
            "log_date": f"{epoch_ms_to_datetime(log['ts']):%Y-%m-%d}",
            "log_hour": f"{epoch_ms_to_datetime(log['ts']):%H}",
        }
        for log in rows
        if log["ts"] < START_MS + 15 * DAY
    ]


def _make_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    timestamps = [
        None,
        datetime(2024, 2, 19),
        datetime(2024, 2, 19, 23, 59, 59, 999_999),
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": pick([None, 0, 1, 9]),
            "o_orderstatus": pick([None, "O", "F"]),
            "o_orderdate": pick(timestamps),
        }
        for key in range(0, 60, 2)
    ]
    lines = [
        {
            "l_orderkey": pick([0, rng.randrange(50)]),
            "l_partkey": pick([None, 0, 1, 9]),
            "l_linenumber": pick([None, 1, 2]),
            "l_quantity": pick([None, 1.5]),
            "l_returnflag": pick([None, "", "R"]),
            "l_shipdate": pick(timestamps),
        }
        for _ in range(300)
    ]
    return {
        "orders": orders,
        "lineitem": _add_duplicates(rng, lines),
        "customer": [{"c_custkey": 0, "c_mktsegment": "HOUSEHOLD"}, {"c_custkey": 1}],
        "part": [
            {"p_partkey": 0, "p_name": "kettle", "p_brand": "Brand#1"},
            {"p_partkey": 1},
        ],
    }


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    offsets = rng.sample([*range(3900, 4700), *range(10_000, 90_000, 4096)], 700)
    topic = [
        {
            "topic_partition": rng.choice([0, 0, 0, 0, 0, 1, 5]),
            "topic_offset": offset,
            "arrived_at": log["arrived_at"],
            "payload": _make_payload(rng, log),
        }
        for offset, log in zip(offsets, _make_logs(rng, 700), strict=True)
    ]
    archive = [
        {"file_name": f"node0/app.log.{log['arrived_at']:%Y-%m-%d}", "line_text": text}
        for log in _make_logs(rng, 600)
        if (log["ts"] or 0) > START_MS + 7 * DAY
        and (text := _make_payload(rng, log)) is not None
    ]
    members = {(f"dau:{row['log_date']}", row["mid"]) for row in _make_log_history(rng)}
    members |= {
        ("mau:2024-02", "a"),
        ("2024-02-19", "b"),
        ("dau:", "c"),
        ("dau:some/day", "d"),
    }
    seen_set_rows = [{"set_key": key, "mid": mid} for key, mid in sorted(members)]
    devices = sorted({*MIDS} - {None}) + [f"rare-{i}" for i in range(0, 70, 2)]
    return {
        "log_requests": _make_requests(rng),
        "startup_topic": _add_duplicates(rng, topic),
        "log_archive": _add_duplicates(rng, archive),
        "startup_logs": _add_duplicates(rng, _make_logs(rng, 900)),
        "event_logs": _add_duplicates(rng, _make_logs(rng, 3000)),
        "dau_history": _add_duplicates(rng, _make_log_history(rng)),
        "seen_sets": seen_set_rows + seen_set_rows[::5],
        "device_labels": [
            {
                "mid": mid,
                "is_bot": rng.choice([None, True, False]),
                "holdout": rng.random() < 0.3,
            }
            for mid in devices
        ],
        **_make_order_tables(rng),
    }
