"""Tests for the collector's outputs, using Python's JSON parser as the reference."""

import json
import os
import shutil
from collections import Counter
from dataclasses import replace

import pytest
from firstlight.schemas import REQUEST_SCHEMA
from firstlight.sources.archive import read_archive
from firstlight.sources.store import Store
from firstlight.sources.topics import to_kafka_records
from firstlight.streaming.access_logs import landed_lines, start_landing
from firstlight.streaming.collector import (
    REJECTED_REQUESTS,
    Collector,
    collect_logs_stream,
)
from firstlight.streaming.end_to_end import (
    MINUTE_ACTIVITY,
    requests_to_sessions_and_alerts,
    start_event_side,
)
from firstlight.streaming.job import UNUSABLE_ROWS, Job, TriggerConfig, await_all
from tests.awkward_data import (
    HOUR,
    MINUTE,
    START_MS,
    epoch_ms_to_datetime,
    write_tables,
)
from tests.helpers import assert_same_rows, make_dataframe, query_duckdb

# Synthetic request payloads: a launch, an event and truncated JSON.
LAUNCH = '{"type":"startup","mid":"a"}'
ACTION = '{"type":"event","mid":"a"}'
TORN = '{"type":"st'


@pytest.fixture
def collector(tmp_path) -> Collector:
    (tmp_path / "inbox").mkdir()
    paths = [
        str(tmp_path / name) for name in ("inbox", "topics", "archive", "progress")
    ]
    return Collector(*paths, pace=TriggerConfig(catch_up=True))


def append_requests(spark, collector: Collector, *requests: tuple[int, str]) -> None:
    rows = [
        {"request_id": ms, "received_at": epoch_ms_to_datetime(ms), "log_string": text}
        for ms, text in requests
    ]
    make_dataframe(spark, REQUEST_SCHEMA, rows).coalesce(1).write.mode(
        "append"
    ).parquet(collector.source)


def parse_with_timestamp(text: str | None, ts: int) -> dict | None:
    try:
        body = json.loads(text or "")
    except ValueError:
        return None
    return body | {"ts": ts} if isinstance(body, dict) else None


def test_every_request_is_timestamped_and_routed(spark, data_dir):
    requests = query_duckdb(
        data_dir,
        "SELECT request_id, epoch_us(received_at) // 1000, log_string FROM log_requests",
    )
    routed_rows = sorted(collect_logs_stream(spark, data_dir).collect())
    for (request_id, ts, text), row in zip(sorted(requests), routed_rows, strict=True):
        body = parse_with_timestamp(text, ts)
        topic = (
            "startup"
            if "startup" in json.dumps(body)
            else "event" if body else "rejected"
        )
        assert row[:4] == (
            request_id,
            topic,
            ts,
            f"{epoch_ms_to_datetime(ts):%Y-%m-%d}",
        )
        assert (row.message and json.loads(row.message)) == body


def test_empty_input_returns_no_rows(spark, empty):
    assert collect_logs_stream(spark, empty).collect() == []


def test_batch_replay_after_crash_is_idempotent(spark, collector, tmp_path):
    append_requests(
        spark,
        collector,
        (START_MS - 1, LAUNCH),
        (START_MS, ACTION),
        (START_MS + 1, TORN),
    )
    collector.start(spark)
    # Simulate a crash after the output is written but before the checkpoint commit.
    crashed_collector = replace(collector, checkpoint=str(tmp_path / "crashed"))
    ignore_commits = shutil.ignore_patterns("commits")
    shutil.copytree(
        collector.checkpoint, crashed_collector.checkpoint, ignore=ignore_commits
    )
    crashed_collector.start(spark)
    append_requests(spark, collector, (START_MS + 2, LAUNCH))
    crashed_collector.start(spark)

    routed_rows = collector.routed(spark).collect()
    assert Counter(row.topic for row in routed_rows) == {
        "startup": 2,
        "event": 1,
        "rejected": 1,
    }
    assert {row.rejected_text for row in routed_rows} == {None, TORN}
    archived_lines = read_archive(spark, collector.archive).collect()
    assert_same_rows(
        [(line.file_name.split("/")[-2], line.line_text) for line in archived_lines],
        [
            (f"log_date={row.log_date}", row.message)
            for row in routed_rows
            if row.message
        ],
    )


def test_text_source_assigns_ids_and_falls_back_to_file_mtime(
    spark, collector, tmp_path
):
    log_file = tmp_path / "inbox" / "upload.log"
    log_file.write_text(f"{LAUNCH}\n{TORN}\n{LAUNCH}\n{START_MS}\t{ACTION}\n")
    mtime_ms = START_MS + 17 * HOUR
    os.utime(log_file, (mtime_ms / 1000, mtime_ms / 1000))
    text_collector = replace(collector, source_format="text", time_zone="Asia/Shanghai")
    text_collector.start(spark)
    replace(text_collector, checkpoint=str(tmp_path / "fresh")).start(spark)

    fallback_rows = [
        (topic, mtime_ms, "2024-02-20") for topic in ("startup", "rejected", "startup")
    ]
    routed_df = collector.routed(spark)
    assert_same_rows(
        routed_df.select("topic", "ts", "log_date"),
        [*fallback_rows, ("event", START_MS, "2024-02-19")],
    )
    assert routed_df.select("request_id").distinct().count() == 4
    collector.check_delivery(spark)
    with pytest.raises(RuntimeError, match="disagree"):
        replace(collector, archive=str(tmp_path / "elsewhere")).check_delivery(spark)


def test_decodes_access_logs_and_records_rejected_lines_with_source_file(
    spark, collector, store, tmp_path
):
    form_bodies = [
        "logString=%7B%22type%22%3A+%22startup%22%7D",
        "a=1&logString=",
        "",
        "logString=%zz",
    ]
    lines = [f"{START_MS + HOUR}\t{body}" for body in form_bodies]
    (tmp_path / "inbox" / "access.log").write_text("\n".join(lines))
    access_log_collector = replace(collector, source_format="access-log")
    start_landing(
        access_log_collector, Job(store, str(tmp_path / "landing"), collector.pace)
    )

    expected = [
        ("startup", '{"type": "startup"}'),
        ("rejected", ""),
        *[("rejected", None)] * 2,
    ]
    landed_df = landed_lines(access_log_collector, store).select(
        "log_hour", "topic", "log_string"
    )
    assert_same_rows(landed_df, [("01", *row) for row in expected])
    rejected_rows = Store(spark, collector.topics).read(REJECTED_REQUESTS).collect()
    assert all(row.collector.endswith("access.log") for row in rejected_rows)
    assert {row.line for row in rejected_rows} >= set(lines[2:])


def test_raw_requests_produce_sessions_and_alerts(spark, tmp_path):
    coupon_claims = [
        json.dumps({"mid": "a", "evid": "coupon", "uid": uid}) for uid in (1, 2, 3)
    ]
    click = json.dumps({"mid": "a", "evid": "clickItem"})
    timed_payloads = [
        (-2 * MINUTE, click),
        (-1, LAUNCH),
        *((0, claim) for claim in coupon_claims),
        (0, "{}"),
    ]
    requests = [
        {
            "request_id": i,
            "received_at": epoch_ms_to_datetime(START_MS + offset_ms),
            "log_string": text,
        }
        for i, (offset_ms, text) in enumerate(timed_payloads)
    ]
    assert_same_rows(
        requests_to_sessions_and_alerts(
            spark, write_tables(tmp_path, log_requests=requests)
        ),
        [
            ("session", "a", START_MS - 2 * MINUTE, START_MS, 1, 4),
            ("alert", "a", START_MS - MINUTE, START_MS + 4 * MINUTE, 1, 3),
            ("alert", "a", START_MS, START_MS + 5 * MINUTE, 0, 3),
        ],
    )


def test_session_and_alert_consumers_read_each_message_once(
    spark, collector, store, tmp_path
):
    append_requests(
        spark,
        collector,
        (START_MS, LAUNCH),
        (START_MS + 1, ACTION),
        (START_MS + 2, "{}"),
    )
    job = Job(store, str(tmp_path / "consumers"), collector.pace)
    _, *consumers = start_event_side(collector, job)
    await_all(consumers)
    input_counts = [
        sum(batch.numInputRows for batch in query.recentProgress) for query in consumers
    ]
    assert input_counts == [3, 2]
    assert_same_rows(store.read(MINUTE_ACTIVITY), [("a", START_MS, "2024-02-19", 1, 1)])
    quarantined_df = store.read(UNUSABLE_ROWS).select("job", "reason")
    assert_same_rows(
        quarantined_df, [("sessions", "no_mid"), ("coupon-alerts", "no_mid")]
    )


def test_kafka_records_map_topic_names_and_exclude_rejected_rows(spark):
    routed_rows = [("startup", "s"), ("event", "e"), ("rejected", None)]
    topic_names = {"startup": "APP_STARTUP", "event": "APP_EVENT"}
    records_df = to_kafka_records(
        make_dataframe(spark, "topic STRING, message STRING", routed_rows), topic_names
    )
    assert records_df.columns == ["topic", "value"]
    assert_same_rows(records_df, [("APP_STARTUP", "s"), ("APP_EVENT", "e")])
