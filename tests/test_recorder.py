"""Test the recorder's count reconciliation and Kafka source using synthetic data."""

import itertools
import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from firstlight.outputs import DETAIL
from firstlight.schemas import DETAIL_SCHEMA, MESSAGE_SCHEMA
from firstlight.sources.topics import from_kafka_records, kafka_options, read_topic
from firstlight.streaming.job import Job, TriggerConfig
from firstlight.streaming.recovery import check_recorded_counts
from tests.awkward_data import DAY, START_MS
from tests.helpers import assert_same_rows, make_dataframe

FIRST_BATCH = [("a", 10), ("a", 5), ("a", DAY + 20), ("b", 7)]
SECOND_BATCH = [("a", 1), ("c", 3), ("b", DAY + 9), ("b", DAY + 8)]
EXPECTED_LAUNCHES = [("a", 5), ("a", DAY + 20), ("b", 7), ("b", DAY + 8), ("c", 3)]


def launch(mid: str, offset_ms: int) -> str:
    return json.dumps({"mid": mid, "ts": START_MS + offset_ms})


@pytest.fixture
def job(store, tmp_path) -> Job:
    return Job(store, str(tmp_path / "progress"), TriggerConfig(catch_up=True))


def select_launches(detail_df):
    return detail_df.select("mid", col("ts") - START_MS)


def test_count_check_fails_on_unreported_row(spark, store):
    store.append(
        DETAIL,
        make_dataframe(spark, DETAIL_SCHEMA, [{"mid": "a", "log_date": "2024-02-19"}]),
    )
    with pytest.raises(RuntimeError, match="0 rows were reported"):
        check_recorded_counts(store)


def test_kafka_url_is_parsed_into_reader_options(spark):
    options = kafka_options(
        "kafka://one:9092,two:9092/launches?maxOffsetsPerTrigger=5", "latest"
    )
    assert options.items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "launches"),
        ("startingOffsets", "latest"),
        ("maxOffsetsPerTrigger", "5"),
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        kafka_options("kafka://one:9092", "latest")
    with pytest.raises(ValueError, match="starting"):
        read_topic(spark, "kafka://one:9092/launches", "unused", starting="middle")


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        """SELECT binary('ignored') AS key, binary('é') AS value, 3 AS partition, 7L AS offset,
            timestamp_millis(9) AS timestamp"""
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_dataframe(spark, MESSAGE_SCHEMA, []).dtypes
    assert_same_rows(messages_df.drop("arrived_at"), [(3, 7, "é")])
