"""Test the skew-safe operators against their naive equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from firstlight.operators import ordered, skew
from firstlight.operators.medians import lower_median
from firstlight.operators.ordered import (
    asof_join,
    with_adjacent_rows,
    with_running_sums,
)
from firstlight.operators.ranking import first_per_key
from firstlight.operators.skew import salted_join
from firstlight.operators.spans import merge_spans
from tests.helpers import assert_same_rows, make_dataframe, session_settings

TIMELINE_SCHEMA = "key STRING, time BIGINT, id BIGINT, value BIGINT"
ORDER_COLUMNS = ["time", "id"]
EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(params=[1, 7, 100, 1000])
def any_slice_size(request, monkeypatch):
    """Parametrize the slice size so that all keys, only the hot key, or no keys are split."""
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", request.param)


def make_timeline_rows(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice("hhhhhhabc"),
            rng.randrange(-100, 200),
            i,
            rng.choice([None, 1, 2, 3]),
        )
        for i in range(count)
    ]


def add_duplicates(df):
    return df.union(df.filter("id % 3 = 0"))


def test_first_per_key_sorts_nulls_first_and_returns_full_row(spark):
    rows = [
        ("a", 5, 1, None),
        ("a", 5, 2, 7),
        ("b", None, 3, 1),
        ("b", 0, 4, 2),
        (None, 1, 5, 3),
    ]
    actual_df = first_per_key(
        make_dataframe(spark, TIMELINE_SCHEMA, rows),
        ["key"],
        ["time"],
        rows=F.count("*"),
    )
    assert_same_rows(
        actual_df, [("a", 5, 1, None, 2), ("b", None, 3, 1, 2), (None, 1, 5, 3, 1)]
    )


def test_adjacent_rows_match_unsliced_window(spark, any_slice_size):
    df = make_dataframe(spark, TIMELINE_SCHEMA, make_timeline_rows(1))
    record = struct(*ORDER_COLUMNS, "value")
    key_window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    expected_df = df.withColumns(
        {
            "previous": lag(record).over(key_window),
            "next": lead(record).over(key_window),
        }
    )
    actual_df = with_adjacent_rows(add_duplicates(df), "key", ORDER_COLUMNS, ["value"])
    assert_same_rows(actual_df, expected_df)


def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 200)
    df = spark.range(40_000).withColumn("key", greatest(col("id") - 36_000, lit(0)))
    with session_settings(spark, EIGHT_PARTITIONS_CONF):
        actual_df = with_adjacent_rows(
            df.withColumn("time", col("key") * 2), "key", ORDER_COLUMNS
        )
        partition_sizes = [
            row[1] for row in actual_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4


def test_running_sums_match_unsliced_window(spark, any_slice_size):
    df = make_dataframe(spark, TIMELINE_SCHEMA, make_timeline_rows(2))
    key_window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    expected_df = df.withColumn("total", F.sum("value").over(key_window))
    actual_df = with_running_sums(
        add_duplicates(df), "key", ORDER_COLUMNS, {"total": col("value")}
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward, any_slice_size):
    rows = make_timeline_rows(3)
    candidates = make_timeline_rows(4, count=90)
    sign = 1 if forward else -1
    expected = []
    for key, time, row_id, _ in rows:
        in_tolerance = [
            c[1:3]
            for c in candidates
            if c[0] == key and 0 <= sign * (c[1] - time) <= 20
        ]
        expected.append(
            (
                row_id,
                (min if forward else max)(in_tolerance)[1] if in_tolerance else None,
            )
        )
    joined_df = asof_join(
        add_duplicates(make_dataframe(spark, TIMELINE_SCHEMA, rows)),
        add_duplicates(make_dataframe(spark, TIMELINE_SCHEMA, candidates)),
        "key",
        ORDER_COLUMNS,
        "match",
        tolerance=20,
        forward=forward,
    )
    assert_same_rows(joined_df.select("id", "match.id"), expected)


def test_merge_spans_gap_threshold_is_exclusive(spark):
    spans = [
        ("a", 0, 0, 1),
        ("a", 9, 9, 1),
        ("a", 19, 19, 1),
        ("a", 20, 70, 5),
        ("a", 45, 45, 1),
    ]
    single_span = ("b", 9, 9, 1)
    df = make_dataframe(
        spark,
        "mid STRING, start_ts BIGINT, end_ts BIGINT, n BIGINT",
        [*spans, single_span],
    )
    assert_same_rows(
        merge_spans(df, 10, ["n"]), [("a", 0, 9, 2), ("a", 19, 70, 7), single_span]
    )


def test_lower_median_is_exact(spark, any_slice_size):
    rng = random.Random(5)
    values_by_key = defaultdict(list)
    for _ in range(600):
        magnitude = rng.choice([3, 30, 2**23, 2**45, 2**63])
        values_by_key[f"key-{int(rng.expovariate(0.1))}"].append(
            rng.randrange(-magnitude, magnitude)
        )
    rows = [
        (key, value) for key, group in values_by_key.items() for value in (*group, None)
    ]
    histogram_df = (
        make_dataframe(spark, "key STRING, value BIGINT", rows)
        .groupBy("key", "value")
        .count()
    )
    actual_df = lower_median(histogram_df, "key", "value")
    assert_same_rows(
        actual_df,
        [(key, statistics.median_low(group)) for key, group in values_by_key.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    df = make_dataframe(
        spark, TIMELINE_SCHEMA, [*make_timeline_rows(6), *[(None, 0, 0, 0)] * 30]
    )
    lookup_df = make_dataframe(
        spark, "key STRING, note BIGINT", [("h", 1), ("h", 2), ("a", 3), (None, 4)]
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    df = spark.range(40_000).withColumn("key", greatest(col("id") - 36_000, lit(0)))
    lookup_df = spark.range(5000).toDF("key")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", **EIGHT_PARTITIONS_CONF}
    with session_settings(spark, settings):
        joined_df = salted_join(df, lookup_df, ["key"])
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4


def test_hot_key_is_detected_when_candidates_exceed_max_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    df = spark.range(1000).select(
        (greatest("id", lit(290)) / 10).cast("long").alias("key")
    )
    assert [row._salts for row in skew.HotKeys.of(df, ["key"], 2).table.collect()] == [
        3
    ]


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
