"""Test that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, when

from firstlight.plans.sketches import audiences, seen_filters, traffic
from firstlight.streaming.windows import online_devices_approx_stream
from tests.awkward_data import DAY, START_MS
from tests.helpers import query_duckdb

LAUNCHES_SQL = """(
    SELECT *, epoch_ms(ts)::DATE AS day FROM startup_logs WHERE mid <> '' AND ts IS NOT NULL
)"""


def index_by_key(rows, values: int = 1) -> dict:
    index = {
        tuple(row[:-values]): row[-1] if values == 1 else row[-values:] for row in rows
    }
    assert len(index) == len(rows)
    return index


def assert_close_counts(estimated, exact) -> None:
    estimated = index_by_key(estimated)
    exact = index_by_key(exact)
    assert estimated.keys() == exact.keys()
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_rollup_estimates(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""SELECT grain, strftime(date_trunc(grain, day), '%Y-%m-%d') AS period,
            grouping(area) = 1, area, count(DISTINCT mid)
        FROM {LAUNCHES_SQL}, unnest(['day', 'week', 'month']) AS grains(grain)
        GROUP BY grain, period, ROLLUP (area)""",
    )
    assert_close_counts(
        audiences.active_devices_rollup_approx(spark, data_dir).collect(), exact
    )


def test_online_device_estimates(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT (ts // 900000 - back) * 900000, count(DISTINCT mid)
        FROM event_logs, range(4) AS windows(back)
        WHERE mid <> '' AND epoch_us(arrived_at) <= (ts + 3600000) * 1000 GROUP BY 1""",
    )
    assert_close_counts(online_devices_approx_stream(spark, data_dir).collect(), exact)


def test_day_overlap_estimates(spark, data_dir):
    daily_devices = query_duckdb(
        data_dir, f"SELECT day, list(DISTINCT mid) FROM {LAUNCHES_SQL} GROUP BY 1"
    )
    exact = {
        (str(day), str(later_day)): (
            len({*mids} & {*later_mids}),
            len({*mids, *later_mids}),
        )
        for day, mids in daily_devices
        for later_day, later_mids in daily_devices
        if 1 <= (later_day - day).days <= 30
    }
    estimated = index_by_key(
        audiences.day_overlap_approx(spark, data_dir).collect(), values=2
    )
    assert estimated.keys() == exact.keys()
    for pair, (intersection_size, union_size) in exact.items():
        assert estimated[pair] == pytest.approx(
            (intersection_size, union_size), abs=max(2, 0.04 * union_size)
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, store):
    # Two days with 300,000 devices each and 50% overlap.
    logs_df = spark.range(600_000).select(
        (col("id") - 150_000 * (col("id") >= 300_000).cast("int"))
        .cast("string")
        .alias("mid"),
        (START_MS + DAY * (col("id") >= 300_000).cast("bigint")).alias("ts"),
        lit("north").alias("area"),
    )
    audiences.write_area_sketches(logs_df, store)
    audiences.write_area_sketches(logs_df, store)
    audiences.write_day_sketches(logs_df, store)

    weekly_row = (
        audiences.roll_up_sketches(store.read(audiences.AREA_SKETCHES))
        .filter("grain = 'week'")
        .first()
    )
    assert weekly_row.devices == pytest.approx(450_000, rel=0.03)
    overlap_row = audiences.estimate_overlaps(
        store.read(audiences.DAY_SKETCHES)
    ).first()
    assert overlap_row[2:] == pytest.approx((150_000, 450_000), abs=0.02 * 450_000)
    assert (
        store.read(audiences.AREA_SKETCHES).agg(F.max(length("sketch"))).first()[0]
        < 40_000
    )


def test_seen_filters_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""SELECT DISTINCT day::VARCHAR, mid,
            EXISTS (FROM seen_sets AS s WHERE set_key = 'dau:' || day AND s.mid = l.mid),
            EXISTS (FROM seen_sets WHERE set_key = 'dau:' || day)
        FROM {LAUNCHES_SQL} AS l""",
    )
    exact = index_by_key(exact, values=2)
    estimated = index_by_key(seen_filters.filter_seen_approx(spark, data_dir).collect())
    assert estimated.keys() == exact.keys()
    assert all(estimated[key] for key, (seen, _) in exact.items() if seen)
    assert not any(estimated[key] for key, (_, has_set) in exact.items() if not has_set)
    unseen_results = [
        estimated[key] for key, (seen, has_set) in exact.items() if has_set and not seen
    ]
    assert sum(unseen_results) <= 0.01 * len(unseen_results) + 5


def test_large_seen_filter_has_bounded_false_positive_rate(spark, store):
    devices_df = spark.range(200_000).select(
        lit("2024-02-19").alias("log_date"), col("id").cast("string").alias("mid")
    )
    is_seen = col("mid").cast("int") < 100_000
    seen_filters.write_seen_filters(devices_df.limit(10), store)
    seen_filters.write_seen_filters(devices_df.filter(is_seen), store)
    probed_df = seen_filters.probe_seen_filters(devices_df, store)
    positives = dict(probed_df.groupBy(is_seen).agg(count_if("maybe_seen")).collect())
    assert positives[True] == 100_000
    assert positives[False] < 400


def test_heavy_hitters(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT day, field, value, count(*), (sum(count(*)) OVER (PARTITION BY day, field))::INT
        FROM (
            SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day,
                unnest(['mid', 'itemid', 'pgid']) AS field,
                unnest([mid, itemid::VARCHAR, pgid::VARCHAR]) AS value
            FROM event_logs WHERE ts IS NOT NULL
        ) WHERE value <> '' GROUP BY day, field, value""",
    )
    exact = index_by_key(exact, values=2)
    estimated = index_by_key(
        traffic.heavy_hitters_approx(spark, data_dir).collect(), values=2
    )
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert total == exact[key][1]
        assert exact[key][0] >= 0.005 * total
        assert abs(estimate - exact[key][0]) <= 0.005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = when(bucket < 10, -1).when(bucket < 14, -2).otherwise(col("id"))
    events_df = spark.range(200_000).select(
        lit(START_MS).alias("ts"),
        value.cast("string").alias("mid"),
        value.alias("itemid"),
        lit(None).cast("bigint").alias("pgid"),
    )
    estimated = traffic.heavy_hitters(events_df).collect()
    assert sorted(row[1:3] for row in estimated) == [("itemid", "-1"), ("mid", "-1")]
    assert all(abs(row.estimate - 2000) <= 200 for row in estimated)


def test_lag_quantiles(spark, data_dir):
    exact_lags = query_duckdb(
        data_dir,
        """SELECT feed, strftime(epoch_ms(ts), '%Y-%m-%d'),
            list_sort(list(epoch_us(arrived_at) // 1000 - ts))
        FROM (
            SELECT 'startup' AS feed, ts, arrived_at FROM startup_logs
            UNION ALL SELECT 'event', ts, arrived_at FROM event_logs
        ) WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    exact_lags = index_by_key(exact_lags)
    estimated = index_by_key(
        traffic.arrival_lag_quantiles_approx(spark, data_dir).collect(), values=5
    )
    assert estimated.keys() == exact_lags.keys()
    for key, (count, *estimates, max_lag) in estimated.items():
        lags = exact_lags[key]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


@pytest.mark.parametrize(
    "query",
    [
        audiences.active_devices_rollup_approx,
        audiences.day_overlap_approx,
        seen_filters.filter_seen_approx,
        traffic.heavy_hitters_approx,
        traffic.arrival_lag_quantiles_approx,
        online_devices_approx_stream,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
