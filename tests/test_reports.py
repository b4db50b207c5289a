"""Test reports on small datasets against hand-computed results."""

from firstlight.plans.actives.shared_ids import find_shared_ids
from firstlight.plans.actives.versions import relaunch_rates
from firstlight.plans.feeds.delivery import partition_load, daily_completeness
from firstlight.plans.feeds.health import feed_quality
from firstlight.schemas import LAUNCH_SCHEMA, MESSAGE_SCHEMA
from tests.awkward_data import DAY, HOUR, START_MS, epoch_ms_to_datetime
from tests.helpers import assert_same_rows, make_dataframe

MONDAY = "2024-02-19"


def launches(spark, *rows: dict):
    defaults = {
        "mid": "a",
        "ts": START_MS,
        "arrived_at": epoch_ms_to_datetime(START_MS),
    }
    return make_dataframe(
        spark,
        LAUNCH_SCHEMA,
        [defaults | {"log_id": n} | row for n, row in enumerate(rows)],
    )


def test_daily_completeness_counts_late_arriving_devices(spark):
    delays = [
        ("a", -HOUR),
        ("a", 9 * DAY),
        ("b", HOUR),
        ("c", HOUR + 1),
        ("d", 4 * DAY),
    ]
    rows = [
        {"mid": mid, "arrived_at": epoch_ms_to_datetime(START_MS + DAY + delay_ms)}
        for mid, delay_ms in delays
    ]
    assert_same_rows(
        daily_completeness(launches(spark, *rows)),
        [(MONDAY, 4, 1, 2, 3, 3, 3, 4 * DAY)],
    )


def test_partition_load_deduplicates_messages(spark):
    early = epoch_ms_to_datetime(START_MS + 4999)
    late = epoch_ms_to_datetime(START_MS + 5000)
    messages = [
        (0, 1, early, "é"),
        (0, 1, early, "é"),
        (0, 2, early, None),
        (0, 3, late, "abc"),
    ]
    messages_df = make_dataframe(spark, MESSAGE_SCHEMA, [*messages, (1, 1, late, "")])
    assert_same_rows(
        partition_load(messages_df),
        [(MONDAY, 0, 3, 5, 2, 0.75), (MONDAY, 1, 1, 0, 1, 0.25)],
    )


def test_shared_id_requires_three_complete_device_profiles_in_one_day(spark):
    def make_launch(mid: str, area: str, ts: int = START_MS) -> dict:
        return {"mid": mid, "os": "ios", "ch": "store", "area": area, "ts": ts}

    shared_rows = [
        make_launch("shared", area) for area in ("north", "south", "south", "east")
    ]
    roaming_rows = [make_launch("traveller", area) for area in ("north", "south", "")]
    logs_df = launches(
        spark,
        *shared_rows,
        *roaming_rows,
        make_launch("traveller", "east", START_MS + DAY),
    )
    assert_same_rows(find_shared_ids(logs_df), [(MONDAY, "shared", 3)])


def test_relaunch_is_attributed_to_version_of_previous_launch(spark):
    rows = [
        ("a", "1", 0),
        ("a", "1", 0),
        ("a", "2", 30_000),
        ("a", "2", 60_001),
        ("b", "1", 5),
    ]
    logs_df = launches(
        spark,
        *(
            {"mid": mid, "vs": vs, "ts": START_MS + offset_ms}
            for mid, vs, offset_ms in rows
        ),
    )
    expected = [("1", None, 2, 1, 2, 1, 0.5), ("2", None, 2, 0, 1, 0, 0.0)]
    assert_same_rows(relaunch_rates(logs_df), expected)


def test_feed_quality_counts_only_null_timestamps_as_missing(spark):
    logs_df = launches(spark, {"ts": START_MS * 1000}, {"ts": -(2**63)}, {"ts": None})
    report_df = feed_quality(logs_df).select(
        "messages", "no_ts", "valid", "earlier_day"
    )
    assert_same_rows(report_df, [(3, 1, 2, 1)])
