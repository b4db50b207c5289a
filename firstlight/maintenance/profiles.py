"""Incrementally maintain a profile table with one row per device.

Each profile value is versioned by its source launch, which makes the merge associative and
commutative: a single launch is itself a profile, and batches can be applied in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from firstlight.functions.fields import is_non_empty
from firstlight.operators.logs import EVENT_ORDER, filter_valid_logs
from firstlight.schemas import STARTUP
from firstlight.sources.lookups import (
    deduplicate_deliveries,
    receipts_table,
    filter_by_batch_keys,
)
from firstlight.sources.store import Store, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.replay import split_by_arrival

_VERSIONED_VALUE_TYPE = "STRUCT<ts BIGINT, log_id BIGINT, value STRING>"

PROFILES = Table(
    "device_profiles",
    f"mid STRING, first_ch {_VERSIONED_VALUE_TYPE}, last_area {_VERSIONED_VALUE_TYPE}, last_uid {_VERSIONED_VALUE_TYPE}, "
    f"last_vs {_VERSIONED_VALUE_TYPE}, launches BIGINT, days ARRAY<BIGINT>",
    day_column=None,
    key=("mid",),
)
PROFILE_RECEIPTS = receipts_table("profile_receipts")


def _aggregate_profiles(profiles: DataFrame, days_agg: Column) -> DataFrame:
    return profiles.groupBy("mid").agg(
        F.min("first_ch").alias("first_ch"),
        *(F.max(name).alias(name) for name in ("last_area", "last_uid", "last_vs")),
        F.sum("launches").alias("launches"),
        sort_array(days_agg).alias("days"),
    )


def _build_profiles(launches: DataFrame) -> DataFrame:
    def to_versioned_value(name: str) -> Column:
        return struct(*EVENT_ORDER, col(name).alias("value"))

    launch_profiles = launches.withColumns(
        {
            "first_ch": to_versioned_value("ch"),
            "last_area": to_versioned_value("area"),
            "last_uid": when(is_non_empty("uid"), to_versioned_value("uid")),
            "last_vs": when(is_non_empty("vs"), to_versioned_value("vs")),
            "launches": lit(1),
        }
    )
    return _aggregate_profiles(launch_profiles, collect_set("day"))


def merge_profiles(batch: DataFrame, store: Store) -> None:
    """Merge a batch of launches into the profiles, skipping launches already processed."""
    launches = filter_valid_logs(batch).withColumn("feed", lit(STARTUP))
    with store.step() as changes:
        new_launches = deduplicate_deliveries(launches, changes, PROFILE_RECEIPTS)
        existing = filter_by_batch_keys(store.read(PROFILES), new_launches, "mid")
        all_days = array_distinct(flatten(collect_list("days")))
        changes.merge(
            PROFILES,
            _aggregate_profiles(
                _build_profiles(new_launches).unionByName(existing), all_days
            ),
        )


def read_profiles(store: Store) -> DataFrame:
    """Return the stored profiles without their merge metadata."""
    return store.read(PROFILES).select(
        "mid",
        col("first_ch.ts").alias("first_ts"),
        col("first_ch.value").alias("first_ch"),
        col("last_area.ts").alias("last_ts"),
        *(
            col(name)["value"].alias(name)
            for name in ("last_area", "last_uid", "last_vs")
        ),
        "launches",
        size("days").cast("bigint").alias("active_days"),
    )


def device_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build one profile per device, including its first and latest launch."""
    logs = read_table(spark, data_dir, "startup_logs")
    store = Store.in_work_folder(spark, "profiles")
    for batch_filter in split_by_arrival([logs]):
        merge_profiles(logs.filter(batch_filter), store)
    return read_profiles(store)
