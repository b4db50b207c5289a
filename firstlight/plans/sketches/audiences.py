"""Approximate distinct device counts from mergeable daily sketches instead of device ID sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from firstlight.functions import clock
from firstlight.operators.logs import filter_valid_logs
from firstlight.sources.store import Store, Table
from firstlight.sources.tables import read_table

# Both HLL and theta sketches have 2 ** 15 slots, for a standard error of about 0.6%.
SKETCH_BITS = 15
OVERLAP_DAYS = 30

AREA_SKETCHES = Table("area_sketches", "log_date STRING, area STRING, sketch BINARY")
DAY_SKETCHES = Table(
    "day_sketches", "log_date STRING, sketch BINARY", None, key=("log_date",)
)


def write_area_sketches(logs: DataFrame, store: Store) -> None:
    """Append a HyperLogLog sketch of device IDs for each day and area in ``logs``.

    Merging sketches is idempotent, so late-arriving or reloaded data is safe to append.
    """
    sketches = filter_valid_logs(logs).groupBy("day", "area")
    sketches = sketches.agg(hll_sketch_agg("mid", SKETCH_BITS).alias("sketch"))
    store.append(
        AREA_SKETCHES, sketches.withColumn("log_date", clock.format_day("day"))
    )


def roll_up_sketches(area_sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day, week and month, by area and across all areas."""
    day = col("log_date").cast("date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("string").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    period_keys = ["grain", "period_start"]
    return (
        area_sketches.select("area", "sketch", inline(array(*periods)))
        .groupingSets([period_keys, [*period_keys, "area"]], *period_keys, "area")
        .agg(
            (grouping("area") == 1).alias("all_areas"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
        .select(*period_keys, "all_areas", "area", "devices")
    )


def active_devices_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per area from stored daily sketches."""
    store = Store.in_work_folder(spark, "area-sketches")
    write_area_sketches(read_table(spark, data_dir, "startup_logs"), store)
    return roll_up_sketches(store.read(AREA_SKETCHES))


def write_day_sketches(logs: DataFrame, store: Store) -> None:
    """Upsert daily theta sketches, which support intersection. ``logs`` must cover whole days."""
    sketches = filter_valid_logs(logs).groupBy("day")
    sketches = sketches.agg(theta_sketch_agg("mid", SKETCH_BITS).alias("sketch"))
    with store.step() as changes:
        changes.merge(
            DAY_SKETCHES, sketches.withColumn("log_date", clock.format_day("day"))
        )


def estimate_overlaps(
    day_sketches: DataFrame, max_days_apart: int = OVERLAP_DAYS
) -> DataFrame:
    """Estimate device intersection and union sizes for pairs of days within ``max_days_apart``."""

    def estimate_count(sketch: Column) -> Column:
        return theta_sketch_estimate(sketch).cast("bigint")

    union_count = estimate_count(theta_union("sketch", "later_sketch", SKETCH_BITS))
    intersection_count = estimate_count(theta_intersection("sketch", "later_sketch"))
    return (
        day_sketches.withColumn("apart", explode(sequence(lit(1), lit(max_days_apart))))
        .withColumn("later_date", date_add("log_date", "apart").cast("string"))
        .join(day_sketches.toDF("later_date", "later_sketch"), "later_date")
        .select(
            "log_date",
            "later_date",
            least(intersection_count, union_count).alias("both_devices"),
            union_count.alias("either_devices"),
        )
    )


def day_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device overlap between days up to a month apart, using only daily sketches."""
    store = Store.in_work_folder(spark, "day-sketches")
    write_day_sketches(read_table(spark, data_dir, "startup_logs"), store)
    return estimate_overlaps(store.read(DAY_SKETCHES))
