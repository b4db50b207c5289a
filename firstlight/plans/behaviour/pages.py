"""Page navigation reports: transitions, top paths, dwell time and exits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    posexplode,
    sort_array,
    struct,
    when,
)

from firstlight.functions.fields import is_non_empty
from firstlight.operators.logs import SESSION_GAP_MS, device_timelines
from firstlight.operators.medians import lower_median
from firstlight.operators.skew import salted_join
from firstlight.session import staged
from firstlight.sources.tables import read_table

TOP_PATHS_LIMIT = 100
PATH_COLUMNS = ("page_1", "page_2", "page_3", "page_4")


def get_transition_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated events that have both a page ID and a next page ID."""
    transitions = events.filter(col("pgid").isNotNull() & col("npgid").isNotNull())
    return transitions.select("log_id", "pgid", "npgid", *extra_cols).distinct()


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and devices per page pair, with its share of the source page's total."""
    pair_counts = staged(
        get_transition_events(events, "mid")
        .groupBy("pgid", "npgid", "mid")
        .count()
        .groupBy("pgid", "npgid")
        .agg(
            F.sum("count").alias("jumps"),
            count_if(is_non_empty("mid")).alias("devices"),
        )
    )
    page_totals = pair_counts.groupBy("pgid").agg(F.sum("jumps").alias("total"))
    return salted_join(pair_counts, page_totals, ["pgid"]).select(
        *pair_counts.columns, (col("jumps") / col("total")).alias("share")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page transition counts and conversion rates."""
    return count_transitions(read_table(spark, data_dir, "event_logs"))


def get_top_paths(events: DataFrame, limit: int = TOP_PATHS_LIMIT) -> DataFrame:
    """Rank the most frequent four-page paths, each formed by three consecutive transitions."""

    def is_chained(earlier: Column, later: Column) -> Column:
        return (later["pgid"] == earlier["npgid"]) & (
            later["ts"] - earlier["ts"] <= SESSION_GAP_MS
        )

    first = col("previous")
    second = struct("ts", "pgid", "npgid")
    third = col("next")
    paths = (
        device_timelines(events, "pgid", "npgid")
        .filter(is_chained(first, second) & is_chained(second, third))
        .filter(first["pgid"].isNotNull() & third["npgid"].isNotNull())
        .select("mid", first["pgid"], second["pgid"], third["pgid"], third["npgid"])
        .toDF("mid", *PATH_COLUMNS)
    )
    rank_entry = struct(
        (-col("walks")).alias("fewer_walks"), *PATH_COLUMNS, "walks", "devices"
    )
    return (
        paths.groupBy(*PATH_COLUMNS)
        .agg(F.count("*").alias("walks"), count_distinct("mid").alias("devices"))
        .orderBy(desc("walks"), *PATH_COLUMNS)
        .limit(limit)
        .agg(sort_array(collect_list(rank_entry)).alias("chart"))
        .select(posexplode("chart").alias("position", "entry"))
        .select((col("position") + 1).alias("place"), "entry.*")
        .drop("fewer_walks")
    )


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most frequent four-page paths."""
    return get_top_paths(read_table(spark, data_dir, "event_logs"))


def dwell_and_exits(events: DataFrame) -> DataFrame:
    """Compute entries, exits, bounces, and mean and exact median dwell time per page."""
    gap_ms = col("ts") - col("previous.ts")
    dwell_ms = col("next.ts") - col("ts")
    is_entry = gap_ms.isNull() | (gap_ms > SESSION_GAP_MS)
    histogram = staged(
        device_timelines(events, "pgid")
        .filter(col("pgid").isNotNull())
        .groupBy("pgid", when(dwell_ms <= SESSION_GAP_MS, dwell_ms).alias("dwell"))
        .agg(F.count("*").alias("count"), count_if(is_entry).alias("entries"))
    )
    count = col("count")
    is_exit = col("dwell").isNull()
    totals = histogram.groupBy("pgid").agg(
        F.sum(count).alias("page_events"),
        F.sum("entries").alias("entries"),
        F.sum(when(is_exit, count).otherwise(0)).alias("exits"),
        F.sum(when(is_exit, col("entries")).otherwise(0)).alias("bounces"),
        (F.sum(count * col("dwell")) / F.sum(when(~is_exit, count))).alias(
            "mean_dwell_ms"
        ),
    )
    medians = lower_median(histogram, "pgid", "dwell")
    return totals.join(
        medians.withColumnRenamed("median", "median_dwell_ms"), "pgid", "left"
    )


def page_dwell_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits, bounces and dwell times per page."""
    return dwell_and_exits(read_table(spark, data_dir, "event_logs"))
