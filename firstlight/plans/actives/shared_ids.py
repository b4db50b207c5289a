"""Detect shared device IDs, such as factory defaults, that make many handsets count as one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.operators.logs import filter_valid_logs
from firstlight.sources.tables import read_table

# Attributes that are stable across a handset's launches and together form its fingerprint.
HANDSET_ATTRIBUTES = ("os", "ch", "area")

# A single handset can have two fingerprints in a day because of travel or a reinstall.
MIN_HANDSETS = 3


def find_shared_ids(logs: DataFrame, min_handsets: int = MIN_HANDSETS) -> DataFrame:
    """Find IDs with at least ``min_handsets`` distinct, complete fingerprints in one day."""
    complete_logs = filter_valid_logs(logs)
    for attribute in HANDSET_ATTRIBUTES:
        complete_logs = complete_logs.filter(is_non_empty(attribute))
    return (
        complete_logs.groupBy("day", "mid")
        .agg(count_distinct(*HANDSET_ATTRIBUTES).alias("handsets"))
        .filter(col("handsets") >= min_handsets)
        .select(clock.format_day("day").alias("log_date"), "mid", "handsets")
    )


def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device IDs shared by multiple handsets, which cause DAU to be undercounted."""
    return find_shared_ids(read_table(spark, data_dir, "startup_logs"))
