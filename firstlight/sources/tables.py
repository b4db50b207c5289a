"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from firstlight import schemas

INPUT_SCHEMAS = {
    "log_requests": schemas.REQUEST_SCHEMA,
    "startup_topic": schemas.MESSAGE_SCHEMA,
    "log_archive": schemas.ARCHIVE_SCHEMA,
    "startup_logs": schemas.LAUNCH_SCHEMA,
    "event_logs": schemas.EVENT_SCHEMA,
    "dau_history": schemas.DETAIL_SCHEMA,
    "seen_sets": schemas.SEEN_SET_SCHEMA,
    "device_labels": schemas.LABEL_SCHEMA,
    "orders": schemas.ORDER_SCHEMA,
    "lineitem": schemas.ORDER_LINE_SCHEMA,
    "customer": schemas.CUSTOMER_SCHEMA,
    "part": schemas.PRODUCT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON text with at least one partition per core.

    JSON compresses very well and is slow to parse, so a few splits can take minutes to process.
    The table is repartitioned only if it has fewer partitions than there are cores.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the launch feed and the event feed."""
    return read_table(spark, data_dir, "startup_logs"), read_table(
        spark, data_dir, "event_logs"
    )
