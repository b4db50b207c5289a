"""Identity resolution: cluster devices that share accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty, null_if_empty
from firstlight.operators.components import connected_components
from firstlight.operators.logs import filter_valid_logs
from firstlight.operators.skew import salted_join
from firstlight.session import checkpoint
from firstlight.sources.tables import read_table


def _find_device_components(logins: DataFrame) -> DataFrame:
    """Return each ``device`` with its ``component`` and the number of ``accounts`` it represents.

    An account is represented by its minimum device ID, to which all its other devices are linked.
    This needs one edge per login, and none for accounts used on a single device.
    """
    logins = checkpoint(logins.distinct())
    logged_in = logins.filter(col("account").isNotNull())
    accounts = logged_in.groupBy("account").agg(
        F.min("device").alias("anchor"), count("*").alias("devices")
    )
    shared_accounts = accounts.filter(col("devices") > 1)
    edges = (
        salted_join(logged_in, shared_accounts, ["account"])
        .select("device", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("device", "component")
    return (
        logins.select("device", lit(0).alias("accounts"))
        .union(accounts.select("anchor", lit(1)))
        .groupBy("device")
        .agg(F.sum("accounts").alias("accounts"))
        .join(components, "device", "left")
        .withColumn("component", coalesce("component", "device"))
    )


def account_clusters(logs: DataFrame) -> DataFrame:
    """Assign each device to a cluster of devices transitively linked by shared accounts."""
    logins = (
        logs.filter(is_non_empty("mid"))
        .select("mid", null_if_empty("uid"))
        .toDF("device", "account")
    )
    devices = checkpoint(_find_device_components(logins))
    clusters = devices.groupBy("component").agg(
        F.min("device").alias("cluster_mid"),
        count("*").alias("cluster_devices"),
        F.sum("accounts").alias("cluster_accounts"),
    )
    members = devices.select(col("device").alias("mid"), "component")
    return salted_join(members, clusters, ["component"]).drop("component")


def device_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices connected by shared accounts, such as households and account farms."""
    return account_clusters(read_table(spark, data_dir, "startup_logs"))


def people_per_day(logs: DataFrame) -> DataFrame:
    """Count daily active people, treating devices linked by that day's logins as one person.

    Node IDs include the day, so all days are processed together as one graph.
    """
    logins = filter_valid_logs(logs).select(
        struct("day", "mid").alias("device"),
        when(is_non_empty("uid"), struct("day", "uid")).alias("account"),
    )
    return (
        _find_device_components(logins)
        .groupBy("component")
        .count()
        .groupBy(clock.format_day("component.day").alias("log_date"))
        .agg(
            F.sum("count").alias("devices"),
            count("*").alias("people"),
            count_if(col("count") > 1).alias("multi_device_people"),
            F.max("count").alias("most_devices"),
        )
    )


def daily_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active people, counting devices that share an account as one person."""
    return people_per_day(read_table(spark, data_dir, "startup_logs"))
