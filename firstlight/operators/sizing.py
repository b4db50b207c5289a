"""Size shuffle partitions by row count for part of a job, without changing the caller's config."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firstlight.operators.skew import estimate_task_count
from firstlight.session import PARTITIONS_SETTING

# AQE coalesces partitions by compressed size, but they are many times larger in task memory.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster, with the config of ``spark`` plus ``overrides``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``, whose config then applies to the remaining computation."""
    view_name = f"moved_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to keep it distinct from the caller's.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_small_partitions(*dfs: DataFrame) -> list[DataFrame]:
    """Rebind ``dfs`` to a session where partition count, rather than size, grows with row count."""
    spark = dfs[0].sparkSession
    num_tasks = estimate_task_count(spark, sum(df.count() for df in dfs))
    num_partitions = max(num_tasks, int(spark.conf.get(PARTITIONS_SETTING)))
    session = clone_session(
        spark, {PARTITIONS_SETTING: str(num_partitions), **_SMALL_PARTITION_SETTINGS}
    )
    return [rebind_to_session(df, session) for df in dfs]
