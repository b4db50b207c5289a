"""Spark session setup and helpers for materializing intermediate data in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from firstlight.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep seen-device state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a few weeks of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Every micro-batch rebuilds its query plans; these settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, or the one that is already running."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("firstlight")
        .config(map=merged_settings)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If none is set, a local session uses a temporary directory. On a cluster this raises
    ``ValueError``, because a node-local directory would be lost if the node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="firstlight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving readers column pruning and accurate size statistics.

    Prefer this to ``checkpoint`` for large data. The files are kept until the application exits.
    """
    staging_dir = Folder(
        rows.sparkSession, new_work_folder(rows.sparkSession, "staged")
    )
    staged_df = written(rows, staging_dir.path)
    staging_dir.remove_on_exit()
    return staged_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted when the ``with`` block exits.

    Inside the block Spark also deletes a query's shuffle files as soon as its table is written, so
    a multi-step job needs shuffle disk space for its largest step rather than for all steps.
    """
    scratch_dir = Folder(spark, new_work_folder(spark, "scratch"))
    previous_cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda rows: written(rows, f"{scratch_dir.path}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup_setting)
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(
    work: Callable[..., object], rows: DataFrame, *arguments: object
) -> Iterator[None]:
    """Run ``work(rows, *arguments)`` concurrently with the Spark jobs in a ``with`` block."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            inheritable_thread_target(rows.sparkSession)(work), rows, *arguments
        )
        yield
        future.result()
