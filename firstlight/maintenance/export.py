"""Export the detail table to the analytics warehouse."""

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from firstlight.maintenance.merging import upsert_detail
from firstlight.operators.dedup import deduplicate_device_days
from firstlight.outputs import DETAIL
from firstlight.session import cached, new_work_folder
from firstlight.sources.lookups import filter_by_batch_keys
from firstlight.sources.store import Store
from firstlight.sources.tables import read_table
from firstlight.sources.warehouse import (
    WAREHOUSE_KEY,
    FolderWarehouse,
    Warehouse,
    warehouse_rows,
)


def export_detail(
    store: Store, warehouse: Warehouse, days: Collection[str] | None = None
) -> None:
    """Upsert the earliest row per device and day into the warehouse, for ``days`` or all days."""
    warehouse.send(deduplicate_device_days(store.read(DETAIL, days)))


def validate_export(store: Store, warehouse: Warehouse) -> None:
    """Raise unless each stored device and day has exactly one warehouse row, with equal values."""
    expected = warehouse_rows(deduplicate_device_days(store.read(DETAIL)))
    actual = filter_by_batch_keys(warehouse.read(store.spark), expected, *WAREHOUSE_KEY)
    signed = expected.withColumn("sign", lit(1)).union(
        actual.withColumn("sign", lit(-1))
    )
    count_diffs = signed.groupBy(*expected.columns).agg(F.sum("sign").alias("balance"))
    mismatch = count_diffs.filter("balance != 0").first()
    if mismatch:
        raise RuntimeError(
            f"the warehouse is wrong about {mismatch.MID!r} on {mismatch.LOGDATE}"
        )


def cached_detail(store: Store) -> AbstractContextManager[DataFrame]:
    """Cache the detail rows so validation and full exports in a ``with`` block share one scan.

    These are the same rows that a folder export would cache anyway. The table must not be modified
    while the block is active.
    """
    return cached(warehouse_rows(deduplicate_device_days(store.read(DETAIL))))


def dau_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first launch per device and day in the warehouse schema.

    Launches are upserted into a detail table, which is then exported to a folder of ORC files.
    """
    store = Store.in_work_folder(spark, "export")
    upsert_detail(read_table(spark, data_dir, "startup_logs"), store)
    warehouse = FolderWarehouse(new_work_folder(spark, "warehouse"), "orc")
    export_detail(store, warehouse)
    return warehouse.read(spark)
