"""Output tables shared by multiple jobs. Job-specific tables are declared with their job."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firstlight.schemas import (
    DETAIL_SCHEMA,
    DEVICE_DAY,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    SEEN_SET_SCHEMA,
)
from firstlight.sources.store import DataFile, Store, Table

# Time expression for tables that are queried by topic arrival time.
ARRIVAL_MS = "unix_millis(arrived_at)"

# One launch per device and day, though a migrated table may contain duplicates.
DETAIL = Table("dau_detail", DETAIL_SCHEMA, key=DEVICE_DAY)

# Seen sets for consumers that store them separately from the detail table.
SEEN_SETS = Table("seen_sets", f"{SEEN_SET_SCHEMA}, log_date STRING")

# Dead-letter table: topic messages without a valid launch, with their payload and the reason.
INVALID_MESSAGES = Table(
    "invalid_messages", f"{MESSAGE_SCHEMA}, status STRING", None, MESSAGE_ID, ARRIVAL_MS
)


def detail_with_origin(
    store: Store, existing_files: Collection[DataFile], new_origin: str
) -> DataFrame:
    """Read the detail table with ``origin`` 'stored' for ``existing_files``, else ``new_origin``."""
    files = set(store.files(DETAIL))
    stored = store.scan(DETAIL, files & set(existing_files)).withColumn(
        "origin", lit("stored")
    )
    added = store.scan(DETAIL, files - set(existing_files)).withColumn(
        "origin", lit(new_origin)
    )
    return stored.union(added).select(*DETAIL.columns, "origin")
