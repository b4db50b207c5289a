"""Erase listed devices from the detail table, the seen sets and the text archive.

Only files containing a listed device are rewritten. Replaced files from earlier runs move to
``_retired``, so erasure is not complete until the storage owner purges them.
Topics, other tables and streaming checkpoints are not modified; their data must age out.
"""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
    zeroifnull,
)

from firstlight.functions.fields import is_non_empty
from firstlight.operators.dedup import with_seen_set_date
from firstlight.operators.parsing import with_json_body
from firstlight.outputs import DETAIL, SEEN_SETS
from firstlight.session import new_work_folder, scratch
from firstlight.sources.archive import ARCHIVE, restore_archive
from firstlight.sources.store import FILE_COLUMN, Store, Table, get_source_files
from firstlight.sources.swaps import RETIRED_DIR, recover_interrupted_swaps
from firstlight.sources.tables import read_table

logger = logging.getLogger(__name__)

ERASURE_AUDIT = Table(
    "erasure_audit",
    "request STRING, store STRING, section STRING, rows_before BIGINT, erased BIGINT, "
    "rows_after BIGINT",
    day_column=None,
    key=("request", "store", "section"),
)


class _ErasureTarget(NamedTuple):
    """A table to erase from. ``find`` returns the values of key column ``telltale`` to delete."""

    name: str
    store: Store
    table: Table
    section: str
    telltale: str
    find: Callable[[DataFrame, DataFrame], DataFrame]

    def rows(self) -> DataFrame:
        """Return all stored rows with their source file."""
        return self.store.scan(self.table, self.store.files(self.table))

    def sizes(self, name: str) -> DataFrame:
        """Return the row count of each section in column ``name``."""
        group_cols = [lit(self.name).alias("store"), col(self.section).alias("section")]
        return self.rows().groupBy(*group_cols).agg(count("*").alias(name))


def erase_devices(
    devices: DataFrame, store: Store, archive: str, request: str
) -> DataFrame:
    """Erase each non-empty ``mid`` in ``devices`` and return the audit rows for ``request``.

    The audit stores only row counts. Initial counts are saved before any deletion, so rerunning
    the same request resumes the erasure and still reports the full totals.
    """
    archive_store = Store(store.spark, archive)
    targets = [
        _ErasureTarget(
            "detail", store, DETAIL, "log_date", "mid", _match_listed_devices
        ),
        _ErasureTarget(
            "seen", store, SEEN_SETS, "set_key", "mid", _match_listed_devices
        ),
        _ErasureTarget(
            "archive", archive_store, ARCHIVE, "log_date", "line_text", _listed_lines
        ),
    ]

    def read_audit() -> DataFrame:
        return store.read(ERASURE_AUDIT).filter(col("request") == request)

    def count_rows(name: str) -> DataFrame:
        counts = reduce(DataFrame.union, (target.sizes(name) for target in targets))
        return counts.withColumn("request", lit(request))

    for target in targets:
        recover_interrupted_swaps(target.store.root)
    if read_audit().isEmpty():
        store.append(
            ERASURE_AUDIT,
            read_audit().unionByName(
                count_rows("rows_before"), allowMissingColumns=True
            ),
        )
    for target in targets:
        _erase_from_table(
            target, devices.filter(is_non_empty("mid")).select("mid").distinct()
        )

    totals = (
        read_audit()
        .drop("erased", "rows_after")
        .unionByName(count_rows("rows_after"), allowMissingColumns=True)
        .groupBy(*ERASURE_AUDIT.key)
        .agg(
            F.max("rows_before").alias("rows_before"),
            zeroifnull(F.max("rows_after")).alias("rows_after"),
        )
        .filter(col("rows_before").isNotNull())
    )
    with store.step() as changes:
        changes.merge(
            ERASURE_AUDIT, totals.withColumn("erased", expr("rows_before - rows_after"))
        )
    return read_audit().drop("request")


def device_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase devices labelled as bots from all three stores and return the audit counts.

    Returns one row per store and section: a detail table date, a seen set or an archive file.
    """
    store = Store.in_work_folder(spark, "erasure")
    archive = new_work_folder(spark, "archive")
    store.append(DETAIL, read_table(spark, data_dir, "dau_history"))
    store.append(
        SEEN_SETS,
        with_seen_set_date(read_table(spark, data_dir, "seen_sets").distinct()),
    )
    restore_archive(
        read_table(spark, data_dir, "log_archive"), archive, col("file_name")
    )
    bots = read_table(spark, data_dir, "device_labels").filter("is_bot")
    return erase_devices(bots, store, archive, request="labelled-bots")


def _erase_from_table(target: _ErasureTarget, listed: DataFrame) -> None:
    store, table = target.store, target.table
    with scratch(store.spark) as stage, store.step() as changes:
        matches = stage(target.find(target.rows(), stage(listed)))
        files = get_source_files(matches, store.files(table))
        delete_keys = matches.select(target.telltale)
        changes.rewrite(
            table,
            files,
            store.scan(table, files).join(delete_keys, target.telltale, "left_anti"),
        )
    if not target.find(target.rows(), listed).isEmpty():
        raise RuntimeError(f"listed devices are still in the {target.name} store")
    if store.root.exists(RETIRED_DIR):
        logger.warning("%s/%s may still hold erased rows", store.root.path, RETIRED_DIR)


def _match_listed_devices(rows: DataFrame, listed: DataFrame) -> DataFrame:
    return rows.select("mid", FILE_COLUMN).join(listed, "mid", "left_semi").distinct()


def _listed_lines(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Match lines to listed devices by ``mid`` for JSON objects, otherwise by any quoted string."""
    quoted = regexp_extract_all("line_text", lit('"([^"]*)(?=")'))
    mids = when(col("body").isNull(), quoted).otherwise(array("body.mid"))
    candidates = with_json_body(lines, "line_text", ["mid"]).withColumn(
        "mid", explode(mids)
    )
    return (
        candidates.join(listed, "mid", "left_semi")
        .select("line_text", FILE_COLUMN)
        .distinct()
    )
