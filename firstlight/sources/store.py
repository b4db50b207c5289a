"""Output tables, stored as plain day-partitioned directories that contain only current rows.

    <root>/dau_detail/log_date=2024-02-19/....parquet

Any SQL engine can read them directly. Appends add new files, and updates rewrite only the affected
files (copy-on-write). Each file name includes an upper bound on its rows' times, so queries for
recent rows skip older files. Only one application may write to a store at a time.
"""

import re
import time
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    spark_partition_id,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from firstlight.session import cached, new_work_folder
from firstlight.sources import swaps
from firstlight.sources.files import Folder

FILE_COLUMN = "_file"
REMOVED_COLUMN = "_removed"
MAX_TIME = 2**63 - 1

# A write may use this many tasks per day partition, even if its rows would fit in one file.
WRITERS_PER_DAY = 16

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_HEX_PREFIX = "0x"

# File names start with the purpose of the write and an upper bound on the rows' times.
_FILE_NAME_PATTERN = r"\A([a-z0-9]+_(-?[0-9]+))_[0-9a-z]+_[0-9a-f]{16}\."


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Rows are partitioned by ``day_column``, if set, and merged on ``key``. ``time`` is a numeric SQL
    expression that increases as the table grows. The key must determine both the day and the time.
    """

    name: str
    schema: str
    day_column: str | None = "log_date"
    key: tuple[str, ...] = ()
    time: str | None = None
    file_format: str = "parquet"

    @cached_property
    def fields(self) -> StructType:
        """The schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return self.fields.names

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the table's columns, cast to their declared types, plus ``extra_columns``."""
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}"
            for f in self.fields
        )
        return df.selectExpr(*casts, *extra_columns)


class DataFile(NamedTuple):
    """A table's data file, with its path relative to the store root."""

    day: str | None
    path: str
    until: int

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.path.rpartition("/")[2]


class Scope(NamedTuple):
    """The row count, day partitions and time range (if any) of a DataFrame."""

    rows: int
    days: list[str | None]
    since: int | None
    until: int | None

    @classmethod
    def of(
        cls, df: DataFrame, table: Table, since: str = "", until: str = ""
    ) -> "Scope":
        """Compute the scope of ``df``.

        ``since`` and ``until`` override the table's time expression for the lower and upper bounds.
        """
        day = struct(expr(table.day_column or "STRING(NULL)"))
        low, high = (
            expr(bound or table.time or "BIGINT(NULL)") for bound in (since, until)
        )
        summary = df.agg(F.count("*"), collect_set(day), F.min(low), F.max(high))
        count, days, *bounds = summary.first()
        return cls(count, [day for (day,) in days], *bounds)


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def in_work_folder(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the cluster's shared work directory."""
        return cls(spark, new_work_folder(spark, purpose))

    def folder_of(self, table: Table) -> str:
        """Return the path of a table's directory, creating it if needed."""
        self.root.make(table.name)
        return f"{self.root.path}/{table.name}"

    def days(self, table: Table) -> list[str]:
        """Return the sorted days for which ``table`` has rows."""
        return sorted({file.day for file in self.files(table)} - {None})

    def day_folders(self, table: Table) -> dict[str | None, str]:
        """Map each day to its partition directory, relative to the root.

        The result may include empty directories left by dropped partitions.
        """
        if table.day_column is None:
            return {None: table.name} if self.root.exists(table.name) else {}
        prefix = f"{table.day_column}="
        names = (
            name for name in self.root.names_in(table.name) if name.startswith(prefix)
        )
        return {
            _decode_partition_value(name.removeprefix(prefix)): f"{table.name}/{name}"
            for name in names
        }

    def files(
        self,
        table: Table,
        days: Collection[str | None] | None = None,
        since: int | None = None,
    ) -> list[DataFile]:
        """List a table's files, optionally only those in ``days`` with a max time >= ``since``."""
        data_files = (
            DataFile(day, f"{folder}/{name}", _parse_file_max_time(name))
            for day, folder in self.day_folders(table).items()
            if days is None or day in days
            for name in self.root.names_in(folder)
            if not name.startswith(("_", "."))
        )
        return [file for file in data_files if since is None or file.until >= since]

    def scan(self, table: Table, files: Iterable[DataFile]) -> DataFrame:
        """Read ``files``, adding each row's source file name as ``_file``."""
        if not (paths := [file.path for file in files]):
            return self._load(table, []).withColumn(FILE_COLUMN, lit(""))
        return self._load(table, paths, col("_metadata.file_name").alias(FILE_COLUMN))

    def read(
        self,
        table: Table,
        days: Collection[str | None] | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read a table, pruning files by ``days`` and ``since`` as in ``files``.

        Consume the result before the table is next rewritten.
        """
        if since is not None:
            return self._load(
                table, [file.path for file in self.files(table, days, since)]
            )
        folders = self.day_folders(table).items()
        return self._load(
            table, [path for day, path in folders if days is None or day in days]
        )

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` in its own commit."""
        with self.step() as changes:
            changes.append(table, df)

    @contextmanager
    def step(self, purpose: str = "part") -> Iterator["Changes"]:
        """Commit the changes staged in a ``with`` block on exit, or discard them if it raises.

        Changes are not visible until the commit. New file names are prefixed with ``purpose``.
        """
        swaps.recover_interrupted_swaps(self.root)
        changes = Changes(self, purpose)
        try:
            with changes.caches:
                yield changes
        except BaseException:
            self.root.remove(changes.draft)
            raise
        swaps.swap(self.root, changes.draft, changes.arrivals, changes.leavers)

    def _load(
        self, table: Table, paths: list[str], *extra_columns: Column
    ) -> DataFrame:
        if not paths:
            null_row_array = array(lit(None).cast(table.fields))
            return self.spark.range(1).select(inline(null_row_array)).limit(0)
        reader = self.spark.read.format(table.file_format).schema(table.fields)
        reader = reader.options(basePath=f"{self.root.path}/{table.name}", lineSep="\n")
        df = reader.load([f"{self.root.path}/{path}" for path in paths])
        df = df.select(*table.columns, *extra_columns)
        if table.day_column is None:
            return df
        partition_value = col(table.day_column)
        decoded = unhex(substr(partition_value, lit(len(_HEX_PREFIX) + 1))).cast(
            "string"
        )
        day = when(partition_value.startswith(_HEX_PREFIX), decoded).otherwise(
            partition_value
        )
        return df.withColumn(table.day_column, day)


class Changes:
    """The file additions and removals that one step stages for the tables in ``store``."""

    def __init__(self, store: Store, purpose: str) -> None:
        self.store = store
        self.draft = swaps.new_staging_name()
        self.arrivals: dict[str, str] = {}
        self.leavers: set[str] = set()
        self.caches = ExitStack()
        self._purpose = purpose

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the step ends."""
        return df if df.is_cached else self.caches.enter_context(cached(df))

    def append(
        self,
        table: Table,
        df: DataFrame,
        until: int | None = None,
        writers: int | None = WRITERS_PER_DAY,
    ) -> None:
        """Append ``df`` to ``table``.

        ``until`` is an upper bound on the rows' times. It defaults to their maximum, or to the
        write time if the table has no time expression. If ``writers`` is None, each input
        partition is written without a shuffle.
        """
        if until is None and table.time:
            df = self.cached(df)
            until = Scope.of(df, table).until
        file_prefix = f"{self._purpose}_{_now_ms() if until is None else until}"
        self._write(table, _repartition_for_write(table, df, writers), lit(file_prefix))

    def merge(
        self,
        table: Table,
        df: DataFrame,
        scope: Scope | None = None,
        extra_files: Collection[DataFile] = (),
    ) -> DataFrame:
        """Upsert ``df`` by key and return the stored rows that were replaced or deleted.

        Rows with ``_removed`` set to true are deletes. Keys are matched against the files in
        ``scope`` (by default, the scope of ``df``) and in ``extra_files``. A step may merge into
        each table only once.
        """
        if scope is None:
            df = self.cached(df)
            scope = Scope.of(df, table)
        if not scope.rows:
            return self.store.read(table, days=[])
        keys_df = table.conform(df).select(struct(*table.key).alias("_key"))
        key_matches = struct(*table.key) == col("_key")
        candidates = {*self.store.files(table, scope.days, scope.since), *extra_files}
        if candidates:
            matched_df = self.store.scan(table, candidates).join(
                keys_df, key_matches, "left_semi"
            )
            candidates = get_source_files(matched_df, candidates)
        stored_df = self.store.scan(table, candidates)
        self.rewrite(
            table, candidates, stored_df.join(keys_df, key_matches, "left_anti")
        )
        upserts_df = (
            df.filter(~col(REMOVED_COLUMN)) if REMOVED_COLUMN in df.columns else df
        )
        self.append(table, upserts_df, scope.until)
        return stored_df.join(keys_df, key_matches, "left_semi").drop(FILE_COLUMN)

    def rewrite(
        self, table: Table, files: Collection[DataFile], retained_df: DataFrame
    ) -> None:
        """Rewrite scanned ``files`` with only ``retained_df``, preserving file name prefixes."""
        if files:
            file_prefix = nullif(
                regexp_extract(FILE_COLUMN, _FILE_NAME_PATTERN, 1), lit("")
            )
            self._write(
                table, retained_df, coalesce(file_prefix, lit(f"part_{MAX_TIME}"))
            )
            self.drop(files)

    def replace_days(
        self,
        table: Table,
        days: Collection[str | None],
        df: DataFrame,
        writers: int = WRITERS_PER_DAY,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``."""
        files = self.store.files(table, days)
        until = (
            None if table.time else max([_now_ms(), *(file.until for file in files)])
        )
        self.append(table, df, until, writers)
        self.drop(files)

    def drop(self, files: Iterable[DataFile]) -> None:
        """Mark ``files`` for removal from their tables on commit."""
        self.leavers.update(file.path for file in files)

    def _write(self, table: Table, df: DataFrame, file_prefix: Column) -> None:
        root = self.store.root
        write_dir = f"{self.draft}/{uuid.uuid4().hex[:12]}"
        partition_value = (
            _encode_partition_value(col(table.day_column))
            if table.day_column
            else lit("")
        )
        data_columns = (name for name in table.columns if name != table.day_column)
        staged_df = df.select(
            *data_columns, concat_ws("_", file_prefix, partition_value).alias("placed")
        )
        staged_df.write.partitionBy("placed").save(
            f"{root.path}/{write_dir}", table.file_format
        )
        for folder in root.names_in(write_dir):
            if folder.startswith("placed="):
                purpose, until, day = folder.removeprefix("placed=").split("_", 2)
                target_dir = (
                    f"{table.name}/{table.day_column}={day}" if day else table.name
                )
                for name in root.names_in(f"{write_dir}/{folder}"):
                    stem = f"{purpose}_{until}_{swaps.RUN}_{uuid.uuid4().hex[:16]}"
                    suffix = name.rpartition(".")[2]
                    self.arrivals[f"{write_dir}/{folder}/{name}"] = (
                        f"{target_dir}/{stem}.{suffix}"
                    )


def get_source_files(
    scanned_df: DataFrame, files: Iterable[DataFile]
) -> list[DataFile]:
    """Return the ``files`` that contributed at least one row to ``scanned_df``."""
    names = {name for (name,) in scanned_df.select(FILE_COLUMN).distinct().collect()}
    return [file for file in files if file.name in names]


def _repartition_for_write(
    table: Table, df: DataFrame, writers: int | None
) -> DataFrame:
    """Rebalance to split large day partitions across tasks and write small ones as one file."""
    df = table.conform(df)
    if writers is None:
        return df
    if table.day_column is None:
        return df.hint("rebalance")
    df = df.withColumn("_writer", spark_partition_id() % writers)
    return df.hint("rebalance", table.day_column, "_writer")


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


def _parse_file_max_time(name: str) -> int:
    """Parse the upper time bound from a file name.

    Fall back to ``MAX_TIME`` for externally written files, which may contain any rows.
    """
    match = re.match(_FILE_NAME_PATTERN, name)
    return int(match[2]) if match else MAX_TIME


def _encode_partition_value(day: Column) -> Column:
    """Encode a partition value for use in a path, hex-encoding it unless it is already safe."""
    is_path_safe = day.rlike(r"\A[\w./:-]+\z") & ~day.startswith(_HEX_PREFIX)
    encoded = when(is_path_safe, day).otherwise(concat(lit(_HEX_PREFIX), F.hex(day)))
    return coalesce(encoded, lit(_NULL_PARTITION_VALUE))


def _decode_partition_value(encoded: str) -> str | None:
    if encoded.startswith(_HEX_PREFIX):
        return bytes.fromhex(encoded.removeprefix(_HEX_PREFIX)).decode()
    return None if encoded == _NULL_PARTITION_VALUE else unquote(encoded)
