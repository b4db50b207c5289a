"""Test the output store's plain directory layout, atomic commits and file deletion rules."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5
from firstlight.session import scratch
from firstlight.sources import swaps
from firstlight.sources.files import Folder
from firstlight.sources.lookups import apply_diff, filter_by_batch_keys
from firstlight.sources.store import Table
from tests.helpers import assert_same_rows, make_dataframe

SCHEMA = "log_date STRING, mid STRING, n BIGINT"
LOG_TABLE = Table("log", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, key=("log_date", "mid"))
TIMESTAMPED_TABLE = Table("timed", SCHEMA, key=("log_date", "n"), time="n")
MONDAY, TUESDAY = "2024-02-19", "2024-02-20"


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values).coalesce(1)


def list_parquet_files(store, subdir: str = "") -> list[Path]:
    return list(Path(store.root.path, subdir).rglob("*.parquet"))


def test_failed_step_rolls_back_without_orphan_files(store, rows):
    store.append(LOG_TABLE, rows((MONDAY, "a", 1)))
    with pytest.raises(KeyboardInterrupt), store.step() as txn:
        txn.replace_days(LOG_TABLE, [MONDAY], rows((MONDAY, "b", 2)))
        txn.append(KEYED_TABLE, rows((MONDAY, "b", 2)))
        raise KeyboardInterrupt
    assert_same_rows(store.read(LOG_TABLE), [(MONDAY, "a", 1)])
    assert len(list_parquet_files(store)) == 1


def test_interrupted_commit_is_completed_by_next_step(store, rows, monkeypatch):
    store.append(LOG_TABLE, rows((MONDAY, "a", 1)))
    original_move = Folder.move

    def failing_move(folder: Folder, name: str, new_name: str) -> None:
        if new_name.startswith(KEYED_TABLE.name):
            raise OSError("gone away")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError), store.step() as txn:
        patch.setattr(Folder, "move", failing_move)
        txn.replace_days(LOG_TABLE, [MONDAY], rows((MONDAY, "b", 2)))
        txn.append(KEYED_TABLE, rows((MONDAY, "b", 2)))
    with store.step():
        assert_same_rows(store.read(LOG_TABLE), [(MONDAY, "b", 2)])
        assert_same_rows(store.read(KEYED_TABLE), [(MONDAY, "b", 2)])


def test_external_readers_see_current_rows_after_upsert(spark, store, rows):
    store.append(
        KEYED_TABLE, rows((MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 2))
    )
    monday_files = store.files(KEYED_TABLE, [MONDAY])
    with store.step() as txn:
        replaced_df = txn.merge(KEYED_TABLE, rows((TUESDAY, "b", 3), (TUESDAY, "c", 3)))
        assert_same_rows(replaced_df, [(TUESDAY, "b", 2)])

    expected = [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 2),
        (TUESDAY, "b", 3),
        (TUESDAY, "c", 3),
    ]
    table_dir = store.folder_of(KEYED_TABLE)
    parquet_df = spark.read.parquet(table_dir)
    assert sorted(parquet_df.columns) == KEYED_TABLE.columns
    assert_same_rows(KEYED_TABLE.conform(parquet_df), expected)
    duckdb_result = duckdb.sql(
        f"SELECT log_date::VARCHAR, mid, n FROM '{table_dir}/**/*.parquet'"
    )
    assert_same_rows(duckdb_result.fetchall(), expected)
    assert store.files(KEYED_TABLE, [MONDAY]) == monday_files


def test_drop_deletes_only_files_from_current_run(store, rows, monkeypatch):
    store.append(LOG_TABLE, rows((MONDAY, "earlier run", 1)))
    monkeypatch.setattr(swaps, "RUN", "another0run")
    store.append(LOG_TABLE, rows((MONDAY, "this run", 2)))
    with store.step() as txn:
        txn.drop(store.files(LOG_TABLE))
    assert store.read(LOG_TABLE).isEmpty() and store.days(LOG_TABLE) == []
    (retained_file,) = list_parquet_files(store)
    assert swaps.RETIRED_DIR in retained_file.parts
    assert duckdb.sql(f"SELECT mid FROM '{retained_file}'").fetchall() == [
        ("earlier run",)
    ]


def test_arbitrary_partition_values_round_trip(store, rows):
    edge_case_rows = [
        (day, "a", 1) for day in (None, "", "a/b", "*", "0x41", "é ", "{", MONDAY)
    ]
    store.append(LOG_TABLE, rows(*edge_case_rows))
    assert_same_rows(store.read(LOG_TABLE), edge_case_rows)
    assert store.days(LOG_TABLE) == sorted(day for day, _, _ in edge_case_rows[1:])
    assert_same_rows(
        store.read(LOG_TABLE, ["*", "a/b"], since=0), [("*", "a", 1), ("a/b", "a", 1)]
    )


def test_apply_diff_rewrites_only_affected_files(store, rows):
    store.append(KEYED_TABLE, rows((MONDAY, "same", 1)))
    unchanged_files = store.files(KEYED_TABLE)
    store.append(
        KEYED_TABLE,
        rows((MONDAY, "changed", 1), (MONDAY, "gone", 1), (MONDAY, None, 1)),
    )
    expected = [
        (MONDAY, "same", 1),
        (MONDAY, "changed", None),
        (MONDAY, "new", 1),
        (MONDAY, None, 2),
    ]
    with store.step() as txn:
        apply_diff(txn, KEYED_TABLE, store.read(KEYED_TABLE), rows(*expected))
    assert_same_rows(store.read(KEYED_TABLE), expected)
    assert set(unchanged_files) < set(store.files(KEYED_TABLE))


def test_read_since_skips_old_files_after_rewrite(store, rows):
    store.append(TIMESTAMPED_TABLE, rows((MONDAY, "a", -2), (MONDAY, "a", -1)))
    with store.step() as txn:
        txn.merge(TIMESTAMPED_TABLE, rows((MONDAY, "b", -1), (MONDAY, "b", 9)))
    assert_same_rows(
        store.read(TIMESTAMPED_TABLE, since=0), [(MONDAY, "b", -1), (MONDAY, "b", 9)]
    )
    assert store.read(TIMESTAMPED_TABLE, since=-1).count() == 3


def test_small_append_writes_one_file_and_large_append_writes_multiple(spark, store):
    for day, num_rows in ((MONDAY, 100), (TUESDAY, 300_000)):
        devices_df = spark.range(0, num_rows, 1, 8).select(
            lit(day), md5(F.hex("id")), "id"
        )
        store.append(LOG_TABLE, devices_df.toDF(*LOG_TABLE.columns))
    assert len(store.files(LOG_TABLE, [MONDAY])) == 1
    assert len(store.files(LOG_TABLE, [TUESDAY])) > 1


def test_state_is_filtered_by_batch_keys(rows):
    stored_df = rows((MONDAY, "a", 1), (MONDAY, "b", 2), (MONDAY, None, 3))
    batch_df = rows((TUESDAY, "a", 3), (TUESDAY, "a", 4), (TUESDAY, None, 5))
    assert_same_rows(
        filter_by_batch_keys(stored_df, batch_df, "mid"),
        [(MONDAY, "a", 1), (MONDAY, None, 3)],
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as stage:
        (staged_file,) = stage(spark.range(3).coalesce(1)).inputFiles()
        assert Folder(spark, staged_file).exists()
    assert not Folder(spark, staged_file).exists()
