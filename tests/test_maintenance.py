"""Tests that repair and maintenance jobs are idempotent and safe to resume after a failure."""

import duckdb
import pytest
from pyspark.sql.functions import col

from firstlight.maintenance import erasure, merging, profiles
from firstlight.operators.dedup import with_seen_set_date
from firstlight.outputs import DETAIL, SEEN_SETS
from firstlight.schemas import ARCHIVE_SCHEMA, DETAIL_SCHEMA
from firstlight.sources.archive import ARCHIVE, restore_archive
from firstlight.sources.store import Store
from firstlight.sources.tables import read_table
from tests.awkward_data import DAY, START_MS
from tests.helpers import assert_matches_reference_sql, assert_same_rows, make_dataframe

FIRST_DAY = "2024-02-19"


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward, name)


@pytest.fixture
def inherited(store, table):
    store.append(DETAIL, table("dau_history"))
    return store


@pytest.fixture
def archive(table, tmp_path) -> str:
    restore_archive(table("log_archive"), str(tmp_path / "archive"))
    return str(tmp_path / "archive")


@pytest.fixture
def later_launches(table):
    return table("startup_logs").filter(col("ts") >= START_MS + 7 * DAY)


def assert_idempotent_and_preserves_first_day(store, target_table, job) -> None:
    """Assert that ``job`` updates the table idempotently without rewriting ``FIRST_DAY`` files."""
    initial_count = store.read(target_table).count()
    first_day_files = store.files(target_table, [FIRST_DAY])
    job()
    first_run_rows = store.read(target_table).collect()
    job()
    assert len(first_run_rows) != initial_count
    assert_same_rows(store.read(target_table), first_run_rows)
    assert store.files(target_table, [FIRST_DAY]) == first_day_files


def test_upsert_is_idempotent_and_quarantines_invalid_launches(
    inherited, later_launches
):
    assert_idempotent_and_preserves_first_day(
        inherited, DETAIL, lambda: merging.upsert_detail(later_launches, inherited)
    )
    invalid_df = later_launches.filter("mid IS NULL OR mid = ''").distinct()
    assert_same_rows(inherited.read(merging.INVALID_LAUNCHES), invalid_df)


def test_add_seen_devices_is_idempotent(store, table, later_launches):
    store.append(SEEN_SETS, with_seen_set_date(table("seen_sets")))
    assert_idempotent_and_preserves_first_day(
        store, SEEN_SETS, lambda: merging.add_seen_devices(later_launches, store)
    )


def test_profiles_are_independent_of_input_batching(store, table, awkward):
    bucket = col("log_id") % 3
    for predicate in (bucket == 2, bucket != 0, bucket != 1):
        profiles.merge_profiles(table("startup_logs").filter(predicate), store)
    assert_matches_reference_sql(
        profiles.read_profiles(store), "device_profile_upsert", awkward
    )


def detail_rows(spark, *rows: tuple):
    records = [
        dict(zip(("log_date", "mid", "ts", "area"), row, strict=True)) for row in rows
    ]
    return make_dataframe(spark, DETAIL_SCHEMA, records).coalesce(1)


EDGE_CASE_DETAIL_ROWS = [
    (FIRST_DAY, "a", 1, None),
    (FIRST_DAY, None, None, ""),
    (None, "", 3, "north"),
]


def test_interrupted_erasure_resumes_with_complete_audit(
    spark, store, tmp_path, monkeypatch
):
    # Synthetic lines: two to erase (one valid, one truncated) and two that only mention the ID.
    erased_lines = ['{"mid":"\\u0078"}', '{"uid":"x","mi']
    retained_lines = ['{"mid":"y","uid":"x"}', 'torn "x']
    archive_path = str(tmp_path / "archive")
    archive_rows = [
        (f"app.log.{FIRST_DAY}", line) for line in (*erased_lines, *retained_lines)
    ]
    restore_archive(make_dataframe(spark, ARCHIVE_SCHEMA, archive_rows), archive_path)
    rows = [
        (FIRST_DAY, "x", 1, None),
        (FIRST_DAY, "", 1, None),
        ("2024-02-20", "y", 1, None),
    ]
    store.append(DETAIL, detail_rows(spark, *rows))
    unaffected_files = store.files(DETAIL, ["2024-02-20"])
    device_ids_df = make_dataframe(spark, "mid STRING", [("x",), ("",), (None,)])

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "_listed_lines", None)
        erasure.erase_devices(device_ids_df, store, archive_path, "one")
    audit = erasure.erase_devices(device_ids_df, store, archive_path, "one")
    assert_same_rows(
        audit,
        [
            ("archive", FIRST_DAY, 4, 2, 2),
            ("detail", FIRST_DAY, 2, 1, 1),
            ("detail", "2024-02-20", 1, 0, 1),
        ],
    )
    assert_same_rows(
        Store(spark, archive_path).read(ARCHIVE),
        [(line, FIRST_DAY) for line in retained_lines],
    )
    mids_on_disk = duckdb.sql(
        f"SELECT mid FROM '{store.root.path}/**/log_date=*/*.parquet'"
    ).fetchall()
    assert_same_rows(mids_on_disk, [("",), ("y",)])
    assert store.files(DETAIL, ["2024-02-20"]) == unaffected_files
