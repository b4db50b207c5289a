"""Test that each query with reference SQL returns exactly the same results as that SQL."""

import pytest

from firstlight.catalog import discover_queries
from firstlight.statements import list_sql_queries, statement
from tests.awkward_data import START_MS, make_tables, write_tables
from tests.helpers import assert_matches_reference_sql, run_in_parallel, query_duckdb


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, generated, awkward, empty, name):
    query = discover_queries()[name]

    def check_dataset(data_dir: str) -> None:
        assert_matches_reference_sql(query(spark, data_dir), name, data_dir)

    run_in_parallel(check_dataset, generated, awkward, empty)


def test_out_of_range_timestamps_are_treated_as_null(spark, awkward, tmp_path):
    tables = make_tables(seed=1)
    for row in (*tables["startup_logs"], *tables["event_logs"]):
        if row["ts"] is None:
            row["ts"] = (START_MS * 10**6, 2**63 - 1, -(2**63))[row["log_id"] % 3]
    corrupted_dir = write_tables(tmp_path, **tables)
    queries = discover_queries()

    def check_query(name: str) -> None:
        assert_matches_reference_sql(queries[name](spark, corrupted_dir), name, awkward)

    reports = ("dau_hourly", "dau_hourly_by_zone")
    run_in_parallel(
        check_query, "event_window_counts_stream", "dormant_devices_stream", *reports
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_reference_sql_returns_rows_for_edge_case_data(awkward, name):
    assert query_duckdb(awkward, statement(name))
