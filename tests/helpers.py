"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from firstlight.sources.tables import INPUT_SCHEMAS
from firstlight.statements import statement
from tests.awkward_data import make_arrow_table

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples, or from dicts that may omit columns."""
    names = [field.split()[0] for field in schema.split(",")]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the shared session's configuration."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_in_parallel(check: Callable[[str], None], *cases: str) -> None:
    """Run ``check`` on the cases concurrently, as one case on small data leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {case: pool.submit(check, case) for case in cases}
    for case, future in futures.items():
        if error := future.exception():
            error.add_note(f"in the case of {case}")
            raise error


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and with a relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=tolerance))
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows of ``result`` match those of the query's reference SQL."""
    expected = connect_duckdb(data_dir).sql(statement(query_name))
    types = [_SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result, expected.fetchall())
