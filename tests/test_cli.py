"""End-to-end tests for the command-line interface."""

import shlex

import pytest

from firstlight.catalog import discover_queries
from firstlight.cli import main
from firstlight.sources.tables import read_table
from firstlight.statements import statement
from tests.helpers import assert_matches_reference_sql, assert_same_rows, query_duckdb


@pytest.fixture
def firstlight(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_cli(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inbox(spark, awkward, tmp_path):
    def stage_table(table_name: str) -> str:
        read_table(spark, awkward, table_name).write.parquet(str(tmp_path / table_name))
        return f"~/{table_name}"

    return stage_table


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_list_describes_every_query(firstlight):
    lines = [line.split(maxsplit=1) for line in firstlight("list").splitlines()]
    assert [name for name, _ in lines] == sorted(discover_queries())


def test_run_rejects_unknown_query(firstlight):
    with pytest.raises(SystemExit):
        firstlight("run --query dau_yearly --data ~")


def test_reports_are_written_or_previewed(firstlight, awkward, output):
    firstlight(f"run --query dau_daily --data {awkward} --output ~/daily")
    assert_matches_reference_sql(output("daily"), "dau_daily", awkward)
    preview = firstlight(
        f"hourly --logs {awkward}/startup_logs.parquet --last-day 2024-02-19"
    )
    assert "2024-02-19" in preview and "2024-02-20" not in preview


def test_system_computes_hourly_counts_from_requests(
    firstlight, inbox, awkward, output
):
    path_args = (
        "--topics ~/topics --archive ~/archive --store ~/store --checkpoint ~/progress"
    )
    firstlight(f"system --source {inbox('log_requests')} {path_args} --catch-up")
    firstlight("recorded-hourly --store ~/store --rule earliest --output ~/streamed")
    assert_matches_reference_sql(output("streamed"), "requests_to_hourly_dau", awkward)


def test_backfill_rebuilds_counts_from_archive(firstlight, inbox, awkward, output):
    path_args = "--topics ~/topics --archive ~/archive --checkpoint ~/progress"
    firstlight(f"collect --source {inbox('log_requests')} {path_args} --catch-up")
    firstlight("backfill --archive ~/archive --store ~/store")
    firstlight("recorded-hourly --store ~/store --output ~/rebuilt")
    assert_matches_reference_sql(output("rebuilt"), "requests_to_hourly_dau", awkward)
    firstlight("load-events --archive ~/archive --store ~/store")
    assert "addCart" in firstlight("show --store ~/store --table events")


def test_streaming_jobs_consume_collector_topics(firstlight, inbox, awkward, output):
    path_args = "--topics ~/topics --archive ~/archive --checkpoint ~/collecting"
    firstlight(f"collect --source {inbox('log_requests')} {path_args} --catch-up")
    feed_args = "--feeds topic:~/topics/startup topic:~/topics/event"
    firstlight(
        f"stream --job sessions {feed_args} --store ~/store --checkpoint ~/following --catch-up"
    )
    reference_sql = statement("requests_to_sessions_and_alerts")
    expected = query_duckdb(
        awkward, f"SELECT * EXCLUDE kind FROM ({reference_sql}) WHERE kind = 'session'"
    )
    assert_same_rows(output("store/sessions").drop("end_date"), expected)
    assert {row.reason for row in output("store/unusable_rows").collect()} == {"no_mid"}
    assert output("topics/event").select("log_date").distinct().count() > 1


def test_launches_are_merged_into_detail_seen_sets_and_profiles(
    firstlight, awkward, output
):
    for command in ("upsert", "mark-seen", "profile"):
        firstlight(f"{command} --logs {awkward}/startup_logs.parquet --store ~/store")
    firstlight("show --store ~/store --table dau_detail --output ~/detail")
    assert_matches_reference_sql(output("detail"), "first_touch", awkward)
    min_set_key_sql = "SELECT min(set_key) FROM seen_sets"
    assert "dau:2024-02-18" in firstlight(
        f"sql --store ~/store --statement '{min_set_key_sql}'"
    )
    top_device_sql = "SELECT max_by(mid, launches) FROM device_profiles"
    assert " hot|" in firstlight(f"sql --store ~/store --statement '{top_device_sql}'")


def test_sessions_job_requires_and_processes_two_feeds(
    firstlight, inbox, awkward, output
):
    launches_path = inbox("startup_logs")
    events_path = inbox("event_logs")
    command = "stream --job sessions --store ~/store --checkpoint ~/progress --catch-up --feeds"
    with pytest.raises(ValueError, match="2 feeds"):
        firstlight(f"{command} {launches_path}")
    firstlight(f"{command} {launches_path} {events_path}")
    firstlight("forget --store ~/store --before-day 2024-03-01")
    firstlight("show --store ~/store --table sessions --output ~/sessions")
    assert_matches_reference_sql(
        output("sessions").drop("end_date"), "device_sessions_stream", awkward
    )
