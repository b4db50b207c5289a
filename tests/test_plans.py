"""Test the physical plan properties that the reports rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from firstlight import session
from firstlight.catalog import discover_queries
from firstlight.operators.parsing import parse_launches
from firstlight.operators.routing import route_requests
from firstlight.operators.skew import joined_often
from firstlight.operators.walks import expand_frontier
from firstlight.outputs import DETAIL
from firstlight.plans.actives.hourly import hourly_report
from firstlight.plans.behaviour.products import daily_funnel, journey_steps
from firstlight.schemas import DEVICE_DAY, LAUNCH_SCHEMA
from firstlight.session import checkpoint, shared_folder, staged
from firstlight.sources.lookups import (
    Extent,
    read_batch_partitions,
    filter_by_batch_keys,
)
from firstlight.sources.tables import read_table
from firstlight.streaming.visits import SESSIONS
from tests.awkward_data import DAY, HOUR, START_MS
from tests.helpers import assert_same_rows, make_dataframe, session_settings

REPORT_NAMES = [
    name
    for name, query in discover_queries().items()
    if re.match(r"firstlight\.plans\.(actives|behaviour|feeds)", query.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    spark, awkward, plan_of, monkeypatch, name
):
    plans = []

    def with_plan_capture(truncate_lineage):
        def wrapper(df, *args):
            plans.append(plan_of(df))
            return truncate_lineage(df, *args)

        return wrapper

    for target, method in ((type(spark.range(0)), "checkpoint"), (session, "written")):
        monkeypatch.setattr(target, method, with_plan_capture(getattr(target, method)))
    plans.append(plan_of(discover_queries()[name](spark, awkward)))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, plan_of):
    plan = plan_of(discover_queries()["growth_accounting"](spark, awkward))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(ts\)", plan)


def test_first_touch_uses_partial_aggregation_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(discover_queries()["first_touch"](spark, awkward))
    assert len(re.findall(r"\d\) Exchange", plan)) == 1
    assert plan.index("partial_min") < plan.index(") Exchange")


def test_filtering_parsed_or_routed_rows_does_not_reparse_json(spark, awkward, plan_of):
    requests_df = read_table(spark, awkward, "log_requests")
    launches_df = parse_launches(requests_df, "log_string").where(
        "status = 'ok' AND os = 'ios'"
    )
    assert plan_of(launches_df).count("from_json") == 1
    routed_df = route_requests(requests_df)
    events_df = route_requests(requests_df).where("topic = 'event'")
    assert plan_of(events_df).count("RLIKE") == plan_of(routed_df).count("RLIKE") > 0


def test_batch_lookup_prunes_partitions_and_columns(spark, awkward, store, plan_of):
    store.append(DETAIL, read_table(spark, awkward, "dau_history"))
    batch_df = make_dataframe(
        spark, "log_date STRING, mid STRING", [("2024-02-20", "hot")]
    )
    stored_df = read_batch_partitions(store, DETAIL, batch_df, *DEVICE_DAY).select(
        *DEVICE_DAY
    )
    assert {path.split("/")[-2] for path in stored_df.inputFiles()} == {
        "log_date=2024-02-20"
    }
    assert "ReadSchema: struct<mid:string>" in plan_of(stored_df)


def test_keyed_state_is_filtered_before_shuffle(spark, store, plan_of):
    store.append(
        SESSIONS,
        make_dataframe(
            spark, SESSIONS.schema, [("a", START_MS, START_MS, 1, 0, "2024-02-19")]
        ),
    )
    stored_df = Extent(1, START_MS, START_MS + HOUR).stored(store, SESSIONS)
    plan = plan_of(
        filter_by_batch_keys(
            stored_df, make_dataframe(spark, "mid STRING", [("a",)]), "mid"
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(end_ts", plan)
    assert ") BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_funnel_scans_events_once(spark, awkward, plan_of):
    events_df = read_table(spark, awkward, "event_logs")
    steps_plan = plan_of(journey_steps(events_df))
    funnel_plan = plan_of(daily_funnel(events_df))
    assert steps_plan.count(") Scan parquet") == steps_plan.count(") Exchange") == 1
    assert "Scan parquet" not in funnel_plan


def test_expand_frontier_traverses_only_frontier_edges(spark):
    edges_df = make_dataframe(
        spark, "source BIGINT, target BIGINT", [(1, 2), (1, 9), (2, 3), (2, 1)]
    )
    queried_nodes = []

    def get_outgoing_edges(nodes_df):
        queried_nodes.extend(nodes_df.collect())
        return edges_df.join(nodes_df, "source")

    visited_df = spark.range(1, 3).toDF("node")
    assert_same_rows(
        expand_frontier(
            get_outgoing_edges, visited_df.where("node = 2"), visited_df, 2
        ),
        [(3, 2, 2)],
    )
    assert_same_rows(queried_nodes, [(2,)])


def test_repeated_joins_do_not_reshuffle_reused_side(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 9)
    lookup_df = spark.range(9).toDF("key")
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, joined_often(df, "key") as join:
        joined_df = join(lookup_df)
        assert len(joined_df.collect()) == 100
        join(lookup_df).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_staging_and_checkpointing_use_shared_storage(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in staged(spark.range(3)).inputFiles())
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_hourly_report_filters_date_range_and_counts_invalid_rows(spark):
    midnight = START_MS + 5 * HOUR  # Midnight in America/New_York.
    timestamps = [
        midnight - 1,
        midnight,
        midnight + HOUR,
        midnight + 2 * DAY - 1,
        midnight + 2 * DAY,
    ]
    rows = [
        *({"mid": "a", "ts": ts} for ts in timestamps),
        {"mid": "", "ts": midnight},
        {"mid": "a"},
    ]
    logs_df = make_dataframe(spark, LAUNCH_SCHEMA, rows)
    report = hourly_report(logs_df, "America/New_York", "2024-02-19", "2024-02-20")
    assert_same_rows(report.counts, [("2024-02-19", "00", 1), ("2024-02-20", "23", 1)])
    assert report.rows_left_out == 2
