"""Tests comparing iterative graph algorithms with references such as union-find and dense solves."""

import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from firstlight.operators import walks
from firstlight.operators.components import connected_components
from firstlight.operators.walks import solve_fixed_point, shortest_paths
from firstlight.plans.graphs import identity, navigation
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    session_settings,
    query_duckdb,
)


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def compute_expected_households(logins) -> list[tuple[list[str], int]]:
    """Return the device IDs and account count for each device-account cluster."""
    edges = [(("device", mid), ("account", uid)) for mid, uid in logins if uid]
    nodes = {("device", mid) for mid, _ in logins} | {account for _, account in edges}
    clusters = []
    for members in find_connected_components(nodes, edges):
        devices = [node_id for node_type, node_id in members if node_type == "device"]
        clusters.append((devices, len(members) - len(devices)))
    return clusters


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(700)] + [(1000, 1001 + i) for i in range(12_000)]
    edges += [
        (rng.randrange(20_000, 20_400), rng.randrange(20_400, 20_800))
        for _ in range(400)
    ]
    actual = defaultdict(set)
    noisy_edges = [*edges, *edges[:9], (-1, -1)]
    labels_df = connected_components(
        make_dataframe(spark, "a BIGINT, b BIGINT", noisy_edges)
    )
    for node, component in labels_df.collect():
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_device_account_clusters_match_reference(spark, data_dir):
    logins = query_duckdb(
        data_dir, "SELECT DISTINCT mid, uid FROM startup_logs WHERE mid <> ''"
    )
    expected = [
        (mid, min(devices), len(devices), account_count)
        for devices, account_count in compute_expected_households(logins)
        for mid in devices
    ]
    assert_same_rows(identity.device_account_clusters(spark, data_dir), expected)


def test_daily_active_people_match_reference(spark, data_dir):
    daily_logins = query_duckdb(
        data_dir,
        """SELECT strftime(epoch_ms(ts), '%Y-%m-%d'), list(DISTINCT [mid, uid])
        FROM startup_logs WHERE mid <> '' AND ts IS NOT NULL GROUP BY 1""",
    )
    expected = []
    for day, logins in daily_logins:
        sizes = [len(devices) for devices, _ in compute_expected_households(logins)]
        expected.append(
            (day, sum(sizes), len(sizes), sum(n > 1 for n in sizes), max(sizes))
        )
    assert_same_rows(identity.daily_active_people(spark, data_dir), expected)


def test_page_rank_matches_exact_solution(spark, data_dir):
    edges = query_duckdb(
        data_dir,
        """SELECT pgid, npgid FROM (SELECT DISTINCT * FROM event_logs)
        WHERE pgid + npgid IS NOT NULL""",
    )
    page_index = {
        page: i for i, page in enumerate({page for edge in edges for page in edge})
    }
    num_pages = len(page_index)
    counts = np.zeros((num_pages, num_pages))
    for source, target in edges:
        counts[page_index[target], page_index[source]] += 1
    in_degree = counts.sum(axis=1)
    out_degree = counts.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / num_pages
    )
    scores = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_matrix,
        np.full(num_pages, 0.15 / num_pages),
    )
    expected = [
        (page, scores[i], in_degree[i], out_degree[i]) for page, i in page_index.items()
    ]
    assert_same_rows(navigation.page_rank(spark, data_dir), expected, tolerance=1e-8)


def test_cart_probability_matches_markov_chain_solution(spark, data_dir):
    transitions = query_duckdb(
        data_dir,
        """SELECT pgid, evid IS NOT DISTINCT FROM 'addCart',
            CASE WHEN lead(ts) OVER device - ts <= 1800000 THEN lead(pgid) OVER device END
        FROM (SELECT DISTINCT * FROM event_logs) WHERE mid <> '' AND ts + pgid IS NOT NULL
        WINDOW device AS (PARTITION BY mid ORDER BY ts, log_id)""",
    )
    event_counts = Counter(page for page, _, _ in transitions)
    cart_counts = Counter(page for page, is_cart_add, _ in transitions if is_cart_add)
    page_index = {page: i for i, page in enumerate(event_counts)}
    coefficients = np.diag([float(count) for count in event_counts.values()])
    for page, is_cart_add, next_page in transitions:
        if not is_cart_add and next_page is not None:
            coefficients[page_index[page], page_index[next_page]] -= 1
    probabilities = np.linalg.solve(
        coefficients, [cart_counts[page] for page in event_counts]
    )

    rows = navigation.cart_reach_probability(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(p, event_counts[p], cart_counts[p]) for p in event_counts],
    )
    for row in rows:
        assert row.cart_probability == pytest.approx(
            probabilities[page_index[row.pgid]], abs=1e-9
        )


def test_fixed_point_converges_on_weakly_damped_cycle_and_long_chain(spark):
    cycle = [(0, 1, 0.9999), (1, 0, 1.0)]
    chain = [(node, node + 1, 1.0) for node in range(10, 30)]
    constants = [
        (0, 0.0),
        (1, 0.0001),
        (5, 0.0),
        (10, 0.5),
        *((n, 0.0) for n in range(11, 31)),
    ]
    solution_df = solve_fixed_point(
        make_dataframe(
            spark, "source BIGINT, target BIGINT, weight DOUBLE", cycle + chain
        ),
        make_dataframe(spark, "node BIGINT, constant DOUBLE", constants),
        tolerance=1e-11,
    )
    expected = [(0, 1.0), (1, 1.0), (5, 0.0), *((node, 0.5) for node in range(10, 31))]
    assert_same_rows(solution_df, expected, tolerance=1e-6)


def run_star_graph(spark, num_leaves: int) -> list[int]:
    """Solve and verify a star graph's fixed point, then return each executed stage's task count."""
    edges_df = spark.range(0, num_leaves, 1, 2).selectExpr(
        "0L source", "id + 1 target", "0.5D weight"
    )
    constants_df = spark.range(0, num_leaves + 1, 1, 2).selectExpr(
        "id node", "1D constant"
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        solution_df = solve_fixed_point(edges_df, constants_df, tolerance=1e-6)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        solution_df, [(0, 1.0), *((leaf + 1, 1.5) for leaf in range(num_leaves))]
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


def test_small_graph_uses_few_tasks_despite_high_shuffle_partition_count(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert max(run_star_graph(spark, 100)) <= 4
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"


def test_skewed_node_adds_shuffles_only_above_task_row_limit(spark, monkeypatch):
    baseline_stages, skewed_stages = (
        len(run_star_graph(spark, num_leaves)) for num_leaves in (100, 12_000)
    )
    monkeypatch.setattr(walks, "MAX_ROWS_PER_TASK", 5000)
    assert (
        skewed_stages
        < baseline_stages + walks.STEPS_PER_SWEEP / 2
        < len(run_star_graph(spark, 12_000))
    )


def test_shortest_paths_span_multiple_sweeps(spark):
    edges = [(node, node + 1) for node in range(15)] + [
        (0, 20),
        (20, 2),
        (14, 0),
        (30, 3),
    ]
    paths_df = shortest_paths(
        make_dataframe(spark, "source BIGINT, target BIGINT", edges),
        make_dataframe(
            spark, "node BIGINT", [(node,) for node in (*range(16), 20, 30)]
        ),
        make_dataframe(spark, "node BIGINT", [(0,)]),
    )
    assert_same_rows(
        paths_df, [(0, 0, None), (20, 1, 0), *((n, n, n - 1) for n in range(1, 16))]
    )


@pytest.mark.parametrize(
    "query",
    [
        identity.device_account_clusters,
        identity.daily_active_people,
        navigation.page_rank,
        navigation.cart_reach_probability,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
