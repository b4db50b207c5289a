"""Connected components by iterative graph contraction.

In each iteration every node picks as its parent the node with the smallest hash among itself and
its neighbours. One step of pointer jumping assigns nodes to groups, and the edges are rewritten
between those groups. Hashing makes the order of ids irrelevant, so the graph shrinks by a constant
factor per iteration: long chains need O(log n) iterations, and the total cost is about that of
the first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from firstlight.operators.skew import salted_join
from firstlight.session import Stage, staged


def connected_components(edges: DataFrame, stage: Stage = staged) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is an arbitrary node of the component. Nodes may be of any orderable type; those
    with only self-loops are omitted. The result is read from tables written by ``stage``.
    """
    edges = stage(_normalize_edges(edges))
    iterations: list[tuple[DataFrame, int]] = []
    while max_nodes := 2 * edges.count():
        groups = stage(_choose_groups(edges, max_nodes, seed=len(iterations)))
        edges = stage(_contract_edges(edges, groups, max_nodes))
        iterations.append((groups, max_nodes))

    labels = iterations.pop()[0] if iterations else edges.toDF("node", "component")
    for groups, max_nodes in reversed(iterations):
        merges = labels.toDF("component", "merged")
        labels = salted_join(
            groups, merges, ["component"], "left", most_rows=max_nodes
        ).select("node", coalesce("merged", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_groups(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    def build_sort_key(node: str) -> Column:
        return struct(xxhash64(node, lit(seed)).alias("hash"), col(node).alias("node"))

    parents = (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_sort_key("a"), build_sort_key("b")).alias("winner"),
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("parent"))
    )
    grandparents = parents.toDF("parent", "component")
    return salted_join(parents, grandparents, ["parent"], most_rows=max_nodes).drop(
        "parent"
    )


def _contract_edges(edges: DataFrame, groups: DataFrame, max_nodes: int) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = salted_join(
            edges, groups.toDF(endpoint, "component"), [endpoint], most_rows=max_nodes
        )
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    return _normalize_edges(edges)
