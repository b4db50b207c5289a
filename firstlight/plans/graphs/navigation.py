"""PageRank, click depth and cart probability over the graph of observed page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when

from firstlight.operators.logs import SESSION_GAP_MS, device_timelines
from firstlight.operators.sizing import rebind_to_session, with_small_partitions
from firstlight.operators.skew import salted_join
from firstlight.operators.walks import solve_fixed_point, shortest_paths
from firstlight.plans.behaviour.pages import get_transition_events
from firstlight.schemas import CART
from firstlight.session import checkpoint
from firstlight.sources.tables import read_table

DAMPING = 0.85
RANK_TOLERANCE = 1e-9
PROBABILITY_TOLERANCE = 1e-11


def _build_page_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with ``jumps`` counts and the nodes with ``jumps_in`` and ``jumps_out``."""
    transition_counts = (
        get_transition_events(*with_small_partitions(events))
        .groupBy("pgid", "npgid")
        .count()
    )
    edges = rebind_to_session(
        checkpoint(transition_counts.toDF("source", "target", "jumps")),
        events.sparkSession,
    )
    count_columns = ("jumps_in", "jumps_out")
    pages = checkpoint(
        edges.select("target", "jumps", lit(0))
        .union(edges.select("source", lit(0), "jumps"))
        .toDF("node", *count_columns)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return edges, pages


def rank_pages(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute weighted PageRank, with each score's relative error within ``RANK_TOLERANCE``.

    Teleportation and dangling nodes both distribute score uniformly, adding the same constant to
    every page. Solving with a constant of 1 and normalizing the sum to 1 gives the same scores.
    """
    edges, pages = _build_page_graph(events)
    out_totals = pages.select(col("node").alias("source"), "jumps_out")
    weighted_edges = salted_join(edges, out_totals, ["source"]).select(
        "source", "target", (damping * col("jumps") / col("jumps_out")).alias("weight")
    )
    ranks = solve_fixed_point(
        weighted_edges, pages.withColumn("constant", lit(1.0)), RANK_TOLERANCE
    )
    score = col("value") / ranks.agg(F.sum("value")).scalar()
    return pages.join(ranks, "node").select(
        col("node").alias("pgid"), score.alias("score"), "jumps_in", "jumps_out"
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's PageRank in the graph of observed transitions."""
    return rank_pages(read_table(spark, data_dir, "event_logs"))


def click_depths(events: DataFrame) -> DataFrame:
    """Compute shortest path lengths from home, the page with the most outgoing transitions."""
    edges, pages = _build_page_graph(events)
    home_page = pages.orderBy(desc("jumps_out"), "node").limit(1)
    paths = shortest_paths(edges.drop("jumps"), pages, home_page)
    return pages.join(paths, "node", "left").select(
        col("node").alias("pgid"), "depth", col("via").alias("via_pgid")
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's click depth, which is null if it is unreachable from the home page."""
    return click_depths(read_table(spark, data_dir, "event_logs"))


def cart_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a random walk from each page reaches the cart before exiting.

    Each event is a Markov chain transition: to the cart, to the session's next page or out of the
    app. Self-loops only delay the outcome, so they are excluded from the transition probabilities.
    """
    page_views = device_timelines(
        with_small_partitions(events)[0].filter(col("pgid").isNotNull()),
        col("pgid").alias("source"),
        col("evid").eqNullSafe(CART).alias("to_cart"),
    )
    is_page_transition = ~col("to_cart") & (
        col("next.ts") - col("ts") <= SESSION_GAP_MS
    )
    target = when(is_page_transition, col("next.source")).alias("target")
    transitions = checkpoint(page_views.groupBy("source", target, "to_cart").count())
    transitions = rebind_to_session(transitions, events.sparkSession)
    is_self_loop = col("source").eqNullSafe(col("target"))
    pages = checkpoint(
        transitions.groupBy(col("source").alias("node")).agg(
            F.sum("count").alias("all_steps"),
            F.sum(when(col("to_cart"), col("count")).otherwise(0)).alias("cart_steps"),
            F.sum(when(~is_self_loop, col("count"))).alias("departures"),
        )
    )
    out_totals = pages.select(col("node").alias("source"), "departures")
    # Reverse the edges, because a page's probability depends on those of its successors.
    reversed_edges = (
        salted_join(
            transitions.filter(col("source") != col("target")), out_totals, ["source"]
        )
        .select("target", "source", col("count") / col("departures"))
        .toDF("source", "target", "weight")
    )
    direct_probability = col("cart_steps") / col("departures")
    probabilities = solve_fixed_point(
        reversed_edges,
        pages.withColumn("constant", direct_probability),
        PROBABILITY_TOLERANCE,
    )
    return pages.join(probabilities, "node").select(
        col("node").alias("pgid"),
        "all_steps",
        "cart_steps",
        least(greatest("value", direct_probability), lit(1.0)).alias(
            "cart_probability"
        ),
    )


def cart_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability of reaching the cart from each page."""
    return cart_probabilities(read_table(spark, data_dir, "event_logs"))
