"""Cluster devices by product preference, using a mixture of multinomials fitted by EM.

Each iteration is two joins and two aggregations over the distinct (device, product) interactions,
so the cost is linear in the data and no product-product or device-device pairs are generated. The
interactions are partitioned once by device and once by product, and never shuffled again.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    exp,
    expr,
    lit,
    pmod,
    posexplode,
    tanh,
    transform,
    xxhash64,
)

from firstlight.operators.skew import joined_often
from firstlight.session import checkpoint

NUM_CLUSTERS = 16
TOLERANCE = 0.03
EVIDENCE_PRODUCTS = 5
INFLUENCE_PRODUCTS = 50

# Pseudo-counts per cluster, distributed by popularity, so that no product has zero probability.
PRIOR_INTERACTIONS = 20

_MIN_MUTUAL_INFORMATION = 1e-4


class PreferenceClusters(NamedTuple):
    """Assignments in ``devices`` (mid, taste, products) and ``scores`` (taste, itemid, score).

    The ``taste`` column holds the cluster id.
    """

    devices: DataFrame
    scores: DataFrame


def fit_preference_clusters(
    interactions: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    tolerance: float = TOLERANCE,
    evidence_products: float = EVIDENCE_PRODUCTS,
    influence_products: float = INFLUENCE_PRODUCTS,
) -> PreferenceClusters:
    """Estimate each ``mid``'s most likely cluster and each cluster's ``itemid`` probabilities.

    Iterates until the mutual information between cluster and product converges within the relative
    ``tolerance``. All of a device's products contribute, but their total weight saturates smoothly.
    In the E-step it approaches ``evidence_products``, which keeps memberships soft enough to
    improve. In the M-step it approaches ``influence_products``, so that an id shared by many
    handsets cannot dominate a cluster.
    """
    cluster_cols = [f"taste_{i}" for i in range(num_clusters)]

    def map_clusters(build_expr: Callable[[str], Column]) -> list[Column]:
        return [build_expr(name).alias(name) for name in cluster_cols]

    def compute_damping(num_products: Column, limit: float) -> Column:
        return limit * tanh(num_products / limit) / num_products

    influence_weight = compute_damping(col("products"), influence_products)
    weighted_counts = map_clusters(lambda name: F.sum(influence_weight * col(name)))
    evidence_weight = compute_damping(count("*"), evidence_products)
    likelihoods = map_clusters(lambda name: exp(evidence_weight * F.sum(name)))
    responsibilities = map_clusters(lambda name: col(name) / col("total"))
    row_total = expr(" + ".join(cluster_cols))

    initial_cluster = pmod(xxhash64("mid"), lit(num_clusters))
    memberships = interactions.groupBy("mid").agg(
        count("*").alias("products"),
        *(
            (initial_cluster == i).cast("double").alias(name)
            for i, name in enumerate(cluster_cols)
        ),
    )
    history: list[float] = []
    with joined_often(interactions, "mid") as join_on_device, joined_often(
        interactions, "itemid"
    ) as join_on_product:
        while not _has_converged(history, tolerance):
            counts = checkpoint(
                join_on_device(memberships).groupBy("itemid").agg(*weighted_counts)
            )
            log_probs, mutual_info = _compute_log_probabilities(
                counts.withColumn("total", row_total), cluster_cols
            )
            history.append(mutual_info)
            memberships = (
                join_on_product(log_probs)
                .groupBy("mid")
                .agg(count("*").alias("products"), *likelihoods)
                .withColumn("total", row_total)
                .select("mid", "products", *responsibilities)
            )
        cluster_array = array(*cluster_cols)
        best_cluster = (
            array_position(cluster_array, array_max(cluster_array)) - 1
        ).cast("int")
        devices = checkpoint(
            memberships.select("mid", best_cluster.alias("taste"), "products")
        )
    scores = posexplode(transform(cluster_array, exp)).alias("taste", "score")
    return PreferenceClusters(devices, log_probs.select("itemid", scores))


def _has_converged(history: list[float], tolerance: float) -> bool:
    """Check that the latest change is within ``tolerance`` and has not grown or changed sign.

    A small change alone is not enough: just after random initialisation, changes are small but
    reverse or grow.
    """
    if len(history) < 3:
        return False
    oldest, previous, latest = history[-3:]
    previous_delta = previous - oldest
    delta = latest - previous
    is_decaying = delta * previous_delta >= 0 and abs(delta) <= abs(previous_delta)
    return is_decaying and abs(delta) <= tolerance * max(
        latest, _MIN_MUTUAL_INFORMATION
    )


def _compute_log_probabilities(
    counts: DataFrame, cluster_cols: list[str]
) -> tuple[DataFrame, float]:
    """Return log P(product | cluster) and the mutual information between cluster and product."""
    neg_entropy_expr = " + ".join(
        f"zeroifnull({name} * ln({name} / total))" for name in cluster_cols
    )
    sums = counts.selectExpr(
        *(f"zeroifnull(sum({term}))" for term in (neg_entropy_expr, *cluster_cols))
    ).first()
    neg_cond_entropy, *sizes = sums
    total = sum(sizes) or 1.0
    mutual_info_sum = neg_cond_entropy - sum(
        size * math.log(size / total) for size in sizes if size
    )
    log_prob_exprs = (
        f"ln(({name} + total * {PRIOR_INTERACTIONS / total!r}D) / {size + PRIOR_INTERACTIONS!r}D)"
        for name, size in zip(cluster_cols, sizes, strict=True)
    )
    return counts.selectExpr("itemid", *log_prob_exprs).toDF(
        "itemid", *cluster_cols
    ), round(mutual_info_sum / total, 9)
