"""Recommend to each device the top-scoring unseen products of its preference cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
)

from firstlight.functions import clock
from firstlight.models.evaluation import first_test_day, report_metrics
from firstlight.models.tastes import PreferenceClusters, fit_preference_clusters
from firstlight.operators.logs import product_actions
from firstlight.operators.ordered import with_running_sums
from firstlight.operators.ranking import top_per_key
from firstlight.operators.skew import salted_join
from firstlight.schemas import CART, CLICK, FAVOR
from firstlight.session import Stage, new_work_folder, scratch, staged, written
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_table

TOP_K = 10
RANKS_PER_BLOCK = 1024


def _rank_products(scores: DataFrame, stage: Stage) -> DataFrame:
    """Rank each cluster's products by descending score, from 0, using a distributed sort."""
    scores = stage(scores).withColumn("shortfall", -col("score"))
    ranked = with_running_sums(
        scores, "taste", ["shortfall", "itemid"], {"rank": lit(1)}
    )
    return stage(
        ranked.select("taste", "itemid", "score", (col("rank") - 1).alias("rank"))
    )


def top_unseen_products(
    interactions: DataFrame,
    clusters: PreferenceClusters,
    places: int = TOP_K,
    stage: Stage = staged,
) -> DataFrame:
    """Return each device's exact top ``places`` products, excluding those in its ``interactions``.

    A device that has seen n products only needs its cluster's first n + ``places`` ranks. These
    are searched in blocks, to avoid skew even when a device has seen the whole catalogue.
    """
    ranking = _rank_products(clusters.scores, stage)
    devices = stage(clusters.devices)
    seen_ranks = (
        salted_join(
            salted_join(interactions, devices, ["mid"]), ranking, ["taste", "itemid"]
        )
        .groupBy("mid", clock.floor_to_multiple("rank", RANKS_PER_BLOCK).alias("block"))
        .agg(collect_list("rank").alias("seen"))
    )
    last_rank = col("products") + places - 1
    block_starts = sequence(lit(0), last_rank, lit(RANKS_PER_BLOCK))
    block_ranks = sequence(
        "block", least(col("block") + RANKS_PER_BLOCK - 1, last_rank)
    )
    unseen_ranks = F.slice(
        array_except(block_ranks, coalesce("seen", array())), 1, places
    )
    candidates = (
        devices.withColumn("block", explode(block_starts))
        .join(seen_ranks, ["mid", "block"], "left")
        .select("mid", "taste", explode(unseen_ranks).alias("rank"))
    )
    top_k = stage(top_per_key(candidates, ["mid"], ["rank"], places))
    return salted_join(top_k, ranking, ["taste", "rank"]).select(
        "mid", "place", "itemid", "score"
    )


def popularity_baseline(interactions: DataFrame) -> PreferenceClusters:
    """Build a single-cluster baseline that scores products by their device count."""
    cluster_id = lit(0).alias("taste")
    return PreferenceClusters(
        interactions.groupBy("mid").agg(cluster_id, count("*").alias("products")),
        interactions.groupBy("itemid").agg(
            cluster_id, count("*").cast("double").alias("score")
        ),
    )


def recommend(events: DataFrame, path: str) -> DataFrame:
    """Train with the last week held out, and write recommendations and hit counts to ``path``."""
    with scratch(events.sparkSession) as stage:
        return _recommend(events, path, stage)


def _recommend(events: DataFrame, path: str, stage: Stage) -> DataFrame:
    interactions = stage(
        product_actions(events, CLICK, FAVOR, CART)
        .groupBy("mid", "itemid")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("day"))
    )
    is_training = col("first_day") < first_test_day(interactions)
    train = stage(interactions.filter(is_training).select("mid", "itemid"))
    recommendations = written(
        top_unseen_products(train, fit_preference_clusters(train), stage=stage),
        f"{path}/lists",
    )

    holdout = interactions.filter(~is_training).select("mid", "itemid")
    baseline = popularity_baseline(train)
    eval_devices = stage(baseline.devices.join(holdout.select("mid").distinct(), "mid"))

    def count_hits(recommended: DataFrame) -> int:
        return (
            recommended.join(holdout, ["mid", "itemid"])
            .select("mid")
            .distinct()
            .count()
        )

    metrics = {
        "judged_devices": eval_devices.count(),
        "hits": count_hits(recommendations),
        "popularity_hits": count_hits(
            top_unseen_products(
                train, PreferenceClusters(eval_devices, baseline.scores), stage=stage
            )
        ),
    }
    report_metrics(Folder(events.sparkSession, path), metrics)
    return recommendations


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per device, based on click, favourite and cart events."""
    events = read_table(spark, data_dir, "event_logs")
    return recommend(events, new_work_folder(spark, "recommendations"))
