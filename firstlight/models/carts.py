"""Predict at click time whether the product will be added to the cart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.models.classifier import Classifier
from firstlight.models.evaluation import (
    evaluate_classifier,
    first_test_day,
    report_metrics,
)
from firstlight.operators.logs import (
    EVENT_ORDER,
    select_message_rows,
    product_actions,
    filter_valid_logs,
)
from firstlight.operators.ordered import asof_join
from firstlight.operators.skew import salted_join
from firstlight.schemas import CART, CLICK
from firstlight.session import new_work_folder, staged
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_table

CART_WINDOW_MS = 30 * clock.MINUTE_MS

# Each field is target-encoded using the outcomes of earlier clicks with the same value.
HISTORY_FIELDS = ("mid", "itemid", "npgid")

# Pseudo-counts that shrink estimates from few observations towards the prior.
PRIOR_CARTED = 3
PRIOR_NOT_CARTED = 12


def label_clicks(events: DataFrame) -> DataFrame:
    """Label each click ``carted`` if its device added the product to the cart within 30 minutes."""
    join_key = struct("mid", "itemid").alias("interest")
    clicks = select_message_rows(product_actions(events, CLICK), "itemid", "npgid")
    # Shift cart events back by 1 ms so the inclusive as-of join matches only strictly later ones.
    carts = product_actions(events, CART).select(
        join_key, (col("ts") - 1).alias("ts"), "log_id"
    )
    matched = asof_join(
        clicks.select("*", join_key),
        carts,
        "interest",
        EVENT_ORDER,
        "cart",
        CART_WINDOW_MS - 1,
        forward=True,
    )
    return matched.select(*clicks.columns, col("cart").isNotNull().alias("carted"))


def with_history_features(clicks: DataFrame) -> DataFrame:
    """Add a ``<field>_odds`` log-odds feature per history field to each labelled click.

    To prevent target leakage, each outcome is assigned to the day its 30-minute window closes and
    clicks use only earlier days. No feature depends on events at or after the click.
    """
    history_keys = array(*(xxhash64(lit(name), name) for name in HISTORY_FIELDS))
    click_cols = ["log_id", "mid", "itemid", "ts", "carted"]
    exploded = clicks.select(
        *click_cols, posexplode(history_keys).alias("field", "history")
    )
    dated_clicks = exploded.withColumn("day", clock.epoch_day("ts"))
    outcomes = exploded.select(
        "history", clock.epoch_day(col("ts") + CART_WINDOW_MS).alias("day"), "carted"
    )
    earlier_days = (
        Window.partitionBy("history")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carted = zeroifnull(F.sum("yes").over(earlier_days)) + PRIOR_CARTED
    not_carted = zeroifnull(F.sum("no").over(earlier_days)) + PRIOR_NOT_CARTED
    log_odds = (
        outcomes.unionByName(
            dated_clicks.select("history", "day"), allowMissingColumns=True
        )
        .groupBy("history", "day")
        .agg(count_if("carted").alias("yes"), count_if(~col("carted")).alias("no"))
        .select("history", "day", log(carted / not_carted).alias("odds"))
    )
    features = [
        F.max(when(col("field") == index, col("odds"))).alias(f"{name}_odds")
        for index, name in enumerate(HISTORY_FIELDS)
    ]
    return (
        salted_join(dated_clicks, log_odds, ["history", "day"])
        .groupBy(*click_cols)
        .agg(*features)
    )


def predict_carts(events: DataFrame, path: str) -> DataFrame:
    """Train on earlier clicks, save the model to ``path`` and score the last week's clicks."""
    folder = Folder(events.sparkSession, path)
    test_start = (
        first_test_day(filter_valid_logs(events).filter(col("itemid").isNotNull()))
        * clock.DAY_MS
    )
    clicks = staged(with_history_features(staged(label_clicks(events))))

    training = clicks.filter(col("ts") + CART_WINDOW_MS < test_start)
    Classifier.fit(
        training, [f"{name}_odds" for name in HISTORY_FIELDS], "carted"
    ).save(folder)
    probability = Classifier.load(folder).probability().alias("probability")
    scored = clicks.filter(col("ts") >= test_start).select(
        "log_id", "mid", "itemid", probability, "carted"
    )
    report_metrics(folder, evaluate_classifier(scored, "probability", "carted"))
    return scored


def cart_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's clicks with their add-to-cart probability and actual outcome."""
    events = read_table(spark, data_dir, "event_logs")
    return predict_carts(events, new_work_folder(spark, "cart-model"))
