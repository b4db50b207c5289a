"""Behavioural features for devices. No feature is derived from the device ID string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
)

from firstlight.functions import clock
from firstlight.functions.fields import bit_mask, null_if_empty, fraction_where
from firstlight.operators.logs import (
    EVENT_ORDER,
    SESSION_GAP_MS,
    select_message_rows,
    messages,
)
from firstlight.operators.ordered import with_adjacent_rows
from firstlight.operators.sizing import rebind_to_session, with_small_partitions
from firstlight.schemas import CART, CLICK, COMMENT, COUPON, FAVOR
from firstlight.session import staged

# Human users rarely generate consecutive events within this interval.
RAPID_EVENT_GAP_MS = 3 * clock.SECOND_MS

_ACTION_SHARES = {
    "click_share": CLICK,
    "favor_share": FAVOR,
    "cart_share": CART,
    "coupon_share": COUPON,
    "comment_share": COMMENT,
}


def _smoothed_event_share(condition: Column) -> Column:
    """Return the share of matching events, smoothed towards zero to dampen small samples."""
    return count_if(condition) / (count_if("is_event") + 2)


def build_behaviour_features(
    startups: DataFrame, events: DataFrame, *keys: str
) -> DataFrame:
    """Return one row per ``keys`` (``mid`` and optionally ``day``); other columns are features.

    The result is computed once and staged. Task size does not grow with the input size.
    """
    return rebind_to_session(
        staged(_aggregate_features(*with_small_partitions(startups, events), *keys)),
        events.sparkSession,
    )


def _aggregate_features(
    startups: DataFrame, events: DataFrame, *keys: str
) -> DataFrame:
    common_cols = ["day", null_if_empty("uid").alias("uid")]
    actions = with_adjacent_rows(
        select_message_rows(events, *common_cols, "evid", "itemid"), "mid", EVENT_ORDER
    )
    activity = actions.withColumn("is_event", lit(True)).unionByName(
        messages(startups, *common_cols).withColumn("is_event", lit(False)),
        allowMissingColumns=True,
    )
    gap_ms = col("ts") - col("previous.ts")
    hour_bit = bit_mask(clock.hour_of_day("ts"))
    return activity.groupBy(*keys).agg(
        log1p(count_if(~col("is_event"))).alias("log_launches"),
        log1p(count_if("is_event")).alias("log_events"),
        log1p(count_distinct("uid")).alias("log_accounts"),
        log1p(count_distinct("itemid")).alias("log_products"),
        log(bit_count(bit_or(hour_bit))).alias("log_hours"),
        fraction_where(col("uid").isNull()).alias("logged_out_share"),
        _smoothed_event_share(gap_ms < RAPID_EVENT_GAP_MS).alias("rushed_share"),
        _smoothed_event_share(gap_ms <= SESSION_GAP_MS).alias("in_visit_share"),
        *(
            _smoothed_event_share(col("evid") == action).alias(name)
            for name, action in _ACTION_SHARES.items()
        ),
    )
