"""Join the order and line item streams into a table of sale details.

Either side can arrive first, with unbounded delay, so both are buffered in tables. Order keys
increase over time and serve as those tables' time column, so a batch skips files whose keys are all
below its minimum. Each line is shuffled at most twice: for the order join and the product join.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, pmod, to_json, unhex, xxhash64
from pyspark.sql.streaming import StreamingQuery

from firstlight.operators.skew import (
    MAX_HOT_KEYS,
    ROWS_PER_SALT,
    HotKeys,
    estimate_task_count,
)
from firstlight.session import PARTITIONS_SETTING
from firstlight.sources.lookups import Extent, filter_by_batch_keys
from firstlight.sources.store import Changes, Table, get_source_files
from firstlight.sources.tables import read_table
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay

# Up to this batch size, stored rows are prefiltered by the batch's keys before the shuffle.
SMALL_BATCH_ROWS = 100_000

_ORDER_KEY = "o_orderkey"

ORDERS = Table(
    "placed_orders",
    "o_orderkey BIGINT, order_date STRING, o_orderstatus STRING, o_custkey BIGINT",
    day_column=None,
    time=_ORDER_KEY,
)
# Line items whose order has not arrived yet.
PENDING_LINES = Table(
    "waiting_lines",
    "o_orderkey BIGINT, line_id BINARY, l_linenumber INT, l_partkey BIGINT, l_quantity DOUBLE, "
    "l_extendedprice DOUBLE",
    day_column=None,
    key=(_ORDER_KEY, "line_id"),
    time=_ORDER_KEY,
)
SALES = Table(
    "sale_details",
    f"{ORDERS.schema}, c_mktsegment STRING, l_linenumber INT, l_partkey BIGINT, p_name STRING, "
    "p_brand STRING, l_quantity DOUBLE, l_extendedprice DOUBLE, line_id BINARY",
    day_column=None,
    time=_ORDER_KEY,
)


def start_sale_details(
    orders: DataFrame,
    lines: DataFrame,
    job: Job,
    customers: DataFrame,
    products: DataFrame,
) -> StreamingQuery:
    """Write each line once its order arrives, enriched with any matching customer and product.

    Lines are deduplicated on a hash of all their columns, so a redelivered line is written once.
    """
    content = to_json(array(*(col(name).cast("string") for name in lines.columns)))
    lines = lines.withColumns(
        {_ORDER_KEY: col("l_orderkey"), "line_id": unhex(md5(content))}
    )
    orders = orders.withColumn(
        "order_date", col("o_orderdate").cast("date").cast("string")
    )
    combined = orders.select(ORDERS.columns).unionByName(
        lines.select(PENDING_LINES.columns), allowMissingColumns=True
    )
    customer_dim = customers.select(col("c_custkey").alias("o_custkey"), "c_mktsegment")
    product_dim = products.select(
        col("p_partkey").alias("l_partkey"), "p_name", "p_brand"
    )
    return job.start(combined, partial(_join_batch, customer_dim, product_dim))


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed line items to their orders and enrich them with customer and product details.

    The feeds have no arrival times, so each is split into two deliveries by row hash. Lines
    therefore arrive before, with and after their orders.
    """
    orders, lines, customers, products = (
        read_table(spark, data_dir, name)
        for name in ("orders", "lineitem", "customer", "part")
    )
    start_job = partial(start_sale_details, customers=customers, products=products)
    is_early = xxhash64("*") < 0
    return (
        Replay(orders, lines)
        .run(start_job, [is_early, ~is_early])
        .read(SALES)
        .drop("line_id")
    )


def _join_batch(
    buyers: DataFrame, goods: DataFrame, batch: DataFrame, changes: Changes
) -> None:
    extent = Extent.of(batch, _ORDER_KEY)
    if not extent.rows:
        return
    store = changes.store

    def prefilter(
        df: DataFrame, keys_df: DataFrame = batch, key: str = _ORDER_KEY
    ) -> DataFrame:
        # For a large batch, filtering by key adds a shuffle that costs more than it saves.
        return (
            filter_by_batch_keys(df, keys_df, key)
            if extent.rows <= SMALL_BATCH_ROWS
            else df
        )

    stored_orders = prefilter(extent.stored(store, ORDERS))
    stored_sales = prefilter(extent.stored(store, SALES))
    files = store.files(PENDING_LINES, since=extent.low)
    if files:
        pending_in_range = store.scan(PENDING_LINES, files).filter(
            extent.holds(_ORDER_KEY)
        )
        files = get_source_files(prefilter(pending_in_range), files)
    is_line = col("line_id").isNotNull()
    lines = (
        batch.filter(is_line)
        .select(PENDING_LINES.columns)
        .union(store.scan(PENDING_LINES, files).select(PENDING_LINES.columns))
        .unionByName(
            stored_sales.select(*PENDING_LINES.key, lit(True).alias("is_sold")),
            allowMissingColumns=True,
        )
    )
    num_tasks = estimate_task_count(store.spark, max(extent.rows, lines.count()))
    # A streaming query has its own session. With too few partitions, its joins would spill to disk.
    num_partitions = max(num_tasks, int(store.spark.conf.get(PARTITIONS_SETTING)))
    batch.sparkSession.conf.set(PARTITIONS_SETTING, num_partitions)

    new_orders = (
        batch.filter(~is_line).select(ORDERS.columns).repartition(num_tasks, _ORDER_KEY)
    )
    new_orders = changes.cached(
        new_orders.distinct().join(stored_orders, _ORDER_KEY, "left_anti")
    )
    changes.append(ORDERS, new_orders, extent.high, writers=None)
    orders = stored_orders.unionByName(new_orders)
    orders = orders.join(prefilter(buyers, orders, "o_custkey"), "o_custkey", "left")

    joined = changes.cached(_match_pending_lines(lines, orders, num_tasks))
    unmatched = joined.filter(col("has_order").isNull())
    if (unmatched_extent := Extent.of(unmatched, _ORDER_KEY)).rows:
        changes.append(PENDING_LINES, unmatched, unmatched_extent.high, writers=None)
    changes.drop(files)

    sales = joined.filter("has_order")
    enriched = sales.join(prefilter(goods, sales, "l_partkey"), "l_partkey", "left")
    changes.append(SALES, enriched, extent.high, writers=None)


def _match_pending_lines(
    lines: DataFrame, orders: DataFrame, num_tasks: int
) -> DataFrame:
    """Deduplicate lines, drop those marked ``is_sold`` and left join orders, adding ``has_order``.

    All three steps share one shuffle: duplicates of a line get the same salt, while the lines of a
    skewed order are spread across partitions. Skew is detected per hash bucket rather than per
    order, which leaves few counts to shuffle.
    """
    bucket = pmod(xxhash64(_ORDER_KEY), lit(2 * MAX_HOT_KEYS))
    lines, orders = (df.withColumn("lot", bucket) for df in (lines, orders))
    hot_keys = HotKeys.of(lines, ["lot"], ROWS_PER_SALT)
    join_keys = [_ORDER_KEY, "_salt"]
    value_cols = lines.drop("lot", *PENDING_LINES.key).columns
    return (
        hot_keys.deal(lines, "line_id")
        .repartition(num_tasks, *join_keys)
        .groupBy(*join_keys, "line_id")
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .filter(col("is_sold").isNull())
        .join(
            hot_keys.repeat(orders).withColumn("has_order", lit(True)),
            join_keys,
            "left",
        )
        .drop("lot", "_salt", "is_sold")
    )
