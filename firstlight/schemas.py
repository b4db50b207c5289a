"""Explicit schemas and log constants. Schemas are never inferred from data."""

# Values of the ``evid`` field, which identifies the user action.
CLICK = "clickItem"
FAVOR = "addFavor"
CART = "addCart"
COUPON = "coupon"
COMMENT = "addComment"

# The two topics, and the destination for requests that the collector rejects.
STARTUP = "startup"
EVENT = "event"
REJECTED = "rejected"

# The key of a daily seen set is this prefix followed by the date.
SEEN_SET_PREFIX = "dau:"

# Top-level JSON fields of the two message types.
LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts")
EVENT_FIELDS = (
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "type",
    "evid",
    "pgid",
    "npgid",
    "itemid",
    "ts",
)

REQUEST_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, collector STRING, client_time BIGINT, "
    "log_string STRING"
)
MESSAGE_SCHEMA = (
    "topic_partition BIGINT, topic_offset BIGINT, arrived_at TIMESTAMP, payload STRING"
)
ARCHIVE_SCHEMA = "file_name STRING, line_text STRING"
LAUNCH_SCHEMA = (
    "log_id BIGINT, mid STRING, uid STRING, appid STRING, area STRING, os STRING, ch STRING, "
    "log_type STRING, vs STRING, ts BIGINT, arrived_at TIMESTAMP"
)
EVENT_SCHEMA = (
    "log_id BIGINT, mid STRING, uid STRING, appid STRING, area STRING, os STRING, "
    "log_type STRING, evid STRING, pgid BIGINT, npgid BIGINT, itemid BIGINT, ts BIGINT, "
    "arrived_at TIMESTAMP"
)
DETAIL_SCHEMA = (
    "mid STRING, uid STRING, appid STRING, area STRING, os STRING, ch STRING, log_type STRING, "
    "vs STRING, log_date STRING, log_hour STRING, ts BIGINT"
)
SEEN_SET_SCHEMA = "set_key STRING, mid STRING"
LABEL_SCHEMA = "mid STRING, is_bot BOOLEAN, holdout BOOLEAN"

# Business tables: the order and order line feeds, and the customer and product dimensions.
ORDER_SCHEMA = "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP_NTZ"
ORDER_LINE_SCHEMA = (
    "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
    "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
    "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
)
CUSTOMER_SCHEMA = "c_custkey BIGINT, c_mktsegment STRING"
PRODUCT_SCHEMA = "p_partkey BIGINT, p_name STRING, p_brand STRING"

DETAIL_COLUMNS = tuple(field.split()[0] for field in DETAIL_SCHEMA.split(","))
DEVICE_DAY = ("log_date", "mid")
MESSAGE_ID = ("topic_partition", "topic_offset")
