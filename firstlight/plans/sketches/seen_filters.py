"""Blocked Bloom filters of the daily seen sets, stored as a table of 64-bit words.

All bits for a device fall in one word. Building a filter is therefore a ``bit_or`` per word and
probing it is a join on the word index, so no task ever holds a whole day's filter.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    pmod,
    shiftright,
    xxhash64,
)

from firstlight.functions.fields import bit_mask
from firstlight.operators.dedup import valid_dated_launches, seen_devices
from firstlight.schemas import DEVICE_DAY
from firstlight.sources.store import Scope, Store, Table
from firstlight.sources.tables import read_table

# Allocating about 21 bits per device and setting 7 gives a false positive rate of roughly 0.2%.
DEVICES_PER_WORD = 3
BITS_PER_DEVICE = 7

FILTER_SIZES = Table(
    "seen_filter_sizes", "log_date STRING, words BIGINT", None, key=("log_date",)
)
FILTER_WORDS = Table("seen_filter_words", "log_date STRING, word BIGINT, bits BIGINT")


def _with_word_index(devices: DataFrame, filter_sizes: DataFrame) -> DataFrame:
    """Add each device's ``word`` index in its day's filter. ``filter_sizes`` has a row per day."""
    word_index = pmod(xxhash64("mid"), "words")
    # Days without a filter fall back to the raw hash, which matches nothing and avoids join skew.
    devices_with_sizes = devices.join(broadcast(filter_sizes), "log_date", "left")
    return devices_with_sizes.withColumn("word", coalesce(word_index, xxhash64("mid")))


def _device_bitmask() -> Column:
    device_hash = xxhash64("mid", "log_date")
    bits = [bit_mask(shiftright(device_hash, 6 * i)) for i in range(BITS_PER_DEVICE)]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def write_seen_filters(devices: DataFrame, store: Store) -> None:
    """Write a Bloom filter per day, sized to its device count, replacing any existing one."""
    filter_sizes = devices.groupBy("log_date").agg(
        ceil(count("*") / DEVICES_PER_WORD).alias("words")
    )
    with store.step() as changes:
        filter_sizes = changes.cached(filter_sizes)
        scope = Scope.of(filter_sizes, FILTER_WORDS)
        changes.merge(FILTER_SIZES, filter_sizes)
        grouped_by_word = _with_word_index(devices, filter_sizes).groupBy(
            "log_date", "word"
        )
        filter_words = grouped_by_word.agg(bit_or(_device_bitmask()).alias("bits"))
        changes.replace_days(FILTER_WORDS, scope.days, filter_words)


def probe_seen_filters(devices: DataFrame, store: Store) -> DataFrame:
    """Add a ``maybe_seen`` flag to distinct device-days. There are no false negatives."""
    mask = _device_bitmask()
    return (
        _with_word_index(devices, store.read(FILTER_SIZES))
        .join(store.read(FILTER_WORDS), ["log_date", "word"], "left")
        .select(
            *DEVICE_DAY,
            col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_seen")
        )
    )


def filter_seen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each active device-day against stored Bloom filters, which contain no device IDs."""
    store = Store.in_work_folder(spark, "seen-filters")
    write_seen_filters(seen_devices(read_table(spark, data_dir, "seen_sets")), store)
    launches = valid_dated_launches(read_table(spark, data_dir, "startup_logs"))
    return probe_seen_filters(launches.select(*DEVICE_DAY).distinct(), store)
