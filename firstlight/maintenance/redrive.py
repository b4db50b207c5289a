"""Reprocess quarantined launches, using arrival time for those that only lack a valid timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from firstlight.functions import clock
from firstlight.operators.dedup import first_unseen_launches
from firstlight.operators.parsing import is_valid, parse_launches
from firstlight.outputs import ARRIVAL_MS, DETAIL, INVALID_MESSAGES
from firstlight.schemas import DEVICE_DAY, MESSAGE_ID
from firstlight.sources.lookups import read_batch_partitions
from firstlight.sources.store import REMOVED_COLUMN, Store, Table
from firstlight.sources.tables import read_for_parsing
from firstlight.streaming.firsts import register_external_keys
from firstlight.streaming.recorder import replay_topic
from firstlight.streaming.replay import Replay

REDRIVE_OUTCOMES = Table(
    "redrive_outcomes",
    "topic_partition BIGINT, topic_offset BIGINT, outcome STRING, mid STRING, ts BIGINT, "
    "log_date STRING",
    day_column=None,
)


def redrive_quarantine(store: Store, time_zone: str = clock.UTC) -> None:
    """Backfill the detail table with devices that appear only in quarantined launches.

    Each message gets one permanent outcome: ``added``, ``known`` if another row covers its device
    and day, or ``held`` if it cannot be repaired. Only held messages remain quarantined. Existing
    rows are never overwritten, and changes to all three tables are committed together.
    """
    with store.step() as changes:
        messages = store.read(INVALID_MESSAGES)
        parsed = changes.cached(
            parse_launches(messages, "payload", time_zone, expr(ARRIVAL_MS))
        )
        repaired = parsed.filter(is_valid())
        launches = repaired.select(*MESSAGE_ID, *DETAIL.columns)
        existing = read_batch_partitions(store, DETAIL, launches, *DEVICE_DAY)
        added = changes.cached(
            first_unseen_launches(launches, existing, ["ts", *MESSAGE_ID])
        )
        changes.append(DETAIL, added)
        register_external_keys(changes, DETAIL, added)

        added_ids = added.select(*MESSAGE_ID, lit("added").alias("outcome"))
        outcome = coalesce("outcome", when(is_valid(), "known").otherwise("held"))
        pending = parsed.join(
            store.read(REDRIVE_OUTCOMES), list(MESSAGE_ID), "left_anti"
        )
        outcomes = pending.join(added_ids, list(MESSAGE_ID), "left").withColumn(
            "outcome", outcome
        )
        changes.append(REDRIVE_OUTCOMES, outcomes)
        changes.merge(INVALID_MESSAGES, repaired.withColumn(REMOVED_COLUMN, lit(True)))


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined launches using their arrival time and backfill missing devices.

    Returns one row per message quarantined by the recorder, with its outcome.
    """
    store = replay_topic(Replay(read_for_parsing(spark, data_dir, "startup_topic")))
    redrive_quarantine(store)
    return store.read(REDRIVE_OUTCOMES)
