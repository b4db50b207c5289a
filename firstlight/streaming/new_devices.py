"""Register each device the first time it is seen."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.dedup import valid_dated_launches
from firstlight.operators.logs import ARRIVAL_ORDER
from firstlight.outputs import DETAIL
from firstlight.sources.store import Table
from firstlight.sources.tables import read_table
from firstlight.streaming.firsts import Deduplicator
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay

DEVICE_REGISTRY = Table(
    "device_register",
    "mid STRING, log_id BIGINT, uid STRING, area STRING, os STRING, ch STRING, vs STRING, "
    "ts BIGINT, log_date STRING",
    day_column=None,
    key=("mid",),
)


def start_new_devices(
    launches: DataFrame, job: Job, known: DataFrame | None = None
) -> StreamingQuery:
    """Write the first launch, by arrival order, of each device unknown when the job started.

    A device is known if it appears in ``known``, the device registry or the detail table.
    """
    deduplicator = Deduplicator(DEVICE_REGISTRY, DEVICE_REGISTRY.key, ARRIVAL_ORDER)
    known_devices = job.store.read(DETAIL).select("mid")
    if known is not None:
        known_devices = known_devices.union(known.select("mid"))
    batch_start = clock.batch_start(job.pace.interval_seconds).alias("batch_start")
    valid_launches = valid_dated_launches(launches).select(
        *DEVICE_REGISTRY.columns, batch_start
    )
    tracked = deduplicator.track(valid_launches, job, known_devices.distinct())
    return job.start_on_feed("new-devices", launches, tracked, deduplicator.save)


def new_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each previously unseen device with its first launch to arrive.

    Devices that appear anywhere in ``dau_history`` are treated as already known.
    """
    history = read_table(spark, data_dir, "dau_history")
    replay = Replay(read_table(spark, data_dir, "startup_logs"))
    return replay.run(partial(start_new_devices, known=history)).read(DEVICE_REGISTRY)
