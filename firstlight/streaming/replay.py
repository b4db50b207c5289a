"""Replay stored tables through a streaming job to simulate live input."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from firstlight.session import new_work_folder
from firstlight.sources.store import MAX_TIME, Store
from firstlight.sources.topics import read_folder
from firstlight.streaming.job import Job, TriggerConfig, await_all

DELIVERIES = 3

# Small row groups let several tasks read one input file in parallel.
_INBOX_OPTIONS = {"parquet.block.size": 4 * 2**20}


def split_by_arrival(
    feeds: Sequence[DataFrame],
    arrival_col: str = "arrived_at",
    pieces: int = DELIVERIES,
) -> list[Column]:
    """Return predicates that split ``feeds`` by arrival time into chunks of roughly equal size.

    As when a live job is stopped, a boundary can fall anywhere, even within a batch interval.
    """
    arrival_us = unix_micros(arrival_col)
    times = reduce(
        DataFrame.union, (feed.select(arrival_us.alias("time")) for feed in feeds)
    )
    quantiles = [i / pieces for i in range(1, pieces)]
    bounds = sorted(
        set(times.agg(percentile_approx("time", quantiles, 100)).first()[0] or [])
    )
    return [
        (arrival_us > low) & (arrival_us <= high)
        for low, high in pairwise([-MAX_TIME, *bounds, MAX_TIME])
    ]


class Replay:
    """A replay harness with one input directory per feed and a job, in a new work directory."""

    def __init__(self, *feeds: DataFrame) -> None:
        self.spark = feeds[0].sparkSession
        self.feeds = feeds
        self.folder = new_work_folder(self.spark, "replay")
        self.inboxes = [f"{self.folder}/inbox-{i}" for i in range(len(feeds))]
        store = Store(self.spark, f"{self.folder}/tables")
        self.job = Job(store, f"{self.folder}/progress", TriggerConfig(catch_up=True))

    def deliver(self, predicate: Column) -> None:
        """Append each feed's rows that match ``predicate`` to its input directory."""
        for feed, inbox in zip(self.feeds, self.inboxes, strict=True):
            feed.filter(predicate).write.options(**_INBOX_OPTIONS).parquet(
                inbox, mode="append"
            )

    def streams(self) -> list[DataFrame]:
        """Return a streaming DataFrame for each input directory."""
        return [
            read_folder(self.spark, inbox, feed.schema.toDDL())
            for feed, inbox in zip(self.feeds, self.inboxes, strict=True)
        ]

    def run(
        self,
        start_job: Callable[..., StreamingQuery | list[StreamingQuery]],
        deliveries: Sequence[Column] | None = None,
    ) -> Store:
        """Call ``start_job(*streams, job)`` after each delivery and wait for it to catch up.

        The job stops between deliveries, so it has to resume from its checkpoint every time.
        By default, the input is split and delivered in arrival order.
        """
        for predicate in deliveries or split_by_arrival(self.feeds):
            self.deliver(predicate)
            queries = start_job(*self.streams(), self.job)
            await_all(queries if isinstance(queries, list) else [queries])
        return self.job.store
