"""Base classes for streaming consumers: checkpointing, triggers and graceful shutdown.

Spark commits a batch only after ``write_batch`` returns, and otherwise replays it with the same
rows. A consumer writes each batch as a load named after it and excludes that load when reading its
own tables, which makes replays idempotent.
"""

from __future__ import annotations

import re
import signal
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.datasets import ORDER_DATASETS, Dataset
from salesmart.sources import files
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.decoding import filter_by_topics
from salesmart.tables import Table

FLUSH_SECONDS = 10

# Appended to the last batch's load ID to name the load of messages finalized at end of stream.
END_SUFFIX = "-end"

_POLL_SECONDS = 0.2
_BATCH_LOAD_PATTERN = re.compile(
    rf"(?P<consumer>.+)-(?P<batch>[0-9]{{12}})(?P<end>{END_SUFFIX})?"
)


def get_progress_dir(warehouse: Warehouse, consumer_name: str) -> str:
    return f"{warehouse.root}/progress/{consumer_name}"


def get_uncommitted_loads(warehouse: Warehouse, load_ids: Sequence[str]) -> set[str]:
    """Return the given loads that aren't committed yet, which their consumer may still rewrite."""

    def get_last_committed_batch(consumer_name: str) -> int:
        commits = files.list_directory(
            warehouse.spark, f"{get_progress_dir(warehouse, consumer_name)}/commits"
        )
        return max((int(name) for name in commits if name.isdigit()), default=-1)

    matches = [
        match
        for load_id in load_ids
        if (match := _BATCH_LOAD_PATTERN.fullmatch(load_id))
    ]
    last_committed = {
        name: get_last_committed_batch(name)
        for name in {match["consumer"] for match in matches}
    }
    return {
        m[0]
        for m in matches
        if int(m["batch"]) + bool(m["end"]) > last_committed[m["consumer"]]
    }


class Consumer(ABC):
    """Base class for consumers that write a stream to a warehouse.

    Attributes:
        name: Identifies the consumer's checkpoint and loads.
        batch_table: A table that receives a load from every batch that writes any data.
    """

    name: str
    batch_table: Table

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._writing = threading.Lock()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its batches reach ``write_batch``. Called on every start."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def load_name(self, batch_id: int) -> str:
        """Return the batch's load ID, zero-padded so that IDs sort in batch order."""
        return f"{self.name}-{batch_id:012d}"

    def start(self, stream_df: DataFrame, follow: int | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Args:
            follow: Trigger interval in seconds. If omitted, process the available data and stop.

        Raises:
            FileNotFoundError: If batches have been written but the checkpoint is missing.
        """
        checkpoint_dir = self._progress_folder()
        trigger = (
            {"processingTime": f"{follow} seconds"}
            if follow
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(self._write_exclusively)
            .start()
        )

    def own_loads(self, table: Table) -> list[str]:
        """Return the IDs of the table's loads written by this consumer, oldest first."""
        return [
            load_id
            for load_id in self.warehouse.loads(table)
            if load_id.startswith(f"{self.name}-")
        ]

    def _progress_folder(self) -> str:
        checkpoint_dir = get_progress_dir(self.warehouse, self.name)
        has_checkpoint = files.exists(self.warehouse.spark, f"{checkpoint_dir}/offsets")
        load_ids = self.own_loads(self.batch_table) + self.warehouse.absorbed_loads(
            self.batch_table
        )
        if not has_checkpoint and any(
            load_id.startswith(f"{self.name}-") for load_id in load_ids
        ):
            raise FileNotFoundError(
                f"No progress at {checkpoint_dir}; starting over would replace the stored batches"
            )
        return checkpoint_dir

    def _write_exclusively(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            self.write_batch(batch_df, batch_id)

    def stop(self, query: StreamingQuery) -> None:
        """Stop between batches, then wait for any in-flight write so a restart can't race with it."""
        self._await_write()
        query.stop()
        self._await_write()

    def _await_write(self) -> None:
        with self._writing:
            return

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, blocking until done."""
        self.start(stream_df).awaitTermination()


class TopicConsumer(Consumer):
    """A consumer of order messages. Each subset of topics gets its own checkpoint."""

    store: str

    def __init__(
        self, warehouse: Warehouse, datasets: Sequence[Dataset] = ORDER_DATASETS
    ) -> None:
        super().__init__(warehouse)
        self.datasets = tuple(datasets)
        dataset_subset = () if self.datasets == ORDER_DATASETS else self.datasets
        self.name = "_".join(
            [self.store, *(dataset.stem for dataset in dataset_subset)]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_topics(stream_df, self.datasets)


@contextmanager
def _shutdown_requests() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    shutdown_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: shutdown_event.set()) for signum in signals
    ]
    try:
        yield shutdown_event
    finally:
        for signum, handler in zip(signals, previous_handlers, strict=True):
            signal.signal(signum, handler)


def _run_until_stopped(
    consumers: Sequence[Consumer],
    stream_df: DataFrame,
    follow: int | None,
    stop: threading.Event,
) -> None:
    queries: list[StreamingQuery] = []
    try:
        queries.extend(consumer.start(stream_df, follow) for consumer in consumers)
        while not stop.is_set() and any(query.isActive for query in queries):
            time.sleep(_POLL_SECONDS)
        failures = [failure for query in queries if (failure := query.exception())]
    finally:
        for consumer, query in zip(consumers, queries, strict=False):
            consumer.stop(query)
    if failures and not stop.is_set():
        raise failures[0]


def run_consumers(
    consumers: Sequence[Consumer], stream_df: DataFrame, follow: int | None = None
) -> None:
    """Run consumers concurrently over all available data, each with its own checkpoint.

    A failed consumer doesn't block the others; its error is raised after they finish.

    Args:
        follow: If set, first run with this trigger interval in seconds until the process receives
            a shutdown signal. Only supported on the main thread.
    """
    if follow:
        with _shutdown_requests() as shutdown_event:
            _run_until_stopped(consumers, stream_df, follow, stop=shutdown_event)
    _run_until_stopped(consumers, stream_df, follow=None, stop=threading.Event())
