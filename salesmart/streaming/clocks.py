"""Watermark tracking for a log whose partitions are consumed at different rates.

A broker only guarantees ordering within a partition. The log is therefore known to be complete
only up to the last message read from the slowest partition: the watermark (``horizon``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDLE_BATCHES = 30

Partition = tuple[str, int]
"""A topic and a partition number."""

LogPosition = tuple[datetime, int]
"""A message's position in the log, ordered by timestamp and then by message ID."""

MAX_MESSAGE_ID = 2**63 - 1


@dataclass(frozen=True)
class LogOrdering:
    """The message ordering guarantees that a consumer may assume.

    Attributes:
        partitions: The log's partitions, if known. Otherwise each topic is assumed to have every
            partition number up to the highest seen in any topic, and the watermark doesn't advance
            in a batch that discovers a new partition, as more may follow.
        idle_batches: Number of consecutive batches without messages after which a partition stops
            holding back the watermark. Batches that discover a new partition don't count. With 0,
            the log is assumed to arrive in order and no partition holds back the watermark.
        lateness: Allowed lateness for out-of-order messages within a partition.
    """

    partitions: frozenset[Partition] | None = None
    idle_batches: int = IDLE_BATCHES
    lateness: timedelta = timedelta(0)


IN_ORDER = LogOrdering(idle_batches=0)


def get_partition_bounds(
    messages_df: DataFrame,
) -> dict[Partition, tuple[LogPosition, LogPosition]]:
    """Return the log positions of the first and last message in each partition."""
    position = F.struct("logged_at", "message_id")
    bounds_df = messages_df.groupBy("topic", "partition_no").agg(
        F.min(position), F.max(position)
    )
    return {
        (topic, partition_no): (tuple(first), tuple(last))
        for topic, partition_no, first, last in bounds_df.collect()
    }


@dataclass(frozen=True)
class PartitionClocks:
    """A consumer's per-partition progress and watermark after a batch.

    Attributes:
        reached: The latest position read from each partition.
        silent_for: The number of consecutive idle batches for each seen or expected partition.
        horizon: The watermark up to which the log is complete, if any. It never decreases.
    """

    reached: Mapping[Partition, LogPosition] = field(default_factory=dict)
    silent_for: Mapping[Partition, int] = field(default_factory=dict)
    horizon: LogPosition | None = None

    def after(
        self,
        batch_positions: Mapping[Partition, LogPosition],
        topics: Sequence[str],
        order: LogOrdering,
    ) -> PartitionClocks:
        """Return the updated state after reading a batch up to the given positions."""
        if not batch_positions:
            return self
        advanced = {
            p: max(position, self.reached.get(p, position))
            for p, position in batch_positions.items()
        }
        positions = {**self.reached, **advanced}
        if order.partitions is None:
            partition_numbers = range(
                max(partition_no for _, partition_no in positions) + 1
            )
            expected = {
                (topic, partition_no)
                for topic in topics
                for partition_no in partition_numbers
            }
        else:
            expected = {
                partition for partition in order.partitions if partition[0] in topics
            }
        has_new_partitions = order.partitions is None and len(positions) > len(
            self.reached
        )
        idle_counts = {
            p: (
                0
                if p in batch_positions
                else self.silent_for.get(p, 0) + (not has_new_partitions)
            )
            for p in expected.union(positions)
        }
        active = [
            p
            for p, idle_count in idle_counts.items()
            if idle_count < order.idle_batches
        ]
        if active and (
            has_new_partitions
            or not all(partition in positions for partition in active)
        ):
            return PartitionClocks(positions, idle_counts, self.horizon)
        watermark = (
            min(positions[p] for p in active) if active else max(positions.values())
        )
        if order.lateness:
            watermark = watermark[0] - order.lateness, MAX_MESSAGE_ID
        return PartitionClocks(
            positions, idle_counts, max(watermark, self.horizon or watermark)
        )

    def as_document(self) -> dict[str, Any]:
        def serialize_position(position: LogPosition | None) -> list | None:
            return position and [position[0].isoformat(), position[1]]

        partitions = [
            [*partition, idle_count, serialize_position(self.reached.get(partition))]
            for partition, idle_count in sorted(self.silent_for.items())
        ]
        return {"partitions": partitions, "horizon": serialize_position(self.horizon)}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> PartitionClocks:
        def parse_position(position: list | None) -> LogPosition | None:
            return position and (datetime.fromisoformat(position[0]), position[1])

        rows = document["partitions"]
        return cls(
            {
                (topic, partition_no): parse_position(position)
                for topic, partition_no, _, position in rows
                if position
            },
            {
                (topic, partition_no): idle_count
                for topic, partition_no, idle_count, _ in rows
            },
            parse_position(document["horizon"]),
        )
