"""Shards of nearly equal bytes, through fixed virtual slots.

A hash puts each record into one of thousands of virtual slots, for good. Which shard holds a slot
is said by a small versioned map. When the corpus or the number of shards changes, the map is edited
to move a few slots, and all other records stay in their shard.

Records are handled by built-in Spark functions alone. Only the totals per slot are collected.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.sources import files

VIRTUAL_SLOTS = 8192

# Storage overhead per record in bytes, in addition to its text.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class ShardMap:
    """One version of the shard map: ``owners[slot]`` is the shard that owns a virtual slot."""

    version: int
    shards: int
    owners: tuple[int, ...]


@dataclass(frozen=True)
class SlotMapStore:
    """A directory with one immutable Parquet table per shard map version."""

    spark: SparkSession
    folder: str

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _begun(self) -> list[int]:
        names = files.list_directory(self.spark, self.folder)
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )

    def versions(self) -> list[int]:
        """Return the versions whose writes completed."""
        return [
            v
            for v in self._begun()
            if files.is_write_complete(self.spark, self._path(v))
        ]

    def read(self, version: int) -> ShardMap:
        rows = sorted(self.spark.read.parquet(self._path(version)).collect())
        return ShardMap(version, rows[0].shards, tuple(row.shard for row in rows))

    def latest(self) -> ShardMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, shards: int, owners: Sequence[int]) -> ShardMap:
        """Write a shard map as the next version."""
        version = max(self._begun(), default=0) + 1
        slots = F.posexplode(_array_literal(owners, "int")).alias(
            "virtual_slot", "shard"
        )
        table = self.spark.range(1, numPartitions=1).select(
            slots, F.lit(shards).alias("shards")
        )
        table.write.parquet(self._path(version))
        return ShardMap(version, shards, tuple(owners))


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from one JSON string to avoid creating thousands of expressions."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def record_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _record_hash() -> Column:
    """Hash both id and text so that duplicate texts or null ids don't skew a single slot."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _virtual_slot(slots: int) -> Column:
    return F.pmod(_record_hash(), F.lit(slots)).cast("int")


def slot_totals(docs: DataFrame, slots: int) -> tuple[list[int], list[int]]:
    """Return the total bytes and row count of each virtual slot."""
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    sizes = docs.select(_virtual_slot(slots).alias("slot"), record_size().alias("size"))
    for slot, size, count in (
        sizes.groupBy("slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = size, count
    return slot_bytes, slot_rows


class _ShardLayout:
    """The assigned slots and load in bytes of each shard during rebalancing."""

    def __init__(self, slot_bytes: Sequence[int], shards: int) -> None:
        self.slot_bytes = slot_bytes
        self.held: list[set[int]] = [set() for _ in range(shards)]
        self.load = [0] * shards

    def give(self, slot: int, shard: int) -> None:
        self.held[shard].add(slot)
        self.load[shard] += self.slot_bytes[slot]

    def deal(self, slots: Iterable[int]) -> None:
        """Assign slots, largest first, to the least-loaded shard; assign empty slots round-robin."""
        load_heap = sorted((load, shard) for shard, load in enumerate(self.load))
        for slot in sorted(slots, key=lambda slot: -self.slot_bytes[slot]):
            if self.slot_bytes[slot]:
                self.give(slot, shard := load_heap[0][1])
                heapq.heapreplace(load_heap, (self.load[shard], shard))
            else:
                self.give(slot, slot % len(self.load))

    def level(self, tolerance: float) -> None:
        """Move slots from the most- to the least-loaded shard until within tolerance or no move helps."""
        mean_load = sum(self.load) / len(self.load)
        source_shards = set(range(len(self.load)))
        while source_shards:
            source = max(source_shards, key=lambda shard: (self.load[shard], shard))
            target = self.load.index(min(self.load))
            imbalance = self.load[source] - self.load[target]
            if imbalance <= tolerance * mean_load:
                return
            movable = [
                slot
                for slot in self.held[source]
                if 0 < self.slot_bytes[slot] < imbalance
            ]
            if not movable:
                source_shards.remove(source)
                continue
            ideal_bytes = min(imbalance / 2, self.load[source] - mean_load)
            slot = min(
                movable,
                key=lambda slot: (abs(self.slot_bytes[slot] - ideal_bytes), slot),
            )
            self.held[source].remove(slot)
            self.load[source] -= self.slot_bytes[slot]
            self.give(slot, target)


def rebalance_slots(
    slot_bytes: Sequence[int],
    shards: int,
    previous_owners: Sequence[int] = (),
    tolerance: float = 0.01,
) -> list[int]:
    """Return each slot's shard, changing ``previous_owners`` only as needed to balance shard sizes.

    Args:
        tolerance: The allowed size difference between two shards, as a fraction of the mean size.
    """
    layout = _ShardLayout(slot_bytes, shards)
    retained = {
        slot: shard for slot, shard in enumerate(previous_owners) if shard < shards
    }
    for slot, shard in retained.items():
        layout.give(slot, shard)
    layout.deal(slot for slot in range(len(slot_bytes)) if slot not in retained)
    layout.level(tolerance)
    owners = {slot: shard for shard, slots in enumerate(layout.held) for slot in slots}
    return [owners[slot] for slot in range(len(slot_bytes))]


def assign_shards(
    docs: DataFrame,
    store: SlotMapStore,
    shards: int,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each document's ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``.

    The store's latest map is reused if it is still balanced for these documents and this shard
    count. Otherwise it is rebalanced and stored as a new version. Positions in each shard are
    contiguous from 0, ordered by slot and then by hash, so each task sorts only its own slots.

    A null text counts as zero bytes. A slot is never split, so rows with the same id and text are
    adjacent, and shard sizes can differ by as much as the largest slot.

    Args:
        slots: The number of virtual slots for a new store; an existing store keeps its slot count.
            Use at least 100 times the maximum expected number of shards.
    """
    shard_map = store.latest()
    previous_owners = shard_map.owners if shard_map else ()
    slots = len(previous_owners) or slots
    if not 1 <= shards <= slots:
        raise ValueError(
            f"The number of shards must be between 1 and the {slots} virtual slots"
        )
    slot_bytes, slot_rows = slot_totals(docs, slots)
    owners = rebalance_slots(slot_bytes, shards, previous_owners, tolerance)
    if not shard_map or (shard_map.shards, shard_map.owners) != (shards, tuple(owners)):
        shard_map = store.add(shards, owners)

    shard_row_counts, slot_offsets = [0] * shards, []
    for shard, row_count in zip(owners, slot_rows, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count

    slot = F.col("virtual_slot")
    rank_in_slot = F.row_number().over(
        Window.partitionBy(slot).orderBy(_record_hash(), "doc_id")
    )
    docs_with_slot = docs.withColumns(
        {"size": record_size(), "virtual_slot": _virtual_slot(slots)}
    )
    return docs_with_slot.withColumns(
        {
            "shard": _array_literal(shard_map.owners, "int")[slot],
            "position": _array_literal(slot_offsets, "long")[slot] + rank_in_slot - 1,
            "map_version": F.lit(shard_map.version),
        }
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``.

    Each file is sorted by ``position``. A shard spans many files so tasks can write it in parallel.
    """
    sharded_docs.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
