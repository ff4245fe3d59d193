import json
from datetime import datetime, timedelta

from salesmart.streaming.clocks import (
    IN_ORDER,
    MAX_MESSAGE_ID,
    PartitionClocks,
    LogOrdering,
)

A0, A1, B0, B1 = ((topic, partition_id) for topic in "ab" for partition_id in (0, 1))


def position_at(minute):
    return datetime(2025, 1, 1, 0, minute), minute


def collect_watermarks(batches, ordering=LogOrdering()):
    """Return the watermark after each batch, round-tripping the clocks through JSON between batches."""
    clocks, watermarks = PartitionClocks(), []
    for batch in batches:
        positions = {
            partition: position_at(minute) for partition, minute in batch.items()
        }
        clocks = clocks.after(positions, ["a", "b"], ordering)
        clocks = PartitionClocks.from_document(
            json.loads(json.dumps(clocks.as_document()))
        )
        watermarks.append(clocks.horizon)
    return watermarks


def test_watermark_tracks_slowest_partition_after_discovery():
    batches = [{A0: 9, B0: 8}, {A1: 3, B1: 7}, {A1: 5}, {A1: 20}, {}]
    assert collect_watermarks(batches) == [
        None,
        None,
        position_at(5),
        position_at(7),
        position_at(7),
    ]


def test_watermark_waits_for_missing_topic_or_partition():
    assert collect_watermarks([{A0: 1}, {A0: 2}, {A0: 3}]) == [None] * 3
    assert collect_watermarks([{A1: 1, B1: 1}, {A1: 2, B1: 2}]) == [None] * 2


def test_declared_partitions_skip_discovery():
    ordering = LogOrdering(frozenset([A0, B0, B1, ("other", 0)]))
    assert collect_watermarks([{A0: 5, B0: 6}, {B1: 4}], ordering) == [
        None,
        position_at(4),
    ]


def test_idle_partition_is_ignored_and_cannot_regress_watermark():
    batches = [{A0: 5, B0: 1}, {A0: 6}, {A0: 7}, {B0: 2}, {A0: 9, B0: 8}]
    assert collect_watermarks(batches, LogOrdering(idle_batches=2)) == [
        None,
        position_at(1),
        position_at(7),
        position_at(7),
        position_at(8),
    ]


def test_ordered_log_advances_watermark_to_last_message():
    assert collect_watermarks([{A0: 5}, {B1: 6}], IN_ORDER) == [
        position_at(5),
        position_at(6),
    ]
    ordering_with_lateness = LogOrdering(idle_batches=0, lateness=timedelta(minutes=2))
    assert collect_watermarks([{A0: 5}], ordering_with_lateness) == [
        (position_at(3)[0], MAX_MESSAGE_ID)
    ]
