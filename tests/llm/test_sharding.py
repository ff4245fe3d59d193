import random
from collections import Counter, defaultdict

import pytest

from salesmart.llm import sharding
from salesmart.llm.sharding import SlotMapStore, assign_shards, rebalance_slots
from tests.llm import corpus
from tests.support import assert_rows_equal

ROWS = [
    (n, "é" * random.Random(n).randrange(200) if n % 3 else "copy " * 20)
    for n in range(3000)
]
ROWS += [(None, None), (None, "no id"), (1, ""), ROWS[5], ROWS[5]]


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def shard_bytes(slot_bytes, owners):
    totals = Counter()
    for size, shard in zip(slot_bytes, owners, strict=True):
        totals[shard] += size
    return totals


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, maps):
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    docs_df = docs_df.selectExpr("*", "'x' AS shard")
    sharded_df = assign_shards(docs_df, maps, 7)
    rows = sharded_df.collect()
    expected = [(doc_id, text, len((text or "").encode()) + 8) for doc_id, text in ROWS]
    assert_rows_equal([(row.doc_id, row.text, row.size) for row in rows], expected)
    totals = shard_bytes([row.size for row in rows], [row.shard for row in rows])
    assert sorted(totals) == list(range(7)) and max(totals.values()) < 1.01 * min(
        totals.values()
    )
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    owners = maps.latest().owners
    assert all(owners[row.virtual_slot] == row.shard for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_creates_new_map_version_only_when_rebalancing_is_needed(spark, maps):
    docs_df = corpus.create_documents_df(spark, ROWS)
    assign_shards(docs_df, maps, 4, slots=512)
    assign_shards(docs_df.union(docs_df.limit(1)), maps, 4)
    assert maps.versions() == [1]
    assert assign_shards(docs_df, maps, 5).first().map_version == 2
    owner_pairs = zip(maps.read(1).owners, maps.read(2).owners, strict=True)
    move_targets = [new for old, new in owner_pairs if old != new]
    assert set(move_targets) == {4} and len(move_targets) < 512 / 4


def test_skips_uncommitted_map_version(maps, tmp_path):
    maps.add(2, [0, 1])
    (tmp_path / "maps" / "version=2" / "_temporary").mkdir(parents=True)
    assert maps.latest().version == 1
    assert maps.add(2, [1, 0]).version == 3


@pytest.mark.parametrize("shards", [20, 24, 25])
def test_rebalancing_data_movement_is_near_minimal(shards):
    rng = random.Random(0)
    old_sizes = [rng.randrange(1000) for _ in range(4096)]
    old_owners = rebalance_slots(old_sizes, 24)
    new_sizes = [
        size * (2 if shard == 3 else 1)
        for size, shard in zip(old_sizes, old_owners, strict=True)
    ]
    new_owners = rebalance_slots(new_sizes, shards, old_owners)
    mean_bytes = sum(new_sizes) / shards
    totals = shard_bytes(new_sizes, new_owners)
    assert sorted(totals) == list(range(shards))
    assert max(totals.values()) - min(totals.values()) <= 0.01 * mean_bytes
    skewed_totals = shard_bytes(new_sizes, old_owners)
    min_moved_bytes = sum(
        max(0, size - mean_bytes * (shard < shards))
        for shard, size in skewed_totals.items()
    )
    moved_bytes = sum(
        size
        for size, old, new in zip(new_sizes, old_owners, new_owners, strict=True)
        if old != new
    )
    assert moved_bytes < 1.15 * min_moved_bytes


def test_oversized_record_gets_dedicated_shard(spark, maps):
    docs_df = corpus.create_documents_df(spark, [(0, "x" * 2_000_000), *ROWS[1:50]])
    counts = Counter(
        row.shard for row in assign_shards(docs_df, maps, 3).select("shard").collect()
    )
    assert sorted(counts.values())[0] == 1 and counts.total() == 50


def test_shards_round_trip_through_parquet(spark, maps, tmp_path):
    sharded_df = assign_shards(corpus.create_documents_df(spark, ROWS), maps, 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_distributes_slots_evenly_for_empty_corpus(spark, maps):
    assert (
        assign_shards(
            corpus.create_documents_df(spark, []), maps, 4, slots=16
        ).collect()
        == []
    )
    assert set(Counter(maps.latest().owners).values()) == {4}
    with pytest.raises(ValueError, match="virtual slots"):
        assign_shards(corpus.create_documents_df(spark, []), maps, 17)
