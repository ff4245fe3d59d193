"""Delta-encoded families of similar shingle sets for an exact set similarity join.

A family stores one set in full, the pivot, and each member as a small delta against it. Only
pivots are intersected in full. A member's overlap with any set is derived from the pivot's overlap
and the member's delta, so thousands of near duplicates cost little more than one. This is the
answer-level skipping of Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    lengths_to_offsets,
    is_member,
    list_sums,
    owners,
    unpack_list_array,
)
from salesmart.llm.components import Tile, summarize_links
from salesmart.llm.shingles import ShingleSets, JaccardThreshold
from salesmart.llm.text import iter_slices

# Larger groups of near duplicates are split into several families, compared like any others.
MAX_MEMBERS = 1024
MAX_CHANGES = 1 << 18

_CHANGES_PER_PRODUCT = 2048

FAMILY_DDL = (
    "family long, spare long, nodes array<long>, copies array<long>, pivot array<long>,"
    " changes array<long>, change_counts array<long>"
)
INDEX_ENTRY_DDL = "shingle long, family long, size long, reach long, hub long"
LIST_FIELDS = ("nodes", "copies", "pivot", "changes", "change_counts")


@dataclass
class _FamilyBuilder:
    pivot: np.ndarray
    nodes: list[int] = field(default_factory=list)
    copies: list[int] = field(default_factory=list)
    changes: list[np.ndarray] = field(default_factory=list)
    change_total: int = 0
    shared: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def admit(self, node: int, copies: int, shingles: np.ndarray) -> bool:
        """Try to add a set to the family and return whether it was added.

        A set is rejected if the family is full or its delta exceeds its overlap with the pivot.
        """
        is_shared = is_member(shingles, self.pivot)
        overlap = np.count_nonzero(is_shared)
        num_changes = len(shingles) + len(self.pivot) - 2 * overlap
        is_full = (
            len(self.nodes) >= MAX_MEMBERS
            or self.change_total + num_changes > MAX_CHANGES
        )
        if is_full or num_changes > overlap:
            return False
        missing = self.pivot[~is_member(self.pivot, shingles)]
        self.nodes.append(node)
        self.copies.append(copies)
        self.changes.append(np.concatenate([shingles[~is_shared], missing]))
        self.change_total += num_changes
        self.shared.append(overlap)
        self.sizes.append(len(shingles))
        return True

    def spare(self, similarity: JaccardThreshold) -> int:
        """Return how many pivot shingles can be unique to a family that links to another family."""
        sizes = np.array(self.sizes)
        num_missing = len(self.pivot) - np.array(self.shared)
        return int((sizes - similarity.least_overlap(sizes) + num_missing).max())

    def lists(self) -> tuple:
        counts = [len(changes) for changes in self.changes]
        return self.nodes, self.copies, self.pivot, np.concatenate(self.changes), counts


def _families_to_batches(
    builders: list[_FamilyBuilder], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    if builders:
        columns = zip(*(builder.lists() for builder in builders), strict=True)
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in columns]
        family_ids = pa.array([builder.nodes[0] for builder in builders], pa.int64())
        max_unique = pa.array(
            [builder.spare(similarity) for builder in builders], pa.int64()
        )
        yield pa.record_batch(
            [family_ids, max_unique, *arrays], ["family", "spare", *LIST_FIELDS]
        )


def form_families(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Group consecutive similar texts and their ``copies`` counts into one row per family."""
    builders: list[_FamilyBuilder] = []
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            sets = ShingleSets(batch["text"][rows], similarity.words)
            copies = batch["copies"][rows].to_pylist()
            for i, node in enumerate(sets.fingerprints.tolist()):
                if not (builders and builders[-1].admit(node, copies[i], sets[i])):
                    builders.append(_FamilyBuilder(sets[i]))
                    builders[-1].admit(node, copies[i], sets[i])
            yield from _families_to_batches(builders[:-1], similarity)
            del builders[:-1]
    yield from _families_to_batches(builders, similarity)


class Family:
    """A decoded family. Each change is a shingle added to (+1) or removed from (-1) the pivot."""

    def __init__(self, *arrays: np.ndarray) -> None:
        self.nodes, self.copies, self.pivot, self.changes, self.change_counts = arrays
        self.bounds = lengths_to_offsets(self.change_counts)
        self.signs = 1 - 2 * is_member(self.changes, self.pivot)
        self.sizes = len(self.pivot) + list_sums(self.signs, self.bounds)

    def _gains_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the pivot's overlap."""
        return list_sums(self.signs * is_member(self.changes, shingles), self.bounds)

    def _change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.nodes), len(shingles)), np.float32)
        mask = is_member(self.changes, shingles)
        indices = owners(self.change_counts)[mask], shingles.searchsorted(
            self.changes[mask]
        )
        matrix[indices] = self.signs[mask]
        return matrix

    def links_with(self, other: Family, similarity: JaccardThreshold) -> np.ndarray:
        """Return a boolean matrix of links between this family's members and those of ``other``.

        A self-comparison returns only the upper triangle, so each pair appears once.
        """
        pivot_overlap = np.count_nonzero(is_member(self.pivot, other.pivot))
        base_overlaps = pivot_overlap + other._gains_on(self.pivot)
        overlaps = base_overlaps + self._gains_on(other.pivot)[:, None]

        # Correct for shingles that appear in the deltas of both sides.
        is_same_family = self.nodes[0] == other.nodes[0]
        if is_same_family:
            distinct_changes, counts = np.unique(self.changes, return_counts=True)
            shared_changes = distinct_changes[counts > 1]
        else:
            shared_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(shared_changes), _CHANGES_PER_PRODUCT):
            chunk = shared_changes[start : start + _CHANGES_PER_PRODUCT]
            overlaps += (
                self._change_matrix(chunk) @ other._change_matrix(chunk).T
            ).astype(np.int64)

        links = other.sizes <= similarity.largest_partner(self.sizes[:, None], overlaps)
        return np.triu(links, 1) if is_same_family else links

    def joined_to(self, hub: Family, similarity: JaccardThreshold) -> np.ndarray:
        """Return a mask of the members within two hops of the hub's highest-degree member."""
        hub_links = hub.links_with(hub, similarity)
        hub_links = hub_links | hub_links.T | np.eye(len(hub_links), dtype=bool)
        neighborhood = hub_links[hub_links.sum(axis=1).argmax()]
        links = (
            hub_links
            if self.nodes[0] == hub.nodes[0]
            else self.links_with(hub, similarity)
        )
        return links[:, neighborhood].any(axis=1)

    def index_entries(
        self,
        common: np.ndarray,
        similarity: JaccardThreshold,
        mask: np.ndarray | bool = True,
    ) -> np.ndarray:
        """Build (shingle, family, size, reach) index entries for the members' prefix shingles.

        The position of two sets' first common shingle bounds their overlap, and therefore the size
        of a matching set. That upper bound is the entry's ``reach``. Each entry holds the minimum
        size and maximum reach over the members it represents.

        Args:
            common: The shingles shared with other families, by ascending frequency. Shingles unique
                to this family sort before these in every member and need no entry.
            mask: The members to index. Defaults to all.
        """
        order = common.argsort()
        in_pivot = is_member(common, self.pivot)
        is_common = is_member(self.changes, common[order])
        positions = order.take(common[order].searchsorted(self.changes), mode="clip")
        num_common = np.count_nonzero(in_pivot) + list_sums(
            self.signs * is_common, self.bounds
        )
        prefix_lengths = num_common - similarity.least_overlap(self.sizes) + 1
        sizes = np.full(len(common), self.sizes.max())
        reaches = np.zeros(len(common), np.int64)
        for member in np.flatnonzero((prefix_lengths > 0) & mask):
            change_slice = slice(*self.bounds[member : member + 2])
            in_member = in_pivot.copy()
            in_member[positions[change_slice][is_common[change_slice]]] ^= True
            prefix = np.flatnonzero(in_member)[: prefix_lengths[member]]
            size = self.sizes[member]
            max_overlap = num_common[member] - np.arange(len(prefix))
            sizes[prefix] = np.minimum(sizes[prefix], size)
            reaches[prefix] = np.maximum(
                reaches[prefix], similarity.largest_partner(size, max_overlap)
            )
        family_ids = np.full_like(common, self.nodes[0])
        return np.stack([common, family_ids, sizes, reaches])[:, reaches > 0]


def _split_list_array(column: pa.ListArray) -> list[np.ndarray]:
    values, offsets = unpack_list_array(column)
    return np.split(values, offsets[1:-1])


def _decode_families(column: pa.StructArray) -> Iterator[Family]:
    return map(Family, *(_split_list_array(column.field(name)) for name in LIST_FIELDS))


def _index_entries_to_batch(
    entries: np.ndarray, hub_id: int | None = None
) -> pa.RecordBatch:
    hub_ids = pa.repeat(pa.scalar(hub_id, pa.int64()), entries.shape[1])
    column_names = ["shingle", "family", "size", "reach", "hub"]
    return pa.record_batch([*np.ascontiguousarray(entries), hub_ids], column_names)


def index_families(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield inverted index entries from each family's ``members`` and ``common`` shingles."""
    for batch in batches:
        rows = zip(
            _decode_families(batch["members"]),
            _split_list_array(batch["common"]),
            strict=True,
        )
        yield _index_entries_to_batch(
            np.hstack(
                [family.index_entries(common, similarity) for family, common in rows]
            )
        )


def index_around_hubs(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield index entries, setting ``hub`` for the members connected to ``hub_members``."""
    for batch in batches:
        sides = _decode_families(batch["members"]), _decode_families(
            batch["hub_members"]
        )
        for family, hub, common in zip(
            *sides, _split_list_array(batch["common"]), strict=True
        ):
            is_connected = family.joined_to(hub, similarity)
            yield _index_entries_to_batch(
                family.index_entries(common, similarity, is_connected), hub.nodes[0]
            )
            yield _index_entries_to_batch(
                family.index_entries(common, similarity, ~is_connected)
            )


def compare_families(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Summarize the links between each row's two families, or within its single family."""

    def iter_comparisons() -> Iterator[tuple[Family, Family, list[Tile]]]:
        for batch in batches:
            for sides in zip(*map(_decode_families, batch.columns), strict=True):
                left = sides[0]
                right = sides[-1]
                all_members = slice(None)
                yield left, right, [
                    (all_members, all_members, left.links_with(right, similarity))
                ]

    return summarize_links(iter_comparisons())
