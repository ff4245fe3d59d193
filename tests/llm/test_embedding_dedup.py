import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salesmart.llm import embedding_dedup
from salesmart.llm.arrays import matrix_to_list_array, struct_array
from salesmart.llm.embedding_dedup import find_near_duplicate_vectors
from salesmart.session import create_small_dataframe
from tests.llm import corpus
from tests.support import NO_BROADCAST, assert_rows_equal, settings

DDL = "vec_id long, embedding array<double>, label int"


def make_edge_case_rows():
    """Build a sparse ring, a dense cluster, exact duplicates and invalid or unmatchable vectors."""
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * math.pi, 150)
    ring = np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(0, 0.08, (150, 4))]
    )
    cluster = np.array([0, 0, 1, 0, 0, 0]) + rng.normal(0, 0.06, (150, 6))
    rows = [
        (vector, i % 3 // 2)
        for i, vector in enumerate([*ring.tolist(), *cluster.tolist()])
    ]
    unit = [0.0, 0.0, 1.0, 0.0, 0.0, 0.0]
    rows += [(unit, 0)] * 40 + [
        ([scale * x for x in unit], 0) for scale in (1e-200, 3.0, 1e200)
    ]
    malformed = [
        None,
        [],
        [0.0] * 6,
        unit[:3],
        *([*unit[:5], x] for x in (None, math.nan, -math.inf)),
    ]
    rows += [(vector, 0) for vector in malformed] * 2 + [(unit, None)] * 2
    rows = [(900 - 2 * i, *row) for i, row in enumerate(rows)]
    return rows + [rows[0], (None, unit, 0), (None, unit, 7)]


ROWS = make_edge_case_rows()


def brute_force_dedup(rows, threshold, by_label):
    valid_vectors = [
        (i, np.array(vector) / math.hypot(*vector), label if by_label else 0)
        for i, (_, vector, label) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (i, j)
        for (i, left, left_label), (j, right, right_label) in combinations(
            valid_vectors, 2
        )
        if left_label is not None
        and (left_label, len(left)) == (right_label, len(right))
        if left @ right >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    roots = corpus.min_component_ids(ids, edges)
    return [(ids[i], degrees[i], root, root == ids[i]) for i, root in enumerate(roots)]


@pytest.fixture(scope="module")
def runs(spark):
    vectors = corpus.with_conflicting_columns(create_small_dataframe(spark, ROWS, DDL))
    with settings(spark, NO_BROADCAST):
        return corpus.run_concurrently(
            small_blocks=lambda: find_near_duplicate_vectors(
                vectors, 0.98, "label", 3, 9
            ).collect(),
            unlabelled=lambda: find_near_duplicate_vectors(vectors, 0.95).collect(),
            finer=lambda: find_near_duplicate_vectors(
                vectors, 0.98, "label", 3, 9, 0.12
            ).collect(),
            empty=lambda: find_near_duplicate_vectors(
                vectors.limit(0), within="label"
            ).collect(),
        )


def test_multi_block_multi_level_search_matches_brute_force(runs):
    assert_rows_equal(
        runs["small_blocks"].result(), brute_force_dedup(ROWS, 0.98, by_label=True)
    )


def test_recursion_within_block_matches_brute_force(runs):
    assert_rows_equal(
        runs["unlabelled"].result(), brute_force_dedup(ROWS, 0.95, by_label=False)
    )


def test_finer_grid_has_high_recall_and_no_extra_edges(runs):
    expected = {
        row[0]: row[1] for row in brute_force_dedup(ROWS, 0.98, by_label=True) if row[0]
    }
    actual = {row.vec_id: row.n_links for row in runs["finer"].result() if row.vec_id}
    assert all(actual[vec_id] <= degree for vec_id, degree in expected.items())
    assert sum(actual.values()) >= 0.95 * sum(expected.values())


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"].result() == []


def test_candidate_pairs_exclude_distant_blocks(spark):
    boxes = [
        (0, block_id, [block_id * 0.25], [block_id * 0.25 + 0.24])
        for block_id in range(40)
    ]
    ddl = "space long, number long, low array<double>, high array<double>"
    blocks = create_small_dataframe(spark, boxes, ddl)
    grid = embedding_dedup._Grid(np.ones((1, 1)), epsilon=0.2, cell_width=0.2)
    pairs = embedding_dedup._find_candidate_block_pairs(
        blocks, len(boxes), grid
    ).select("left", "right")
    assert_rows_equal(pairs, [(a, b) for a in range(40) for b in (a, a + 1) if b < 40])


@pytest.mark.parametrize("margin", [-1e-12, 1e-12])
def test_uses_double_precision_near_threshold(margin):
    def make_block(node, vector):
        members = struct_array(
            node=[node], copies=[1], vector=matrix_to_list_array(vector[None])
        )
        return embedding_dedup._VectorBlock(members, grid)

    grid = embedding_dedup._Grid(np.eye(768, 4), epsilon=0.21, cell_width=0.21)
    rng = np.random.default_rng(0)
    cosine = 0.98 + margin
    for _ in range(50):
        left, orthogonal = np.linalg.qr(rng.normal(size=(768, 2))).Q.T
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        tiles = embedding_dedup._find_links(
            make_block(0, left), make_block(1, right), grid, 0.98
        )
        assert any(adjacency.any() for _, _, adjacency in tiles) == (margin > 0)
