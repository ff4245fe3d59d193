import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import families, frames, jaccard
from salesmart.llm.shingles import JaccardThreshold
from tests.llm import corpus
from tests.llm.test_text import reference_shingles
from tests.support import NO_BROADCAST, assert_rows_equal, settings


def make_edge_case_rows():
    """Build exact and borderline duplicates, chained edits, shared passages and degenerate rows."""
    rng = random.Random(0)
    base = corpus.words(120, 0)
    long_doc = corpus.words(150_000, 1)
    texts = [
        " ".join(corpus.apply_random_edits(base, seed % 7, seed)) for seed in range(90)
    ]
    revision = corpus.words(100, 2)
    for seed in range(60):
        texts.append(" ".join(revision := corpus.apply_random_edits(revision, 1, seed)))
    passages = [corpus.generate_text(size, size) for size in (5, 12, 30, 60)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(40)]
    texts += [
        f"{passages[3]} {corpus.generate_text(seed, seed + 100)}"
        for seed in range(1, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    texts += [" ".join(long_doc), " ".join(corpus.apply_random_edits(long_doc, 50, 3))]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\n",
        "one two",
        "Été",
        "été",
        "a\u00a0b",
    ]
    rows = [(1000 - 3 * i, text) for i, text in enumerate(texts)]
    return rows + [
        rows[89],
        rows[89],
        (None, texts[7]),
        (None, "only mine"),
        (1000, "same id"),
    ]


ROWS = make_edge_case_rows()


def brute_force_similar_pairs(texts, shingle_size, threshold):
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    return shingle_sets, [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        if overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_clusters(rows, shingle_size, threshold):
    ids, texts = zip(*rows, strict=True)
    shingle_sets, edges = brute_force_similar_pairs(texts, shingle_size, threshold)
    degrees = Counter(node for edge in edges for node in edge)
    roots = corpus.min_component_ids(ids, edges)
    return [
        (ids[i], len(shingle_sets[i]), roots[i], degrees[i]) for i in range(len(rows))
    ]


@pytest.fixture(scope="module")
def runs(spark):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    with settings(spark, NO_BROADCAST), pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
        return corpus.run_concurrently(
            strict=lambda: jaccard.find_jaccard_groups(docs, 4, 0.85).collect(),
            loose=lambda: jaccard.find_jaccard_groups(docs, 3, 0.4).collect(),
            kept=lambda: jaccard.drop_near_duplicates(docs).collect(),
            empty=lambda: jaccard.find_jaccard_groups(docs.limit(0)).collect(),
        )


def test_clusters_and_edge_counts_match_brute_force(runs):
    assert_rows_equal(
        runs["strict"].result(), brute_force_clusters(ROWS, 4, Fraction(85, 100))
    )


def test_threshold_below_family_similarity_finds_all_edges(runs):
    assert_rows_equal(
        runs["loose"].result(), brute_force_clusters(ROWS, 3, Fraction(2, 5))
    )


def test_deduplication_keeps_one_row_per_cluster(runs):
    _, edges = brute_force_similar_pairs([text for _, text in ROWS], 5, Fraction(4, 5))
    sort_keys = [(doc_id is None, doc_id or 0, i) for i, (doc_id, _) in enumerate(ROWS)]
    expected = [ROWS[key[2]] for key in set(corpus.min_component_ids(sort_keys, edges))]
    deduplicated = runs["kept"].result()
    assert_rows_equal([(row.doc_id, row.text) for row in deduplicated], expected)
    corpus.assert_conflicting_columns_preserved(deduplicated)


def test_large_cluster_limits_candidate_pairs_without_missing_members(
    spark, monkeypatch
):
    def family_pairs_spy(indexed, *args):
        pairs = family_pairs(indexed, *args)
        counts.extend([indexed.count(), pairs.count()])
        return pairs

    family_pairs = jaccard._family_pairs
    counts = []
    base = corpus.words(150, 9)
    monkeypatch.setattr(jaccard, "_family_pairs", family_pairs_spy)
    monkeypatch.setattr(jaccard, "CROWDED_LIST", 3)
    monkeypatch.setattr(families, "MAX_MEMBERS", 4)
    variants = [
        corpus.apply_random_edits(base, 1 + seed % 2 + 3 * (seed % 40 == 0), seed)
        for seed in range(700)
    ]
    rows = [
        (2000 + i, " ".join(words)) for i, words in enumerate([*variants, base])
    ] + ROWS[:299]
    actual = jaccard.find_jaccard_groups(
        corpus.create_documents_df(spark, rows), 4, 0.85, count_links=False
    )
    assert_rows_equal(
        actual, [row[:3] for row in brute_force_clusters(rows, 4, Fraction(85, 100))]
    )
    family_count, pair_count = counts
    assert family_count > 150 and pair_count < 4 * family_count


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"].result() == []


def test_threshold_is_inclusive():
    similarity = JaccardThreshold(4, Fraction(85, 100))
    assert similarity.largest_partner(np.array([18]), np.array([17])).tolist() == [19]
    assert similarity.least_overlap(np.array([20, 21])).tolist() == [17, 18]


def test_splitting_oversized_family_preserves_edges(monkeypatch):
    monkeypatch.setattr(families, "MAX_MEMBERS", 16)
    base = corpus.words(150, 5)
    texts = sorted(
        {
            " ".join(corpus.apply_random_edits(base, 1 + seed % 5, seed))
            for seed in range(70)
        }
    )
    batch = pa.record_batch({"text": texts, "copies": [1] * len(texts)})
    similarity = JaccardThreshold(4, Fraction(85, 100))
    rows = pa.Table.from_batches(
        families.form_families(iter([batch]), similarity)
    ).to_pylist()
    splits = [
        families.Family(*(np.array(row[name]) for name in families.LIST_FIELDS))
        for row in rows
    ]
    assert len(splits) > 3 and max(len(family.nodes) for family in splits) == 16
    adjacency = np.block(
        [[left.links_with(right, similarity) for right in splits] for left in splits]
    )
    actual = [tuple(pair) for pair in np.argwhere(np.triu(adjacency)).tolist()]
    assert actual == brute_force_similar_pairs(texts, 4, similarity.threshold)[1]


@pytest.mark.parametrize(("words", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, words, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_jaccard_groups(
            corpus.create_documents_df(spark, []), words, threshold
        )
