import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import decontamination, latent
from salesmart.llm.decontamination import LeakSearchConfig
from salesmart.session import create_small_dataframe
from tests.llm import corpus

BENCHMARK_DDL = "item_id long, text string, answer string"

# Use more items than latent dimensions so that the projection is lossy.
ITEMS = [corpus.words(15 + seed % 50, 10_000 + seed) for seed in range(600)]
LONG_ITEM = corpus.words(600, 1)
QUESTION = corpus.words(40, 2)
BENCHMARK = [
    *((item_id, " ".join(item), None) for item_id, item in enumerate(ITEMS)),
    (700, " ".join(LONG_ITEM), None),
    *[(701, " ".join(QUESTION), "forty two")] * 2,
    (702, None, None),
    (703, "", "x"),
    (704, "of the", None),
    (None, corpus.generate_text(30, 3), None),
]


def paraphrase(item, interval):
    """Replace one in every ``interval`` words with a placeholder."""
    return [f"other{i}" if i % interval == 1 else word for i, word in enumerate(item)]


def embed_passage(passage, seed, around=150):
    offset = random.Random(seed).randrange(around)
    return " ".join(
        [*corpus.words(offset, seed), *passage, *corpus.words(around - offset, -seed)]
    )


# Case name -> (document text, expected leaked item IDs).
CASES = {
    "shouted": (embed_passage([f"{word.upper()}!!" for word in ITEMS[3]], 50), {3}),
    "alone": (" ".join(ITEMS[0]), {0}),
    "two": (embed_passage([*ITEMS[4], "and", *ITEMS[5]], 51), {4, 5}),
    "deep in a long text": (embed_passage(ITEMS[6], 52, around=200_000), {6}),
    "amid one repeated word": (
        " ".join(["spam"] * 70 + ITEMS[50] + ["spam"] * 70),
        {50},
    ),
    "part of a long item": (embed_passage(LONG_ITEM[300:380], 53), {700}),
    "half reworded with the answer": (
        embed_passage([*paraphrase(QUESTION, 2), "Forty-two."], 54),
        {701},
    ),
    "half reworded without it": (embed_passage(paraphrase(QUESTION, 2), 55), set()),
    "the answer alone": (embed_passage(["forty", "two"], 56), set()),
    "the words in reverse": (embed_passage(ITEMS[40][::-1], 57), set()),
    "an item without id": (embed_passage(corpus.words(30, 3), 58), {None}),
    "too short to count": ("of the", set()),
    "null": (None, set()),
    "empty": ("", set()),
    "no words": ("?!", set()),
}
VERBATIM = {1000 + n: embed_passage(ITEMS[n], 1000 + n) for n in range(600)}
PARAPHRASED = {
    2000
    + n: embed_passage(
        corpus.apply_random_edits(paraphrase(ITEMS[n], 6), 2, n), 2000 + n
    )
    for n in range(600)
}
CLEAN = {3000 + n: corpus.generate_text(300, 3000 + n) for n in range(500)}
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())),
    *(VERBATIM | PARAPHRASED | CLEAN).items(),
    (None, VERBATIM[1001]),
    (1002, VERBATIM[1002]),
    (1003, "clean under the id of a leak"),
]


def common_subsequence(first, second):
    row = [0] * (len(second) + 1)
    for left in first:
        prev_row = row.copy()
        for j, right in enumerate(second, 1):
            row[j] = (
                prev_row[j - 1] + 1 if left == right else max(prev_row[j], row[j - 1])
            )
    return row[-1]


@pytest.fixture(scope="module")
def runs(spark):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    benchmark = create_small_dataframe(spark, BENCHMARK, BENCHMARK_DDL)
    report = decontamination.contamination_report
    block_config = LeakSearchConfig(block_bytes=100_000)
    return corpus.run_concurrently(
        leaks=lambda: decontamination.find_leaks(docs, benchmark).collect(),
        kept=lambda: decontamination.decontaminate(
            docs, benchmark, block_config
        ).collect(),
        no_benchmark=lambda: report(docs, benchmark.drop("answer").limit(0)).collect(),
        no_documents=lambda: report(docs.limit(0), benchmark.limit(5)).collect(),
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_leaks(runs, case):
    doc_id = list(CASES).index(case)
    assert {
        row.item_id for row in runs["leaks"].result() if row.doc_id == doc_id
    } == CASES[case][1]


def test_detects_all_verbatim_leaks_without_flagging_clean_documents(runs):
    detected = {(row.doc_id, row.item_id) for row in runs["leaks"].result()}
    assert {(doc_id, doc_id - 1000) for doc_id in VERBATIM} <= detected
    assert not {doc_id for doc_id, _ in detected} & set(CLEAN)


def test_paraphrase_recall_against_brute_force(runs):
    expected = {
        doc_id
        for (doc_id, text), item in zip(PARAPHRASED.items(), ITEMS, strict=True)
        if common_subsequence(item, text.split()) >= 0.7 * len(item)
    }
    detected = {row.doc_id for row in runs["leaks"].result()}
    assert len(expected) > 500 and len(detected & expected) / len(expected) >= 0.98


def test_multi_block_benchmark_removes_only_contaminated_rows(runs):
    clean_rows = runs["kept"].result()
    ids = [row.doc_id for row in clean_rows]
    assert set(CLEAN) <= set(ids) and None not in ids
    assert [(row.doc_id, row.text) for row in clean_rows if row.doc_id in VERBATIM] == [
        ROWS[-1]
    ]
    corpus.assert_conflicting_columns_preserved(clean_rows)


def test_scan_budget_changes_scan_count_but_not_results(spark):
    docs = corpus.create_documents_df(spark, list(PARAPHRASED.items())[:60])
    benchmark = create_small_dataframe(spark, BENCHMARK[:50], BENCHMARK_DDL)

    def run_search(**overrides):
        leaks = decontamination.find_leaks(
            docs, benchmark, LeakSearchConfig(block_bytes=8000, **overrides)
        )
        scan_dirs = {Path(file).parent for file in leaks.inputFiles()}
        return len(scan_dirs), sorted(leaks["doc_id", "item_id", "overlap"].collect())

    futures = corpus.run_concurrently(
        shared=run_search, apart=lambda: run_search(scan_bytes=1)
    )
    scan_count, leaks = futures["shared"].result()
    assert scan_count == 1 and futures["apart"].result() == (2, leaks)
    assert len(leaks) >= 45 and all(
        leak.doc_id == 2000 + leak.item_id for leak in leaks
    )


def test_long_text_projection_uses_bounded_memory(spark):
    docs = corpus.create_documents_df(spark, CLEAN.items())
    benchmark = create_small_dataframe(spark, BENCHMARK[:300], BENCHMARK_DDL)
    (index,) = decontamination.iter_benchmark_indexes(
        docs, benchmark, LeakSearchConfig()
    )
    passages = latent.Passages(pa.array([" ".join([*CLEAN.values()] * 7 + ITEMS[6])]))
    tracemalloc.start()
    _, leaks = index.leaks_in(passages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert leaks.field("item_id").to_pylist() == [6]
    assert peak_bytes < len(passages) * LeakSearchConfig().rank * 4 / 2


def test_report_handles_empty_inputs(runs):
    assert runs["no_documents"].result() == []
    report = runs["no_benchmark"].result()
    assert len(report) == len(ROWS) and not any(
        row.contaminated or row.n_items for row in report
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    excerpts = rng.integers(0, 9, (40, 64))
    regions = rng.integers(0, 12, (40, 90))
    actual = decontamination.common_subsequence_lengths(
        regions[:, :, None] == excerpts[:, None, :]
    )
    assert actual.tolist() == list(
        map(common_subsequence, excerpts.tolist(), regions.tolist())
    )


def test_randomized_svd_matches_exact_svd_on_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 60))
    rows = [(list(range(60)), values) for values in matrix.tolist()]
    df = create_small_dataframe(
        spark, rows, "columns array<int>, values array<float>"
    ).coalesce(3)
    values, vectors = latent.randomized_svd(df, 60, 5)
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:5], rel=1e-4)
    assert np.abs((vectors.T * exact_vectors[:5]).sum(axis=1)) == pytest.approx(
        1, abs=1e-3
    )
