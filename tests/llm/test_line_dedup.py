import random
from itertools import accumulate, groupby
from os.path import commonprefix

import pytest

from salesmart.llm.line_dedup import remove_repeated_runs
from salesmart.llm.suffix_array import suffix_array
from salesmart.session import create_small_dataframe
from tests.llm import corpus
from tests.support import NO_BROADCAST, assert_rows_equal, settings

MIN_CHARS = 12


def make_edge_case_rows():
    rng = random.Random(0)
    shared_lines = ["", "a", "bb", "ccc", "dddd", "é😀", "a long line of boilerplate"]
    texts = [
        "\n".join(
            rng.choice(shared_lines) if rng.random() < 0.85 else f"own {doc_index} {i}"
            for i in range(rng.randint(1, 14))
        )
        for doc_index in range(120)
    ]
    texts += texts[3:8] + ["echo echo\n" * 14, None, "", "\n", "x" * 1_000_000]
    texts.append(
        "\n".join(f"line {i}" if i % 1000 else shared_lines[-1] for i in range(20_000))
    )
    rows = [(500 - 2 * i, text) for i, text in enumerate(texts)]
    return rows + [rows[10], (None, texts[20]), (500, "same id, other text")]


ROWS = make_edge_case_rows()
SEQUENCES = [random.Random(n).choices("ab", k=n % 15 + 1) for n in range(40)] + [
    ["a"] * 15
]


def brute_force_dedup(rows, min_chars):
    """Remove repeats by extending each minimal ``min_chars`` run against its first occurrence."""
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    first_seen, results = {}, {}
    for doc_id, text in sorted_rows:
        lines, removed = [] if text is None else text.split("\n"), set()
        for i in range(len(lines)):
            sizes = accumulate(len(line) + 1 for line in lines[i : i + min_chars])
            min_lines = next(
                (n for n, size in enumerate(sizes, 1) if size >= min_chars), None
            )
            if min_lines:
                source, start = first_seen.setdefault(
                    tuple(lines[i : i + min_lines]), (lines, i)
                )
                if source is not lines or start != i:
                    removed.update(
                        range(i, i + len(commonprefix([source[start:], lines[i:]])))
                    )
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        gaps = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        removed_runs = [(gap[0], len(gap)) for gap in gaps]
        results[doc_id, text] = (
            doc_id,
            text and cleaned_text,
            removed_runs,
            len(removed),
        )
    return [results[row] for row in rows]


def build_suffix_array(spark):
    stops = accumulate(map(len, SEQUENCES))
    symbols = [
        (symbol, stop)
        for seq, stop in zip(SEQUENCES, stops, strict=True)
        for symbol in seq
    ]
    rows = [(position, *symbol) for position, symbol in enumerate(symbols)]
    df = create_small_dataframe(spark, rows, "position long, symbol string, stop long")
    return symbols, suffix_array(df, len(rows)).collect()


@pytest.fixture(scope="module")
def runs(spark):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    with settings(spark, NO_BROADCAST):
        return corpus.run_concurrently(
            cleaned=lambda: remove_repeated_runs(docs, MIN_CHARS).collect(),
            empty=lambda: remove_repeated_runs(docs.limit(0)).collect(),
            suffixes=lambda: build_suffix_array(spark),
        )


def test_suffix_array_and_lcp_match_naive_sort(runs):
    symbols, actual = runs["suffixes"].result()
    alphabet = list(dict.fromkeys(symbol for symbol, _ in symbols))
    suffixes = [
        [alphabet.index(symbol) for symbol, _ in symbols[i:stop]]
        for i, (_, stop) in enumerate(symbols)
    ]
    order = sorted(range(len(symbols)), key=suffixes.__getitem__)
    expected = [(order[0], 0, None, 0)] + [
        (
            i,
            rank,
            order[rank - 1],
            len(commonprefix([suffixes[i], suffixes[order[rank - 1]]])),
        )
        for rank, i in enumerate(order[1:], 1)
    ]
    assert_rows_equal(actual, expected)


def test_removed_runs_match_brute_force(runs):
    cleaned = runs["cleaned"].result()
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed_runs)), r.n_removed)
        for r in cleaned
    ]
    assert_rows_equal(actual, brute_force_dedup(ROWS, MIN_CHARS))
    corpus.assert_conflicting_columns_preserved(cleaned)


def test_preserves_every_distinct_line(runs):
    def get_distinct_lines(texts):
        return {line for text in texts if text for line in text.split("\n")}

    assert get_distinct_lines(
        row.text for row in runs["cleaned"].result()
    ) == get_distinct_lines(t for _, t in ROWS)


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"].result() == []
