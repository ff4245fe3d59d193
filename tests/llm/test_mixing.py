import math
from collections import Counter

import pytest

from salesmart.llm import mixing
from salesmart.session import create_small_dataframe
from tests.llm import corpus
from tests.support import NO_BROADCAST, assert_rows_equal, settings

ROWS = [(n, "the same five words here", None, "big") for n in range(4000)]
ROWS += [(4000 + n, corpus.generate_text(5, n), None, None) for n in range(2000)]
ROWS += [
    (6000, "w " * 300_000, None, "Long"),
    (None, "a\tb\x0bc\u00a0d\n", None, "tiny"),
]
ROWS += [
    (6001, None, None, "void"),
    (6002, "", None, "void"),
    *[(6003, "twice", None, "tiny")] * 2,
]


def plan_source_targets(spark, sizes, weights, **limits):
    sizes = create_small_dataframe(
        spark, sizes.items(), "source string, source_size long"
    )
    weights = create_small_dataframe(spark, weights, "source string, weight double")
    return dict(
        mixing.plan_mix(sizes, weights, **limits).select("source", "target").collect()
    )


def test_computes_source_sizes_and_assigns_weights_in_code_point_order(spark):
    sizes = mixing.source_sizes(corpus.create_documents_df(spark, ROWS))
    expected = [
        ("Long", 300_000),
        ("big", 20_000),
        ("tiny", 5),
        ("void", 0),
        (None, 10_000),
    ]
    assert_rows_equal(sizes, expected)
    weights = [(source, float(i % 3 + 1)) for i, (source, _) in enumerate(expected)]
    assert_rows_equal(mixing.cyclic_weights(sizes, (1, 2, 3)), weights)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 890, None: 0, "unweighted": 0}
    targets = plan_source_targets(
        spark, sizes, [("a", 1.0), ("b", 1.0), ("c", 0.5), ("c", 0.5), (None, 1.0)]
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 670, None: 0, "unweighted": 0}
    )


def test_total_above_capacity_caps_every_weighted_source(spark):
    weights = [("a", 1.0), ("b", 9.0), ("c", None), ("d", -1.0)]
    targets = plan_source_targets(
        spark, dict.fromkeys("abcd", 10), weights, total_words=1e6, max_repeats=2
    )
    assert targets == pytest.approx({"a": 20, "b": 20, "c": 0, "d": 0})


def test_samples_documents_at_source_rate(spark):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, ROWS))
    docs = docs.selectExpr("*", "'own' AS rate")
    rates = {"big": 0.3, None: 2.5, "Long": 1.0, "tiny": 3.0}
    plan = create_small_dataframe(spark, rates.items(), "source string, rate double")
    with settings(spark, NO_BROADCAST):
        mixed_df = mixing.mix(docs, plan)
        rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and {row.rate for row in rows} == {"own"}
    corpus.assert_conflicting_columns_preserved(rows)
    doc_counts = Counter(row.doc_id for row in rows)
    source_counts = Counter(row.source for row in rows)
    assert {doc_counts[n] for n in range(4000)} == {0, 1}
    assert {doc_counts[n] for n in range(4000, 6000)} == {2, 3}
    assert source_counts["big"] == pytest.approx(1200, abs=4 * math.sqrt(4000 * 0.21))
    assert source_counts[None] == pytest.approx(5000, abs=4 * math.sqrt(2000 * 0.25))
    assert (source_counts["Long"], source_counts["tiny"], source_counts["void"]) == (
        1,
        9,
        0,
    )

    def count_sampled_ids(df, seed):
        return Counter(
            row[0] for row in mixing.mix(df, plan, seed).select("doc_id").collect()
        )

    assert (
        count_sampled_ids(docs.repartition(5), 0)
        == doc_counts
        != count_sampled_ids(docs, 1)
    )


def test_empty_input_returns_no_rows(spark):
    docs = corpus.create_documents_df(spark, [])
    sizes = mixing.source_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, [1]))
    assert mixing.mix(docs, plan).collect() == []
