import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import quality
from salesmart.session import create_small_dataframe
from tests.llm import corpus

LABEL_DDL = "doc_id long, quality int"

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join([words[0]] * len(words)),
    lambda words: "!! ".join(words).upper(),
)


def is_good(doc_id):
    return doc_id % 5 != 0


def make_document_text(doc_id):
    words = corpus.words(30 + doc_id % 200, doc_id)
    return (
        " ".join(words).capitalize() + "."
        if is_good(doc_id)
        else TEXT_CORRUPTIONS[doc_id % 4](words)
    )


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(600)]
ODD_ROWS = [
    (600, None),
    (601, ""),
    (602, " \n"),
    (None, make_document_text(1)),
    ROWS[301],
    ROWS[301],
]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, ROWS + ODD_ROWS)
    )


@pytest.fixture(scope="module")
def measured(docs):
    return quality.extract_document_features(docs)


@pytest.fixture(scope="module")
def classifier(spark, measured):
    """Train a classifier on balanced labels, although only 20% of the corpus is low quality."""
    labels = [(doc_id, int(is_good(doc_id))) for doc_id in range(300) if doc_id % 5 < 2]
    labels += [
        (2, None),
        (3, 7),
        (None, 1),
        (9999, 0),
        (4, 0),
        (4, 1),
        (600, 1),
        labels[0],
    ]
    return quality.train_classifier(
        measured, create_small_dataframe(spark, labels, LABEL_DDL)
    )


def test_filters_held_out_documents_by_quality(docs, classifier):
    retained_rows = classifier.keep_good(docs).collect()
    retained_ids = [row.doc_id for row in retained_rows]
    assert (
        np.mean(
            [(doc_id in retained_ids) == is_good(doc_id) for doc_id in range(300, 600)]
        )
        >= 0.99
    )
    assert (
        retained_ids.count(301) == 3
        and None in retained_ids
        and not {600, 601, 602} & set(retained_ids)
    )
    corpus.assert_conflicting_columns_preserved(retained_rows)


def test_scores_are_between_0_and_1(measured, classifier):
    scores = dict(
        measured.select("doc_id", classifier.score(F.col("features"))).collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[600] == scores[601] == 0 and scores[None] == scores[1]


def test_rejects_long_document_with_corrupted_suffix(spark, classifier):
    corrupted_text = f"{corpus.generate_text(20_000, 0)} {TEXT_CORRUPTIONS[0](corpus.words(150_000, 1))}"
    assert (
        classifier.keep_good(
            corpus.create_documents_df(spark, [(1, corrupted_text)])
        ).count()
        == 0
    )


@pytest.mark.parametrize("share", [0, 0.1, 0.5, 1])
def test_threshold_is_exact_quantile(measured, classifier, share):
    distinct_df = measured.where("doc_id < 600").distinct()
    threshold = quality.score_quantile(distinct_df, classifier.ranker, share)
    below_threshold_df = distinct_df.where(
        classifier.ranker.strength(F.col("features")) < threshold
    )
    assert below_threshold_df.count() == 600 * share


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality._minimize_logistic_loss(
        differences * np.where(first_wins, 1, -1)[:, None]
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_preference_pairs_rank_good_over_bad_and_scale_linearly(spark):
    labels_df = spark.range(3000).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    )
    pairs = quality.build_preference_pairs(labels_df).collect()
    assert 1000 < len(pairs) <= quality.PAIRING_ROUNDS * 1000
    assert all(winner % 3 > 0 and loser % 3 == 0 for winner, loser in pairs)


def test_short_text_features_are_independent_of_adjacent_rows():
    (features,) = quality._compute_features(
        pa.array(["go", "Go go go go,\n7 #", "#"])
    ).to_pylist()[1:2]
    expected = {
        "length": 1 - 1 / (1 + math.log(7) / 4),
        "word_length": 11 / 6 / 20,
        "line_breaks": 1 / 6,
        **dict.fromkeys(("capitals", "digits", "punctuation", "symbols"), 1 / 21),
        "short_words": 4 / 6,
        **dict.fromkeys(("letterless_words", "repeated_words", "doubled_words"), 2 / 6),
        "repeated_triples": 0,
    }
    assert features == pytest.approx(expected)


def test_single_class_training_keeps_all_non_blank_documents(spark, docs, measured):
    single_class_model = quality.train_classifier(
        measured, create_small_dataframe(spark, [(0, 0)], LABEL_DDL)
    )
    assert single_class_model.keep_good(docs).count() == len(ROWS) + 3


def test_handles_empty_corpus(spark):
    empty_df = corpus.create_documents_df(spark, [])
    labels_df = create_small_dataframe(spark, [(0, 0), (1, 1)], LABEL_DDL)
    model = quality.train_classifier(
        quality.extract_document_features(empty_df), labels_df
    )
    assert model.keep_good(empty_df).collect() == []
