import numpy as np
import pytest

from salesmart.llm import language
from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.viterbi import decode_spans
from tests.llm import corpus

# Synthetic languages: two in Latin script, two in Cyrillic and one with combining vowel signs.
SYLLABLES = {
    "aa": "ba be ka ki la lo ma tu",
    "bb": "sch ein ung ba ki öl ter zu",
    "cc": "ба ве ги до жу ка ло",
    "dd": "ї є щи ба ка ґа ню",
    "ee": "कि मा ने रु सो",
}


def generate_language_text(lang, count, seed):
    syllables = SYLLABLES[lang].split()
    return corpus.generate_text(
        count, seed, syllables=syllables, function_words=syllables[:3]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [(n, generate_language_text("aa", 80, n), "aa") for n in range(30, 300)]
    rows += [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, generate_language_text("bb", 500, 0), None),
    ]
    return language.train_language_model(corpus.create_documents_df(spark, rows))


def predict_languages(spark, model, texts):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, list(enumerate(texts)))
    )
    rows = language.identify_languages(
        docs.selectExpr("*", "'x' AS score"), model
    ).collect()
    corpus.assert_conflicting_columns_preserved(rows)
    return sorted(rows, key=lambda row: row.doc_id)


def test_held_out_accuracy(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    texts = [
        generate_language_text(lang, 6, 1000 + n).upper()
        for n, lang in enumerate(labels)
    ]
    rows = predict_languages(spark, model, texts)
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(rows, labels, strict=True)])
        >= 0.99
    )
    assert all(0 < row.score <= 1 for row in rows)


def test_detects_language_spans_and_ignores_isolated_foreign_word(spark, model):
    segments = [
        (
            "aa",
            f"{generate_language_text('aa', 40, 1)} scheinung {generate_language_text('aa', 40, 2)} lolatu",
        )
    ]
    segments += [("bb", f"zuterung {generate_language_text('bb', 20, 3)}")]
    segments += [("cc", generate_language_text("cc", 10, 4)), ("aa", "malolatu")]
    text = "😀 " + " — 12 ".join(segment for _, segment in segments)
    (row,) = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_handles_edge_case_texts(spark, model):
    late_switch = f"{generate_language_text('aa', 50_000, 1)} {generate_language_text('bb', 150_000, 2)}"
    rows = predict_languages(
        spark, model, [None, "", "12 ?! ² \u0301", "漢字", "xqj", late_switch]
    )
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert rows[3].lang_pred in SYLLABLES and rows[3].score < 0.5
    assert (rows[4].lang_pred, rows[4].score) == ("aa", pytest.approx(0.5))
    assert (rows[5].lang_pred, [span.lang for span in rows[5].spans]) == (
        "bb",
        ["aa", "bb"],
    )


def test_batch_without_letters_is_undetermined(spark, model):
    assert predict_languages(spark, model, [None])[0].lang_pred == "und"


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = corpus.create_documents_df(spark, [])
    model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, model).collect() == []
    (row,) = predict_languages(spark, model, ["some words"])
    assert (row.lang_pred, row.score) == ("und", 0.0)


@pytest.mark.parametrize(("spread", "penalty"), [(30, 25), (2, 200), (1, 5)])
def test_vectorized_viterbi_matches_sequential_path_score(spread, penalty):
    offsets = lengths_to_offsets([0, 1, 700, 0, 63, 64, 300, 0])
    scores = -np.random.default_rng(spread).integers(
        0, spread, (offsets[-1], 3), np.int32
    )
    span_offsets, labels = decode_spans(scores, offsets, penalty)
    path = labels.repeat(np.diff(span_offsets))
    assert set(offsets) <= set(span_offsets)
    for start, end in zip(offsets, offsets[1:], strict=False):
        best_scores = np.zeros(3)
        for row in scores[start:end]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        switch_count = np.count_nonzero(np.diff(path[start:end]))
        emission_score = scores[np.arange(start, end), path[start:end]].sum()
        assert emission_score - penalty * switch_count == best_scores.max()
