"""Language identification for texts that may mix languages.

A word is a run of letters in one script, and only languages seen in that script are candidates for
it. A naive Bayes model scores the candidates on the word and its byte trigrams. Viterbi decoding
then finds the highest-scoring label sequence with a penalty for each language switch, so an
isolated foreign word takes its neighbours' label while a quoted passage gets its own span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import unique_column_name
from salesmart.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_sums,
    hash_multipliers,
    owners,
    struct_array,
)
from salesmart.llm.text import (
    TextBuffer,
    WordOffsets,
    is_combining_mark,
    lower_case,
    iter_slices,
    make_text_udf,
    hash_words,
)
from salesmart.llm.viterbi import decode_spans

UNDETERMINED = "und"

# The model stores one weight per language and hashed feature, so these limits bound its size.
FEATURE_BITS = 17
MAX_LANGUAGES = 256

SMOOTHING = 0.1
MIN_SCRIPT_SHARE = 0.02

# In nats. A single word can never outweigh the penalty for switching language and back.
SWITCH_PENALTY = 20.0
MAX_WORD_EVIDENCE = 12.0

_POINTS_PER_NAT = 16
_EXCLUDED_SCORE = -(1 << 24)

# The first code point of each range of Unicode blocks, and the script of its letters.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "Other"),
    (0x0750, "Arabic"),
    (0x0780, "Other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3130, "Hangul"),
    (0x3190, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = ("none", *dict.fromkeys(name for _, name in SCRIPT_RANGES))
_MARK_SCRIPT_ID = len(SCRIPTS)

# Each language's count vector holds its feature counts, followed by its word count per script.
_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_COUNTERS = _NUM_FEATURES + len(SCRIPTS)


def _get_script_id(character: str) -> int:
    if not character.isalpha():
        return _MARK_SCRIPT_ID if is_combining_mark(character) else 0
    range_index = (
        bisect_right(SCRIPT_RANGES, ord(character), key=lambda entry: entry[0]) - 1
    )
    return SCRIPTS.index(SCRIPT_RANGES[range_index][1])


def _normalize_letter(character: str) -> str:
    return (
        lower_case(character)
        if character.isalpha() or is_combining_mark(character)
        else " "
    )


class _WordFeatures:
    """The offsets, script and hashed features of each word in a batch of texts."""

    def __init__(self, texts: TextBuffer) -> None:
        scripts = texts.spelled(lambda character: chr(_get_script_id(character)))
        if (is_mark := scripts == _MARK_SCRIPT_ID).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
            ]
        bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_runs = np.flatnonzero(scripts[bounds])
        starts = bounds[word_runs]
        self.words = WordOffsets(
            starts, bounds[word_runs + 1], starts.searchsorted(texts.starts)
        )
        self.scripts = scripts[starts].astype(np.intp)
        self.lengths = self.words.ends - starts
        letters = texts.spelled(_normalize_letter)
        self.whole_words = self._bucket(hash_words(letters, self.words))

        # One trigram centred on each byte of a word, padded with spaces at word boundaries.
        byte_windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=1)
        trigrams = (byte_windows << 8)[scripts[1:-2] != 0]
        self.trigrams = self._bucket(trigrams * hash_multipliers(1).astype(np.uint32))
        self.first_trigrams = lengths_to_offsets(self.lengths)[:-1]

    @staticmethod
    def _bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (8 * hashes.itemsize - FEATURE_BITS)).astype(np.intp)

    def add_to(self, counts: np.ndarray) -> None:
        for indices in (self.trigrams, self.whole_words, self.scripts + _NUM_FEATURES):
            np.add.at(counts, indices, 1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        trigram_scores = np.add.reduceat(
            log_probs.take(self.trigrams), self.first_trigrams
        )
        return trigram_scores + log_probs.take(self.whole_words)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained naive Bayes language classifier, with languages sorted in code point order.

    Attributes:
        log_shares: Smoothed log probabilities, indexed by language and feature.
        candidates: Mask of each script's candidate languages, indexed by script and language.
    """

    languages: tuple[str, ...]
    log_shares: np.ndarray
    candidates: np.ndarray

    def _word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Return quantized scores per word and language, relative to the word's best candidate."""
        allowed = self.candidates.T.take(features.scripts, axis=1)
        scores = np.full(allowed.shape, -np.inf, np.float32)
        for language in np.flatnonzero(allowed.any(axis=1)):
            log_likelihoods = features.log_likelihoods(self.log_shares[language])
            scores[language] = np.where(allowed[language], log_likelihoods, -np.inf)
        is_unknown = ~allowed.any(axis=0)
        scores[:, is_unknown], allowed[:, is_unknown] = 0, True
        log_ratios = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
        return (
            np.where(allowed, np.rint(log_ratios * _POINTS_PER_NAT), _EXCLUDED_SCORE)
            .astype(np.int32)
            .T
        )

    def label(self, column: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Predict the primary language, its score and the language spans of each text."""
        texts = TextBuffer(column)
        features = _WordFeatures(texts)
        words = features.words
        scores = self._word_scores(features)
        penalty = max(1, round(switch_penalty * _POINTS_PER_NAT))
        span_bounds, labels = decode_spans(scores, words.bounds, penalty)
        text_span_offsets = span_bounds.searchsorted(words.bounds)
        text_ids = owners(np.diff(text_span_offsets))

        letter_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letter_counts, (text_ids, labels), list_sums(features.lengths, span_bounds)
        )
        primary = letter_counts.argmax(axis=1)
        span_logits = list_sums(scores / _POINTS_PER_NAT, span_bounds)
        logits = list_sums(
            span_logits * (labels == primary[text_ids])[:, None], text_span_offsets
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(texts)), primary] / odds.sum(axis=1)
        coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

        language_codes = pa.array([*self.languages, UNDETERMINED])
        text_starts = texts.characters_before(texts.starts[text_ids])
        spans = struct_array(
            start=texts.characters_before(words.starts[span_bounds[:-1]]) - text_starts,
            end=texts.characters_before(words.ends[span_bounds[1:] - 1]) - text_starts,
            lang=language_codes.take(labels),
        )
        predicted = language_codes.take(
            np.where(coverage > 0, primary, len(self.languages))
        )
        is_determined = pc.not_equal(predicted, UNDETERMINED).to_numpy(
            zero_copy_only=False
        )
        return struct_array(
            lang_pred=predicted,
            score=coverage * confidence * is_determined,
            spans=list_array(text_span_offsets, spans),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_COUNTERS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            column = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_slices(column):
                _WordFeatures(TextBuffer(column[rows])).add_to(counts_by_lang[lang])
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "counter": nonzero,
                "count": counts[nonzero],
            }
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Tasks emit only feature counts. A script that no language uses scores all languages equally.
    Without labelled rows the model predicts only ``und``.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    languages = sorted(lang for (lang,) in language_rows) or [UNDETERMINED]
    totals = (
        labelled.mapInArrow(_count_features, "lang string, counter long, count long")
        .groupBy(
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("row"),
            "counter",
        )
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_COUNTERS))
    counts[totals["row"].to_numpy(), totals["counter"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    feature_counts = counts[:, :_NUM_FEATURES]
    script_counts = counts[:, _NUM_FEATURES:]

    # A shared smoothing floor stops low-resource languages from scoring higher on unseen features.
    sizes = np.maximum(feature_counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log(feature_counts / sizes + SMOOTHING / np.median(sizes)).astype(
        np.float32
    )
    candidates = (
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
    ).T
    return LanguageModel(tuple(languages), log_probs, candidates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from ``text`` alone without a shuffle.

    ``spans`` lists the ``start``, exclusive ``end`` (in code points) and ``lang`` of each
    single-language span. ``lang_pred`` is the language with the most letters, with ties broken by
    language order. ``score`` is its fraction of the letters multiplied by the model's confidence
    in them. A text without letters is labelled ``und`` with score 0 and no spans.

    Args:
        switch_penalty: The log-likelihood penalty, in nats, for each language switch.
    """
    spans_ddl = "array<struct<start: long, end: long, lang: string>>"
    label_udf = make_text_udf(
        lambda column: model.label(column, switch_penalty),
        f"struct<lang_pred: string, score: double, spans: {spans_ddl}>",
    )
    result_col = unique_column_name("_language", docs)
    output_cols = {
        name: F.col(result_col)[name] for name in ("lang_pred", "score", "spans")
    }
    return (
        docs.withColumn(result_col, label_udf("text"))
        .withColumns(output_cols)
        .drop(result_col)
    )
