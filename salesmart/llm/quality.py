"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a strength, and document A is preferred to B with
probability ``sigmoid(strength_a - strength_b)``. Here strength is a weighted sum of text features,
so the weights are fitted by logistic regression on pairwise feature differences.

Preferences rank documents but do not define a decision threshold. The threshold is a quantile of
the strengths across the whole corpus, and documents below it are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import list_sums, owners, splitmix64, struct_array
from salesmart.llm.frames import hash_sample
from salesmart.llm.text import TextBuffer, is_combining_mark, lower_case, make_text_udf
from salesmart.operators.statistics import exact_quantile
from salesmart.session import stored

MAX_PAIRS = 50_000
PAIRING_ROUNDS = 6
RIDGE = 0.05

# The score of a document whose strength equals the decision threshold.
PASS_THRESHOLD = 0.7

# Each feature is in [0, 1]. The model fits a weight for both the feature and its square root.
FEATURES = (
    "length",
    "word_length",
    "line_breaks",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "letterless_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)

# Each character class is encoded as one representative character.
_BLANK, _LINE_BREAK, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = " \naA0.#"

# Standard sentence punctuation; any other special character counts as a symbol.
_PUNCTUATION_CHARS = ".,;:?'\"()-‘’“”«»¿¡–—、。，"


def _classify_char(character: str) -> str:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _BLANK
    if character.isalpha() or is_combining_mark(character):
        return _CAPITAL if character.isupper() else _SMALL
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PUNCTUATION_CHARS else _SYMBOL


def _count_duplicate_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, text_count: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort((text_idx << 40) | (hashes >> 24).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=text_count)


def _compute_features(column: pa.Array) -> pa.StructArray:
    texts = TextBuffer(column)
    char_classes = texts.spelled(_classify_char)
    hashes, words = texts.hashed_words(
        lambda char: " " if char.isspace() else lower_case(char)
    )
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    text_idx = owners(word_counts)
    per_word = 1 / np.maximum(word_counts, 1)
    char_counts = list_sums(word_lengths, words.bounds)

    def count_chars(char_class: str) -> np.ndarray:
        return np.diff(
            np.flatnonzero(char_classes == ord(char_class)).searchsorted(texts.starts)
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[: len(mask)][mask], minlength=len(texts)) * per_word

    is_letter = (char_classes == ord(_SMALL)) | (char_classes == ord(_CAPITAL))
    has_letter = is_letter[words.starts] | is_letter[words.starts + word_lengths // 2]
    is_valid_trigram = text_idx[:-2] == text_idx[2:]
    trigrams = splitmix64(hashes[:-2] * 3 + hashes[1:-1] * 5 + hashes[2:] * 7)[
        is_valid_trigram
    ]
    char_features = {"capitals": _CAPITAL, "digits": _DIGIT}
    char_features |= {"punctuation": _PUNCTUATION, "symbols": _SYMBOL}
    features = {
        "length": 1 - 1 / (1 + np.log1p(word_counts) / 4),
        "word_length": np.minimum(char_counts * per_word / 20, 1),
        "line_breaks": np.minimum((count_chars(_LINE_BREAK) - 1) * per_word, 1),
        # Add 10 to the denominator so that one capital in a very short text doesn't inflate the ratio.
        **{
            name: count_chars(char_class) / (char_counts + 10)
            for name, char_class in char_features.items()
        },
        "short_words": word_fraction(has_letter & (word_lengths <= 3)),
        "letterless_words": word_fraction(~has_letter),
        "repeated_words": _count_duplicate_hashes(hashes, text_idx, len(texts))
        * per_word,
        "doubled_words": word_fraction(
            (hashes[1:] == hashes[:-1]) & (np.diff(text_idx) == 0)
        ),
        "repeated_triples": _count_duplicate_hashes(
            trigrams, text_idx[2:][is_valid_trigram], len(texts)
        )
        * per_word,
    }
    return struct_array(
        **{name: features[name].astype(np.float32) for name in FEATURES}
    )


def text_features() -> Column:
    """Return a struct of the ``FEATURES`` of ``text``. All are 0 for a text without words."""
    ddl = ", ".join(f"{name}: float" for name in FEATURES)
    return make_text_udf(_compute_features, f"struct<{ddl}>")("text")


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``features``, the only document columns that training needs."""
    return stored(
        docs.select("doc_id", text_features().alias("features")), "text-features"
    )


def _has_words(features: Column) -> Column:
    return features["length"] > 0


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model, with weights for the features followed by their square roots."""

    weights: tuple[float, ...]

    def strength(self, features: Column) -> Column:
        """Return a document's Bradley-Terry strength, or null for a text without words."""
        values = [features[name].cast("double") for name in FEATURES]
        terms = zip(self.weights, [*values, *map(F.sqrt, values)], strict=True)
        return F.when(
            _has_words(features), sum(weight * value for weight, value in terms)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and the minimum strength required to accept a document."""

    ranker: Ranker
    threshold: float

    def score(self, features: Column) -> Column:
        """Map strength to an increasing score in [0, 1] that is ``PASS_THRESHOLD`` at the threshold.

        Texts without words score 0.
        """
        margin = self.ranker.strength(features) - self.threshold
        return F.coalesce(
            PASS_THRESHOLD / (PASS_THRESHOLD + (1 - PASS_THRESHOLD) * F.exp(-margin)),
            F.lit(0.0),
        )

    def accepts(self, features: Column) -> Column:
        return self.score(features) >= PASS_THRESHOLD

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the accepted documents, preserving the input schema. Requires no shuffle."""
        return docs.where(F.exists(F.array(text_features()), self.accepts))


def build_preference_pairs(
    labels: DataFrame, rounds: int = PAIRING_ROUNDS
) -> DataFrame:
    """Pair a ``winner`` (``quality`` 1) with a ``loser`` (0), given deduplicated labels.

    Each round hashes the documents into as many buckets as the minority class has rows, then samples
    one document per class from each bucket. The pair count is thus linear rather than quadratic in
    the number of labels.
    """
    is_good = F.col("quality") == 1
    num_buckets = max(
        1, min(labels.agg(F.count_if(is_good), F.count_if(~is_good)).first())
    )
    sample_hash = F.xxhash64("round", "doc_id")
    return (
        labels.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
        .groupBy("round", F.pmod(sample_hash, F.lit(num_buckets)))
        .agg(
            F.min_by("doc_id", F.when(is_good, sample_hash)).alias("winner"),
            F.min_by("doc_id", F.when(~is_good, sample_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def _minimize_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimize ``sum(log(1 + exp(-differences @ weights)))`` plus an L2 penalty by Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = RIDGE * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def fit_ranker(
    doc_features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit the Bradley-Terry weights. Without pairs, all documents get the same strength.

    Args:
        doc_features: The output of ``extract_document_features``. Rows that share an id are
            deduplicated by keeping the maximum ``features`` struct.
        pairs: ``winner`` and ``loser`` document ids. Pairs with an unknown id are ignored.
        max_pairs: The maximum number of pairs to fit on, sampled by hash.
    """
    features_by_id = doc_features.groupBy("doc_id").agg(
        F.max("features").alias("features")
    )
    sample = hash_sample(pairs.select("winner", "loser"), max_pairs)
    for side in ("winner", "loser"):
        values = F.array(*(f"features.{name}" for name in FEATURES)).alias(
            f"{side}_features"
        )
        sample = sample.join(
            features_by_id.select(F.col("doc_id").alias(side), values), side
        )
    table = sample.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])

    def build_matrix(side: str) -> np.ndarray:
        values = table[f"{side}_features"].combine_chunks().flatten().to_numpy()
        values = values.astype(np.float64).reshape(-1, len(FEATURES))
        return np.hstack([values, np.sqrt(values)])

    return Ranker(
        tuple(
            _minimize_logistic_loss(
                build_matrix("winner") - build_matrix("loser")
            ).tolist()
        )
    )


def score_quantile(doc_features: DataFrame, ranker: Ranker, fraction: float) -> float:
    """Return the exact strength quantile at ``fraction``, ignoring documents without words.

    The result is the midpoint of two adjacent strengths. Documents tied at it all count as above.
    """
    strengths = doc_features.select(
        ranker.strength(F.col("features")).alias("strength")
    ).dropna()
    count, low, high = strengths.agg(
        F.count("*"), F.min("strength"), F.max("strength")
    ).first()
    num_below = round(fraction * count)
    if num_below in (0, count):
        return math.inf if num_below else (low or 0.0) - 1
    return exact_quantile(
        strengths, "strength", (num_below - 0.5) / (count - 1), low, high
    )


def _fraction_matching(df: DataFrame, condition: Column) -> float:
    return df.agg(F.avg(condition.cast("int"))).first()[0] or 0.0


def train_classifier(
    doc_features: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityClassifier:
    """Fit a ranker on binary quality labels and set the threshold at a corpus quantile.

    Texts without words are excluded from training and always rejected. Unless both classes are
    present in the labels, all other documents pass.

    Args:
        doc_features: The output of ``extract_document_features`` for the whole corpus.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values, nulls, unknown
            ids and ids with conflicting labels are ignored.
        reject_fraction: The fraction of the corpus to reject. The labelled set's class balance may
            differ from the corpus's, so by default this is estimated as the fraction of the corpus
            that ranks below the boundary between bad and good labelled documents.
        max_pairs: The maximum number of preference pairs to fit on.
    """
    consistent_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    labelled = doc_features.where(_has_words(F.col("features"))).join(
        consistent_labels, "doc_id"
    )
    labelled = stored(labelled, "labelled-features")
    ranker = fit_ranker(
        labelled, build_preference_pairs(labelled.drop("features")), max_pairs
    )
    if not any(ranker.weights):
        reject_fraction = 0.0
    if reject_fraction is None:
        boundary = score_quantile(
            labelled, ranker, _fraction_matching(labelled, F.col("quality") == 0)
        )
        reject_fraction = _fraction_matching(
            doc_features, ranker.strength(F.col("features")) < boundary
        )
    return QualityClassifier(
        ranker, score_quantile(doc_features, ranker, reject_fraction)
    )
