"""Training and inference for the semi-Markov CRF that tags PII in lines of text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from salesmart.llm.pii.lattice import Lattice
from salesmart.llm.pii.patterns import Span, find_pattern_spans
from salesmart.llm.pii.segments import (
    FEATURE_BUCKETS,
    Segments,
    Tokens,
    concat_segments,
)

EPOCHS = 4
LINES_PER_STEP = 64
LEARNING_RATE = 0.5


class Example(NamedTuple):
    """A training line annotated with all PII spans except those matched by the fixed patterns."""

    line: str
    spans: Sequence[Span]


@dataclass(frozen=True, eq=False)
class Tagger:
    """A CRF model: entity kinds, feature weights per kind and transition weights between kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        return sum(
            self.weights.take(feature, axis=0) for feature in segments.features.T
        )

    def tag(
        self, lines: Sequence[str], masked_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Jointly decode each line's most likely spans and kinds, excluding ``masked_spans``."""
        tokens = Tokens(lines, masked_spans)
        # Prune segments that can't outscore untagged text even with the best transitions on both
        # sides, since they can't be on the best path.
        prune_threshold = -2 * self.transitions.max(initial=0)
        segments = concat_segments(
            batch.where(
                self.scores(batch).max(axis=1, initial=-np.inf) > prune_threshold
            )
            for batch in tokens.candidates()
        )
        spans_by_line: list[list[Span]] = [[] for _ in lines]
        if len(segments.first):
            lattice = Lattice(segments.first, segments.stop)
            labels = lattice.best_labels(self.scores(segments), self.transitions)
            for idx in np.flatnonzero(labels):
                first = segments.first[idx]
                last = segments.stop[idx] - 1
                offsets = int(tokens.start[first]), int(tokens.end[last])
                spans_by_line[tokens.line[first]].append(
                    Span(self.kinds[labels[idx] - 1], *offsets)
                )
        return spans_by_line


class _TrainingBatch:
    """The candidate segments, gold labels and gold transition counts of one mini-batch."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]) -> None:
        lines = [example.line for example in examples]
        tokens = Tokens(lines, [find_pattern_spans(line) for line in lines])
        self.segments = first, stop, _ = concat_segments(tokens.candidates())
        label_by_span = {
            (line_idx, start, end): kinds.index(kind)
            for line_idx, example in enumerate(examples)
            for kind, start, end in example.spans
        }
        span_keys = np.stack(
            [tokens.line[first], tokens.start[first], tokens.end[stop - 1]], axis=1
        )
        labels = np.array(
            [label_by_span.get(tuple(key), -1) for key in span_keys.tolist()], np.int64
        )
        self.truth = labels[:, None] == np.arange(len(kinds))
        gold_indices = np.flatnonzero(labels >= 0)
        adjacency = (stop[gold_indices, None] == first[gold_indices]).astype(np.float64)
        self.transition_counts = (
            self.truth[gold_indices].T @ adjacency @ self.truth[gold_indices]
        )


def fit_tagger(examples: Sequence[Example]) -> Tagger:
    """Maximize the conditional likelihood of the examples' spans with AdaGrad.

    The gradient is the observed feature counts minus the expected counts under the model. Annotated
    spans that are not candidate segments, such as those with too many tokens, are ignored.
    """
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    tagger = Tagger(
        kinds, np.zeros((FEATURE_BUCKETS, len(kinds))), np.zeros((len(kinds),) * 2)
    )
    batches = [
        _TrainingBatch(chunk, kinds) for chunk in batched(examples, LINES_PER_STEP)
    ]
    batches = [batch for batch in batches if batch.truth.size]
    lattices = [Lattice(batch.segments.first, batch.segments.stop) for batch in batches]
    weight_accum, transition_accum = map(
        np.ones_like, (tagger.weights, tagger.transitions)
    )
    for batch, lattice in list(zip(batches, lattices, strict=True)) * EPOCHS:
        features = batch.segments.features
        scores = tagger.scores(batch.segments)
        marginals, expected_transitions = lattice.expectations(
            scores, tagger.transitions
        )
        for kind, residuals in enumerate((batch.truth - marginals).T):
            feature_residuals = residuals.repeat(features.shape[1])
            gradient = np.bincount(features.ravel(), feature_residuals, FEATURE_BUCKETS)
            _adagrad_step(tagger.weights[:, kind], weight_accum[:, kind], gradient)
        _adagrad_step(
            tagger.transitions,
            transition_accum,
            batch.transition_counts - expected_transitions,
        )
    return tagger


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray
) -> None:
    nonzero = np.nonzero(gradient)
    accumulator[nonzero] += gradient[nonzero] ** 2
    weights[nonzero] += (
        LEARNING_RATE * gradient[nonzero] / np.sqrt(accumulator[nonzero])
    )
