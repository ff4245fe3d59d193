"""Viterbi and forward-backward algorithms over labelled, non-overlapping segments.

Implements inference for a semi-Markov conditional random field (Sarawagi and Cohen, 2004). A path's
score is the sum of its segment scores, plus a transition score for each pair of directly adjacent
segments. Label 0 marks text outside all segments and has a score of zero.
"""

from __future__ import annotations

import numpy as np

from salesmart.llm.arrays import owners


class Lattice:
    """A graph with segment boundaries as nodes and candidate segments as edges.

    Gaps that no candidate spans split the lattice into independent regions. All regions are
    processed together, one boundary at a time.
    """

    def __init__(self, start: np.ndarray, stop: np.ndarray) -> None:
        boundaries, node_ids = np.unique(
            np.concatenate([start, stop]), return_inverse=True
        )
        sources, targets = node_ids.reshape(2, -1)
        n_nodes = len(boundaries)
        coverage_delta = np.bincount(sources, minlength=n_nodes) - np.bincount(
            targets, minlength=n_nodes
        )
        is_spanned = np.cumsum(coverage_delta) > 0
        outside_sources = np.flatnonzero(is_spanned)
        self.segments = len(start)
        self.sources = np.concatenate([sources, outside_sources])
        self.targets = np.concatenate([targets, outside_sources + 1])
        self.lasts = np.flatnonzero(~is_spanned)
        self.firsts = np.concatenate([[0], self.lasts[:-1] + 1])
        self.region = owners(self.lasts - self.firsts + 1)

    def _edge_scores(self, scores: np.ndarray) -> np.ndarray:
        edge_scores = np.full((len(self.sources), scores.shape[1] + 1), -np.inf)
        edge_scores[: self.segments, 1:] = scores
        edge_scores[self.segments :, 0] = 0
        return edge_scores

    def _sweep(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        combine: np.ufunc,
        forward: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the partial path scores at each boundary, by last label and by next label."""
        tails, heads = (
            (self.sources, self.targets) if forward else (self.targets, self.sources)
        )
        start_nodes = self.firsts if forward else self.lasts
        transitions = transitions if forward else transitions.T
        incoming = np.full((len(self.region), scores.shape[1]), -np.inf)
        outgoing = np.zeros_like(incoming)
        incoming[start_nodes, 0] = 0
        steps = np.abs(heads - start_nodes[self.region[heads]])
        order = np.lexsort((heads, steps))
        for edges in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
            nodes, offsets = np.unique(heads[edges], return_index=True)
            incoming[nodes] = combine.reduceat(
                outgoing[tails[edges]] + scores[edges], offsets
            )
            outgoing[nodes] = combine.reduce(
                incoming[nodes, :, None] + transitions, axis=1
            )
        return incoming, outgoing

    def best_labels(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each segment's 1-based label on the Viterbi path, or 0 if it is not on the path.

        Args:
            scores: Score of each segment for each label, excluding label 0.
            transitions: Transition scores between those labels, indexed by previous and next label.
        """
        scores = self._edge_scores(scores)
        transitions = np.pad(transitions, (1, 0))
        incoming, outgoing = self._sweep(scores, transitions, np.maximum, forward=True)
        edges, labels = np.nonzero(
            outgoing[self.sources] + scores == incoming[self.targets]
        )
        backpointers = np.zeros(incoming.shape, np.int64)
        backpointers[self.targets[edges], labels] = edges

        edge_labels = np.zeros(len(self.sources), np.int64)
        nodes = self.lasts
        next_labels = np.zeros(len(self.lasts), np.int64)
        while len(nodes):
            labels = (incoming[nodes] + transitions.T[next_labels]).argmax(axis=1)
            edges = backpointers[nodes, labels]
            edge_labels[edges] = labels
            nodes = self.sources[edges]
            is_active = nodes != self.firsts[self.region[nodes]]
            nodes = nodes[is_active]
            next_labels = labels[is_active]
        return edge_labels[: self.segments]

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's marginal label probabilities and the expected transition counts."""
        scores = self._edge_scores(scores)
        transitions = np.pad(transitions, (1, 0))
        alpha_in, alpha_out = self._sweep(
            scores, transitions, np.logaddexp, forward=True
        )
        beta_in, beta_out = self._sweep(
            scores, transitions, np.logaddexp, forward=False
        )
        log_z = alpha_out[self.lasts, 0][self.region]
        edge_log_probs = (
            alpha_out[self.sources]
            + scores
            + beta_out[self.targets]
            - log_z[self.sources, None]
        )
        transition_log_probs = (
            alpha_in[:, :, None]
            + transitions
            + beta_in[:, None, :]
            - log_z[:, None, None]
        )
        return np.exp(edge_log_probs[: self.segments, 1:]), np.exp(
            transition_log_probs[:, 1:, 1:]
        ).sum(axis=0)
