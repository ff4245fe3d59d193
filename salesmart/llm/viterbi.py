"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

LANE = 64


def _forward_pass(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Compute each label's Viterbi score on entering each position, relative to the best path.

    A relative score never drops below the position's floor, because a path can always switch from
    the best label. The recurrence therefore soon becomes independent of its initial state and can
    be vectorized: positions are split into lanes that run in parallel, and a lane is recomputed
    whenever the previous lane's final state differs from the one assumed. With integer scores, the
    result exactly matches the sequential algorithm.
    """
    length, num_labels = scores.shape
    num_lanes = -(-length // LANE)
    padding = (0, num_lanes * LANE - length)
    emissions = (
        np.pad(scores, (padding, (0, 0)))
        .reshape(num_lanes, LANE, num_labels)
        .transpose(1, 2, 0)
    )
    floors = np.pad(floors, padding).reshape(num_lanes, LANE).T
    relative_scores = np.empty(emissions.shape, emissions.dtype)
    initial_states = np.zeros((num_labels, num_lanes + 1), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = initial_states.take(stale_lanes, axis=1)
        lane_floors = floors.take(stale_lanes, axis=1)
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step in range(LANE):
            clamped_state = np.maximum(state, lane_floors[step])
            state = clamped_state + lane_scores[step]
            state -= state.max(axis=0)
            lane_scores[step] = clamped_state
        relative_scores[:, :, stale_lanes] = lane_scores
        changed = (state != initial_states[:, stale_lanes + 1]).any(axis=0)
        initial_states[:, stale_lanes + 1] = state
        stale_lanes = stale_lanes[changed & (stale_lanes + 1 < num_lanes)] + 1
    return relative_scores.transpose(2, 0, 1).reshape(-1, num_labels)[:length]


def decode_spans(
    scores: np.ndarray, sequence_bounds: np.ndarray, switch_penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span bounds and labels that maximize the total score minus switch penalties.

    Args:
        scores: An integer matrix with one row per position and one column per label. Ties go to
            the first label.
        sequence_bounds: The offsets at which sequences start and end. No span crosses them.
    """
    positions = np.arange(len(scores))
    is_sequence_bound = np.zeros(len(scores) + 1, bool)
    is_sequence_bound[sequence_bounds] = True
    floors = np.where(is_sequence_bound[:-1], 0, -switch_penalty).astype(scores.dtype)
    relative_scores = _forward_pass(scores, floors)
    best_labels = (relative_scores + scores).argmax(axis=1)
    switch_positions = np.where(
        relative_scores == floors[:, None], positions[:, None], 0
    )
    backpointers = np.maximum.accumulate(switch_positions, axis=0)[
        positions, best_labels
    ]

    is_span_bound = is_sequence_bound.copy()
    ends = sequence_bounds[1:][np.diff(sequence_bounds) > 0]
    while len(ends):
        starts = backpointers[ends - 1]
        is_span_bound[starts] = True
        ends = starts[~is_sequence_bound[starts]]
    span_bounds = np.flatnonzero(is_span_bound)
    return span_bounds, best_labels[span_bounds[1:] - 1]
