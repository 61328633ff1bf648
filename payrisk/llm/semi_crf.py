"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A segmentation assigns entity types to disjoint token spans, and the outside label (0) to all other
tokens. Its score is the sum of the segments' feature weights and the transition weights between
adjacent labels. Outside tokens and outside-to-outside transitions score 0.
"""

import heapq
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from payrisk.llm.arrays import SortedHashIndex

_LOG_ZERO = -1e9


class Candidates(NamedTuple):
    """Token segments from `starts` to `ends` (exclusive), with a hash row per feature template."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """`weights` has a row per known feature and a column per entity type; the last row is zero."""

    features: SortedHashIndex
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return each candidate's score for each entity type."""
        feature_ids = map(self.features.find, candidates.features)
        return sum(self.weights.take(rows, axis=0) for rows in feature_ids)

    def decode(
        self, candidate_batches: Iterable[Candidates]
    ) -> list[tuple[int, int, int]]:
        """Return the start, end and label of each entity in the best (Viterbi) segmentation.

        Segments that score below the outside label regardless of their neighbours can't be optimal
        and are pruned. The search therefore visits only the start positions of remaining segments.
        """
        trans = self.transitions
        max_trans_gain = (trans[:, 1:] - trans[:, :1]).max(axis=0) + (
            trans[1:] - trans[:1]
        ).max(axis=1)
        segments = []
        for batch in candidate_batches:
            scores = self.scores(batch)
            rows, types = np.nonzero(scores + max_trans_gain > 0)
            fields = (
                batch.starts[rows],
                batch.ends[rows],
                types + 1,
                scores[rows, types],
            )
            segments += zip(*(field.tolist() for field in fields))
        segments.sort()

        # Each path is a tuple of (score, final label, index of last segment).
        trans, backpointers, pending = trans.tolist(), [], []
        best_outside, adjacent, pos = (0.0, 0, -1), [], -1
        for segment_idx, (start, end, label, score) in enumerate(segments):
            if start > pos:
                completed, adjacent, pos = adjacent, [], start
                while pending and pending[0][0] <= start:
                    path_end, path = heapq.heappop(pending)
                    (adjacent if path_end == start else completed).append(path)
                best_outside = max(
                    [
                        best_outside,
                        *((s + trans[y][0], 0, last) for s, y, last in completed),
                    ]
                )
            prefix_score, last = max(
                (s + trans[y][label], last) for s, y, last in [best_outside, *adjacent]
            )
            backpointers.append(last)
            heapq.heappush(pending, (end, (prefix_score + score, label, segment_idx)))
        final_paths = [best_outside, *adjacent, *(path for _, path in pending)]
        _, last = max((s + trans[y][0], last) for s, y, last in final_paths)
        entities = []
        while last >= 0:
            entities.append(segments[last][:3])
            last = backpointers[last]
        return entities[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    `scores[t, l, b, y]` is the score of the segment in sequence `b` with label `y` that starts at
    token `t` and has length `l + 1`. Every sequence begins and ends in the outside state.
    """
    n_tokens, max_len, n_sequences, n_labels = scores.shape
    potentials = np.exp(transitions)

    def log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        shift = log_values.max(axis=-1, keepdims=True)
        return np.log(np.exp(log_values - shift) @ matrix) + shift

    def logsumexp(log_values: np.ndarray) -> np.ndarray:
        shift = log_values.max(axis=0)
        return np.log(np.exp(log_values - shift).sum(axis=0)) + shift

    alpha_end, beta_end = np.full(
        (2, n_tokens + max_len + 1, n_sequences, n_labels), _LOG_ZERO
    )
    alpha_start, beta_start = np.full(
        (2, n_tokens + 1, n_sequences, n_labels), _LOG_ZERO
    )
    alpha_end[0, :, 0], beta_start[n_tokens, :, 0], beta_end[n_tokens] = (
        0,
        0,
        transitions[:, 0],
    )
    for t in range(n_tokens):
        alpha_start[t] = log_matmul(alpha_end[t], potentials)
        offsets = np.arange(min(max_len, t + 1))
        alpha_end[t + 1] = logsumexp(
            alpha_start[t - offsets] + scores[t - offsets, offsets]
        )
    log_z = log_matmul(alpha_end[n_tokens], potentials)[:, :1]
    marginals = np.empty_like(scores)
    for t in reversed(range(n_tokens)):
        suffix_scores = scores[t] + beta_end[t + 1 : t + max_len + 1]
        marginals[t] = np.exp(alpha_start[t] + suffix_scores - log_z)
        beta_start[t] = logsumexp(suffix_scores)
        beta_end[t] = log_matmul(beta_start[t], potentials.T)
    trans_log_probs = (
        (alpha_end[: n_tokens + 1] - log_z)[..., None]
        + transitions
        + beta_start[:, :, None]
    )
    return marginals, np.exp(trans_log_probs).sum(axis=(0, 1))


def fit_crf(
    candidates: Candidates,
    labels: np.ndarray,
    bounds: np.ndarray,
    n_types: int,
    epochs: int = 5,
    batch_size: int = 64,
    learning_rate: float = 0.5,
) -> SemiMarkovCrf:
    """Fit the CRF by maximising the conditional likelihood of the gold segmentations with AdaGrad.

    Candidates must be sorted by start. `labels` gives each one's gold type, or 0. Sequence `i`
    covers the tokens from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """
    vocab, feature_ids = np.unique(candidates.features, return_inverse=True)
    weights = np.zeros((len(vocab) + 1, n_types))
    transitions = np.zeros((n_types + 1, n_types + 1))
    weight_accum = np.full_like(weights, 1e-2)
    trans_accum = np.full_like(transitions, 1e-2)
    seq_ids = np.searchsorted(bounds, candidates.starts, "right") - 1
    positions = candidates.starts - bounds[seq_ids]
    length_idx = candidates.ends - candidates.starts - 1
    batch_bounds = np.unique(
        np.searchsorted(seq_ids, np.arange(0, len(bounds) + batch_size, batch_size))
    )
    for batch_slice in [
        slice(start, end) for start, end in zip(batch_bounds, batch_bounds[1:])
    ] * epochs:
        coords = (
            positions[batch_slice],
            length_idx[batch_slice],
            seq_ids[batch_slice] % batch_size,
        )
        shape = (
            (coords[0] + coords[1]).max() + 1,
            coords[1].max() + 1,
            batch_size,
            n_types + 1,
        )
        scores = np.full(shape, _LOG_ZERO)
        scores[:, 0, :, 0] = 0
        scores[(*coords, slice(1, None))] = weights[feature_ids[:, batch_slice]].sum(
            axis=0
        )
        marginals, trans_grad = forward_backward(scores, transitions)
        errors = marginals[coords] - np.eye(n_types + 1)[labels[batch_slice]]

        gold_idx = batch_slice.start + np.flatnonzero(labels[batch_slice])
        is_adjacent = candidates.ends[gold_idx[:-1]] == candidates.starts[gold_idx[1:]]
        is_adjacent &= seq_ids[gold_idx[:-1]] == seq_ids[gold_idx[1:]]
        trans_grad -= _transition_counts(labels[gold_idx], is_adjacent, n_types)
        trans_grad[0, 0] = 0
        trans_accum += trans_grad**2
        transitions -= learning_rate * trans_grad / np.sqrt(trans_accum)

        active_ids, inverse = np.unique(
            feature_ids[:, batch_slice].ravel(), return_inverse=True
        )
        weight_grad = np.stack(
            [np.bincount(inverse, np.tile(x, len(feature_ids))) for x in errors.T[1:]],
            axis=1,
        )
        weight_accum[active_ids] += weight_grad**2
        weights[active_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_accum[active_ids])
        )
    return SemiMarkovCrf(
        SortedHashIndex(vocab), weights.astype(np.float32), transitions
    )


def _transition_counts(
    entity_labels: np.ndarray, is_adjacent: np.ndarray, n_types: int
) -> np.ndarray:
    """Count label transitions, given each entity's label and whether it is adjacent to the next."""
    counts = np.zeros((n_types + 1, n_types + 1))
    prev_labels = np.zeros(len(entity_labels), int)
    next_is_outside = np.ones(len(entity_labels), bool)
    prev_labels[1:], next_is_outside[:-1] = (
        entity_labels[:-1] * is_adjacent,
        ~is_adjacent,
    )
    np.add.at(counts, (prev_labels, entity_labels), 1)
    np.add.at(counts, (entity_labels[next_is_outside], 0), 1)
    return counts
