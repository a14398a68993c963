"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

All sequences in a batch are processed together. Tokens are packed in time-major order, longest
sequence first, so each step of the forward, backward and Viterbi passes is one vectorised
operation and no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tantiem.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class ChainCrf:
    """Linear-chain CRF with emission weights (feature x label) and transitions (label x next label).

    Features are passed as a matrix of feature ids, with one row per template and one column per
    token. The tokens of all sequences are concatenated, and no sequence may be empty.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        weights_shape: tuple[int, int],
        epochs: int = 10,
        l2_penalty: float = 0.05,
    ) -> ChainCrf:
        """Train a model by maximising the L2-regularised log-likelihood with AdaGrad."""
        model = cls(
            np.zeros(weights_shape), np.zeros((weights_shape[1], weights_shape[1]))
        )
        parameters = model.weights, model.transitions
        accumulators = [np.full_like(param, 0.1) for param in parameters]
        num_batches = len(lengths) // 128 + 1
        for step in range(epochs * num_batches if len(lengths) else 0):
            batch_mask = np.arange(len(lengths)) % num_batches == step % num_batches
            token_mask = np.repeat(batch_mask, lengths)
            gradients = model.gradients(
                features[:, token_mask], labels[token_mask], lengths[batch_mask]
            )
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient -= l2_penalty / num_batches * param
                accumulator += gradient**2
                param += 0.5 * gradient / np.sqrt(accumulator)
        return cls(*(param.astype(np.float32) for param in parameters))

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients: observed counts minus the model's expected counts."""
        order, steps = _order_by_position(lengths)
        features, observed = (
            features[:, order],
            np.eye(len(self.transitions))[labels[order]],
        )
        scores = self._emissions(features)
        exp_transitions = np.exp(self.transitions)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = _normalise_rows(exp_scores)
        backward = np.ones_like(exp_scores)
        for prev, curr in steps:
            forward[curr] = _normalise_rows(
                forward[prev] @ exp_transitions * exp_scores[curr]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps):
            weighted_backward = exp_scores[curr] * backward[curr]
            backward_message = weighted_backward @ exp_transitions.T
            normaliser = (forward[prev] * backward_message).sum(axis=1, keepdims=True)
            transition_grad += observed[prev].T @ observed[curr]
            transition_grad -= exp_transitions * (
                (forward[prev] / normaliser).T @ weighted_backward
            )
            backward[prev] = _normalise_rows(backward_message)
        errors = observed - _normalise_rows(forward * backward)
        weight_grad = [
            np.bincount(
                features.ravel(),
                np.tile(label_errors, len(features)),
                len(self.weights),
            )
            for label_errors in errors.T
        ]
        return np.transpose(weight_grad), transition_grad

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using the Viterbi algorithm.

        Sequences are split at tokens whose best label does not depend on their neighbours, which
        preserves the best path. Only the ambiguous spans in between are decoded, as one batch.
        """
        scores = self._emissions(features)
        labels = scores.argmax(axis=1)
        is_ambiguous = self._is_open(scores, labels)
        has_prev = np.ones(len(labels), bool)
        has_prev[lengths_to_offsets(lengths)[:-1]] = False

        span_starts = np.flatnonzero(
            has_prev & is_ambiguous & ~np.roll(is_ambiguous, 1)
        )
        scores[span_starts] += self.transitions[labels[span_starts - 1]]
        span_ends = np.flatnonzero(has_prev & ~is_ambiguous & np.roll(is_ambiguous, 1))
        scores[span_ends - 1] += self.transitions.T[labels[span_ends]]

        is_span_start = ~(has_prev & np.roll(is_ambiguous, 1))[is_ambiguous]
        span_lengths = np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
        labels[is_ambiguous] = self._viterbi(scores[is_ambiguous], span_lengths)
        return labels

    def _is_open(self, scores: np.ndarray, top_labels: np.ndarray) -> np.ndarray:
        """Flag tokens where transitions on both sides could let another label tie or beat the top one.

        The first pass allows neighbours any label; the second only the candidates left by the first.
        """
        margins = np.take_along_axis(scores, top_labels[:, None], axis=1) - scores
        [max_gains] = sum(self._gains(np.ones((1, len(self.transitions)), bool)))
        candidate_sets, set_idx = _distinct_rows(
            max_gains.take(top_labels, axis=0) >= margins
        )
        incoming, outgoing = self._gains(candidate_sets)
        gains = (
            incoming[np.roll(set_idx, 1), top_labels]
            + outgoing[np.roll(set_idx, -1), top_labels]
        )
        return np.count_nonzero(gains >= margins, axis=1) > 1

    def _gains(self, candidate_sets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each label's maximum gain over the top label, for incoming then outgoing transitions.

        Gains are computed per set of candidate labels for the neighbour. They are clipped at 0, the
        gain on the side where a sequence's first or last token has no neighbour.
        """
        for transitions in (self.transitions, self.transitions.T):
            gains = np.zeros(
                (len(candidate_sets), *transitions.shape), transitions.dtype
            )
            for allowed, weights in zip(candidate_sets.T, transitions):
                gains[allowed] = np.maximum(gains[allowed], weights - weights[:, None])
            yield gains

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        order, steps = _order_by_position(lengths)
        trellis = np.ascontiguousarray(scores.take(order, axis=0).T)
        for prev, curr in steps:
            trellis[:, curr] += (
                trellis[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = trellis.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (trellis[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[order] = path
        return labels

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for chunk in _iter_cache_slices(features.shape[1]):
            scores[chunk] = self.weights.take(features[:, chunk], axis=0).sum(axis=0)
        return scores


def _order_by_position(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major token order and the (previous, current) token slices for each step."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    offsets = lengths_to_offsets(batch_sizes).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]
    return starts[concat_ranges(0, batch_sizes)] + segment_ids(batch_sizes), steps


def _distinct_rows(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a boolean matrix and each input row's index among them."""
    packed = np.packbits(flags, axis=1)
    row_type = pa.binary(packed.shape[1])
    buffers = [None, pa.py_buffer(packed)]
    encoded = pa.Array.from_buffers(row_type, len(flags), buffers).dictionary_encode()
    inverse = np.asarray(encoded.indices)
    unique_idx = np.zeros(len(encoded.dictionary), int)
    unique_idx[inverse] = np.arange(len(flags))
    return flags[unique_idx], inverse


def _iter_cache_slices(num_tokens: int) -> Iterator[slice]:
    return (slice(start, start + 512) for start in range(0, num_tokens, 512))


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
