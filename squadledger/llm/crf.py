"""A linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from squadledger.llm.words import Words, counts_to_offsets

# Weights use a lower learning rate: each word updates dozens of features but only one transition.
_WEIGHT_RATE, _TRANSITION_RATE = 0.07, 0.4
_DAMPING = 1.0


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of word sequences. Vocabulary entry ``holders[i]`` has feature ``features[i]``."""

    words: Words
    holders: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission ``weights[label, feature]`` and ``transitions[label, next]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SequenceBatch, np.ndarray]],
        label_count: int,
        feature_count: int,
        steps: int,
    ) -> "ChainModel":
        """Maximise the label log-likelihood with AdaGrad, cycling through the batches."""
        weights = np.zeros((label_count, feature_count), np.float32)
        model = cls(weights, np.zeros((label_count, label_count), np.float32))
        params = (model.weights, model.transitions)
        learning_rates = (_WEIGHT_RATE, _TRANSITION_RATE)
        accumulators = [np.full_like(param, _DAMPING) for param in params]
        for step in range(steps if batches else 0):
            grads = model.gradients(*batches[step % len(batches)])
            for param, lr, accumulator, grad in zip(
                params, learning_rates, accumulators, grads
            ):
                accumulator += np.square(grad)
                param += lr * grad / np.sqrt(accumulator)
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole sequence."""
        _, forward, backward = self._forward_backward(batch)
        forward *= backward
        return _normalize_rows(forward)

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and transitions.

        Each gradient is the observed counts minus the expected counts.
        """
        words, (label_count, feature_count) = batch.words, self.weights.shape
        potentials, forward, backward = self._forward_backward(batch)
        one_hot = np.eye(label_count, dtype=np.float32)[labels]
        weight_grad = np.empty_like(self.weights)
        for label, errors in enumerate(
            (one_hot - _normalize_rows(forward * backward)).T
        ):
            vocab_errors = np.bincount(words.codes, errors, len(words.vocabulary))
            weight_grad[label] = np.bincount(
                batch.features, vocab_errors[batch.holders], feature_count
            )

        pair_starts = np.flatnonzero(np.diff(words.owners) == 0)
        exp_transitions = np.exp(self.transitions)
        left_messages = forward[pair_starts]
        right_messages = (potentials[words.codes] * backward)[pair_starts + 1]
        normalizers = ((left_messages @ exp_transitions) * right_messages).sum(
            axis=1, keepdims=True
        )
        return weight_grad, one_hot[pair_starts].T @ one_hot[
            pair_starts + 1
        ] - exp_transitions * ((left_messages / normalizers).T @ right_messages)

    def _potentials(self, batch: SequenceBatch) -> np.ndarray:
        """Return emission potentials per vocabulary entry, scaled so its best label scores 1."""
        vocab_size = len(batch.words.vocabulary)
        scores = np.column_stack(
            [
                np.bincount(batch.holders, row[batch.features], vocab_size)
                for row in self.weights
            ]
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return potentials per vocabulary entry and scaled forward and backward messages per word.

        Words are packed in time-major order, longest sequence first, so one matrix multiplication
        advances all active sequences. Each forward message includes its own word's emission.
        """
        words = batch.words
        exp_transitions = np.exp(self.transitions)
        active_counts = len(words.counts) - np.cumsum(np.bincount(words.counts))[:-1]
        step_offsets = counts_to_offsets(active_counts)
        length_ranks = np.argsort(np.argsort(-words.counts, kind="stable"))
        positions = np.arange(len(words.codes)) - words.offsets[:-1].repeat(
            words.counts
        )
        packed_indices = step_offsets[positions] + length_ranks.repeat(words.counts)
        packed_codes = np.empty_like(words.codes)
        packed_codes[packed_indices] = words.codes
        potentials = self._potentials(batch)
        emissions = potentials.take(packed_codes, axis=0)

        steps = list(zip(step_offsets.tolist(), active_counts.tolist()))
        forward = np.empty_like(emissions)
        backward = np.empty_like(emissions)
        message = np.ones((len(length_ranks), len(exp_transitions)), np.float32)
        for start, count in steps:
            step_slice = slice(start, start + count)
            forward[step_slice] = _normalize_rows(
                message[:count] * emissions[step_slice]
            )
            message = forward[step_slice] @ exp_transitions
        message = np.ones((len(length_ranks), len(exp_transitions)), np.float32)
        for start, count in reversed(steps):
            step_slice = slice(start, start + count)
            backward[step_slice] = message[:count]
            message[:count] = (
                _normalize_rows(message[:count] * emissions[step_slice])
                @ exp_transitions.T
            )
        return (
            potentials,
            forward.take(packed_indices, axis=0),
            backward.take(packed_indices, axis=0),
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
