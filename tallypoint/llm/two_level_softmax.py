"""Two-level softmax for large vocabularies: predict a class, then a token in it (Goodman, 2001).

Both levels are conditioned on the network's hidden state. Each target needs one softmax over the
classes and one over its own class, and the probabilities still sum to one over the whole
vocabulary. Logits are in base 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallypoint.llm.words import sizes_to_offsets

_MAX_BLOCK_ROWS = 1024

# Logits are clipped to within this many bits of a likely outcome's logit. Products of smaller
# exponentials would be subnormal floats, which are many times slower to process.
_LOGIT_BOUND = 36


class _BlockSoftmax:
    """Blockwise softmax for each row of ``inputs``, where each block uses a slice of the weights.

    Block ``b`` covers the next ``sizes[b]`` inputs and the weight rows ``spans[b]``. Both
    ``targets`` and ``relative_weights`` are relative to the block's first row. Shifting the weights
    almost always avoids computing each input's maximum logit. Blocks are processed one at a time to
    stay within the CPU cache.
    """

    def __init__(
        self,
        relative_weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        spans: list[slice],
        sizes: list[int],
    ):
        self._relative = relative_weights
        self._inputs = inputs
        self._spans = spans
        self._sizes = sizes
        sizes = np.array(sizes)
        self._cells = sizes.repeat(sizes) * targets
        self._cells += np.arange(len(inputs))
        self._cells -= (sizes.cumsum() - sizes).repeat(sizes)

    def log_chances(self) -> np.ndarray:
        probs = np.empty(len(self._inputs), self._inputs.dtype)
        for _, columns, scores, totals in self._blocks():
            np.divide(scores.take(self._cells[columns]), totals, probs[columns])
        return np.log(probs, probs)

    def backward(
        self, weights: np.ndarray, sample_weights: np.ndarray, grad_weights: np.ndarray
    ) -> np.ndarray:
        """Accumulate into ``grad_weights`` and return the gradient with respect to the inputs."""
        grad_inputs = np.empty_like(self._inputs)
        for rows, columns, scores, totals in self._blocks():
            np.subtract.at(scores.ravel(), self._cells[columns], totals)
            scores *= np.divide(sample_weights[columns], totals, totals)
            block_grad = grad_weights[rows]
            block_grad += scores.dot(self._inputs[columns])
            np.matmul(scores.T, weights[rows], grad_inputs[columns])
        return grad_inputs

    def _blocks(self) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Yield each block's weight slice, input slice, exp2 logits (a column per input) and sums."""
        ones = np.ones(len(self._relative), self._inputs.dtype)
        end = 0
        for rows, size in zip(self._spans, self._sizes):
            columns = slice(end, end := end + size)
            scores = self._relative[rows] @ self._inputs[columns].T.copy()
            if scores.item(scores.argmax()) > _LOGIT_BOUND:
                scores -= scores.max(axis=0)
            if scores.item(scores.argmin()) < -_LOGIT_BOUND:
                scores[scores < -_LOGIT_BOUND] = -_LOGIT_BOUND
            yield rows, columns, scores, ones[rows].dot(np.exp2(scores, scores))


class TwoLevelSoftmax:
    """Class-based softmax. Weights have one row per class, then one per token, grouped by class."""

    def __init__(self, counts: np.ndarray):
        """Build classes from ``counts``, one positive count per token, most frequent first.

        Classes are balanced by the sum of the square roots of their tokens' relative frequencies
        (Zweig and Makarychev, 2013). This puts frequent tokens in small classes and minimizes the
        expected cost.
        """
        freqs = counts / counts.sum()
        sqrt_freqs = np.sqrt(freqs)
        _, classes = np.unique(
            np.floor(np.cumsum(sqrt_freqs) - sqrt_freqs), return_inverse=True
        )
        class_freqs = np.bincount(classes, freqs)
        starts = sizes_to_offsets(np.bincount(classes))
        row_offsets = len(class_freqs) + starts
        self._spans = [slice(*span) for span in pairwise(row_offsets.tolist())]
        self._first_rows = np.append(
            np.zeros(len(class_freqs), int), row_offsets[classes]
        )
        self._classes = classes.astype(np.min_scalar_type(len(class_freqs)))
        self._places = np.arange(len(counts)) - starts[classes]
        self.unigram_logits = np.log2(
            np.append(class_freqs, freqs / class_freqs[classes])
        )

    def log_chances(
        self, weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, given its row of ``hidden``."""
        relative_weights = self._relative(weights)
        classes = self._classes.take(targets)
        log_probs = self._of_class(relative_weights, hidden, classes).log_chances()
        order, token_softmax = self._within_class(
            relative_weights, hidden, classes, targets, _MAX_BLOCK_ROWS
        )
        log_probs[order] += token_softmax.log_chances()
        return log_probs

    def gradients(
        self,
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``weights`` and ``hidden`` gradients of the total weighted log loss in bits."""
        relative_weights = self._relative(weights)
        classes = self._classes.take(targets)
        grad_weights = np.zeros(weights.shape, weights.dtype)
        class_softmax = self._of_class(relative_weights, hidden, classes)
        grad_hidden = class_softmax.backward(weights, sample_weights, grad_weights)
        order, token_softmax = self._within_class(
            relative_weights, hidden, classes, targets, len(targets)
        )
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        grad_hidden += token_softmax.backward(
            weights, sample_weights.take(order), grad_weights
        ).take(inverse, axis=0)
        return grad_weights, grad_hidden

    def _relative(self, weights: np.ndarray) -> np.ndarray:
        first_rows = weights.take(self._first_rows, axis=0)
        return np.subtract(weights, first_rows, first_rows)

    def _of_class(
        self, relative_weights: np.ndarray, hidden: np.ndarray, classes: np.ndarray
    ) -> _BlockSoftmax:
        blocks = _split_blocks(
            [slice(len(self._spans))], [len(classes)], _MAX_BLOCK_ROWS
        )
        return _BlockSoftmax(relative_weights, hidden, classes, *blocks)

    def _within_class(
        self,
        relative_weights: np.ndarray,
        hidden: np.ndarray,
        classes: np.ndarray,
        targets: np.ndarray,
        max_rows: int,
    ) -> tuple[np.ndarray, _BlockSoftmax]:
        """Sort inputs so that each block has one class, and return the sort order and the softmax."""
        order = classes.argsort(kind="stable")
        sizes = np.bincount(classes).tolist()
        positions = self._places.take(targets.take(order))
        blocks = _split_blocks(self._spans, sizes, max_rows)
        return order, _BlockSoftmax(
            relative_weights, hidden.take(order, axis=0), positions, *blocks
        )


def _split_blocks(
    spans: list[slice], sizes: list[int], max_rows: int
) -> tuple[list[slice], list[int]]:
    """Split blocks into non-empty blocks of at most ``max_rows`` inputs."""
    blocks = [
        (span, min(max_rows, size - start))
        for span, size in zip(spans, sizes)
        for start in range(0, size, max_rows)
    ]
    return [span for span, _ in blocks], [size for _, size in blocks]
