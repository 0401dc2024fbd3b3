"""A one-layer causal self-attention model over subword ids: forward pass, gradients and training.

Masked attention over a window is added to each subword's embedding. That sum and the output of a
ReLU layer on it feed a two-level softmax, which predicts the class and the subword within it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallypoint.arguments import require_integer
from tallypoint.llm.two_level_softmax import TwoLevelSoftmax
from tallypoint.llm.words import RaggedArray, sizes_to_offsets, concat_ranges

# Attention is fastest on batches that fit in the CPU cache; the softmax is fastest on batches large
# enough to populate even its rare classes.
_ATTENTION_BATCH_SIZE = 192
_SCORING_BATCH_SIZE = 24 * _ATTENTION_BATCH_SIZE

# Soft cap on the magnitude of the base-2 attention logits, to prevent overflow and underflow.
_LOGIT_CAP = 10

# The initial AdaGrad accumulator, which damps early updates, and the learning rate multiplier for
# the shared weights that every target updates.
_INITIAL_SQUARED_GRADIENTS = 10
_SHARED_LEARNING_RATE_SCALE = 0.3


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each ``window`` repeats the previous one's last ``overlap`` ids as context only.

    Every subword seen in training has its own input and output embeddings; unseen subwords share one
    pair. If ``embeddings`` is set, all but the ``embeddings - 1`` most frequent subwords share it.
    """

    width: int = 12
    window: int = 16
    overlap: int = 4
    embeddings: int | None = None
    neurons: int = 4

    def __post_init__(self) -> None:
        require_integer("neurons", self.neurons, 1)
        require_integer("width", self.width, 2)
        if self.width % 2:
            raise ValueError(f"width must be even, got {self.width}")
        if self.embeddings is not None:
            require_integer("embeddings", self.embeddings, 1)
        require_integer("overlap", self.overlap, 0)
        require_integer("window", self.window, self.overlap + 1)

    @property
    def stride(self) -> int:
        return self.window - self.overlap


class Windows(NamedTuple):
    """Rows of ``window + 1`` ids, a non-padding mask for the last ``stride``, and each row's text index."""

    ids: np.ndarray
    is_real: np.ndarray
    owners: np.ndarray

    def rows(self, indices: np.ndarray) -> Windows:
        return Windows(*(field.take(indices, axis=0) for field in self))


class Weights(NamedTuple):
    """Model weights. The last coordinate of a hidden vector is always 1, so its weights act as biases."""

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    lag_bias: np.ndarray
    expand: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    across: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    squashed: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """An attention language model whose weights are all views of the flat ``parameters`` vector.

    Tasks exchange ``parameters`` and ``squares``, the AdaGrad accumulator of squared gradients.
    """

    def __init__(self, counts: np.ndarray, architecture: Architecture, seed: int = 0):
        """Initialize near the unigram model of ``counts``, whose last entry is for the end-of-text id."""
        self.shape = architecture
        self._end_id = len(counts) - 1
        self._rows = embedding_rows(counts, architecture)
        row_counts = np.bincount(self._rows, counts + 0.1)
        self._log_shares_of_row = np.log(
            (counts + 0.1) / row_counts[self._rows]
        ).astype(np.float32)
        self._softmax = TwoLevelSoftmax(row_counts)
        self._lags = np.arange(architecture.overlap, architecture.window)[
            :, None
        ] - np.arange(architecture.window)
        lower_bounds = np.repeat(
            np.float32([0, -np.inf]), [architecture.neurons, architecture.width]
        )
        self._floors = np.tile(lower_bounds, architecture.stride)
        self._is_visible = (self._lags >= 0).astype(np.float32)
        self._shortcut = np.eye(architecture.width, dtype=np.float32)
        self._summing = np.ones((architecture.window, architecture.window), np.float32)

        rng = np.random.default_rng(seed)
        width = architecture.width
        biases = self._softmax.unigram_logits
        num_features = architecture.neurons + width - 1
        initial_weights = Weights(
            embedding=rng.normal(0, 0.3, (len(row_counts), width)),
            query=rng.normal(0, 0.1, (width, width)),
            value=rng.normal(0, width**-0.5, (width, width)),
            lag_bias=-0.5 * np.abs(np.arange(architecture.window) - 1.0),
            expand=rng.normal(0, width**-0.5, (width, architecture.neurons)),
            output=np.column_stack(
                [rng.normal(0, 0.05, (len(biases), num_features)), biases]
            ),
        )
        self._shapes = [array.shape for array in initial_weights]
        self._spans = list(
            pairwise(
                sizes_to_offsets([array.size for array in initial_weights]).tolist()
            )
        )
        self.parameters = _flatten_weights(initial_weights)
        self.squares = np.full_like(self.parameters, _INITIAL_SQUARED_GRADIENTS)

    def windows(self, texts: RaggedArray) -> Windows:
        """Build overlapping windows in which each id is a target once, left-padding texts with end ids."""
        prefix_length = self.shape.overlap + 1
        stride = self.shape.stride
        window_counts = -(-texts.sizes // stride)
        starts = sizes_to_offsets(prefix_length + window_counts * stride)
        padded = np.full(starts[-1] + prefix_length + stride, self._end_id, np.int32)
        for text_index, start in enumerate((starts[:-1] + prefix_length).tolist()):
            ids = texts.run(text_index)
            padded[start : start + len(ids)] = ids
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        ids = sliding_window_view(padded, prefix_length + stride)[
            starts[text_indices] + offsets
        ]
        return Windows(
            ids,
            np.arange(stride) < (texts.sizes[text_indices] - offsets)[:, None],
            text_indices,
        )

    def log10_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's log10 likelihood: the sum of its ids' conditional log probabilities."""
        windows = self.windows(texts)
        weights = self.weights()
        totals = np.empty(len(windows.ids))
        for start in range(0, len(totals), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            targets = (
                windows.ids[rows, self.shape.overlap + 1 :].astype(np.intp).ravel()
            )
            hidden = self._hidden(weights, self._rows.take(windows.ids[rows, :-1]))
            log_probs = self._softmax.log_chances(
                weights.output, hidden, self._rows.take(targets)
            )
            log_probs += self._log_shares_of_row.take(targets)
            mask = windows.is_real[rows]
            totals[rows] = (log_probs.reshape(mask.shape) * mask) @ np.ones(
                mask.shape[1], np.float32
            )
        return np.bincount(windows.owners, totals, len(texts.sizes)) / np.log(10)

    def gradient(self, batch: Windows) -> np.ndarray:
        """Return the gradient w.r.t. ``parameters`` of the total loss in bits on non-padding targets."""
        weights, (width, overlap) = self.weights(), (
            self.shape.width,
            self.shape.overlap,
        )
        embedding_ids = self._rows.take(batch.ids)
        input_ids = embedding_ids[:, :-1].copy()
        targets = embedding_ids[:, overlap + 1 :].ravel()
        *attention_activations, residual, hidden = self._forward(weights, input_ids)
        inputs, inputs_t, query_inputs, queries, tanh_scores, attention, context = (
            attention_activations
        )
        loss_mask = batch.is_real.ravel().astype(np.float32)
        grad_output, grad_hidden = self._softmax.gradients(
            weights.output, hidden, targets, loss_mask
        )

        grad_hidden *= hidden != 0
        grad_residual = grad_hidden @ self._with_shortcut(weights.expand).T.copy()
        grad_expand = (residual.T @ grad_hidden)[:, :-width]
        grad_residual[:, -1] = 0
        grad_value = context.T @ grad_residual

        # Reuse activation buffers that are no longer needed, since they are still in the CPU cache.
        grad_context = np.matmul(
            grad_residual, weights.value.T.copy(), context
        ).reshape(queries.shape)
        grad_score = grad_context @ inputs_t
        grad_input = np.matmul(
            attention.mT, grad_context, inputs_t.reshape(inputs.shape)
        )
        grad_score *= attention
        attention *= self._row_sums(grad_score)
        grad_score -= attention
        grad_score *= np.subtract(
            1, np.square(tanh_scores, out=tanh_scores), out=tanh_scores
        )
        grad_score *= math.log(2)
        queries *= _LOGIT_CAP
        grad_query = np.matmul(grad_score, inputs, grad_context).reshape(-1, width)
        grad_input += np.matmul(grad_score.mT, queries, inputs)
        grad_query_input = np.matmul(
            grad_query, weights.query.T.copy(), queries.reshape(-1, width)
        )
        grad_query_input += grad_residual
        grad_input.reshape(len(input_ids), -1)[
            :, overlap * width :
        ] += grad_query_input.reshape(len(input_ids), -1)

        causal_mask = self._lags >= 0
        return _flatten_weights(
            Weights(
                embedding=_scatter_add_rows(
                    input_ids.ravel(), grad_input, len(weights.embedding)
                ),
                query=query_inputs.T @ grad_query,
                value=grad_value,
                lag_bias=np.bincount(
                    self._lags[causal_mask], grad_score.sum(axis=0)[causal_mask]
                ),
                expand=grad_expand,
                output=grad_output,
            )
        )

    def train(self, batches: Iterable[Windows], learning_rate: float) -> int:
        """Take one AdaGrad step per batch, and return the number of targets seen.

        A parameter's step size decays as its squared gradients accumulate, so rare subwords still
        learn quickly after frequent ones have converged.
        """
        self.parameters, self.squares, num_targets = (
            self.parameters.copy(),
            self.squares.copy(),
            0,
        )
        learning_rates = np.full_like(self.parameters, learning_rate)
        learning_rates[
            self._spans[0][1] : self._spans[-1][0]
        ] *= _SHARED_LEARNING_RATE_SCALE
        buffer = np.empty_like(self.squares)
        for batch in batches:
            gradients = self.gradient(batch)
            self.squares += np.square(gradients, out=buffer)
            gradients *= learning_rates
            self.parameters -= np.divide(
                gradients, np.sqrt(self.squares, out=buffer), out=gradients
            )
            num_targets += np.count_nonzero(batch.is_real)
        return num_targets

    def batches(
        self, texts: RaggedArray, batch_tokens: int, rng: np.random.Generator
    ) -> Iterator[Windows]:
        """Shuffle all windows of ``texts`` into batches of about ``batch_tokens`` targets."""
        windows = self.windows(texts)
        order = rng.permutation(len(windows.ids))
        batch_size = max(1, batch_tokens // self.shape.stride)
        shuffled = windows.rows(order)
        starts = range(0, len(order), batch_size)
        return (
            Windows(*(field[start : start + batch_size] for field in shuffled))
            for start in starts
        )

    def weights(self) -> Weights:
        views = (self.parameters[start:end] for start, end in self._spans)
        return Weights(*map(np.ndarray.reshape, views, self._shapes))

    def _hidden(self, weights: Weights, input_ids: np.ndarray) -> np.ndarray:
        batches = np.split(
            input_ids,
            range(_ATTENTION_BATCH_SIZE, len(input_ids), _ATTENTION_BATCH_SIZE),
        )
        return np.concatenate(
            [self._forward(weights, batch).hidden for batch in batches]
        )

    def _forward(self, weights: Weights, input_ids: np.ndarray) -> _Activations:
        """Run the forward pass.

        With a single head, the key projection is folded into ``query`` and ``value`` can be applied last.
        """
        inputs = weights.embedding.take(input_ids, axis=0)
        query_inputs = (
            inputs[:, self.shape.overlap :].copy().reshape(-1, self.shape.width)
        )
        queries = query_inputs @ (weights.query / _LOGIT_CAP)
        queries = queries.reshape(len(input_ids), -1, self.shape.width)
        inputs_t = inputs.mT.copy()
        scores = queries @ inputs_t
        scores += weights.lag_bias[self._lags] / _LOGIT_CAP
        attention = _LOGIT_CAP * np.tanh(scores, out=scores)
        np.exp2(attention, out=attention)
        attention *= self._is_visible
        attention /= self._row_sums(attention)
        context = (attention @ inputs).reshape(query_inputs.shape)
        residual = context @ weights.value
        residual += query_inputs
        residual[:, -1] = 1
        hidden = residual @ self._with_shortcut(weights.expand)
        hidden_by_window = hidden.reshape(len(input_ids), -1)
        np.maximum(hidden_by_window, self._floors, out=hidden_by_window)
        return _Activations(
            inputs,
            inputs_t,
            query_inputs,
            queries,
            scores,
            attention,
            context,
            residual,
            hidden,
        )

    def _with_shortcut(self, expand: np.ndarray) -> np.ndarray:
        """Append an identity block so one matmul yields the pre-activations and the skip connection."""
        return np.concatenate([expand, self._shortcut], axis=1)

    def _row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Return the row sum for every entry. For short rows, a matmul is faster than broadcasting."""
        sums = np.empty_like(scores)
        flat_shape = (-1, self.shape.window)
        for start in range(0, len(scores), _ATTENTION_BATCH_SIZE):
            batch = slice(start, start + _ATTENTION_BATCH_SIZE)
            np.matmul(
                scores[batch].reshape(flat_shape),
                self._summing,
                sums[batch].reshape(flat_shape),
            )
        return sums


def embedding_rows(counts: np.ndarray, architecture: Architecture) -> np.ndarray:
    """Map each id to its embedding row: its frequency rank, capped at the shared last row."""
    shared_row = (
        np.count_nonzero(counts)
        if architecture.embeddings is None
        else architecture.embeddings - 1
    )
    return np.minimum(np.argsort(np.argsort(-counts, kind="stable")), shared_row)


def _scatter_add_rows(
    indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``vectors`` by row index, viewing coordinate pairs as complex to halve the scatter-adds."""
    paired = vectors.reshape(len(indices), -1).view(
        np.result_type(vectors, np.complex64)
    )
    sums = np.zeros((num_rows, paired.shape[1]), paired.dtype)
    for column_sums, column in zip(sums.T, paired.T):
        np.add.at(column_sums, indices, column)
    return sums.view(vectors.dtype)


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([array.ravel() for array in weights], dtype=np.float32)
