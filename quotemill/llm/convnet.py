"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

A text is an array of tokens, each a row of hashed ids whose embeddings are summed. Filters of several widths
are convolved with the embeddings, followed by k-max pooling, a ReLU and a linear layer that outputs logits.
With k above 1, a single ambiguous word has less influence than several.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quotemill.llm.logistic import sigmoid

# The padding token id. Its embedding is always zero.
PADDING = 0

_BLOCK_TOKENS = 1 << 13
_PRIOR_TEXTS = 20


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    pooled: int = 3
    epochs: int = 4
    min_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 1.0


@dataclass
class ConvNet:
    """Model weights. ``filters[filter, position, dimension]`` are zero-padded to one width and masked by ``reach``."""

    embeddings: np.ndarray
    filters: np.ndarray
    reach: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        shape: ConvNetConfig,
        seed: int,
    ) -> "ConvNet":
        """Minimise the logistic loss in mini-batches, using SGD for the embeddings and AdaGrad for the rest."""
        rng = np.random.default_rng(seed)
        net = cls._initial(texts, labels, shape, rng)
        dense_params = [net.filters, net.filter_biases, net.output, net.output_bias]
        accumulators = [np.full_like(param, 1e-4) for param in dense_params]
        steps = (
            max(shape.min_steps, shape.epochs * len(texts) // shape.batch_size)
            if len(texts)
            else 0
        )
        for batch in (
            rng.permutation(steps * shape.batch_size) % max(len(texts), 1)
        ).reshape(-1, shape.batch_size):
            gradients, ids, embedding_gradients = net.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            for param, accumulator, gradient in zip(
                dense_params, accumulators, gradients
            ):
                accumulator += gradient**2
                param -= shape.learning_rate * gradient / np.sqrt(accumulator)
            np.subtract.at(
                net.embeddings, ids, shape.embedding_rate * embedding_gradients
            )
            net.embeddings[PADDING] = 0
        return net

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of label 1 for each text."""
        pooled = np.array([self._pool(text)[0] for text in texts], np.float64).reshape(
            len(texts), *self.output.shape
        )
        return self._read_out(np.maximum(pooled + self.filter_biases, 0))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean-loss gradients of the four dense parameters, the embedding ids, and their gradients."""
        pooled, positions = zip(*map(self._pool, texts))
        offsets = np.arange(self.filters.shape[1])
        ids = np.stack(
            [
                self._padded(text)[starts[..., None] + offsets]
                for text, starts in zip(texts, positions)
            ]
        )
        hidden = np.maximum(np.stack(pooled) + self.filter_biases, 0)
        errors = ((sigmoid(self._read_out(hidden)) - labels) / len(texts)).astype(
            hidden.dtype
        )
        hidden_errors = errors[:, None, None] * self.output * (hidden > 0)
        dense_gradients = [
            np.einsum("tkf,tkfpd->fpd", hidden_errors, self.embeddings[ids].sum(axis=4))
            * self.reach,
            hidden_errors.sum(axis=(0, 1)),
            np.einsum("t,tkf->kf", errors, hidden),
            errors.sum(keepdims=True),
        ]
        return (
            dense_gradients,
            ids,
            (hidden_errors[..., None, None] * self.filters)[..., None, :],
        )

    def _read_out(self, hidden: np.ndarray) -> np.ndarray:
        return (hidden * self.output).sum(axis=(1, 2)) + self.output_bias

    def _padded(self, text: np.ndarray) -> np.ndarray:
        """Pad the text so that it has at least k windows, even when empty."""
        padding = self.filters.shape[1] + len(self.output) - 1
        return np.concatenate(
            [text, np.full((padding, text.shape[1]), PADDING, text.dtype)]
        )

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top k activations and their positions. Long texts are processed in blocks."""
        padded = self._padded(text)
        width = self.filters.shape[1]
        k = len(self.output)
        block_values, block_positions = [], []
        for start in range(0, len(text) + k, _BLOCK_TOKENS):
            vectors = self.embeddings.take(
                padded[start : start + _BLOCK_TOKENS + width - 1].T, axis=0
            ).sum(axis=0)
            length = len(vectors) - width + 1
            activations = sum(
                self.filters[:, offset] @ vectors[offset : offset + length].T
                for offset in range(width)
            )
            top_values, top_indices = _pop_top_k(activations, k)
            block_values.append(top_values)
            block_positions.append(start + top_indices)
        if len(block_values) == 1:
            return block_values[0], block_positions[0]
        top_values, top_indices = _pop_top_k(np.concatenate(block_values).T, k)
        return top_values, np.take_along_axis(
            np.concatenate(block_positions), top_indices, axis=0
        )

    @classmethod
    def _initial(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        shape: ConvNetConfig,
        rng: np.random.Generator,
    ) -> "ConvNet":
        """Initialise small random weights, seeding one embedding dimension with each id's log-count ratio.

        The filters are biased towards that dimension. Pooling backpropagates to one window in a whole text,
        so a purely random initialisation rarely finds the predictive words.
        """
        widths = np.repeat(shape.widths, shape.filters_per_width)
        filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        embeddings = 0.02 * rng.standard_normal(
            (shape.buckets, shape.dimensions), np.float32
        )
        embeddings[:, 0] = _log_count_ratios(texts, labels, shape.buckets)
        embeddings[PADDING] = 0
        filters = rng.normal(0, 0.2, (len(widths), widths.max(), shape.dimensions))
        filters[:, :, 0] += 1 / widths[:, None]
        biases = -rng.uniform(0, 1, len(widths))
        output = rng.uniform(0, 0.1, (shape.pooled, len(widths)))
        weights = (filters * filter_mask, filter_mask, biases, output, np.array([-1.0]))
        return cls(embeddings, *(values.astype(np.float32) for values in weights))


def _pop_top_k(activations: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` values and their columns as ``[rank, row]``, setting them to -inf in place."""
    rows = np.arange(len(activations))
    values = np.empty((count, len(rows)), activations.dtype)
    columns = np.empty((count, len(rows)), np.int64)
    for rank in range(count):
        columns[rank] = max_indices = activations.argmax(axis=1)
        values[rank] = activations[rows, max_indices]
        activations[rows, max_indices] = -np.inf
    return values, columns


def _log_count_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Estimate how much the presence of each id shifts the log-odds of label 1, smoothed towards 0 for rare ids.

    The first text containing an id is not counted; otherwise rare words would leak each training text's label.
    """
    prior = _PRIOR_TEXTS * (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    doc_counts = np.zeros((2, buckets))
    for text, label in zip(texts, labels):
        # Advanced indexing increments a repeated id only once, so this counts document frequency.
        doc_counts[label, text.ravel()] += 1
    log_negative, log_positive = np.log1p(
        np.maximum(doc_counts - 1, 0) / prior[:, None]
    )
    return log_positive - log_negative
