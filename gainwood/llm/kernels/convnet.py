"""A byte-level convolutional network for text classification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gainwood.llm.kernels.learning import Adam, sigmoid
from gainwood.llm.kernels.texts import concat_ranges, to_buffer

CHUNK_BYTES = 128

# Padding token for texts shorter than one chunk.
_PADDING = 256
# Number of chunks convolved at once, chosen so that their activations fit in the CPU cache.
_BLOCK_CHUNKS = 64


class ByteConvNet(NamedTuple):
    """A convolution over byte embeddings, max-pooled per chunk, with a hidden layer producing chunk features.

    Chunks overlap by the filter width minus one, so every window of the text is covered. The features
    are mean- and max-pooled over all chunks and fed to one logistic unit, so the score can reflect
    both the text's overall content and its strongest local signal.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        width: int = 12,
        depth: int = 6,
        n_filters: int = 32,
        n_hidden: int = 32,
    ) -> "ByteConvNet":
        """Initialize an untrained network, which scores every text 0.5."""

        def sample_normal(n_rows: int, n_cols: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_cols)).astype(np.float32)

        hidden = sample_normal(n_filters, n_hidden, n_filters**-0.5)
        zeros = (np.zeros(size, np.float32) for size in (n_hidden, 2 * n_hidden, 1))
        filters = sample_normal(width * depth, n_filters, (width * depth) ** -0.5)
        return cls(
            sample_normal(_PADDING + 1, depth, 1),
            filters,
            hidden - hidden.mean(axis=0),
            *zeros
        )

    def fit(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        rng: np.random.Generator,
        n_steps: int,
        batch_size: int = 12,
        learning_rate: float = 0.02,
    ) -> None:
        """Train in place on mini-batches of up to ``batch_size`` full texts per class."""
        class_rows = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        optimizer = Adam(self, learning_rate, n_steps)
        for _ in range(n_steps if class_rows else 0):
            batch = np.concatenate(
                [
                    rng.choice(rows, min(batch_size, len(rows)), replace=False)
                    for rows in class_rows
                ]
            )
            optimizer.step(self.gradients(texts.take(batch), labels[batch]))

    def score(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text. Null text is treated as empty."""
        chunks, counts = self._cut(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._convolve(chunks)]
        )
        return pa.array(sigmoid(self._combine(pooled, counts)[-1].astype(np.float64)))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> "ByteConvNet":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        chunks, counts = self._cut(texts)
        max_indices = np.concatenate(
            [activations.argmax(axis=0) for activations in self._convolve(chunks)]
        )
        # Only each filter's argmax window in a chunk contributes to the gradient. Shape: (filter, chunk, byte).
        windows = sliding_window_view(chunks, self._width, axis=1)[
            np.arange(len(chunks)), max_indices.T
        ]
        inputs = self.embeddings.take(windows, axis=0).reshape(*windows.shape[:2], -1)
        pooled = (inputs @ self.filters.T[:, :, None])[:, :, 0].T
        chunk_features, text_features, logits = self._combine(pooled, counts)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_means, d_maxima = np.hsplit(np.outer(d_logits, self.output), 2)
        is_max = chunk_features == np.hsplit(text_features, 2)[1].repeat(counts, axis=0)
        n_maxima = np.add.reduceat(
            is_max, np.cumsum(counts) - counts, dtype=logits.dtype
        )
        d_features = (d_means / counts[:, None].astype(logits.dtype)).repeat(
            counts, axis=0
        )
        d_features = (
            d_features + is_max * (d_maxima / n_maxima).repeat(counts, axis=0)
        ) * (chunk_features > 0)
        d_pooled = (d_features @ self.hidden.T).T
        filter_weights = self.filters.T.reshape(len(d_pooled), 1, self._width, -1)
        token_ids = windows.ravel().astype(np.intp)
        d_embeddings = [
            np.bincount(
                token_ids,
                (d_pooled[:, :, None] * filter_weights[..., k]).ravel(),
                len(self.embeddings),
            )
            for k in range(filter_weights.shape[-1])
        ]
        return ByteConvNet(
            np.stack(d_embeddings, axis=1),
            (d_pooled[:, None, :] @ inputs)[:, 0].T,
            pooled.T @ d_features,
            d_features.sum(axis=0),
            d_logits @ text_features,
            d_logits.sum(keepdims=True),
        )

    @property
    def _width(self) -> int:
        return len(self.filters) // self.embeddings.shape[1]

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all chunks and the chunk count per text. Each text's last chunk is aligned to its end."""
        content, offsets = to_buffer(texts)
        lengths = np.diff(offsets)
        stride = CHUNK_BYTES - self._width + 1
        last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        counts = -(-last_starts // stride) + 1
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            last_starts.repeat(counts),
        )
        padded = np.append(content, np.zeros(CHUNK_BYTES, np.int16))
        chunks = sliding_window_view(padded, CHUNK_BYTES)[
            starts + offsets[:-1].repeat(counts)
        ]
        chunks[np.arange(CHUNK_BYTES) >= lengths.repeat(counts)[:, None]] = _PADDING
        return chunks, counts

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (position, chunk, filter) for each block of chunks."""
        for start in range(0, len(chunks), _BLOCK_CHUNKS):
            embedded = self.embeddings.take(
                chunks[start : start + _BLOCK_CHUNKS], axis=0
            )
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), len(self.filters), axis=1
            )
            yield windows[:, :: self.embeddings.shape[1]].transpose(
                1, 0, 2
            ) @ self.filters

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the hidden features of each chunk, and the pooled features and logit of each text."""
        chunk_features = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        offsets = np.cumsum(counts) - counts
        means = np.add.reduceat(chunk_features, offsets) / counts[:, None].astype(
            chunk_features.dtype
        )
        text_features = np.hstack([means, np.maximum.reduceat(chunk_features, offsets)])
        return (
            chunk_features,
            text_features,
            (text_features * self.output).sum(axis=1) + self.output_bias,
        )
