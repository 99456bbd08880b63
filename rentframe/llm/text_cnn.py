"""A convolutional text classifier in NumPy (based on Kim, 2014), for labels determined by a few words or phrases.

A word's vector is the sum of the hashed embeddings of the word and its byte prefixes, so inflected forms share
parameters. Filters of several widths are convolved over the vectors and max-pooled over the whole text, and the
pooled features feed a logistic output unit.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.llm.batches import split_batch
from rentframe.llm.training import Adam
from rentframe.llm.words import (
    lengths_to_offsets,
    hashes_to_buckets,
    to_flat_bytes,
    pad_lists,
    concat_ranges,
    short_hashes,
    split_words,
)

_STEM_BYTES = (4, 5, 6, 7)

# Peak encoding memory is about 30 times the text size, so training texts are encoded and stored in small chunks.
_PART_BYTES = 1 << 20

# Wilson interval z-score: the standard errors by which a word's positive rate must exceed the base rate for its
# embedding to be initialised above zero.
_EVIDENCE_MARGIN = 3.0


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. Training runs for `epochs`, with a minimum of `min_steps` batches."""

    bucket_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.02


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as lists of indices into `buckets`, which holds each word's embedding indices."""

    buckets: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def select(self, indices: np.ndarray) -> Self:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        word_ids, tokens = np.unique(
            self.tokens[concat_ranges(self.bounds[indices], lengths)],
            return_inverse=True,
        )
        return type(self)(self.buckets[word_ids], tokens, lengths_to_offsets(lengths))


_Part = tuple[_EncodedTexts, np.ndarray]


class TextCNN:
    """Binary text classifier. Embedding row 0 is fixed at zero for padding and for stems longer than their word."""

    def __init__(self, settings: NetworkSettings, rng: np.random.Generator):
        self.settings = settings
        self.embeddings = np.zeros(
            ((1 << settings.bucket_bits) + 1, settings.dimensions), np.float32
        )
        shapes = [
            (width, settings.filters, settings.dimensions) for width in settings.widths
        ]
        self.kernels = [
            rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes
        ]
        self.filter_bias = np.full(len(shapes) * settings.filters, 0.01, np.float32)
        self.output = np.zeros(len(self.filter_bias), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(cls, rows: pa.RecordBatch, settings: NetworkSettings, seed: int) -> Self:
        """Train on shuffled (text, label) rows with labels 0 and 1. With no positive labels, every score is near 0."""
        rng = np.random.default_rng(seed)
        network = cls(settings, rng)
        num_positive = np.count_nonzero(rows["label"])
        network.output_bias += np.log(
            (num_positive + 0.01) / (len(rows) - num_positive + 1)
        )
        if not 0 < num_positive < len(rows):
            return network
        chunks = split_batch(rows, "text", _PART_BYTES)
        parts = [
            (network._encode(chunk["text"]), chunk["label"].to_numpy())
            for chunk in chunks
        ]
        network._start_from_word_evidence(parts, num_positive / len(rows))
        optimisers = [Adam(weights) for weights in network._dense_weights()]
        batches = []
        while len(batches) < max(
            settings.epochs * len(rows) / settings.batch_size, settings.min_steps
        ):
            batches += _build_epoch_batches(parts, settings.batch_size, rng)
        for step, ((texts, labels), batch_indices) in enumerate(batches):
            lr_scale = 1 - step / len(batches)
            dense_grads, buckets, embedding_grads = network._gradients(
                texts.select(batch_indices), labels[batch_indices]
            )
            for optimiser, gradient in zip(optimisers, dense_grads, strict=True):
                optimiser.step(gradient, settings.learning_rate * lr_scale)
            np.subtract.at(
                network.embeddings,
                buckets,
                settings.embedding_rate * lr_scale * embedding_grads[:, None],
            )
            network.embeddings[0] = 0
        return network

    @classmethod
    def restore(
        cls, settings: NetworkSettings, weights: Mapping[str, np.ndarray]
    ) -> Self:
        """Restore a network from saved `weights`."""
        network = cls(settings, np.random.default_rng(0))
        for name, array in network.weights().items():
            array[...] = weights[name]
        return network

    def weights(self) -> dict[str, np.ndarray]:
        """Return all learned parameters, keyed by name."""
        return {
            "embeddings": self.embeddings,
            **{f"kernel{index}": kernel for index, kernel in enumerate(self.kernels)},
            "filter_bias": self.filter_bias,
            "output": self.output,
            "output_bias": self.output_bias,
        }

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        vectors, _, spans = self._vectors(self._encode(texts))
        feature_maps = (_convolve(vectors, kernel) for kernel in self.kernels)
        pooled = [
            np.maximum.reduceat(feature_map, spans.ravel(), axis=1)[:, ::2]
            for feature_map in feature_maps
        ]
        return self._head(np.concatenate(pooled).T)[1]

    def _encode(self, texts: pa.Array) -> _EncodedTexts:
        words = split_words(pc.utf8_lower(texts), split_marks=True)
        vocab_bytes, offsets = to_flat_bytes(words.vocabulary)
        buckets = [
            hashes_to_buckets(words.vocabulary_hashes(), self.settings.bucket_bits) + 1
        ]
        for length in _STEM_BYTES:
            stem_buckets = (
                hashes_to_buckets(
                    short_hashes(vocab_bytes, offsets[:-1], length),
                    self.settings.bucket_bits,
                )
                + 1
            )
            buckets.append(stem_buckets * (np.diff(offsets) >= length))
        return _EncodedTexts(np.stack(buckets, axis=1), words.indices, words.bounds)

    def _vectors(
        self, texts: _EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vector and token at each position, and each text's range of window start positions.

        Each text is right-padded with token -1, so no window overlaps the next text and even an empty text has one.
        """
        max_width = max(self.settings.widths)
        word_vectors = np.zeros(
            (len(texts.buckets) + 1, self.settings.dimensions), np.float32
        )
        for buckets in texts.buckets.T:
            word_vectors[:-1] += self.embeddings.take(buckets, axis=0)
        tokens, offsets = pad_lists(texts.tokens, texts.bounds, -1, max_width + 1)
        return (
            word_vectors.take(tokens, axis=0),
            tokens,
            np.stack([offsets[:-1], offsets[1:] - max_width], axis=1),
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ReLU activations and output probabilities from the max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = (hidden @ self.output + self.output_bias).astype(float)
        return hidden, np.exp(-np.logaddexp(0, -logits))

    def _dense_weights(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_bias, self.output, self.output_bias]

    def _gradients(
        self, texts: _EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the summed log loss.

        Return the dense weight gradients, and the buckets and gradients of the words selected by max pooling.
        """
        vectors, tokens, spans = self._vectors(texts)
        argmax_positions, pooled = [], []
        for kernel in self.kernels:
            feature_map = _convolve(vectors, kernel)
            argmax_positions.append(
                np.stack(
                    [
                        start + feature_map[:, start:stop].argmax(axis=1)
                        for start, stop in spans
                    ]
                )
            )
            pooled.append(
                feature_map[np.arange(self.settings.filters), argmax_positions[-1]]
            )
        hidden, probability = self._head(np.concatenate(pooled, axis=1))
        error = (probability - labels).astype(np.float32)
        pooled_grads = error[:, None] * self.output * (hidden > 0)
        kernel_grads, positions, vector_grads = [], [], []
        for kernel, starts, pooled_grad in zip(
            self.kernels,
            argmax_positions,
            np.hsplit(pooled_grads, len(argmax_positions)),
            strict=True,
        ):
            window = starts + np.arange(len(kernel))[:, None, None]
            kernel_grads.append(np.einsum("tf,wtfd->wfd", pooled_grad, vectors[window]))
            positions.append(window.ravel())
            vector_grads.append(
                np.einsum("tf,wfd->wtfd", pooled_grad, kernel).reshape(window.size, -1)
            )
        word_ids = tokens[np.concatenate(positions)]
        dense_grads = [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ]
        return (
            dense_grads,
            texts.buckets[word_ids[word_ids >= 0]],
            np.concatenate(vector_grads)[word_ids >= 0],
        )

    def _start_from_word_evidence(
        self, parts: list[_Part], positive_rate: float
    ) -> None:
        """Initialise each embedding's first dimension from the Wilson lower bound of its word's positive rate.

        Max pooling passes a gradient to only one window per filter. With random initialisation, that is rarely the
        relevant window in a long text, and the network memorises the training texts instead.
        """
        doc_counts = np.zeros((2, len(self.embeddings)), np.float32)
        for texts, labels in parts:
            for label, start, stop in zip(
                labels, texts.bounds, texts.bounds[1:], strict=False
            ):
                doc_counts[label, texts.buckets[texts.tokens[start:stop]]] += 1
        total = np.maximum(doc_counts.sum(axis=0), 1)
        z_score = _EVIDENCE_MARGIN
        margin = z_score * np.sqrt(
            doc_counts[0] * doc_counts[1] / total + z_score**2 / 4
        )
        wilson_lower_bound = (doc_counts[1] + z_score**2 / 2 - margin) / (
            total + z_score**2
        )
        self.embeddings[1:, 0] = np.maximum(wilson_lower_bound - positive_rate, 0)[1:]
        self.embeddings[:, 0] /= max(self.embeddings[:, 0].max(), 0.1)


def _build_epoch_batches(
    parts: list[_Part], batch_size: int, rng: np.random.Generator
) -> list[tuple[_Part, np.ndarray]]:
    """Return shuffled mini-batches that cover every text once. Each batch is drawn from a single part."""
    batches = [
        (part, batch_indices)
        for part in parts
        for batch_indices in np.array_split(
            rng.permutation(len(part[1])), -(-len(part[1]) // batch_size)
        )
    ]
    return [batches[index] for index in rng.permutation(len(batches))]


def _convolve(vectors: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Apply a 1D convolution and return each filter's output at every window start position."""
    num_windows = len(vectors) - len(kernel) + 1
    feature_map = kernel[0] @ vectors[:num_windows].T
    for shift in range(1, len(kernel)):
        feature_map += kernel[shift] @ vectors[shift : shift + num_windows].T
    return feature_map
