"""A small convolutional text classifier (Kim, 2014) implemented in NumPy.

Words are hashed into buckets, and each bucket has an embedding. Filters of several widths are convolved over a
text's embeddings, max-pooled, and passed to a logistic output layer. Because of max pooling, an offensive phrase
contributes as much in a long text as in a short one.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bagframe.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from bagframe.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedTexts

# Number of windows convolved per chunk, so the convolution's memory use does not grow with text length.
WINDOWS_AT_ONCE = 16_384

# Smoothing pseudo-count: a word's initial evidence is computed as if it also appeared in this many average texts.
PRIOR_TEXTS = 5


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters.

    Of the 2^32 hash buckets, at most ``max_vectors`` get an embedding, chosen by highest document frequency.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    max_vectors: int = 1 << 17
    min_texts_per_vector: int = 2
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.02
    vector_rate: float = 0.05
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each lowercased word, and the word offsets of each text."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_LOWERCASE_TABLE)
    return words.hashes().astype(np.int32), words.bounds


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class TextCNN:
    """Model parameters and forward pass.

    ``vectors`` is the embedding matrix: one row per entry in ``buckets``, plus a final zero row for padding and
    out-of-vocabulary words. ``filters`` has shape (filters, max width, dimensions) and is zero-padded beyond each
    filter's own width.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _rows(self) -> pd.Index:
        return pd.Index(self.buckets)

    def windows(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the window starting at each word. Windows never cross text boundaries."""
        width = self.filters.shape[1]
        lengths = np.diff(offsets)
        positions = concat_ranges(lengths_to_offsets(lengths + width)[:-1], lengths)
        padded = np.full(len(buckets) + (len(lengths) + 1) * width, -1, np.int32)
        padded[positions] = self._rows.get_indexer(buckets)
        return np.lib.stride_tricks.sliding_window_view(padded, width)[positions]

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Apply each convolution filter to each window."""
        flat_filters = self.filters.reshape(len(self.filters), -1)
        return (
            flat_filters
            @ self.vectors.take(windows, axis=0).reshape(-1, flat_filters.shape[1]).T
        )

    def activate(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's ReLU features and probability from its max-pooled filter responses."""
        features = np.maximum(pooled + self.filter_biases, 0)
        return features, _sigmoid(
            features.astype(np.float64) @ self.weights + self.bias
        )

    def probabilities(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each text.

        Pooling includes an implicit all-padding window, so an empty text scores the same as one that contains only
        out-of-vocabulary words.
        """
        windows = self.windows(buckets, offsets)
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pooled = np.zeros((len(offsets) - 1, len(self.filters)), np.float32)
        for chunk_start in range(0, len(windows), WINDOWS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + WINDOWS_AT_ONCE)
            starts = find_run_starts(text_ids[chunk])
            rows = text_ids[chunk][starts]
            chunk_max = np.maximum.reduceat(
                self.respond(windows[chunk]), starts, axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], chunk_max.T)
        return self.activate(pooled)[1]


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates one parameter array in place."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._values -= (
            learning_rate * self._mean / (1 - 0.9**self._steps) / denominator
        )


def _positive_class_evidence(
    pos_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score from 0 to 1 how far each word's positive rate exceeds the base rate. Rare words shrink towards 0."""
    excess = (
        (pos_freq - base_rate * doc_freq)
        / (doc_freq + PRIOR_TEXTS)
        / max(1 - base_rate, 1e-9)
    )
    return np.clip(excess, 0, 1)


class _Trainer:
    """Mini-batch trainer that initialises the first embedding dimension with a target encoding.

    Max pooling only propagates gradients to words that already respond strongly, so each embedding starts with the
    word's evidence for the positive class. Training uses leave-one-out values to avoid target leakage, which would
    make rare words look far more predictive than they are on unseen texts. This needs one embedding copy per label.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        settings: NetworkSettings,
    ):
        self._buckets = buckets
        self._bounds = offsets
        self._labels = labels
        self._settings = settings
        self.random = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._taps = (np.arange(widths.max()) < widths[:, None])[:, :, None]

        vocabulary, doc_freq, pos_freq = self._count_words()
        base_rate = pos_freq.sum() / max(doc_freq.sum(), 1)
        self.network = network = self._initial_network(vocabulary)
        self._views = [replace(network, vectors=network.vectors.copy()) for _ in (0, 1)]
        network.vectors[:-1, 0] = _positive_class_evidence(
            pos_freq, doc_freq, base_rate
        )
        for label, view in enumerate(self._views):
            view.vectors[:-1, 0] = _positive_class_evidence(
                pos_freq - label, doc_freq - 1, base_rate
            )
        self._optimisers = [
            *map(
                _Adam,
                (network.filters, network.filter_biases, network.weights, network.bias),
            )
        ]

    def _count_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary buckets and their document frequencies, overall and among positive texts."""
        buckets_per_text = [
            np.unique(self._buckets[start:end]) for start, end in pairwise(self._bounds)
        ]
        buckets, doc_freq = np.unique(
            np.concatenate([self._buckets[:0], *buckets_per_text]), return_counts=True
        )
        selected = np.argsort(-doc_freq, kind="stable")[: self._settings.max_vectors]
        selected = selected[doc_freq[selected] >= self._settings.min_texts_per_vector]
        positive_buckets = np.sort(
            np.concatenate(
                [self._buckets[:0], *compress(buckets_per_text, self._labels)]
            )
        )
        start, end = (
            np.searchsorted(positive_buckets, buckets[selected], side)
            for side in ("left", "right")
        )
        return buckets[selected], doc_freq[selected], end - start

    def _initial_network(self, vocabulary: np.ndarray) -> TextCNN:
        n_filters = len(self._taps)
        dimensions = self._settings.dimensions
        vectors = self.random.normal(0, 0.01, (len(vocabulary) + 1, dimensions))
        vectors[-1] = 0
        filters = self.random.normal(
            0, 0.3, (n_filters, self._taps.shape[1], dimensions)
        )
        filters[:, :, 0] += 1
        params = (
            vectors,
            filters * self._taps,
            np.zeros(n_filters),
            np.full(n_filters, 0.1),
            np.full(1, -2.0),
        )
        return TextCNN(vocabulary, *(param.astype(np.float32) for param in params))

    def step(self, batch: np.ndarray, sample_weights: np.ndarray, pace: float) -> None:
        """Run one gradient descent step on a batch's weighted log loss. ``pace`` scales the learning rates."""
        network = self.network
        lengths = self._bounds[batch + 1] - self._bounds[batch]
        offsets = lengths_to_offsets(lengths)
        windows = network.windows(
            self._buckets[concat_ranges(self._bounds[batch], lengths)], offsets
        )
        max_windows = np.full((len(batch), *network.filters.shape[:2]), -1)
        embeddings = network.vectors[max_windows]
        for i in np.flatnonzero(lengths):
            view = self._views[self._labels[batch[i]]]
            text_windows = windows[offsets[i] : offsets[i + 1]]
            scores = view.respond(text_windows)
            max_windows[i] = np.where(
                scores.max(axis=1, keepdims=True) > 0,
                text_windows[scores.argmax(axis=1)],
                -1,
            )
            embeddings[i] = view.vectors[max_windows[i]]

        features, probabilities = network.activate(
            np.einsum("tfwd,fwd->tf", embeddings, network.filters)
        )
        grad_logits = (
            (probabilities - self._labels[batch]) * sample_weights[batch] / len(batch)
        )
        grad_pooled = grad_logits[:, None] * network.weights * (features > 0)
        grad_vectors = (
            grad_pooled[:, :, None, None]
            * network.filters
            * (max_windows >= 0)[..., None]
        )
        for model in (network, *self._views):
            np.subtract.at(
                model.vectors,
                max_windows,
                (pace * self._settings.vector_rate * grad_vectors).astype(np.float32),
            )
        grad_filters = np.einsum("tf,tfwd->fwd", grad_pooled, embeddings) * self._taps
        gradients = (
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(),
        )
        for optimiser, gradient in zip(self._optimisers, gradients):
            optimiser.step(gradient, pace * self._settings.learning_rate)


def train_network(
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    settings: NetworkSettings,
) -> TextCNN:
    """Train a binary classifier on hashed texts with 0/1 labels and sample weights. Training is deterministic."""
    trainer = _Trainer(buckets, offsets, labels, settings)
    if len(labels):
        batches_per_epoch = math.ceil(len(labels) / settings.batch_texts)
        epochs = max(settings.epochs, math.ceil(settings.min_steps / batches_per_epoch))
        permutations = (trainer.random.permutation(len(labels)) for _ in range(epochs))
        batches = [
            batch
            for indices in permutations
            for batch in np.array_split(indices, batches_per_epoch)
        ]
        for step, batch in enumerate(batches):
            trainer.step(batch, sample_weights, pace=1 - step / len(batches))
    return trainer.network
