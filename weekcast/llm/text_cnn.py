"""A small convolutional text classifier in numpy (Kim, 2014).

Each word embedding is the sum of three rows of a shared table. Two are indexed by the word's hash, so a single
collision does not conflate two words, and one by its prefix, which inflected forms share. Filters of several widths
are convolved over the full text, followed by k-max pooling (Kalchbrenner et al., 2014) and a logistic output layer.
Unlike max pooling, keeping the top k activations distinguishes an isolated word from repeated abuse.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weekcast.llm.arrays import HASH_MULTIPLIER_64, mix64, mark_run_starts
from weekcast.llm.words import LETTERS_AND_DIGITS, Words

NUM_EMBEDDINGS = 1 << 19
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 3
STEM_BYTES = 4
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
PADDING_INDEX = 0
SLICE_WORDS = 1 << 13

TRAINING_STEPS = 400
BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3


def compute_embedding_indices(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return three embedding indices per word, with padding after each text, and the text boundary offsets."""
    words = Words.of(
        [text.decode(errors="replace").lower().encode() for text in texts],
        LETTERS_AND_DIGITS,
    )
    hashes = words.hashes()
    stem_hashes = mix64(words.heads(STEM_BYTES) + HASH_MULTIPLIER_64)
    positions, bounds = words.spaced(MAX_FILTER_WIDTH)
    indices = np.full((3, bounds[-1]), PADDING_INDEX, np.int32)
    for row, bits in zip(
        indices, (hashes >> 32, hashes & 0xFFFFFFFF, stem_hashes >> 32), strict=True
    ):
        row[positions] = 1 + (bits * (NUM_EMBEDDINGS - 1) >> 32)
    return indices, bounds


@dataclass
class TextCnn:
    """Model weights. Each row of ``filters`` is zero-padded from its own width to ``MAX_FILTER_WIDTH`` words."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        pooled = np.full(
            (len(texts), len(self.filters), POOLING_TOP_K), -np.inf, np.float32
        )
        indices, bounds = compute_embedding_indices(texts)
        # Every window that starts in the padding, except the first, extends into the next text.
        crosses_boundary = np.zeros(bounds[-1], bool)
        crosses_boundary[bounds[1:, None] - np.arange(1, MAX_FILTER_WIDTH)] = True
        for start in range(0, bounds[-1] - MAX_FILTER_WIDTH + 1, SLICE_WORDS):
            activations = (
                self.filters
                @ self.windows(
                    indices[:, start : start + SLICE_WORDS + MAX_FILTER_WIDTH - 1]
                ).T
            )
            end = start + activations.shape[1]
            activations[:, np.flatnonzero(crosses_boundary[start:end])] = -np.inf
            local_bounds = np.clip(bounds, start, end) - start
            for i in np.flatnonzero(np.diff(local_bounds)):
                pooled[i], _ = _k_max_pool(
                    np.hstack(
                        [
                            pooled[i],
                            activations[:, local_bounds[i] : local_bounds[i + 1]],
                        ]
                    )
                )
        return self.output(np.maximum(pooled + self.filter_bias, 0))

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings for each sliding window of ``MAX_FILTER_WIDTH`` words."""
        embedded = self.embeddings.take(rows, axis=0).sum(axis=0)
        return sliding_window_view(embedded.ravel(), MAX_FILTER_WIDTH * EMBEDDING_DIM)[
            ::EMBEDDING_DIM
        ].copy()

    def output(self, features: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer."""
        return (
            1
            + np.tanh(
                ((features * self.weights).sum(axis=(-2, -1), dtype=float) + self.bias)
                / 2
            )
        ) / 2


def train(
    texts: list[bytes], labels: np.ndarray, base_rate: float, seed: int = 0
) -> TextCnn:
    """Train by gradient descent on class-balanced mini-batches, then adjust the bias to the prior ``base_rate``.

    If either class has no examples, the model predicts ``base_rate`` for every text.
    """
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)
        < EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )
    model = TextCnn(
        embeddings=0.02
        * rng.standard_normal((NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32),
        filters=0.2 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        filter_bias=np.zeros((len(filter_mask), 1), np.float32),
        weights=np.zeros((len(filter_mask), POOLING_TOP_K), np.float32),
        bias=np.zeros((), np.float32),
    )
    model.embeddings[PADDING_INDEX] = 0
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, indices_by_label)):
        examples = [compute_embedding_indices([text])[0] for text in texts]
        model.embeddings[:, 0] = _compute_label_association(examples, labels)
        optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
        for _ in range(TRAINING_STEPS):
            batch = np.concatenate(
                [rng.choice(indices, BATCH_SIZE // 2) for indices in indices_by_label]
            )
            gradients = [_backpropagate(model, examples[i], labels[i]) for i in batch]
            d_filters, d_filter_bias, d_weights, d_bias = (
                np.mean(grads, axis=0) for grads in zip(*gradients, strict=True)
            )
            d_filters = (d_filters + WEIGHT_DECAY * model.filters) * filter_mask
            optimizer.step(
                [
                    d_filters,
                    d_filter_bias,
                    d_weights + WEIGHT_DECAY * model.weights,
                    d_bias,
                ]
            )
    model.bias += np.log(base_rate / (1 - base_rate))
    return model


def _compute_label_association(
    examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each embedding row's association with the positive class, from 0 to 1.

    The scores initialize the first embedding dimension (Li et al., 2017). Max pooling only propagates gradients to
    words that already have high activations, so random initialization would rarely find the few predictive words among
    thousands. Each row's excess positive rate is discounted by the probability that it arose by chance, given the
    number of rows compared.
    """
    counts = np.zeros((2, NUM_EMBEDDINGS))
    for indices, label in zip(examples, labels, strict=True):
        sorted_indices = np.sort(indices, axis=None)
        counts[label, sorted_indices[mark_run_starts(sorted_indices)]] += 1
    total, prior = counts.sum(axis=0), labels.mean()
    positive_rate = (counts[1] + prior) / (total + 1)
    log_odds = counts[1] * np.log(positive_rate / prior) + counts[0] * np.log(
        (1 - positive_rate) / (1 - prior)
    )
    confidence = (1 + np.tanh((log_odds - np.log(np.count_nonzero(total)) / 2) / 2)) / 2
    return confidence * (np.maximum(positive_rate - prior, 0) / (1 - prior)) ** 2


def _backpropagate(model: TextCnn, rows: np.ndarray, label: int) -> list[np.ndarray]:
    """Update the embeddings of words selected by pooling in place, and return gradients for the other parameters."""
    windows = model.windows(rows)
    pooled, top_positions = _k_max_pool(model.filters @ windows.T)
    features = np.maximum(pooled + model.filter_bias, 0)
    error = np.float32(model.output(features) - label)
    d_pooled = error * model.weights * (features > 0)
    embedding_indices = rows[:, top_positions[..., None] + np.arange(MAX_FILTER_WIDTH)]
    updates = -EMBEDDING_LEARNING_RATE * d_pooled[..., None] * model.filters[:, None]
    np.add.at(
        model.embeddings,
        embedding_indices,
        updates.reshape(*top_positions.shape, MAX_FILTER_WIDTH, EMBEDDING_DIM),
    )
    model.embeddings[PADDING_INDEX] = 0
    return [
        (d_pooled[..., None] * windows[top_positions]).sum(axis=1),
        d_pooled.sum(axis=1, keepdims=True),
        error * features,
        error,
    ]


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's ``POOLING_TOP_K`` largest activations in descending order, and their positions.

    Missing values are -inf. The selected entries of ``activations`` are overwritten with -inf.
    """
    filter_indices = np.arange(len(activations))
    values = []
    positions = []
    for _ in range(POOLING_TOP_K):
        positions.append(activations.argmax(axis=1))
        values.append(activations[filter_indices, positions[-1]])
        activations[filter_indices, positions[-1]] = -np.inf
    return np.array(values).T, np.array(positions).T


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default betas and epsilon. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.n_steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self.n_steps += 1
        step_size = (
            LEARNING_RATE * np.sqrt(1 - 0.999**self.n_steps) / (1 - 0.9**self.n_steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
