"""Bag-of-subwords text classifier, based on fastText (Joulin et al., 2016; Bojanowski et al., 2017).

Each character 3- to 6-gram of a word, including word boundaries, is hashed to an embedding bucket. A text is
represented by the mean of its n-gram embeddings and classified with a linear softmax layer. An unseen misspelling
still shares most n-grams, and therefore most embeddings, with the original word.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BUCKET_BITS = 20
_SHORTEST, _LONGEST = 3, 6
_CHARS_AT_ONCE = 2**18
_NOT_A_WORD = re.compile(r"[^\w ]")

# Odd constants that mix the bits of the n-gram hash.
_ROLL = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for full-batch Adam with a class-balanced cross-entropy loss.

    A long text's label depends on a few words, whose signal would be lost among uninformative n-grams. Each bucket's
    embedding is therefore scaled by a score: the absolute log ratio of its document frequencies in the two classes,
    minus ``standard_errors`` times its standard error. Buckets without a positive score keep a zero embedding.
    """

    dimensions: int = 16
    steps: int = 150
    learning_rate: float = 0.05
    weight_decay: float = 1e-5
    standard_errors: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Trained classifier. ``rows`` maps each bucket to its row in ``embeddings``, or to -1 for a zero embedding."""

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: str) -> float:
        """Return the probability of class 1. A text with no words is scored using only the bias."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        ngram_count = 0
        for buckets in subword_buckets(text):
            rows = self.rows.take(buckets)
            embedding_sum += self.embeddings.take(rows[rows >= 0], axis=0).sum(axis=0)
            ngram_count += len(buckets)
        return float(
            _softmax(embedding_sum / max(ngram_count, 1) @ self.output + self.bias)[1]
        )


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the lowercased text, in chunks of bounded size."""
    normalized = _NOT_A_WORD.sub(" ", f" {text.lower()} ")
    for start in range(0, len(normalized), _CHARS_AT_ONCE):
        size = min(_CHARS_AT_ONCE, len(normalized) - start)
        chunk = normalized[start : start + size + _LONGEST].ljust(size + _LONGEST)
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        in_word = code_points != ord(" ")
        hashes = code_points[:size] * _ROLL + code_points[1 : size + 1]
        valid_mask = True
        valid_hashes = []
        for offset in range(_SHORTEST - 1, _LONGEST):
            hashes = hashes * _ROLL + code_points[offset : size + offset]
            valid_mask = valid_mask & in_word[offset - 1 : size + offset - 1]
            valid_hashes.append(hashes.compress(valid_mask))
        ngram_hashes = np.concatenate(valid_hashes)
        yield ((ngram_hashes ^ (ngram_hashes >> 15)) * _FINISH) >> (32 - _BUCKET_BITS)


def train(
    texts: Sequence[str],
    labels: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer. If a class is missing, the model predicts the smoothed prior."""
    labels = np.asarray(labels, np.int64)
    class_sizes = np.bincount(labels, minlength=2)
    rows = np.full(2**_BUCKET_BITS, -1, np.int32)
    scores = (
        _score_buckets(texts, labels, config.standard_errors)
        if class_sizes.all()
        else np.zeros(len(rows))
    )
    if not scores.any():
        prior = np.log(class_sizes + [1.0, 0.5])
        return SubwordModel(
            rows,
            np.zeros((0, config.dimensions)),
            np.zeros((config.dimensions, 2)),
            prior,
        )
    buckets = np.flatnonzero(scores)
    rows[buckets] = np.arange(len(buckets))
    doc_idx, row_idx, tf = _build_ngram_matrix(texts, rows)
    sample_weights = 0.5 / class_sizes[labels]
    scale = (
        scores[buckets]
        / (tf * scores[buckets][row_idx] * sample_weights[doc_idx]).sum()
    )
    tf *= scale[row_idx]

    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(buckets), config.dimensions))
    bias = np.zeros(2)
    output = rng.normal(scale=config.dimensions**-0.5, size=(config.dimensions, 2))
    adam = _Adam([vectors, output, bias], config.learning_rate)
    for _ in range(config.steps):
        # Both layers are linear, so project before averaging: one sum per class instead of one per dimension.
        logits = np.column_stack(
            [
                np.bincount(doc_idx, tf * col[row_idx], len(labels))
                for col in (vectors @ output).T
            ]
        )
        errors = (_softmax(logits + bias) - np.eye(2)[labels]) * sample_weights[:, None]
        row_grads = np.column_stack(
            [np.bincount(row_idx, tf * col[doc_idx], len(buckets)) for col in errors.T]
        )
        decay = config.weight_decay
        adam.step(
            [
                row_grads @ output.T + decay * vectors,
                vectors.T @ row_grads + decay * output,
                errors.sum(axis=0),
            ]
        )
    return SubwordModel(rows, vectors * scale[:, None], output, bias)


def _score_buckets(
    texts: Sequence[str], labels: np.ndarray, standard_errors: float
) -> np.ndarray:
    class_sizes = np.bincount(labels)[:, None]
    counts = np.zeros((2, 2**_BUCKET_BITS)) + class_sizes / len(labels)
    for text, label in zip(texts, labels):
        counts[label, np.concatenate(list(subword_buckets(text)))] += 1
    log_freqs = np.log(counts / class_sizes)
    return np.maximum(
        np.abs(log_freqs[1] - log_freqs[0])
        - standard_errors * np.sqrt((1 / counts).sum(axis=0)),
        0,
    )


def _build_ngram_matrix(
    texts: Sequence[str], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse term-frequency matrix in COO format: (document index, embedding row, relative frequency)."""
    entries = []
    for doc_idx, text in enumerate(texts):
        ngram_rows = rows[np.concatenate(list(subword_buckets(text)))]
        row_idx, counts = np.unique(ngram_rows[ngram_rows >= 0], return_counts=True)
        entries.append(
            (
                np.full(len(row_idx), doc_idx),
                row_idx.astype(np.int64),
                counts / max(len(ngram_rows), 1),
            )
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._learning_rate = learning_rate
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-12
            parameter -= (
                self._learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / denominator
            )
