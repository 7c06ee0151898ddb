"""A fastText-style linear classifier over averaged word and character n-gram embeddings (Joulin et al., 2017)."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gainwood.llm.kernels.learning import Adam, sigmoid
from gainwood.llm.kernels.texts import (
    concat_ranges,
    hash_uint64,
    split_words,
    to_buffer,
)

NGRAM_SIZES = (3, 4, 5)
N_BUCKETS = 2**20

# Polynomial hash base: the largest code point plus one, so that each character is a single digit.
_RADIX = np.uint64(0x110001)
# The penalty on an embedding is smoothed below this norm, so that it is differentiable at zero.
_LENGTH_SMOOTHING = 0.5


class SubwordBags:
    """Subword features for a batch of texts, as two sparse maps: texts to distinct words, and words to ``buckets``.

    Words are lowercased and stripped of leading and trailing punctuation.
    """

    def __init__(self, texts: pa.Array):
        tokens, text_indices = split_words(texts)
        tokens = tokens.cast(pa.string()).dictionary_encode()
        words = pc.ascii_trim(
            pc.utf8_lower(tokens.dictionary), string.punctuation
        ).dictionary_encode()
        text_word_keys, counts = np.unique(
            text_indices << 32 | words.indices.take(tokens.indices).to_numpy(),
            return_counts=True,
        )
        self._texts = text_word_keys >> 32
        self._words = text_word_keys & (2**32 - 1)
        self._holders, self.buckets = _hash_subwords(words.dictionary)
        self._n_texts = len(texts)
        self._n_words = len(words.dictionary)
        subword_counts = np.bincount(
            self._texts, counts * np.bincount(self._holders)[self._words]
        )
        self._shares = counts / subword_counts[self._texts]

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords. Texts with no words get 0."""
        word_sums = np.bincount(self._holders, values[self.buckets], self._n_words)
        return np.bincount(
            self._texts, word_sums[self._words] * self._shares, self._n_texts
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Distribute per-text values across the buckets. This is the transpose of ``average``."""
        word_sums = np.bincount(
            self._words, values[self._texts] * self._shares, self._n_words
        )
        return np.bincount(self.buckets, word_sums[self._holders]).astype(np.float32)


class SubwordBag(NamedTuple):
    """A binary bag-of-subwords classifier.

    ``embeddings`` has a row for each of the ``buckets`` seen in training; unseen buckets map to the zero vector.

    A two-class softmax depends only on the logit difference, and the classifier is linear. Each
    embedding is therefore projected to that difference before averaging, which gives the same result
    at a fraction of the cost.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    classifier: np.ndarray
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        prior: float,
        rng: np.random.Generator,
        n_steps: int,
        embedding_dim: int = 8,
        learning_rate: float = 1.0,
        frequency_penalty: float = 3e-2,
        base_penalty: float = 1e-7,
    ) -> "SubwordBag":
        """Jointly train the embeddings and classifier with full-batch gradient descent.

        A label depends on only a few words regardless of text length, so the loss penalizes each
        embedding's norm with a constant term plus a frequency-weighted term. This keeps uninformative
        words near zero. The bias is fixed so that a text with no evidence scores ``prior``.
        """
        bags = SubwordBags(texts)
        seen = np.bincount(bags.buckets) > 0
        bags.buckets = np.cumsum(seen, dtype=np.int32)[bags.buckets] - 1
        embeddings = np.zeros((seen.sum(), embedding_dim), np.float32)
        classifier = rng.normal(0, 1, (embedding_dim, 2)).astype(np.float32)
        model = cls(
            np.flatnonzero(seen),
            embeddings,
            classifier,
            float(np.log(prior / (1 - prior))),
        )
        penalties = base_penalty + frequency_penalty * bags.spread(
            np.ones(len(labels))
        ) / max(len(labels), 1)
        optimizer = Adam([embeddings, classifier], learning_rate, n_steps)
        for _ in range(n_steps):
            weight_diff = classifier[:, 1] - classifier[:, 0]
            errors = (
                sigmoid(bags.average(embeddings @ weight_diff) + model.prior_log_odds)
                - labels
            )
            bucket_grads = bags.spread(errors / len(labels))
            norms = np.sqrt(
                np.einsum("ij,ij->i", embeddings, embeddings) + _LENGTH_SMOOTHING**2
            )
            penalty_grads = (penalties * np.linalg.norm(weight_diff) / norms)[
                :, None
            ] * embeddings
            optimizer.step(
                [
                    np.outer(bucket_grads, weight_diff) + penalty_grads,
                    np.outer(bucket_grads @ embeddings, [-1, 1]),
                ]
            )
        return model

    def evidence(self) -> np.ndarray:
        """Return each bucket's logit difference (class 1 minus class 0)."""
        logit_diffs = np.zeros(N_BUCKETS, np.float32)
        logit_diffs[self.buckets] = self.embeddings @ (
            self.classifier[:, 1] - self.classifier[:, 0]
        )
        return logit_diffs


def score(texts: pa.Array, evidence: np.ndarray, prior_log_odds: float) -> pa.Array:
    """Return the probability of class 1 for each text."""
    return pa.array(sigmoid(SubwordBags(texts).average(evidence) + prior_log_odds))


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each word and its n-grams, using spaces as word boundary markers."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(N_BUCKETS - 1)).astype(np.int32)

    padded = pc.binary_join_element_wise("", words, "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        to_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    indices = np.arange(len(words), dtype=np.int32)
    word_indices = indices.repeat(lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    word_hashes = np.add.reduceat(
        hash_uint64(positions * _RADIX + code_points), np.cumsum(lengths) - lengths
    )
    features = [(indices, to_buckets(word_hashes))]
    ngrams = code_points.astype(np.uint64)
    for size in range(2, max(NGRAM_SIZES) + 1):
        ngrams = ngrams[:-1] * _RADIX + code_points[size - 1 :]
        if size in NGRAM_SIZES:
            within_word = word_indices[: len(ngrams)] == word_indices[size - 1 :]
            features.append(
                (
                    word_indices[size - 1 :][within_word],
                    to_buckets(hash_uint64(ngrams[within_word])),
                )
            )
    return tuple(map(np.concatenate, zip(*features)))
