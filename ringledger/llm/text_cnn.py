"""A convolutional text classifier based on Kim (2014), using hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the word and its prefixes. Filters of several
widths are convolved over the full text. Their outputs are max-pooled within short segments, and
then across all segments. The mean of the segment maxima is also a feature, which distinguishes an
isolated word from repeated use.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm import arrays
from ringledger.llm.learning import Adam, Weights, scatter_add_rows, sigmoid

_STEM_LETTERS = range(3, 8)
_SEGMENT_WORDS = 32
_SEGMENT_BATCH_SIZE = 128
_TEXT_BATCH_SIZE = 16
# An embedding is initialized to zero unless its class association exceeds this many standard errors.
_SIGNIFICANCE_THRESHOLD = 3.5


class Texts(NamedTuple):
    """Texts encoded as `arrays.TokenizedTexts` codes, with each code's embedding indices in ``rows``."""

    codes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def followed_by(self, other: "Texts") -> "Texts":
        return Texts(
            np.concatenate([self.codes, other.codes + len(self.rows)]),
            np.concatenate([self.bounds, other.bounds[1:] + len(self.codes)]),
            np.concatenate([self.rows, other.rows]),
        )

    def pick(self, indices: np.ndarray) -> "Texts":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        codes = self.codes[arrays.concat_ranges(self.bounds[indices], sizes)]
        unique_codes, codes = np.unique(codes, return_inverse=True)
        return Texts(codes, arrays.sizes_to_offsets(sizes), self.rows[unique_codes])


class TextCnn:
    """A binary text CNN whose size depends only on its arguments (16 MB with the defaults)."""

    def __init__(
        self,
        hash_bits: int = 19,
        embedding_dim: int = 8,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, filters_per_width)
        self._reach = (np.arange(max(widths))[:, None] < filter_widths)[:, None, :]
        filters = self._random.normal(
            0, 0.2, (max(widths), embedding_dim, len(filter_widths))
        )
        self.embeddings = np.zeros((2**hash_bits, embedding_dim), np.float32)
        self.weights = {
            "filters": (filters * self._reach).astype(np.float32),
            "offsets": np.zeros(len(filter_widths), np.float32),
            "output": np.zeros(2 * len(filter_widths), np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def read(self, texts: pa.Array) -> Texts:
        tokenized = arrays.split_words(
            arrays.translate_bytes(texts, arrays.WORD_NORMALIZATION_TABLE)
        )
        vocabulary = pc.utf8_lower(tokenized.vocabulary)
        hashes = [arrays.hash_strings(vocabulary)]
        for length in _STEM_LETTERS:
            stems = pc.dictionary_encode(pc.utf8_slice_codeunits(vocabulary, 0, length))
            stem_hashes = arrays.mix64(
                arrays.hash_strings(stems.dictionary) + np.uint64(length)
            )
            hashes.append(stem_hashes[stems.indices.to_numpy()])
        embedding_indices = np.stack(hashes, axis=1) % np.uint64(len(self.embeddings))
        return Texts(
            tokenized.codes, tokenized.bounds, embedding_indices.astype(np.int32)
        )

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        vectors, (segments, bounds) = self._vectors(texts), self._segments(texts)
        batches = np.split(
            segments,
            range(_SEGMENT_BATCH_SIZE, bounds[-1], _SEGMENT_BATCH_SIZE),
            axis=1,
        )
        segment_maxima = np.concatenate(
            [self._convolve(vectors.take(batch, 0)).max(0) for batch in batches]
        )
        return sigmoid(self._classify(segment_maxima, bounds)[2].astype(np.float64))

    def fit(
        self, texts: Texts, labels: np.ndarray, steps: int, learning_rate: float = 0.01
    ) -> None:
        """Minimize cross-entropy on random mini-batches, decaying the learning rate linearly to zero."""
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 2)
        self.weights["bias"][:] = np.log(positive_rate / (1 - positive_rate))
        if len(np.unique(labels)) < 2:
            return
        self.embeddings[:, 0] = self._leanings(texts, labels)
        is_trainable = self.embeddings[:, 0] != 0
        optimizer = Adam(self.weights)
        for decay in np.linspace(1, 0, steps, endpoint=False):
            batch_indices = self._random.integers(len(labels), size=_TEXT_BATCH_SIZE)
            batch = texts.pick(batch_indices)
            gradients, grad_words = self.gradients(batch, labels[batch_indices])
            optimizer.step(gradients, learning_rate * decay)
            word_idx, hash_idx = np.nonzero(is_trainable[batch.rows])
            np.subtract.at(
                self.embeddings,
                batch.rows[word_idx, hash_idx],
                decay * grad_words[word_idx],
            )

    def gradients(self, texts: Texts, labels: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the mean cross-entropy gradients with respect to the weights and word vectors."""
        vectors, (segments, bounds) = self._vectors(texts), self._segments(texts)
        inputs = vectors.take(segments, 0)
        filters = self.weights["filters"]
        conv_outputs = self._convolve(inputs)
        activations, features, logits = self._classify(conv_outputs.max(0), bounds)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)

        sizes = np.diff(bounds)
        grad_max, grad_mean = np.split(
            np.outer(grad_logits, self.weights["output"]), 2, axis=1
        )
        is_max = activations == features[:, : activations.shape[1]].repeat(sizes, 0)
        grad_max /= np.add.reduceat(is_max, bounds[:-1])
        grad_mean /= sizes[:, None]
        grad_pooled = (
            is_max * grad_max.repeat(sizes, 0) + grad_mean.repeat(sizes, 0)
        ) * (activations > 0)

        grad_conv = np.zeros_like(conv_outputs)
        np.put_along_axis(grad_conv, conv_outputs.argmax(0)[None], grad_pooled[None], 0)
        grad_inputs = np.zeros_like(inputs)
        grad_filters = np.zeros_like(filters)
        for shift, taps in enumerate(filters):
            window = slice(shift, shift + _SEGMENT_WORDS)
            grad_inputs[window] += grad_conv @ taps.T
            grad_filters[shift] = np.tensordot(
                inputs[window], grad_conv, ([0, 1], [0, 1])
            )
        gradients = {
            "filters": grad_filters * self._reach,
            "offsets": grad_pooled.sum(0),
            "output": grad_logits @ features,
            "bias": grad_logits.sum(keepdims=True),
        }
        return (
            gradients,
            scatter_add_rows(segments.ravel(), np.vstack(grad_inputs), len(vectors))[
                :-1
            ],
        )

    def _vectors(self, texts: Texts) -> np.ndarray:
        """Return the word vector for each code, followed by a zero vector for padding."""
        return np.pad(
            sum(self.embeddings.take(indices, 0) for indices in texts.rows.T),
            ((0, 1), (0, 0)),
        )

    def _segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping segments as columns of codes, and each text's column offsets."""
        counts = np.maximum(-(-np.diff(texts.bounds) // _SEGMENT_WORDS), 1)
        starts = (
            texts.bounds[:-1].repeat(counts)
            + arrays.concat_ranges(0, counts) * _SEGMENT_WORDS
        )
        positions = starts + np.arange(_SEGMENT_WORDS + len(self._reach) - 1)[:, None]
        positions[positions >= texts.bounds[1:].repeat(counts)] = len(texts.codes)
        return np.append(texts.codes, len(texts.rows))[
            positions
        ], arrays.sizes_to_offsets(counts)

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        filters = enumerate(self.weights["filters"])
        return sum(
            inputs[shift : shift + _SEGMENT_WORDS] @ taps for shift, taps in filters
        )

    def _classify(
        self, segment_maxima: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the activations per segment, and the pooled features and logit per text."""
        activations = np.maximum(segment_maxima + self.weights["offsets"], 0)
        means = np.add.reduceat(activations, bounds[:-1])
        means /= np.diff(bounds)[:, None]
        features = np.hstack([np.maximum.reduceat(activations, bounds[:-1]), means])
        return (
            activations,
            features,
            features @ self.weights["output"] + self.weights["bias"],
        )

    def _leanings(self, texts: Texts, labels: np.ndarray) -> np.ndarray:
        """Return each embedding row's log-count ratio for label 1, shrunk to zero if not significant.

        Used for initialization, since max pooling only passes gradients to the highest-scoring words.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for label, codes in zip(labels, np.split(texts.codes, texts.bounds[1:-1])):
            np.add.at(counts[label], texts.rows[np.unique(codes)].ravel(), 1.0)
        priors = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + 2)
        expected = priors * counts.sum(0)
        deviance = 2 * (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(0)
        log_ratios = np.log((counts + priors) / priors)
        shrinkage = 1 - _SIGNIFICANCE_THRESHOLD**2 / np.maximum(
            deviance, _SIGNIFICANCE_THRESHOLD**2
        )
        return (log_ratios[1] - log_ratios[0]) * shrinkage
