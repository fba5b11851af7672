"""A quality classifier based on supervised subword embeddings.

A document is represented by the mean embedding of its words, character n-grams and word bigrams,
which are hashed into a fixed-size table. A softmax layer converts that mean into probabilities
(Joulin et al., "Bag of tricks for efficient text classification", EACL 2017). Two embeddings are
reserved: an end-of-text marker, which captures length, and a marker for any bigram already seen in
the document, which captures repetition regardless of content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    flatten_bytes,
    hash_slices,
    mix64,
    text_chunks,
    dictionary_encode_words,
)
from appvitals.llm.documents import text_or_empty
from appvitals.llm.training import labelled_sample

_TABLE_BITS = 18
_END, _REPEAT, _TABLE_ROWS = range(1 << _TABLE_BITS, (1 << _TABLE_BITS) + 3)
_NGRAM_SIZES = (2, 3, 4)

# Number of hash bits used to distinguish bigrams within a text.
_PAIR_BITS = 40

# The output layer is updated at every step and would collapse at the embeddings' learning rate.
_OUTPUT_LEARNING_RATE = 0.003


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier made of an embedding table and the output layer's weights and biases."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 5_000,
        max_bytes: int = 1 << 25,
        dimensions: int = 8,
        steps: int = 20_000,
        learning_rate: float = 3.0,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on a `labelled_sample` of at most `max_rows` texts and `max_bytes` bytes.

        Uses stochastic gradient descent with one text per step and a learning rate that decays
        linearly to zero. If there are no labelled texts, every score is 0.5.
        """
        sample = (
            labelled_sample(docs, labels, max_rows, max_bytes).toArrow().sort_by("lot")
        )
        texts = sample["text"].combine_chunks()
        targets = sample["label"].to_numpy()
        examples = [_Features(texts[i : i + 1]).shares() for i in range(len(texts))]
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((_TABLE_ROWS, dimensions), np.float32),
            rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
            np.zeros(2, np.float32),
        )
        if examples:
            for step, i in enumerate(rng.permutation(steps) % len(examples)):
                model._descend(
                    *examples[i], targets[i], learning_rate * (1 - step / steps)
                )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, scoring each full text without a shuffle.

        Null and empty texts get the score of the end-of-text embedding. Scores depend only on the
        text, not the id. An existing `score` column is replaced, and empty input returns no rows.
        """
        # The output layer is linear, so applying it before averaging gives the same logits.
        logits = self.vectors @ self.weights
        biases = self.biases

        @F.arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                mean_logits = [
                    _Features(texts[chunk]).average(logits)
                    for chunk in text_chunks(texts)
                ]
                yield pa.array(_softmax(np.concatenate(mean_logits) + biases)[:, 1])

        return docs.withColumn(
            "score", predict_quality(F.make_valid_utf8(text_or_empty()))
        )

    def _descend(
        self,
        feature_ids: np.ndarray,
        feature_weights: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        embeddings = self.vectors.take(feature_ids, axis=0)
        hidden = feature_weights @ embeddings
        error = _softmax(hidden @ self.weights + self.biases)
        error[label] -= 1
        # Scale the update so the mean embedding moves equally far for long and short texts.
        step_sizes = feature_weights * (
            learning_rate / (feature_weights @ feature_weights)
        )
        self.vectors[feature_ids] = embeddings - np.outer(
            step_sizes, self.weights @ error
        )
        error *= learning_rate * _OUTPUT_LEARNING_RATE
        self.weights[:] -= np.outer(hidden / (1 + hidden @ hidden), error)
        self.biases[:] -= error


class _Features:
    """Hashed features of a batch of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self._ids, text_offsets = dictionary_encode_words(texts)
        self._texts, self._words = len(texts), len(words)
        self._text_of = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        delimited_words = pc.binary_join_element_wise(
            "<", words.cast(pa.string()), ">", ""
        )
        data, word_offsets = flatten_bytes(delimited_words)
        word_hashes = hash_slices(data, word_offsets[:-1], word_offsets[1:])
        self._word_of, self._word_rows = _subword_features(
            data, pc.utf8_length(delimited_words).to_numpy(), word_hashes
        )
        self._pair_text, self._pair_rows = _bigram_features(
            word_hashes[self._ids], self._text_of
        )

    def average(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `table` over each text's features."""
        sums = [
            self._total(column[self._word_rows], column[self._pair_rows]) + column[_END]
            for column in table.T
        ]
        return np.column_stack(sums) / (self._total(None, None)[:, None] + 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature ids of a single text and their relative frequencies."""
        subword_counts = np.bincount(self._ids)[self._word_of]
        feature_ids = np.concatenate([self._word_rows, self._pair_rows, [_END]])
        unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
        counts = np.bincount(
            inverse,
            np.append(subword_counts, np.ones(len(feature_ids) - len(subword_counts))),
        )
        return unique_ids.astype(np.int32), (counts / counts.sum()).astype(np.float32)

    def _total(
        self, subword_values: np.ndarray | None, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        per_word = np.bincount(self._word_of, subword_values, self._words)
        per_text = np.bincount(self._text_of, per_word[self._ids], self._texts)
        return per_text + np.bincount(self._pair_text, bigram_values, self._texts)


def _subword_features(
    data: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature id of each whole word and character n-gram."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_to_word = np.repeat(np.arange(len(lengths)), lengths)
    word_indices = [np.arange(len(lengths))]
    feature_hashes = [word_hashes]
    ngram_hashes = chars * GOLDEN_GAMMA
    for size in range(2, max(_NGRAM_SIZES) + 1):
        ngram_hashes = (ngram_hashes[:-1] + chars[size - 1 :]) * GOLDEN_GAMMA
        if size in _NGRAM_SIZES:
            within_word = char_to_word[: len(ngram_hashes)] == char_to_word[size - 1 :]
            word_indices.append(char_to_word[: len(ngram_hashes)][within_word])
            feature_hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_indices), (
        np.concatenate(feature_hashes) >> 64 - _TABLE_BITS
    ).view(np.int64)


def _bigram_features(
    word_hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id of each word bigram."""
    hashes = (
        mix64(word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:]) >> 64 - _PAIR_BITS
    ).view(np.int64)
    bigrams = np.sort(
        (text_idx[1:] << _PAIR_BITS | hashes)[text_idx[1:] == text_idx[:-1]]
    )
    return bigrams >> _PAIR_BITS, np.where(
        run_start_mask(bigrams), bigrams & (1 << _TABLE_BITS) - 1, _REPEAT
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
