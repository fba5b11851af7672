"""Language-agnostic selection of the words and stems that predict a label in labelled texts.

A *term* is either a normalized word with a trailing space, or a stem: a short prefix of that.

*Seed words* are words expected to predict the label. They are accepted or rejected as a group, so
labels in one language can validate another language's seed words even if no labelled text has them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import run_start_mask, text_chunks, dictionary_encode_words
from appvitals.llm.storage import materialize_table

_STEM_LENGTHS = range(3, 9)

# Characters commonly substituted for letters to evade filters.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A term is significant if most texts containing it are positive and its G-test gives p < 0.001.
_MIN_PRECISION, _MIN_EVIDENCE = 0.5, 10.8


@dataclass(frozen=True)
class Lexicon:
    """Terms with a weight in each of two tiers, which is 0 if the term is not in that tier.

    The first tier is a small set of terms that covers the positive texts; the second has all terms
    associated with them. A weight is the term's precision: the positive fraction of its texts.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term weight per tier for each normalized word."""
        active_ids = np.flatnonzero(self.weights.any(axis=1))
        padded_weights = np.vstack([self.weights[active_ids], np.zeros(2)])
        return padded_weights[_term_ids(words, self.terms.take(active_ids))].max(axis=0)


@dataclass(frozen=True)
class TermTable:
    """Binary document-term matrix of a sample's most predictive `terms`, sorted by `lots`.

    The first `seeds` terms are the seed words. A text containing one counts as containing them all.
    """

    terms: pa.Array
    holds: np.ndarray
    positive: np.ndarray
    lots: np.ndarray
    seeds: int

    @classmethod
    def of(
        cls, sample: DataFrame, max_terms: int, seed_words: Sequence[str] = ()
    ) -> "TermTable":
        """Count all terms of a labelled sample on Spark and collect bitmaps of the top terms.

        Seed words that occur mostly in negative texts are excluded.
        """
        normalized_seeds = replace_homoglyphs(
            normalize_words(pa.array(seed_words, pa.string()))
        )
        candidate_seeds = {f"{word} " for word in normalized_seeds.to_pylist()}
        counts = sample.mapInArrow(
            _count_terms, "term string, texts long, positives long"
        )
        totals = counts.groupBy("term").sum().toDF("term", "texts", "positives")
        precision = F.col("positives") / F.col("texts")
        is_seed = F.col("term").isin(*candidate_seeds)
        is_candidate = (F.col("positives") > 1) & (precision >= _MIN_PRECISION / 2)
        totals = materialize_table(totals.where(is_seed | is_candidate))
        rejected_seeds = totals.where(is_seed & (precision < _MIN_PRECISION)).collect()
        seeds = sorted(candidate_seeds - {row.term for row in rejected_seeds})
        ranked = totals.where(~is_seed).orderBy(
            (F.col("positives") * precision**2).desc(), "term"
        )
        terms = pa.array(
            seeds + [row.term for row in ranked.take(max_terms)], pa.string()
        )
        bitmaps = sample.mapInArrow(
            partial(_mark_terms, terms), "lot long, label int, bits binary"
        )
        table = bitmaps.toArrow().sort_by("lot")
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
        has_term = np.unpackbits(
            bits.reshape(-1, len(terms) // 8 + 1), axis=1, count=len(terms)
        )
        has_term[:, : len(seeds)] = has_term[:, : len(seeds)].any(axis=1, keepdims=True)
        is_positive = table["label"].to_numpy() == 1
        return cls(
            terms, has_term.view(bool), is_positive, table["lot"].to_numpy(), len(seeds)
        )

    def lexicon(self, train_mask: np.ndarray) -> Lexicon:
        """Fit a lexicon on the texts selected by `train_mask`."""
        uncovered = self.holds[train_mask & self.positive]
        num_negatives = np.count_nonzero(train_mask & ~self.positive)
        tp = uncovered.sum(axis=0)
        fp = self.holds[train_mask & ~self.positive].sum(axis=0)
        precision = tp / (tp + fp + 1)
        is_significant = (
            _g_statistic(tp, fp, len(uncovered), num_negatives) >= _MIN_EVIDENCE
        )
        tiers = np.column_stack([np.zeros_like(is_significant), is_significant])
        while (g_scores := _g_statistic(tp, fp, len(uncovered), num_negatives)).any():
            best_term = g_scores.argmax()
            if g_scores[best_term] < _MIN_EVIDENCE:
                break
            tiers[best_term] = True
            tp = tp - uncovered[uncovered[:, best_term]].sum(axis=0)
            uncovered = uncovered[~uncovered[:, best_term]]
        tiers[: self.seeds] = tiers[: self.seeds].any(axis=0)
        return Lexicon(self.terms, tiers * precision[:, None])


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words.cast(pa.string())), punctuation)


def replace_homoglyphs(words: pa.Array) -> pa.Array:
    """Replace look-alike characters in normalized words with the letters they imitate."""
    has_homoglyph = pc.match_substring_regex(words, f"[{''.join(HOMOGLYPHS)}]")
    replacements = words.filter(has_homoglyph)
    for homoglyph, letter in HOMOGLYPHS.items():
        replacements = pc.replace_substring(replacements, homoglyph, letter)
    return pc.replace_with_mask(words, has_homoglyph, replacements)


def _expand_terms(words: pa.Array) -> pa.Array:
    """Return all whole-word terms, followed by their stems grouped by length."""
    word_terms = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [
            word_terms,
            *[pc.utf8_slice_codeunits(word_terms, 0, n) for n in _STEM_LENGTHS],
        ]
    )


def _term_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return one column of term indices per word; unknown terms map to `len(vocabulary)`."""
    indices = (
        pc.index_in(_expand_terms(words), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    return indices.reshape(len(_STEM_LENGTHS) + 1, len(words))


def _tokenize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each chunk's rows, normalized word dictionary, and per-token row index and word id."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words, word_ids, offsets = dictionary_encode_words(batch["text"][chunk])
            row_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            yield batch[chunk], replace_homoglyphs(
                normalize_words(words)
            ), row_idx, word_ids


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, row_idx, word_ids in _tokenize_chunks(batches):
        terms = _expand_terms(words).dictionary_encode()
        codes = terms.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, len(words))
        pairs = np.sort(row_idx << 32 | codes[:, word_ids], axis=None)
        text_ids, term_ids = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        is_positive = batch["label"].to_numpy()[text_ids] == 1
        counts = [
            np.bincount(ids, minlength=len(terms.dictionary))
            for ids in (term_ids, term_ids[is_positive])
        ]
        yield pa.record_batch(
            [terms.dictionary, *counts], ["term", "texts", "positives"]
        )


def _mark_terms(
    terms: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words, row_idx, word_ids in _tokenize_chunks(batches):
        has_term = np.zeros((len(batch), len(terms) + 1), bool)
        has_term[row_idx, _term_ids(words, terms)[:, word_ids]] = True
        bits = pa.array(map(bytes, np.packbits(has_term, axis=1)))
        yield batch.select(["lot", "label"]).append_column("bits", bits)


def _g_statistic(
    tp: np.ndarray, fp: np.ndarray, num_positives: int, num_negatives: int
) -> np.ndarray:
    """Return each term's G statistic for label independence, or 0 unless it is mostly positive."""

    def log_likelihood(pos: np.ndarray | int, neg: np.ndarray | int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(pos + neg, 1)) for n in (pos, neg)
        )

    split_loglik = log_likelihood(tp, fp) + log_likelihood(
        num_positives - tp, num_negatives - fp
    )
    mostly_positive = tp > _MIN_PRECISION * (tp + fp)
    return (
        2
        * (split_loglik - log_likelihood(num_positives, num_negatives))
        * mostly_positive
    )
