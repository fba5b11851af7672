"""Unigram token counting without materializing the tokens.

An Aho-Corasick automaton enumerates vocabulary matches, and the Viterbi algorithm tracks only the
best score and its token count at each position. The rules follow the SentencePiece and Hugging Face
unigram tokenizers:

- Ties between paths are broken in favour of the one whose last piece starts first.
- An out-of-vocabulary character is unknown and scores 10 below the lowest-scoring piece.
- With byte fallback it counts as one token per UTF-8 byte. Otherwise adjacent unknowns are merged
  into one token.
- Scores are summed in double precision. SentencePiece uses single precision, so it misses the best
  path when a vocabulary's scores differ by many orders of magnitude.

Texts are split between characters that are never adjacent in any piece. No piece can span such a
boundary, so the result is unchanged, and each task processes a distinct segment only once.
"""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import flatten_bytes, reduce_groups, text_chunks
from appvitals.llm.documents import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"

_UNKNOWN_PENALTY = 10.0
_CHUNK_BYTES = 1 << 22

# Per-task cache limits: the number of segments, and the segment length in characters.
_REMEMBERED_SEGMENTS = 1 << 18
_REMEMBERED_LENGTH = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """A tokenizer's pieces and their `scores`.

    If `normalizer` holds a serialized SentencePiece model, texts are normalized with it first.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramVocabulary":
        """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR.

        Its pieces and scores are treated as a unigram model, regardless of how it was trained.
        """
        model_proto = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}
        return cls(scores, any(map(processor.is_byte, ids)), model_proto)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an `n_tokens` column, excluding BOS and EOS tokens. Requires no shuffle.

    Null and empty texts have zero tokens, and invalid UTF-8 counts as the replacement character.
    Counts depend only on the text, so null ids and duplicate rows need no special handling. An
    existing `n_tokens` column is overwritten. Empty input produces empty output.
    """

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            counts = [
                counter.count(texts[c].to_pylist())
                for c in text_chunks(texts, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", n_tokens(F.make_valid_utf8(text_or_empty())))


class TokenCounter:
    """Per-task token counter with an Aho-Corasick automaton and an LRU cache of segment counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._may_cut = self._cuts_by_byte_pair()
        self._remembered = lru_cache(_REMEMBERED_SEGMENTS)(self._viterbi)
        self._normalize = str
        if vocabulary.normalizer:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            )
            self._normalize = processor.normalize

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Return the token count of each text."""
        data, offsets = flatten_bytes(
            pa.array(map(self._normalize, texts), pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(segment_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()
        counts = [
            (self._remembered if len(segment) <= _REMEMBERED_LENGTH else self._viterbi)(
                segment
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        tokens_per_segment = np.array(counts, np.int64)[segments.indices.to_numpy()]
        return reduce_groups(
            tokens_per_segment, np.searchsorted(segment_offsets, offsets)
        )

    def _viterbi(self, segment: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(segment)
        token_counts = [0] * (len(segment) + 1)
        last_unknown_end = None
        for last, (length, score) in self._matches(segment):
            end = last + 1
            start = end - (length or 1)
            # Matches ending at the same position arrive longest first, so ties keep the longest.
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                if length:
                    token_counts[end] = token_counts[start] + 1
                elif self._vocabulary.byte_fallback:
                    token_counts[end] = token_counts[start] + len(
                        segment[last].encode()
                    )
                else:
                    token_counts[end] = token_counts[start] + (
                        start != last_unknown_end
                    )
                    last_unknown_end = end
        return token_counts[-1]

    def _matches(self, segment: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return (last index, (length, score)) per match, by position. Length 0 means unknown."""
        matches = self._automaton.iter(segment)
        if self._alphabet.issuperset(segment):
            return matches
        unknown = (0, self._unknown_score)
        unknown_matches = [
            (i, unknown) for i, char in enumerate(segment) if char not in self._alphabet
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    def _cuts_by_byte_pair(self) -> np.ndarray:
        """Build a lookup table of safe split points, indexed by byte pair as a 16-bit integer."""
        can_split = np.zeros((256, 256), bool)
        if self._vocabulary.byte_fallback:
            can_split[:, np.arange(256) & 0xC0 != 0x80] = True
        else:
            # Splitting before a known character cannot break up a run of unknown characters.
            can_split[:, [ord(char) for char in self._alphabet if char.isascii()]] = (
                True
            )
        data, offsets = flatten_bytes(pa.array(list(self._vocabulary.scores)))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split.ravel()
