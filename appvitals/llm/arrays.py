"""Vectorized NumPy helpers for processing batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate text chunk size, which limits the memory used by a task's temporary arrays.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def reduce_groups(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each contiguous group in `values` with `ufunc`, returning 0 for empty groups."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into chunks of about `chunk_bytes` bytes, keeping each text intact."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each slice of `data`. Slices must be non-empty."""
    sizes = ends - starts
    block_counts = (sizes + 7) >> 3
    offsets = sizes_to_offsets(block_counts)
    block_idx = concat_ranges(0, block_counts)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + (block_idx << 3)]
    blocks[offsets[1:] - 1] <<= ((-sizes & 7) << 3).view(np.uint64)
    prefix_sums = np.cumsum(
        mix64(mix64(blocks) + (block_idx + 1).view(np.uint64) * GOLDEN_GAMMA)
    )[offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + sizes.view(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the word hashes and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    is_boundary = ~(is_word_byte[:-1] & is_word_byte[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & is_word_byte[1:])
    ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
    return hash_slices(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets, after lowercasing ASCII letters.

    Texts with fewer than `n` words are padded to a single n-gram.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    sizes = np.diff(offsets)
    padded = np.insert(
        hashes, np.repeat(offsets[1:], np.maximum(n - sizes, 0)), GOLDEN_GAMMA
    )
    sizes = np.maximum(sizes, n)
    num_ngrams = len(padded) - n + 1
    ngrams = padded[:num_ngrams]
    for shift in range(1, n):
        ngrams = ngrams * GOLDEN_GAMMA + padded[shift : shift + num_ngrams]
    return mix64(
        ngrams[concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - n + 1)]
    ), sizes_to_offsets(sizes - n + 1)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning the vocabulary, word indices and per-text offsets."""
    tokenized = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokenized.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[tokenized.offsets.to_numpy()]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def group_offsets(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the offsets of groups of consecutive rows with equal values in `key_cols`."""
    is_group_start = np.logical_or.reduce(
        [run_start_mask(batch[name].to_numpy()) for name in key_cols]
    )
    return np.append(np.flatnonzero(is_group_start), len(batch))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_cols` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        if len(batch):
            combined = pa.concat_batches([*pending, batch]) if pending else batch
            last_group_start = int(group_offsets(combined, key_cols)[-2])
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending
