"""Exact substring deduplication based on recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", JACM 2016)
compresses a text level by level. Each level replaces runs with new symbols, partitions the symbols
into left and right sets, and merges each left-right pair. Symbol names and sides are derived from
content hashes, so they are consistent across the corpus without shuffling a dictionary per level.

Identical passages get the same symbols except near their boundaries. Each symbol tracks the range
of words it depends on, and is *interior* to the windows that contain that range. A window's anchor
is an interior symbol, preferably at least a fifth of the window's length to limit chance matches,
and with the narrowest dependency range so that many windows share it. Recurring anchors identify
all duplicate candidates, which are then verified word for word; see `repeats` for those steps.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    concat_ranges,
    word_hashes,
)
from appvitals.llm.documents import split_words
from appvitals.llm.repeats import HOT_ANCHOR_PIECES, PROVEN, Anchors, Windows

WINDOW_WORDS = 35

_OUT_OF_RANGE = 1 << 29
_NUMBER_BITS = 20


def dedup_substrings(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    hot_anchor_pieces: int = HOT_ANCHOR_PIECES,
) -> DataFrame:
    """Remove every word covered by a `width`-word window that occurs more than once in the corpus.

    Adds `n_words`, `n_removed`, `removed_spans` (zero-based, end-exclusive word positions) and
    `kept_text` (the remaining words joined by single spaces). All occurrences are removed, even if
    they overlap within a document. `hot_anchor_pieces` only affects partitioning.

    Null and empty texts have no words, and texts shorter than a window are kept in full. Ids do not
    affect the result and may be null or non-unique; duplicate rows count as repeats of each other.
    Existing output columns are overwritten. Empty input produces empty output.
    """
    if not 0 < width < 1 << 15:
        raise ValueError("a window must have between 1 and 32767 words")
    windows = Windows(
        width,
        split_words,
        F.size,
        _join_words,
        " ",
        _word_hashes_with_separators,
        choose_anchors,
    )
    candidates = windows.suspects(docs)
    pieces = windows.pieces(docs, candidates, hot_anchor_pieces)
    # A piece with several copies is a full duplicate, so only check anchors with a unique piece.
    min_copies = F.min("copies").over(Window.partitionBy("anchor"))
    pieces_to_verify = pieces.withColumn("fewest", min_copies).where(
        F.col("fewest") == 1
    )
    location_aggs = [
        F.min(f"place.{field}").alias(field) for field in ("doc", "version", "first")
    ]
    unique_windows = (
        windows.single_windows(pieces_to_verify)
        .groupBy("anchor", "piece")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .where(F.col("copies") == 1)
        .withColumn("windows", F.lit(1))
    )
    return windows.remove(docs, candidates, unique_windows, "n_words", "kept_text")


class _Symbols(NamedTuple):
    """One recompression level: each symbol's hash (`names`), word offsets (`bounds`), and the
    range of words [`low`, `high`) it depends on."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def choose_anchors(words: np.ndarray, width: int) -> Anchors:
    """Recompress word hashes until no symbol fits a window, then select each window's anchor."""
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    symbols = _Symbols(words, offsets, offsets[:-1], offsets[1:])
    is_duplicate = np.zeros(len(words) - width + 1, bool)
    candidates = []
    for level in count(1):
        symbols, runs, periods = _compress_runs(symbols, words)
        candidates.append(_interior_symbols(symbols, runs, width))
        # From a run's third period on, every window inside it has already occurred twice.
        third_period = symbols.bounds[runs] + 2 * periods
        is_duplicate[
            concat_ranges(
                third_period,
                np.maximum(symbols.bounds[runs + 1] - width + 1 - third_period, 0),
            )
        ] = True
        symbols, pairs = _compress_pairs(symbols, level)
        candidates.append(_interior_symbols(symbols, pairs, width))
        if not (symbols.high - symbols.low <= width).any():
            break
    hashes, sizes, low, high = map(np.concatenate, zip(*candidates))
    # Symbols are ordered by level and position, so the final tie-break is consistent across texts.
    length = np.minimum(sizes, width // 5)
    slack = width - (high - low)
    priority = (
        length.astype(np.uint64) << 15 | slack.astype(np.uint64)
    ) << 16 | hashes >> 48
    priority = priority << _NUMBER_BITS | np.arange(1, len(hashes) + 1, dtype=np.uint64)
    first = np.maximum(high - width, 0)
    last = np.minimum(low, len(is_duplicate) - 1)
    best = (
        _max_over_ranges(first, last, priority, len(is_duplicate))
        & (1 << _NUMBER_BITS) - 1
    )
    anchors = (
        np.where(
            best > 0, np.append(np.uint64(0), hashes)[best], words[: len(is_duplicate)]
        )
        | 1
    )
    anchors[is_duplicate] = PROVEN
    # A window with no interior symbol is anchored on its first word and gets its own span.
    starts = np.flatnonzero(
        run_start_mask(is_duplicate)
        | (run_start_mask(best) | (best == 0)) & ~is_duplicate
    )
    return Anchors(starts, anchors[starts], is_duplicate[starts])


def _compress_runs(
    symbols: _Symbols, words: np.ndarray
) -> tuple[_Symbols, np.ndarray, np.ndarray]:
    """Merge runs, returning the new symbols, the run indices and the run periods in words."""
    hashes, offsets, low, high = symbols
    # Comparing one word is usually enough to show that adjacent symbols differ.
    heads = words[offsets[:-1]]
    tails = words[offsets[1:] - 1]
    boundaries = offsets[1:-1]
    left_bounds = np.where(tails[:-1] != tails[1:], boundaries - 1, low[:-1])
    right_bounds = np.where(heads[:-1] != heads[1:], boundaries + 1, high[1:])
    low, high = _widen_ranges(low, high, left_bounds, right_bounds)
    low[:-1] = np.where(
        heads[:-1] == heads[1:], np.minimum(low[:-1], symbols.low[1:]), low[:-1]
    )
    high[1:] = np.where(
        tails[:-1] == tails[1:], np.maximum(high[1:], symbols.high[:-1]), high[1:]
    )
    starts = np.flatnonzero(run_start_mask(hashes))
    lengths = np.diff(starts, append=len(hashes))
    runs = np.flatnonzero(lengths > 1)
    members = concat_ranges(starts[runs], lengths[runs])
    run_ids = np.repeat(runs, lengths[runs])
    merged = _Symbols(
        hashes[starts], offsets[np.append(starts, -1)], low[starts], high[starts]
    )
    merged.names[runs] = mix64(
        mix64(merged.names[runs]) + lengths[runs].view(np.uint64)
    )
    np.minimum.at(merged.low, run_ids, low[members])
    np.maximum.at(merged.high, run_ids, high[members])
    return merged, runs, offsets[starts[runs] + 1] - offsets[starts[runs]]


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, np.ndarray]:
    """Merge left-right pairs, returning the new symbols and the pair indices."""
    hashes, offsets, low, high = symbols
    is_left = (hashes * mix64(np.array([level], np.uint64))).view(np.int64) < 0
    # A symbol depends on the neighbour it could pair with, even if the two are not merged.
    lows = np.concatenate(
        [[-_OUT_OF_RANGE], np.minimum(low[:-1], low[1:]), [-_OUT_OF_RANGE]],
        dtype=np.int32,
    )
    highs = np.concatenate(
        [[_OUT_OF_RANGE], np.maximum(high[:-1], high[1:]), [_OUT_OF_RANGE]],
        dtype=np.int32,
    )
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    pairs = np.flatnonzero(is_pair_start[starts])
    boundary_idx = starts + is_left[starts]
    merged = _Symbols(
        hashes[starts],
        offsets[np.append(starts, -1)],
        lows[boundary_idx],
        highs[boundary_idx],
    )
    merged.names[pairs] = mix64(
        merged.names[pairs] * GOLDEN_GAMMA + hashes[starts[pairs] + 1]
    )
    return merged, pairs


def _widen_ranges(
    low: np.ndarray, high: np.ndarray, left_bounds: np.ndarray, right_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend ranges to the given bounds; the first and last extend beyond any window."""
    return (
        np.minimum(low, np.append(np.int32(-_OUT_OF_RANGE), left_bounds)),
        np.maximum(high, np.append(right_bounds, np.int32(_OUT_OF_RANGE))),
    )


def _interior_symbols(
    symbols: _Symbols, indices: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, size and range of each symbol in `indices` that is interior to a window."""
    hashes, offsets, low, high = symbols
    indices = indices[high[indices] - low[indices] <= width]
    return (
        hashes[indices],
        offsets[indices + 1] - offsets[indices],
        low[indices],
        high[indices],
    )


def _max_over_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Uses a reverse sparse table: each range is stored as two power-of-two blocks, and each block's
    maximum is propagated down to its halves.
    """
    levels = np.frexp(last - first + 1)[1] - 1
    blocks = np.zeros((levels.max(initial=0) + 1, size), np.uint64)
    for start in (first, last + 1 - (1 << levels)):
        np.maximum.at(blocks.reshape(-1), levels * size + start, values)
    for level in range(len(blocks) - 1, 0, -1):
        parents = blocks[level]
        children = blocks[level - 1]
        child_size = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return blocks[0]


def _word_hashes_with_separators(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words, adding a unique separator after each text so that runs cannot span texts."""
    words, offsets = word_hashes(texts)
    shifts = np.arange(len(texts))
    separators = mix64(shifts.view(np.uint64) + GOLDEN_GAMMA)
    return (
        np.insert(words, offsets[1:], separators),
        offsets[:-1] + shifts,
        offsets[1:] + shifts,
    )


def _join_words(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")
