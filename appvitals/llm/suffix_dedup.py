"""Byte-level substring deduplication using a sharded suffix array.

A window's anchor is its *minimizer*: the n-gram, about a third of its length, with the smallest
hash. `repeats` extracts the text around recurring minimizers and groups it by minimizer. Each shard
of those pieces is passed to `bwt` as one string collection. In suffix order, identical windows are
adjacent and have a longest common prefix (LCP) of at least the window width. Only the first
occurrence in each such group is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    group_offsets,
    mix64,
    slices_by_weight,
    concat_ranges,
    reduce_groups,
    rebatch_by_key,
)
from appvitals.llm.bwt import build_transform
from appvitals.llm.documents import DOC_KEY
from appvitals.llm.repeats import HOT_ANCHOR_PIECES, Anchors, Windows
from appvitals.llm.storage import fresh_folder_uri
from appvitals.operators.slices import repartition_for_parallelism

WINDOW_BYTES = 100

_SHARD_BYTES = 1 << 21

# The low bits of each hash are replaced by its position, so the minimum also gives the argmin.
_POSITION_BITS = 18


def dedup_suffixes(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    hot_anchor_pieces: int = HOT_ANCHOR_PIECES,
) -> DataFrame:
    """Remove every byte covered by a `width`-byte window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Matches may overlap but never span
    documents. Adds `n_bytes`, `n_removed`, `removed_spans` (zero-based, end-exclusive byte offsets)
    and `kept_bytes`, which is binary because a removal may split a multi-byte character.
    `hot_anchor_pieces` only affects partitioning.

    Null texts are treated as empty, and texts shorter than a window are kept in full. Null ids sort
    last. Texts with the same id are ordered by hash; duplicate rows tie, so they all get the same
    result. Existing output columns are overwritten. Empty input produces empty output.
    """
    if not 8 <= width < 1 << 15:
        raise ValueError("a window must have between 8 and 32767 bytes")
    windows = Windows(
        width, _as_bytes, F.length, _substring, "", _byte_bounds, choose_minimizers
    )
    candidates = windows.suspects(docs)
    pieces = windows.pieces(docs, candidates, hot_anchor_pieces).select(
        "anchor", "piece", "place.*"
    )
    first_occurrences = (
        repartition_for_parallelism(pieces, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_scan_shards, width, fresh_folder_uri(docs.sparkSession)),
            "doc long, version long, first int, windows int",
        )
    )
    result = windows.remove(
        docs, candidates, first_occurrences, "n_bytes", "kept_bytes"
    )
    return result.withColumn("kept_bytes", F.col("kept_bytes").cast("binary"))


def choose_minimizers(data: np.ndarray, width: int) -> Anchors:
    """Select each window's leftmost minimum-hash n-gram, with n about a third of `width`."""
    ngram_size = max(width // 24, 1) * 8
    n_ngrams = len(data) - ngram_size + 1
    blocks = mix64(sliding_uint64(data).copy())
    hashes = blocks[:n_ngrams] * GOLDEN_GAMMA
    for offset in range(8, ngram_size, 8):
        hashes += blocks[offset : offset + n_ngrams]
        hashes *= GOLDEN_GAMMA
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_ngrams, dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = np.flatnonzero(run_start_mask(minima))
    anchors = hashes[minima[starts] & (1 << _POSITION_BITS) - 1] | 1
    # In periodic text the same minimizer recurs every period, so merge those consecutive spans.
    is_new = run_start_mask(anchors)
    keep_mask = is_new | run_start_mask(starts // ngrams_per_window)
    return Anchors(
        starts[keep_mask],
        anchors[keep_mask],
        ~(is_new & np.append(is_new[1:], True))[keep_mask],
    )


def _scan_shards(
    width: int, folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["anchor"]):
        is_unmatched = _unmatched_mask(batch, width)
        unmatched = batch.filter(is_unmatched)
        pieces = batch.filter(~is_unmatched)
        window_counts = pc.binary_length(unmatched["piece"]).to_numpy().astype(
            np.int32
        ) - (width - 1)
        yield unmatched.select([*DOC_KEY, "first"]).append_column(
            "windows", pa.array(window_counts)
        )
        anchor_offsets = group_offsets(pieces, ["anchor"])
        group_bytes = reduce_groups(
            pc.binary_length(pieces["piece"]).to_numpy(), anchor_offsets
        )
        for group_slice in slices_by_weight(group_bytes, _SHARD_BYTES):
            shard = pieces[
                anchor_offsets[group_slice.start] : anchor_offsets[group_slice.stop]
            ]
            yield _first_occurrence_spans(shard, width, folder_uri)


def _unmatched_mask(pieces: pa.RecordBatch, width: int) -> np.ndarray:
    """Return a mask of pieces that cannot contain duplicate windows and can skip the suffix array.

    A piece qualifies if it is the only one with its anchor and the substring shared by all its
    windows does not occur in it again, as it would if two of those windows were identical.
    """
    counts = np.diff(group_offsets(pieces, ["anchor"]))
    mask = np.repeat(counts == 1, counts)
    texts = pieces["piece"].filter(mask).to_pylist()
    mask[mask] = [
        text.find(text[-width:width], len(text) - width + 1) < 0 for text in texts
    ]
    return mask


def _first_occurrence_spans(
    shard: pa.RecordBatch, width: int, folder_uri: str
) -> pa.RecordBatch:
    """Return the spans of a shard's windows that are first occurrences in the corpus."""
    shard = shard.sort_by([(column, "ascending") for column in DOC_KEY])
    data, offsets = flatten_bytes(shard["piece"])
    window_counts = np.diff(offsets) - width + 1
    group_ids = _window_groups(data, offsets, width, folder_uri)
    piece_idx = np.repeat(np.arange(len(shard)), window_counts)
    doc_ranks = np.searchsorted(
        group_offsets(shard, DOC_KEY), np.arange(len(shard)), "right"
    )
    sort_keys = concat_ranges(
        doc_ranks << 32 | shard["first"].to_numpy(), window_counts
    )
    min_keys = np.full(group_ids.max() + 1, sort_keys.max())
    np.minimum.at(min_keys, group_ids, sort_keys)
    first_occurrences = np.flatnonzero(sort_keys == min_keys[group_ids])
    starts = np.flatnonzero(
        run_start_mask(sort_keys[first_occurrences] - np.arange(len(first_occurrences)))
    )
    start_windows = first_occurrences[starts]
    columns = {
        column: shard[column].take(piece_idx[start_windows]) for column in DOC_KEY
    }
    columns["first"] = sort_keys[start_windows].astype(np.int32)
    columns["windows"] = np.diff(starts, append=len(first_occurrences)).astype(np.int32)
    return pa.record_batch(columns)


def _window_groups(
    data: np.ndarray, offsets: np.ndarray, width: int, folder_uri: str
) -> np.ndarray:
    """Return a group id for each window of each string, in order; identical windows share an id."""
    transform = build_transform(data, offsets, folder_uri)
    group_by_row = np.cumsum(transform.common < width, dtype=np.int32)
    successors = transform.successors()
    window_offsets = sizes_to_offsets(np.diff(offsets) - width + 1)
    group_ids = np.empty(window_offsets[-1], np.int64)
    rows = transform.whole
    positions = window_offsets[:-1]
    ends = window_offsets[1:]
    while len(rows):
        group_ids[positions] = group_by_row[rows]
        has_next = positions + 1 < ends
        rows = successors[rows[has_next]]
        positions = positions[has_next] + 1
        ends = ends[has_next]
    return group_ids


def _byte_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return data, offsets[:-1], offsets[1:]


def _as_bytes(text: Column) -> Column:
    return text.cast("binary")


def _substring(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, start + 1, length)
