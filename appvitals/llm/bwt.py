"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large
collections of strings", J. Discrete Algorithms 2016. Columns are processed from last to first, and
each iteration inserts one more suffix per string into the sorted suffixes. An iteration reads the
previous file and writes the next sequentially, one block at a time. The same pass computes the
insertion positions and LCP values for the next iteration.

Each file holds one packed *entry* per suffix: the preceding byte in the low eight bits, and the LCP
with the previous suffix in the remaining bits. Each string has a unique end marker that sorts
before all bytes.
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from appvitals.llm.arrays import sizes_to_offsets

BLOCK_ENTRIES = 1 << 17

_BYTES = np.arange(256, dtype=np.uint8)


class Transform(NamedTuple):
    """The BWT (`symbols`), LCP array (`common`) and row index of each full string (`whole`)."""

    symbols: np.ndarray
    common: np.ndarray
    whole: np.ndarray

    def successors(self) -> np.ndarray:
        """Map each non-empty suffix's row to that of the suffix one byte shorter (inverse LF)."""
        keys = self.symbols.astype(np.uint16) + 1
        keys[self.whole] = 0
        return np.argsort(keys, kind="stable")


class _Insertions(NamedTuple):
    """One iteration's suffixes in row order, with their LCPs with the previous and next rows."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Block(NamedTuple):
    """Sentinel-terminated block of entries, with the mask and row indices of its insertions."""

    entries: np.ndarray
    fresh: np.ndarray
    rows: np.ndarray


def build_transform(
    data: np.ndarray,
    offsets: np.ndarray,
    scratch_uri: str,
    block_size: int = BLOCK_ENTRIES,
) -> Transform:
    """Build the BWT and LCP array for the strings `data[offsets[i]:offsets[i + 1]]`.

    Requires at least one string. Intermediate files are written to a temporary subdirectory of
    `scratch_uri` that is deleted afterwards.
    """
    file_system, scratch_dir = FileSystem.from_uri(scratch_uri)
    temp_dir = f"{scratch_dir}/{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        return _build(
            data, offsets, SubTreeFileSystem(temp_dir, file_system), block_size
        )
    finally:
        file_system.delete_dir(temp_dir)


def _build(
    data: np.ndarray, offsets: np.ndarray, file_system: FileSystem, block_size: int
) -> Transform:
    lengths = np.diff(offsets)
    max_length = int(lengths.max())
    dtype = np.min_scalar_type(max_length + 1 << 8)
    preceding_bytes = np.append(np.uint8(0), data)
    insertions = _Insertions(*np.zeros((4, 0), np.int64))
    num_rows = 0
    file_system.open_output_stream(str(max_length + 1)).close()
    for column in range(max_length, -1, -1):
        insertions = _add_end_markers(insertions, np.flatnonzero(lengths == column))
        symbols = preceding_bytes[offsets[insertions.strings] + column]
        num_rows += len(symbols)
        ranks = _Ranks(len(symbols))
        with (
            file_system.open_input_stream(str(column + 1)) as source,
            file_system.open_output_stream(str(column)) as target,
        ):
            for start in range(0, num_rows, block_size):
                merged = _merge_block(
                    source,
                    insertions,
                    symbols,
                    range(num_rows)[start : start + block_size],
                    dtype,
                )
                target.write(merged.entries[:-1])
                ranks.scan(*merged)
        file_system.delete_file(str(column + 1))
        prev_insertions = insertions
        insertions = ranks.next_insertions(insertions.strings, symbols)
    with file_system.open_input_stream("0") as source:
        entries = np.frombuffer(source.read(), dtype)
    full_string_rows = prev_insertions.rows[np.argsort(prev_insertions.strings)]
    return Transform(entries.astype(np.uint8), entries >> 8, full_string_rows)


def _add_end_markers(insertions: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add end markers, which sort first, for the `string_ids` that end at the current column."""
    num_markers = len(insertions.rows) + len(string_ids)
    zero_lcp = np.zeros(len(string_ids), np.int64)
    marker_insertions = (
        np.arange(len(insertions.rows), num_markers),
        string_ids,
        zero_lcp,
        zero_lcp,
    )
    return _Insertions(
        *map(
            np.concatenate,
            zip(
                marker_insertions,
                insertions._replace(rows=insertions.rows + num_markers),
            ),
        )
    )


def _merge_block(
    source: pa.NativeFile,
    insertions: _Insertions,
    symbols: np.ndarray,
    row_range: range,
    dtype: np.dtype,
) -> _Block:
    """Merge the insertions within `row_range` with the next existing entries from `source`."""
    start, stop = row_range.start, row_range.stop
    prev_low, low, prev_high, high = np.searchsorted(
        insertions.rows, [start - 1, start, stop - 1, stop]
    )
    inserted_rows = insertions.rows[low:high] - start
    next_rows = insertions.rows[prev_low:prev_high] + 1 - start
    is_inserted = np.zeros(stop - start, bool)
    is_inserted[inserted_rows] = True
    entries = np.full(len(is_inserted) + 1, np.iinfo(dtype).max, dtype)
    entries[:-1][~is_inserted] = np.frombuffer(
        source.read((len(is_inserted) - len(inserted_rows)) * dtype.itemsize), dtype
    )
    entries[next_rows] = (
        insertions.below[prev_low:prev_high] << 8 | entries[next_rows] & 255
    )
    entries[inserted_rows] = insertions.above[low:high] << 8 | symbols[low:high]
    return _Block(entries, is_inserted, inserted_rows)


class _Ranks:
    """Accumulates the ranks and LCP values of the next iteration's suffixes, block by block.

    When a suffix is extended by its preceding byte, its new neighbours come from the nearest rows
    with the same BWT symbol. Its LCP with each is one plus the minimum LCP over the range between
    the two rows.
    """

    def __init__(self, count: int):
        self._rank, self._above, self._below = np.zeros((3, count), np.int64)
        self._done = 0
        # Per-symbol state: running count, minimum LCP since the last occurrence, and the insertion
        # pending on the next occurrence. The last two are -1 when unset.
        self._seen = np.zeros(256, np.int64)
        self._since, self._waiting = np.full((2, 256), -1)

    def scan(
        self, entries: np.ndarray, is_inserted: np.ndarray, rows: np.ndarray
    ) -> None:
        """Update the ranks and LCP values from the next block."""
        symbols = entries[:-1].astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        offsets = np.append(np.searchsorted(symbols, _BYTES, sorter=order), len(order))
        present_symbols = np.flatnonzero(np.diff(offsets))
        first_lcp = self._since.copy()
        first_lcp[present_symbols] = np.minimum(
            first_lcp[present_symbols],
            _range_min_lcp(entries, 0, order[offsets[present_symbols]] + 1),
        )
        resolved_symbols = present_symbols[self._waiting[present_symbols] >= 0]
        self._below[self._waiting[resolved_symbols]] = first_lcp[resolved_symbols] + 1
        self._waiting[present_symbols] = -1

        sorted_idx = np.empty_like(rows)
        sorted_idx[np.argsort(symbols[rows], kind="stable")] = np.flatnonzero(
            is_inserted.take(order)
        )
        new_symbols = symbols[rows].astype(np.int64)
        output_slice = slice(self._done, self._done + len(rows))
        rank = sorted_idx - offsets[new_symbols]
        is_last = sorted_idx + 1 == offsets[new_symbols + 1]
        prev_rows = np.where(rank == 0, rows, order[sorted_idx - 1])
        next_rows = np.where(is_last, rows, order.take(sorted_idx + 1, mode="clip"))
        self._rank[output_slice] = self._seen[new_symbols] + rank
        prev_lcp = _range_min_lcp(entries, prev_rows + 1, rows + 1)
        self._above[output_slice] = (
            np.where(rank == 0, first_lcp[new_symbols], prev_lcp) + 1
        )
        self._below[output_slice] = np.where(
            is_last, 0, _range_min_lcp(entries, rows + 1, next_rows + 1) + 1
        )
        self._waiting[new_symbols[is_last]] = self._done + np.flatnonzero(is_last)

        self._done = output_slice.stop
        self._seen += np.diff(offsets)
        self._since = np.minimum(self._since, entries.min() >> 8)
        self._since[present_symbols] = _range_min_lcp(
            entries, order[offsets[present_symbols + 1] - 1] + 1, len(order)
        )

    def next_insertions(
        self, string_ids: np.ndarray, symbols: np.ndarray
    ) -> _Insertions:
        """Return the extended suffixes, with row indices starting after the end markers."""
        order = np.argsort(symbols, kind="stable")
        rows = sizes_to_offsets(self._seen)[symbols] + self._rank
        return _Insertions(
            rows[order], string_ids[order], self._above[order], self._below[order]
        )


def _range_min_lcp(
    entries: np.ndarray, starts: np.ndarray | int, stops: np.ndarray | int
) -> np.ndarray:
    """Return the minimum LCP in each row range, or the LCP at its start if the range is empty."""
    # Reverse the range order so that `reduceat` does not scan the gaps between ranges.
    bounds = np.empty((np.broadcast(starts, stops).size, 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, stops
    return (np.minimum.reduceat(entries, bounds.reshape(-1))[-2::-2] >> 8).astype(
        np.int64
    )
