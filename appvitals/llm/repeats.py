"""Shared Spark stages for exact deduplication of sliding windows of words or bytes.

One row per window would be many times larger than the corpus. Instead, each window is assigned a
content-defined *anchor*, and consecutive windows with the same anchor are shuffled as one *anchor
span*. Equal windows have equal anchors, which makes the following steps lossless:

1. Keep only the anchor spans whose anchor occurs more than once, as duplicate *candidates*.
2. Extract their text as *pieces* and merge identical pieces before the shuffle.
3. Let the operator compare the pieces of each anchor and decide which windows to *retain*.
4. Remove the text covered by all other candidate windows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm.arrays import run_start_mask, concat_ranges, text_chunks
from appvitals.llm.documents import (
    DOC_KEY,
    join_doc_results,
    key_columns,
    let,
    array_indices,
    unique_column_name,
    text_or_empty,
)
from appvitals.llm.storage import materialize_table
from appvitals.operators.joins import broadcast_if_small

# Sentinel anchor for windows that are confirmed duplicates and that nothing else depends on.
PROVEN = 0

# An anchor with more distinct pieces than this is a hot key and is replaced by longer anchors.
HOT_ANCHOR_PIECES = 1024

_WINDOWS_PER_CHUNK = 1 << 16


class Anchors(NamedTuple):
    """Start offsets of anchor spans, their anchors, and whether each is known to recur."""

    starts: np.ndarray
    names: np.ndarray
    recur: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `width` units (words or bytes) over a text.

    As column expressions, `split` turns a text into units, `length` counts them and `cut` extracts
    a slice by start and length, joined with the separator `joint`. In a task, `encode` flattens
    texts into one array of units plus each text's start and end offsets, and `choose` selects the
    anchors of an array's windows.
    """

    width: int
    split: Callable[[Column], Column]
    length: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    joint: str
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    choose: Callable[[np.ndarray, int], Anchors]

    def suspects(self, docs: DataFrame) -> DataFrame:
        """Collect each document's candidate spans into `stretches`.

        Each span has an `anchor`, the offset of its `first` window and its number of `windows`.
        """
        anchor_spans = docs.select(
            *key_columns(), F.col("text").cast("binary")
        ).mapInArrow(
            partial(_span_batches, self.encode, self.choose, self.width),
            "anchor long, turn int, recurs boolean, doc long, version long, first int, windows int",
        )
        is_shared = F.count("*").over(Window.partitionBy("anchor", "turn")) > 1
        return materialize_table(
            anchor_spans.withColumn("recurs", F.col("recurs") | is_shared)
            .where("recurs")
            .groupBy(*DOC_KEY)
            .agg(
                F.collect_set(F.struct("anchor", "first", "windows")).alias("stretches")
            )
        )

    def pieces(
        self, docs: DataFrame, candidates: DataFrame, max_pieces: int
    ) -> DataFrame:
        """Return each distinct `piece` per `anchor`, its number of `copies` and earliest `place`.

        Equal windows share an anchor, and no anchor has more than `max_pieces` pieces.
        """
        spans_with_units = (
            docs.select(*key_columns(), "text")
            .join(candidates, list(DOC_KEY))
            .withColumn("units", self.split(F.col("text")))
            .select(*DOC_KEY, "units", F.inline("stretches"))
            .where(F.col("anchor") != PROVEN)
        )
        piece = self.cut(
            F.col("units"), F.col("first"), F.col("windows") + self.width - 1
        )
        columns = {
            "piece": piece,
            "copies": F.lit(1),
            "place": F.struct(*DOC_KEY, "first"),
        }
        # Materialize to free the text shuffle files before the pieces are shuffled.
        pieces = materialize_table(
            spans_with_units.withColumns(columns).select("anchor", *columns)
        )
        unskewed_pieces = []
        # A longer anchor splits most hot keys with few extra pieces; a full-window one splits any.
        for n_grams in (self.width // 8 + 1, 1):
            pieces = materialize_table(_merge_duplicate_pieces(pieces))
            counts = pieces.groupBy("anchor").count()
            hot_anchors = broadcast_if_small(
                counts.where(F.col("count") > max_pieces).select("anchor")
            )
            unskewed_pieces.append(pieces.join(hot_anchors, "anchor", "left_anti"))
            pieces = self._reanchored(
                pieces.join(hot_anchors, "anchor", "left_semi"), n_grams
            )
        return reduce(
            DataFrame.unionByName, unskewed_pieces, _merge_duplicate_pieces(pieces)
        )

    def single_windows(self, pieces: DataFrame) -> DataFrame:
        """Explode each piece into one piece per window."""
        last_offset = self.length(F.col("units")) - self.width
        return (
            pieces.withColumn("units", self.split(F.col("piece")))
            .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
            .select("anchor", *self._part(F.col("offset"), F.lit(1)))
        )

    def remove(
        self,
        docs: DataFrame,
        candidates: DataFrame,
        retained: DataFrame,
        length_col: str,
        output_col: str,
    ) -> DataFrame:
        """Remove the text covered by candidate windows that are not retained.

        Adds `removed_spans`, `n_removed`, the original length as `length_col` and the remaining
        text as `output_col`. `retained` identifies spans by `DOC_KEY`, `first` and `windows`.
        """
        units_col = unique_column_name(docs, "units")
        spans = F.col("removed_spans")
        docs_with_spans = join_doc_results(
            docs,
            materialize_table(self._spans(candidates, retained)),
            lambda doc_results: {
                units_col: self.split(text_or_empty()),
                "removed_spans": F.coalesce(doc_results["spans"], F.array()),
            },
        )

        def drop_spans(units: Column) -> Column:
            parts = F.zip_with(
                F.array_prepend(spans["end"], 0),
                F.array_append(spans["start"], self.length(units)),
                lambda start, end: F.when(
                    start < end, self.cut(units, start, end - start)
                ),
            )
            return F.array_join(parts.cast("array<string>"), self.joint)

        n_removed = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        results = {
            length_col: self.length(F.col(units_col)).cast("long"),
            "n_removed": n_removed.cast("long"),
            output_col: let(F.col(units_col), drop_spans),
        }
        return docs_with_spans.withColumns(results).drop(units_col)

    def _reanchored(self, pieces: DataFrame, n_grams: int) -> DataFrame:
        """Re-split pieces, anchoring each window on the minimum of its `n_grams` n-gram hashes."""
        units = F.col("units")
        gram_size = F.lit(self.width - n_grams + 1)

        def map_offsets(size: Column | int, func: Callable[[Column], Column]) -> Column:
            return F.transform(F.sequence(F.lit(0), self.length(units) - size), func)

        def sliding_min(hashes: Column) -> Column:
            return map_offsets(
                self.width,
                lambda offset: F.array_min(F.slice(hashes, offset + 1, n_grams)),
            )

        hashes = map_offsets(
            gram_size, lambda offset: F.xxhash64(self.cut(units, offset, gram_size))
        )
        return (
            pieces.withColumn("units", self.split(F.col("piece")))
            .select(
                "units",
                "copies",
                "place",
                F.inline(let(let(hashes, sliding_min), _anchor_runs)),
            )
            .select("anchor", *self._part(F.col("offset"), F.col("windows")))
        )

    def _part(self, offset: Column, n_windows: Column) -> list[Column]:
        """Return the piece columns for `n_windows` windows of `units`, starting at `offset`."""
        piece = self.cut(F.col("units"), offset, n_windows + self.width - 1)
        location = F.col("place").withField("first", F.col("place.first") + offset)
        return [piece.alias("piece"), F.col("copies"), location.alias("place")]

    def _spans(self, candidates: DataFrame, retained: DataFrame) -> DataFrame:
        """Return the maximal `spans` of units covered by candidate windows that are not retained."""

        def to_sweep_events(anchor_spans: DataFrame, weight: int) -> DataFrame:
            endpoints = (
                (F.col("first"), weight),
                (F.col("first") + F.col("windows"), -weight),
            )
            structs = [
                F.struct(pos.alias("at"), F.lit(delta).cast("long").alias("by"))
                for pos, delta in endpoints
            ]
            return anchor_spans.select(*DOC_KEY, F.inline(F.array(*structs)))

        # One retained span outweighs any number of overlapping candidate spans.
        events = to_sweep_events(candidates.select(*DOC_KEY, F.inline("stretches")), 1)
        events = events.union(to_sweep_events(retained, -(2**32))).repartition(*DOC_KEY)
        running_sum = F.sum("by").over(Window.partitionBy(*DOC_KEY).orderBy("at"))
        transitions = (
            events.groupBy(*DOC_KEY, "at")
            .agg(F.sum("by").alias("by"))
            .where(F.col("by") != 0)
            .withColumn("flips", (running_sum > 0) != (running_sum > F.col("by")))
            .where("flips")
            .groupBy(*DOC_KEY)
            .agg(F.sort_array(F.collect_list("at")).alias("at"))
        )
        # Runs of removed windows start at even indices and end at odd indices.
        boundaries, overlap = F.col("at"), self.width - 1

        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(boundaries, i) > F.get(boundaries, i - 1) + overlap, F.lit(True)
            )

        starts = F.filter(boundaries, lambda _, i: (i % 2 == 0) & has_gap_before(i))
        ends = F.filter(boundaries, lambda _, i: (i % 2 == 1) & has_gap_before(i + 1))
        spans = F.arrays_zip(
            starts.alias("start"),
            F.transform(ends, lambda end: end + overlap).alias("end"),
        )
        return transitions.select(*DOC_KEY, spans.alias("spans"))


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    aggregations = F.sum("copies").alias("copies"), F.min("place").alias("place")
    return pieces.groupBy("anchor", "piece").agg(*aggregations)


def _anchor_runs(names: Column) -> Column:
    """Run-length encode an array of anchors as structs of `anchor`, `offset` and `windows`."""

    def make_run(start: Column, end: Column) -> Column:
        n_windows = (F.coalesce(end, F.size(names)) - start).alias("windows")
        return F.struct(names[start].alias("anchor"), start.alias("offset"), n_windows)

    starts = F.filter(
        array_indices(names), lambda i: ~names[i].eqNullSafe(F.get(names, i - 1))
    )
    return let(
        starts,
        lambda offsets: F.zip_with(
            offsets, F.slice(offsets, 2, F.size(offsets)), make_run
        ),
    )


def _span_batches(
    encode: Callable, choose: Callable, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor spans of all texts as record batches.

    From its third occurrence in a batch, an anchor is known to recur and need not be grouped with
    the others. It is salted with its occurrence index (`turn`), so hot anchors do not cause skew.
    """
    for batch in batches:
        chunk_spans = []
        for chunk in text_chunks(batch["text"]):
            text_idx, *columns = _find_anchor_spans(
                *encode(batch["text"][chunk]), choose, width
            )
            chunk_spans.append((text_idx + chunk.start, *columns))
        text_idx, span_starts, n_windows, anchors, recurs = map(
            np.concatenate, zip(*chunk_spans)
        )
        order = np.argsort(anchors)
        occurrence = np.empty(len(anchors), np.int32)
        occurrence[order] = concat_ranges(
            0,
            np.diff(
                np.flatnonzero(run_start_mask(anchors[order])), append=len(anchors)
            ),
        )
        data = {"anchor": anchors.view(np.int64), "turn": occurrence * (occurrence > 1)}
        data |= {"recurs": recurs | (occurrence > 0)} | {
            key: batch[key].take(text_idx) for key in DOC_KEY
        }
        table = pa.table(data | {"first": span_starts, "windows": n_windows})
        yield from table.to_batches(_WINDOWS_PER_CHUNK)


def _find_anchor_spans(
    units: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    choose: Callable,
    width: int,
) -> list[np.ndarray]:
    """Select anchors across all texts at once, then drop windows that cross a text boundary."""
    chunks = [Anchors(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for offset in range(0, len(units) - width + 1, _WINDOWS_PER_CHUNK):
        chunk = choose(units[offset : offset + _WINDOWS_PER_CHUNK + width - 1], width)
        chunks.append(chunk._replace(starts=chunk.starts + offset))
    anchors = Anchors(*map(np.concatenate, zip(*chunks)))
    window_stops = np.maximum(text_ends - width + 1, text_starts)
    boundaries = np.sort(np.concatenate([anchors.starts, text_starts, window_stops]))
    span_starts, counts = boundaries[:-1], np.diff(boundaries)
    text_idx = np.searchsorted(text_starts, span_starts, "right") - 1
    within_text = (counts > 0) & (span_starts < window_stops[text_idx])
    span_starts, counts, text_idx = (
        span_starts[within_text],
        counts[within_text],
        text_idx[within_text],
    )
    anchor_idx = np.searchsorted(anchors.starts, span_starts, "right") - 1
    span_columns = [
        column.astype(np.int32)
        for column in (text_idx, span_starts - text_starts[text_idx], counts)
    ]
    return [*span_columns, anchors.names[anchor_idx], anchors.recur[anchor_idx]]
