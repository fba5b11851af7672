"""Similarity self-join of documents on their word n-gram sets, using MinHash LSH.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than `n` words,
including an empty one, is treated as a single n-gram.

1. Exact duplicates are collapsed into one *node*, regardless of the number of copies.
2. Nodes are shuffled by the band hashes of their signatures. The smallest node in a bucket is its
   leader, and all buckets with the same leader form a *neighbourhood*, so two near-duplicates are
   compared once rather than once per band.
3. Large neighbourhoods are split into blocks, and each pair of blocks is a *tile* of bounded size.
4. A tile computes the exact Jaccard similarity of the pairs whose first matching band belongs to
   its neighbourhood. Every candidate pair is therefore verified exactly once.
5. When only the clusters are needed, tiles between already connected nodes are skipped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    ngram_hashes,
    group_offsets,
    mix64,
    slices_by_weight,
    reduce_groups,
    text_chunks,
    rebatch_by_key,
)
from appvitals.llm.documents import (
    DOC_KEY,
    key_columns,
    dedup_by_key,
    text_or_empty,
    transform_preserving_columns,
)
from appvitals.llm.storage import materialize_table
from appvitals.operators.graph import connected_components
from appvitals.operators.slices import repartition_for_parallelism

_TILE_KEY = ("leader", "low", "high")

# Maximum number of cells of a tile's node-by-n-gram matrix held in memory at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose `n`-gram sets have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Blocks are limited to roughly `block_texts` texts and `block_bytes` bytes of
    text; neither limit affects the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    block_texts: int = 512
    block_bytes: int = 1 << 21

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that reach `recall` with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and `representative` for each row of `docs`.

        A class is a cluster of near-duplicates: a connected component of the similarity graph,
        identified by its smallest id. `n_links` counts the other rows similar to this one,
        including exact duplicates. `representative` is the smallest id with identical text.

        Null and empty texts are exact duplicates of each other, as are repeated rows. Where all ids
        are null, the maximum long value is used as the smallest id. Other columns are ignored, and
        empty input gives empty output.
        """
        hashed_docs, nodes = self._nodes(docs)
        forest = self._forest(self._all_tiles(docs, nodes))
        degrees = forest.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes_with_degree = nodes.join(degrees, "node", "left")
        clusters = _with_component_min_key(
            nodes_with_degree, connected_components(forest)
        )
        clustered_docs = hashed_docs.select("doc_id", "content").join(
            clusters, "content"
        )
        return clustered_docs.select(
            "doc_id",
            F.col("first.doc").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.col("doc").alias("representative"),
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs of representatives as `doc_id`, `other_id` and `similarity`."""
        tiles = self._all_tiles(docs, self._nodes(docs)[1])
        schema = "doc_id long, other_id long, similarity double"
        return tiles.mapInArrow(partial(_list_links, self.n, self.threshold), schema)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, with its columns unchanged.

        The clusters match those of `classes`, including edge cases. Because links are not counted,
        the cost of a dense cluster is linear rather than quadratic in its size.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            nodes = self._nodes(df)[1]
            clusters = _with_component_min_key(nodes, self._components(df, nodes))
            canonical_nodes = clusters.where(F.col("first") == F.struct(*DOC_KEY))
            return dedup_by_key(df).join(
                canonical_nodes.select(*DOC_KEY), list(DOC_KEY)
            )

        return transform_preserving_columns(docs, deduplicate)

    def _nodes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return every row with its `content` hash, and one numbered node per distinct hash."""
        n, banding = self.n, self.banding()

        @F.arrow_udf("array<long>")
        def hash_bands(texts: pa.Array) -> pa.Array:
            return _band_hashes(texts, n, *banding)

        hashed_docs = materialize_table(
            docs.select(
                "doc_id",
                *key_columns(),
                F.unhex(F.sha2(text_or_empty(), 256).substr(1, 32)).alias("content"),
                F.octet_length(text_or_empty()).alias("bytes"),
                hash_bands("text").alias("bands"),
            )
        )
        deduped = hashed_docs.groupBy("content").agg(
            F.min(F.struct(*DOC_KEY, "bytes", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
        node_id = F.monotonically_increasing_id().alias("node")
        return hashed_docs, materialize_table(
            deduped.select(node_id, "content", "copies", "first.*")
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood, adding its count of `blocks` and each row's `block`."""
        num_blocks = F.greatest(
            F.count("*") / self.block_texts, F.sum("bytes") / self.block_bytes
        )
        counts = materialize_table(
            members.groupBy("leader").agg(F.ceil(num_blocks).alias("blocks"))
        )
        block = F.pmod(F.xxhash64("node"), "blocks")
        return members.join(counts, "leader").withColumn("block", block)

    def _all_tiles(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Build a tile for every pair of blocks in a neighbourhood, including self-pairs."""
        assignments = self._in_blocks(_leader_candidates(nodes))
        return _build_tiles(
            docs,
            nodes,
            assignments.withColumn("partners", _block_range(0, F.col("blocks"))),
        )

    def _forest(self, tiles: DataFrame) -> DataFrame:
        summarize = partial(_summarize_links, self.n, self.threshold)
        return materialize_table(
            tiles.mapInArrow(summarize, "a long, b long, links long")
        )

    def _components(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the `component` of each linked node, skipping pairs known to be connected.

        The first pass compares each block only with itself and block 0, which covers all tiles for
        up to two blocks. In larger neighbourhoods, a second pass compares the nodes still outside
        the largest component with all members.
        """
        assignments = self._in_blocks(_leader_candidates(nodes))
        block = F.col("block")
        first_and_self = _block_range(0, block + 1, step=block)
        partners = F.when(block > 0, first_and_self).otherwise(
            _block_range(0, F.col("blocks"))
        )
        forest = self._forest(
            _build_tiles(docs, nodes, assignments.withColumn("partners", partners))
        )
        components = materialize_table(connected_components(forest))
        pending = assignments.where(F.col("blocks") > 2).drop("block", "blocks")
        members = materialize_table(_with_component(pending, components))
        component_sizes = members.groupBy("leader", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("core")
        cores = component_sizes.groupBy("leader").agg(
            largest, F.count("*").alias("parts")
        )
        cores = materialize_table(cores.where(F.col("parts") > 1).drop("parts"))
        if cores.isEmpty():
            return components
        new_edges = self._forest(
            _build_tiles(docs, nodes, self._around_cores(members.join(cores, "leader")))
        )
        return connected_components(forest.union(new_edges))

    def _around_cores(self, members: DataFrame) -> DataFrame:
        """Pair all blocks, skipping pairs within a neighbourhood's `core` (largest component).

        Core blocks are numbered from -1 downwards, and non-core blocks from 0 upwards.
        """
        members, in_core = materialize_table(members), F.col("component") == F.col(
            "core"
        )
        core, non_core = (
            self._in_blocks(members.where(cond)) for cond in (in_core, ~in_core)
        )

        def add_partner_count(df: DataFrame, other_df: DataFrame) -> DataFrame:
            block_counts = other_df.groupBy("leader").agg(
                F.max("blocks").alias("faced")
            )
            return df.join(materialize_table(block_counts), "leader")

        partner_count = F.col("faced")
        core_columns = {
            "block": -1 - F.col("block"),
            "partners": _block_range(0, partner_count),
        }
        return (
            add_partner_count(non_core, core)
            .withColumn("partners", _block_range(-partner_count, F.col("blocks")))
            .unionByName(add_partner_count(core, non_core).withColumns(core_columns))
        )


def _leader_candidates(nodes: DataFrame) -> DataFrame:
    """Pair each `leader` with every `node` in its buckets, with their shared `led_bands`."""
    banded = nodes.select(
        "node", "bytes", F.posexplode("bands").alias("band", "bucket")
    )
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node"))
    leaders = leaders.toDF("bucket", "leader", "last").where(
        F.col("leader") < F.col("last")
    )
    return materialize_table(
        banded.join(materialize_table(leaders.drop("last")), "bucket")
        .groupBy("leader", "node", "bytes")
        .agg(F.collect_set("band").alias("led_bands"))
    )


def _block_range(start: Column | int, stop: Column, step: Column | int = 1) -> Column:
    """Encode block ids as a struct of `range` arguments, so any number takes constant space."""
    fields = {"start": start, "stop": stop, "step": step}
    return F.struct(
        *[F.lit(value).cast("long").alias(name) for name, value in fields.items()]
    )


def _build_tiles(
    docs: DataFrame, nodes: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Replicate each member's text to the tiles that pair its `block` with its `partners`.

    Rows are partitioned by tile and sorted by tile, then by block.
    """
    assignments = materialize_table(
        assignments.select("leader", "node", "led_bands", "block", "partners")
    )
    texts = (
        docs.select(*key_columns(), "text")
        .join(
            materialize_table(nodes.join(assignments, "node", "left_semi")),
            list(DOC_KEY),
        )
        .select("node", "doc", "copies", "bands", "text")
        .dropDuplicates(["node"])
    )
    block, partner = F.col("block"), F.col("partner")
    partners = F.sequence("partners.start", F.col("partners.stop") - 1, "partners.step")
    tiles = (
        assignments.join(texts, "node")
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least(block, partner), "high": F.greatest(block, partner)}
        )
        .drop("partners", "partner")
    )
    return repartition_for_parallelism(tiles, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, defaulting to the node id for isolated nodes."""
    component = F.coalesce("component", "node")
    return nodes.join(components, "node", "left").withColumn("component", component)


def _with_component_min_key(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `first`, the smallest document key in each node's component."""
    labelled = materialize_table(_with_component(nodes.drop("bands"), components))
    min_keys = materialize_table(
        labelled.groupBy("component").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    return labelled.join(min_keys, "component")


def _band_hashes(
    texts: pa.Array, n: int, num_bands: int, rows_per_band: int
) -> pa.Array:
    """Compute each text's MinHash signature and reduce it to one hash per band."""
    seeds = np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    multipliers = (mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1).reshape(
        num_bands, rows_per_band
    )
    result = np.empty((len(texts), num_bands), np.uint64)
    for chunk in text_chunks(texts):
        ngrams, offsets = ngram_hashes(texts[chunk], n)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        ngrams = ngrams.astype(np.uint32) | 1
        permuted = np.empty_like(ngrams)
        hashes = mix64(seeds[:num_bands, None])
        for row in multipliers.T:
            minhashes = [
                np.minimum.reduceat(np.multiply(ngrams, m, permuted), offsets[:-1])
                for m in row
            ]
            hashes = mix64(hashes + np.array(minhashes))
        result[chunk] = hashes.T
    list_offsets = np.arange(len(texts) + 1) * num_bands
    return pa.ListArray.from_arrays(list_offsets, result.view(np.int64).ravel())


def _summarize_links(
    n: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node `a` of a tile, its component root `b` and its count of row `links`.

    This is all that clustering needs, so even a fully connected tile emits only one row per node.
    """
    for batch, left_idx, right_idx, _ in _verified_links(batches, n, threshold):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        src = np.concatenate([left_idx, right_idx])
        dst = np.concatenate([right_idx, left_idx])
        degrees = np.zeros(len(batch), np.int64)
        np.add.at(degrees, src, copies[dst])
        node_ids, inverse = np.unique(nodes, return_inverse=True)
        roots = _label_components(len(node_ids), inverse[src], inverse[dst])
        is_linked = degrees > 0
        yield pa.record_batch(
            {
                "a": nodes[is_linked],
                "b": node_ids[roots[inverse]][is_linked],
                "links": degrees[is_linked],
            }
        )


def _list_links(
    n: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, left_idx, right_idx, similarity in _verified_links(
        batches, n, threshold
    ):
        min_ids, max_ids = np.sort(
            batch["doc"].to_numpy()[[left_idx, right_idx]], axis=0
        )
        yield pa.record_batch(
            {"doc_id": min_ids, "other_id": max_ids, "similarity": similarity}
        )


def _label_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest in its component. Edges must be given both ways."""
    roots = np.arange(num_vertices)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verified_links(
    batches: Iterable[pa.RecordBatch], n: int, threshold: float
) -> Iterator[tuple]:
    """Yield each chunk of tiles with its links' left and right row indices and similarities."""
    for batch in rebatch_by_key(batches, _TILE_KEY):
        offsets = group_offsets(batch, _TILE_KEY)
        text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in slices_by_weight(
            reduce_groups(text_bytes, offsets) + np.diff(offsets) ** 2, 1 << 19
        ):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            rows = batch[chunk_offsets[0] : chunk_offsets[-1]]
            yield rows, *_find_tile_links(
                rows, chunk_offsets - chunk_offsets[0], n, threshold
            )


def _find_tile_links(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, n: int, threshold: float
) -> list:
    ngrams, ngram_offsets = ngram_hashes(batch["text"], n)
    ngram_sets = [np.sort(ngrams[start:end]) for start, end in pairwise(ngram_offsets)]
    ngram_sets = [hashes[run_start_mask(hashes)] for hashes in ngram_sets]
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    is_leader_band = np.zeros(bands.shape, bool)
    row_idx = np.repeat(
        np.arange(len(batch)), batch["led_bands"].value_lengths().to_numpy()
    )
    is_leader_band[row_idx, batch["led_bands"].flatten().to_numpy()] = True
    is_low, is_high = (
        np.asarray(pc.equal(batch["block"], batch[side])) for side in ("low", "high")
    )
    links = []
    for start, end in pairwise(tile_offsets):
        # Both sides are identical in a diagonal tile; in other tiles one side may be empty.
        left = slice(start, start + np.count_nonzero(is_low[start:end]))
        right = slice(end - np.count_nonzero(is_high[start:end]), end)
        matches = bands[left, None] == bands[None, right]
        to_verify = matches.any(axis=2) & np.take_along_axis(
            is_leader_band[left], matches.argmax(axis=2), axis=1
        )
        left_idx, right_idx = np.nonzero(
            np.triu(to_verify, 1) if left == right else to_verify
        )
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        similarity = _jaccard_similarities(ngram_sets, left_idx, right_idx)
        is_similar = similarity >= threshold
        links.append(
            (left_idx[is_similar], right_idx[is_similar], similarity[is_similar])
        )
    return [np.concatenate(column) for column in zip(*links)]


def _jaccard_similarities(
    ngram_sets: list[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of set pairs using a matrix product over shared n-grams."""
    if len(left_idx) == 0:
        return np.zeros(0)
    (left, left_inv), (right, right_inv) = (
        np.unique(idx, return_inverse=True) for idx in (left_idx, right_idx)
    )
    set_ids = np.union1d(left, right)
    sizes = np.array([len(ngram_sets[set_id]) for set_id in set_ids])
    ngrams = np.concatenate([ngram_sets[set_id] for set_id in set_ids])
    order = np.argsort(ngrams)
    is_first = run_start_mask(ngrams[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row_idx = np.repeat(np.arange(len(set_ids)), sizes)[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1
    left = np.searchsorted(set_ids, left)
    right = np.searchsorted(set_ids, right)
    intersection = np.zeros((len(left), len(right)))
    width = math.ceil(_MATRIX_CELLS / len(set_ids))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(col_idx // width)), len(col_idx)]
    ):
        local_col_idx = col_idx[start:end] - col_idx[start]
        matrix = np.zeros((len(set_ids), local_col_idx[-1] + 1), np.float32)
        matrix[row_idx[start:end], local_col_idx] = 1
        intersection += matrix[left] @ matrix[right].T
    intersection = intersection[left_inv, right_inv]
    return intersection / (
        sizes[left][left_inv] + sizes[right][right_inv] - intersection
    )
