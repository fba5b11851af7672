"""Approximate nearest neighbour search by Euclidean distance over a sharded proximity graph.

Rows are hash-partitioned by id into evenly sized shards, so clusters and heavily duplicated vectors
cannot cause skew. Each shard is indexed as a robust-pruned graph. Each task searches one shard for
one block of queries and emits only the top k results per query.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm.arrays import sizes_to_offsets, concat_ranges
from appvitals.llm.proximity_graph import BATCH_SIZE, NO_NODE, ProximityGraph
from appvitals.llm.storage import materialize_table
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.slices import repartition_for_parallelism

_NODE_SCHEMA = (
    "dimensions int, shard long, node int, ids array<long>, vector array<double>, "
    "edges array<int>, entry boolean"
)

# Graph traversal uses float32, where squaring larger components would overflow.
_MAX_COMPONENT = 1e15


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest neighbour index with one row of `ids` and `edges` per distinct vector per shard.

    The `nodes` table can be saved and loaded like any other, then wrapped in this class again.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 8192,
        max_degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
    ) -> "NeighbourIndex":
        """Index every valid row of `vectors`, a table of `vec_id` and `embedding`.

        A row is invalid if its id or vector is null, or if the vector is zero, empty or has a null
        or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors
        of different dimensions are never compared. Other columns are ignored.
        """
        sharded = _assign_partitions(_clean_vectors(vectors), "shard", shard_size)
        shards = repartition_for_parallelism(sharded, "dimensions", "shard").groupBy(
            "dimensions", "shard"
        )
        nodes = shards.applyInArrow(
            lambda shard: _build_shard(shard, max_degree, beam_width, alpha),
            _NODE_SCHEMA,
        )
        return cls(materialize_table(nodes))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 160,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return the approximate top `k` per valid query: `query_id`, `rank`, `vec_id` and `score`.

        `queries` has the same columns as the indexed table, and a query never matches its own id.
        The score is the double-precision distance between the original vectors, with ties broken by
        the smaller id. A query with fewer than `k` candidates returns all of them; empty inputs
        return no rows.
        """
        blocked_queries = materialize_table(
            _assign_partitions(_clean_vectors(queries), "block", block_size)
        )
        group_keys = ("dimensions", "shard", "block")
        shards = repartition_for_parallelism(
            _replicate_per_partition(self.nodes, "block", blocked_queries), *group_keys
        ).groupBy(*group_keys)
        blocks = repartition_for_parallelism(
            _replicate_per_partition(blocked_queries, "shard", self.nodes), *group_keys
        ).groupBy(*group_keys)
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, max(beam_width, k + 1)),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, is_finite) & F.exists(
        vector, lambda component: component != 0
    )
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Assign rows to hash partitions of about `target_size` rows per vector dimension."""
    partition_counts = df.groupBy("dimensions").agg(
        F.ceil(F.count("*") / target_size).alias("parts")
    )
    with_counts = df.join(broadcast_if_small(partition_counts), "dimensions")
    return with_counts.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), "parts")
    ).drop("parts")


def _replicate_per_partition(
    df: DataFrame, partition_col: str, other: DataFrame
) -> DataFrame:
    """Replicate each row for every partition of `other` with the same vector dimension."""
    max_partition_ids = broadcast_if_small(
        other.groupBy("dimensions").agg(F.max(partition_col).alias(partition_col))
    )
    return df.join(max_partition_ids, "dimensions").withColumn(
        partition_col, F.explode(F.sequence(F.lit(0), partition_col))
    )


def _build_shard(
    rows: pa.Table, max_degree: int, beam_width: int, alpha: float
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors, first_idx, row_to_node, counts = np.unique(
        _to_matrix(rows["vector"]),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    graph = ProximityGraph.build(_to_float32(vectors), max_degree, beam_width, alpha)
    ids = rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    node_ids = np.arange(len(vectors), dtype=np.int32)
    columns = {
        "dimensions": rows["dimensions"].take(first_idx),
        "shard": rows["shard"].take(first_idx),
        "node": node_ids,
        "ids": pa.ListArray.from_arrays(sizes_to_offsets(counts), ids),
        "vector": rows["vector"].take(first_idx),
        "edges": pa.array(list(graph.edges.astype(np.int32))),
        "entry": np.isin(node_ids, graph.entries),
    }
    return pa.table(columns)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        ids = nodes["ids"].combine_chunks()
        entry_points = np.flatnonzero(nodes["entry"].to_numpy())
        graph = ProximityGraph(
            _to_float32(vectors), _to_matrix(nodes["edges"]), entry_points
        )
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE]
            query_vectors = _to_matrix(batch["vector"])
            neighbours = graph.search(_to_float32(query_vectors), beam_width)[0]
            scores = [
                np.linalg.norm(vectors[node_ids] - query, axis=1)
                for node_ids, query in zip(neighbours, query_vectors)
            ]
            results.append(
                _top_k_ids(
                    batch["vec_id"].to_numpy(), neighbours, np.array(scores), ids, k
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_ids(
    query_ids: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resolve each query's nodes to its top `k` ids. Only a node's first k + 1 ids can qualify."""
    query_idx, slot = np.nonzero(neighbours != NO_NODE)
    offsets = ids.offsets.to_numpy()
    counts = np.minimum(np.diff(offsets), k + 1)[neighbours[query_idx, slot]]
    vec_id = ids.values.to_numpy()[
        concat_ranges(offsets[neighbours[query_idx, slot]], counts)
    ]
    query_idx, score = np.repeat(query_idx, counts), np.repeat(
        scores[query_idx, slot], counts
    )
    order = np.lexsort((vec_id, score, query_idx))
    order = order[(vec_id != query_ids[query_idx])[order]]
    top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
    return query_ids[query_idx[top_k]], vec_id[top_k], score[top_k]


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_float32(vectors: np.ndarray) -> np.ndarray:
    return vectors.clip(-_MAX_COMPONENT, _MAX_COMPONENT).astype(np.float32)
