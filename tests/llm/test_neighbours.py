"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from appvitals.llm import queries
from appvitals.llm.neighbours import NeighbourIndex
from appvitals.llm.proximity_graph import NO_NODE, robust_prune
from tests.compare import rows
from tests.llm.corpus import read_rows


def compute_recall(
    result, ids: np.ndarray, vectors: np.ndarray, query_stride: int
) -> float:
    """Validate the ranking and scores of the search result, then return recall@10."""
    neighbours_by_query, hits = {}, 0
    for query_id, rank, vec_id, score in rows(result):
        neighbours_by_query.setdefault(query_id, []).append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert set(neighbours_by_query) == set(ids[ids % query_stride == 0])
    for query_id, neighbours in neighbours_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert len(neighbours) == 10 and neighbours == sorted(set(neighbours))
        assert all(
            score == pytest.approx(distances[i], abs=1e-12) for score, i in neighbours
        )
        expected_ids = sorted(distances, key=lambda i: (distances[i], i))[:10]
        hits += len(set(expected_ids) & {vec_id for _, vec_id in neighbours})
    return hits / (10 * len(neighbours_by_query))


def test_job_has_high_recall(spark, large_dir):
    ids, vectors = map(
        np.array, zip(*read_rows(large_dir, "embeddings", "vec_id", "embedding"))
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, large_dir), ids, vectors, 100)
        >= 0.97
    )


def test_recall_across_shards_with_tight_clusters_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.normal(size=(3, 32)), 500, axis=0) + rng.normal(
        0, 0.01, (1500, 32)
    )
    vectors = np.vstack([rng.normal(size=(1500, 32)), clustered, np.ones((1500, 32))])
    ids = rng.permutation(len(vectors))
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    index = NeighbourIndex.build(embeddings, shard_size=1500)
    assert sorted(
        i for (vec_ids,) in rows(index.nodes.select("ids")) for i in vec_ids
    ) == sorted(ids)
    result = index.search(embeddings.where("vec_id % 30 = 0"), block_size=60)
    assert compute_recall(result, ids, vectors, 30) >= 0.95


def test_invalid_rows_are_ignored(spark):
    input_rows = [
        *[
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, [4.0, 4.0]),
            (2, [9.0, 9.0]),
            (3, [-2.0, 4.0]),
        ],
        *[
            (4, None),
            (5, [0.0, 0.0]),
            (6, [1.0, None]),
            (7, [math.nan, 1.0]),
            (8, [math.inf, 1.0]),
        ],
        *[
            (None, [1.0, 1.0]),
            (9, []),
            (10, [1e30]),
            (11, [1.0]),
            (12, [1.0, 1.0, 1.0]),
        ],
    ]
    embeddings = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>"
    )
    embeddings = embeddings.selectExpr(
        "*", "'x' AS vector", "'x' AS shard", "'x' AS score"
    )
    assert rows(
        NeighbourIndex.build(embeddings).search(embeddings.where("NOT vec_id <=> 3"))
    ) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 6.0),
        (10, 1, 11, 1e30),
        (11, 1, 10, 1e30),
    ]


@pytest.mark.parametrize("alpha, edges", [(1.0, [1, 3, NO_NODE]), (1.2, [1, 3, 4])])
def test_pruning_keeps_diverse_edges_and_higher_alpha_adds_long_edges(alpha, edges):
    points = np.array([[0], [1], [2], [-3], [20]], np.float32)
    candidates = np.array([[4, 2, NO_NODE, 3, 1]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha).tolist() == [edges]
