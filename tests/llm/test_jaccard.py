"""Tests for the n-gram Jaccard join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from appvitals.llm.documents import MAX_DOC_ID
from appvitals.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    add_conflicting_columns,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


TEXTS = [
    *[
        apply_random_edits(make_random_text(20, 150), seed, seed % 5)
        for seed in range(70)
    ],
    # A chain of near-duplicates with dissimilar endpoints, and a pair exactly at the threshold.
    *[
        " ".join(make_random_text(21, 400).split()[start : start + 104])
        for start in range(0, 200, 10)
    ],
    *[make_random_text(22, num_words) for num_words in (84, 104)],
    *[
        "Short text",
        "short\tTEXT",
        "short text too",
        make_random_text(23, 90).upper(),
        make_random_text(23, 90),
    ],
]
ROWS = make_edge_case_rows() + [(100 + i, text, "web") for i, text in enumerate(TEXTS)]
IDS = [MAX_DOC_ID if row[0] is None else row[0] for row in ROWS]


@pytest.fixture(scope="module")
def links() -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every row pair at or above the threshold."""
    tokenized_texts = [(row[1] or "").encode().lower().split() for row in ROWS]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        similarities[i, j] = intersection_size / (
            len(left) + len(right) - intersection_size
        )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def class_ids(links) -> list[int]:
    cluster_ids = list(IDS)
    while any(cluster_ids[i] != cluster_ids[j] for i, j in links):
        for i, j in links:
            cluster_ids[i] = cluster_ids[j] = min(cluster_ids[i], cluster_ids[j])
    return cluster_ids


def test_clusters_and_link_counts_are_exact_across_tiles(spark, links, class_ids):
    degrees = Counter(node for pair in links for node in pair)
    expected = Counter((row[0], class_ids[i], degrees[i]) for i, row in enumerate(ROWS))
    result = JaccardJoin(block_texts=8).classes(
        add_conflicting_columns(make_documents(spark, ROWS))
    )
    assert Counter(tuple(row[:3]) for row in result.collect()) == expected
    assert 0.8 in links.values()


def test_links_are_counted_once_when_long_texts_leave_blocks_empty(spark):
    doc_rows = [
        (10 * seed + i, f"{make_random_text(seed, 100)} x{i}")
        for seed in range(6)
        for i in range(3)
    ]
    result = JaccardJoin(block_bytes=500).classes(make_documents(spark, doc_rows))
    expected = [(doc_id, doc_id // 10 * 10, 2) for doc_id, _ in doc_rows]
    assert sorted(tuple(row[:3]) for row in result.collect()) == expected


def test_lists_each_similar_pair_of_distinct_texts_once(spark, links):
    first_index_by_text = {}
    for i in sorted(range(len(ROWS)), key=IDS.__getitem__):
        first_index_by_text.setdefault(ROWS[i][1] or "", i)
    expected = [
        (*sorted([IDS[i], IDS[j]]), similarity)
        for (i, j), similarity in links.items()
        if {i, j} <= set(first_index_by_text.values())
    ]
    actual = JaccardJoin().pairs(make_documents(spark, ROWS)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("block_texts", [512, 1])
def test_deduplication_keeps_one_row_per_cluster(spark, class_ids, block_texts):
    docs = add_conflicting_columns(make_documents(spark, ROWS))
    deduplicated = JaccardJoin(block_texts=block_texts).drop_near_duplicates(docs)
    expected = {
        row
        for row, doc_id, cluster_id in zip(ROWS, IDS, class_ids)
        if doc_id == cluster_id
    }
    assert Counter(tuple(row[:3]) for row in deduplicated.collect()) == Counter(
        expected
    )
    assert_extra_columns_preserved(deduplicated)


def test_deduplication_replicates_near_duplicates_to_few_tiles(spark, monkeypatch):
    tile_row_counts = []
    original_forest = JaccardJoin._forest

    def forest_spy(join: JaccardJoin, tiles):
        tile_row_counts.append(tiles.count())
        return original_forest(join, tiles)

    monkeypatch.setattr(JaccardJoin, "_forest", forest_spy)
    near_duplicates = make_documents(
        spark, [(i, f"{make_random_text(30, 100)} x{i}") for i in range(800)]
    )
    deduplicated = JaccardJoin(block_texts=8).drop_near_duplicates(near_duplicates)
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    # Comparing all pairs of the 100 blocks would replicate each text to 100 tiles.
    assert sum(tile_row_counts) < 10 * 800


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = JaccardJoin(threshold=threshold, recall=recall).banding()
    assert bands * rows_per_band <= 256
    assert (
        1 - (1 - threshold**rows_per_band) ** bands
        >= recall
        > 1 - (1 - threshold**rows_per_band) ** (bands - 1)
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()
