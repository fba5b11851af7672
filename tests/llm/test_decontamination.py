"""Tests for benchmark decontamination using handwritten cases."""

import pytest

from appvitals.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from appvitals.operators import joins
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    add_conflicting_columns,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (10, "a b c d e f g h i j k l"),
    (9, "C, d, e, f, g, h, i, j, k, l!"),
    (9, "C, d, e, f, g, h, i, j, k, l!"),
    (3, "Écu 42"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]

DOCS = [
    (1, "(Before: A-b_c d\ne f g h i j; after)"),
    (2, "a b c d e f g h i j k l"),
    (3, "a b c d e f g h i x j k l"),
    (4, "écu 42, ÉCU 42, Écu 420"),
    (5, None),
    (6, ""),
    (7, f"{make_random_text(1, 100_000)} Écu 42"),
    (None, "a nameless item"),
    (None, "a nameless item"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_counts_words_covered_by_matching_ngrams(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    marked_docs = mark_contamination(
        add_conflicting_columns(make_documents(spark, DOCS)), benchmark
    )
    assert rows(marked_docs.select("doc_id", "n_words", "n_hit", "items")) == [
        (1, 12, 10, [10]),
        (2, 12, 12, [9, 10]),
        (3, 13, 0, []),
        (4, 6, 2, [3]),
        (5, 0, 0, []),
        (6, 0, 0, []),
        (7, 100_002, 2, [3]),
        (None, 3, 2, []),
        (None, 3, 2, []),
    ]
    assert_extra_columns_preserved(marked_docs, "n_words")


def test_removes_contaminated_spans_from_original_text(spark, benchmark):
    cleaned_docs = cut_contaminated_spans(make_documents(spark, DOCS[:6]), benchmark)
    assert rows(cleaned_docs.drop("source")) == [
        (1, "(Before: after)"),
        (2, ""),
        DOCS[2],
        (4, "écu 42, Écu 420"),
        (5, None),
        (6, ""),
    ]
    assert "Python" not in get_physical_plan(cleaned_docs)


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    docs = make_documents(spark, make_edge_case_rows() + DOCS)
    assert rows(drop_contaminated(docs, benchmark.limit(0))) == rows(docs)
    assert drop_contaminated(docs, benchmark).count() == len(make_edge_case_rows()) + 3
