"""Test line deduplication against a brute-force reference, and the line index's stored runs."""

from collections import Counter

import pytest

from appvitals.llm.documents import MAX_DOC_ID, apply_kept_text
from appvitals.llm.line_dedup import LineIndex, dedup_lines
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    add_conflicting_columns,
)

ROWS = make_edge_case_rows() + [
    (10, "Terms of Service\nnine char\nterms of service\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀"),
    (11, " \tTERMS OF SERVICE\r\nnine char\néééééééééé\n😀😀😀😀😀\n"),
    (12, "ÉÉÉÉÉÉÉÉÉÉ\nterms of service\nterms  of service\n\xa0terms of service"),
    *[
        (i, f"a common footer\nshared with the next {i // 2}\nown {i}")
        for i in range(20, 60)
    ],
    (60, "a common footer"),
]


def dedup_lines_brute_force(docs: list[tuple]) -> Counter:
    first_doc_by_key, expected = {}, Counter()
    for doc_id, text, *_ in sorted(
        docs, key=lambda row: MAX_DOC_ID if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        kept_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        expected[doc_id, len(lines), keep_mask.count(False), kept_text] += 1
    return expected


@pytest.mark.parametrize("batches", [1, 6])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    result = dedup_lines(
        add_conflicting_columns(make_documents(spark, ROWS)), batches=batches
    )
    actual = result.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert Counter(map(tuple, actual)) == dedup_lines_brute_force(ROWS)
    assert_extra_columns_preserved(result)


def test_apply_kept_text_preserves_null_text_and_updates_lengths(spark):
    docs = make_documents(
        spark, [(1, "the same line"), (2, "né\nthe same line"), (3, None)]
    )
    docs = docs.selectExpr("doc_id", "text", "99L AS n_chars", "'mine' AS kept_text")
    assert rows(apply_kept_text(docs, dedup_lines)) == [
        (1, "the same line", 13, "mine"),
        (2, "né", 2, "mine"),
        (3, None, 99, "mine"),
    ]


def test_index_supports_compaction_reopening_and_replay(spark, tmp_path, settings):
    def add_batch(batch_id: int) -> list[tuple]:
        text = f"line of batch {batch_id}\nline of batch {batch_id // 2}\nline of all batches"
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        batch = make_documents(spark, [(-batch_id, text)])
        return rows(index.add_batch(batch, batch_id).select("kept_text"))

    add_batch(0)
    assert [add_batch(n) for n in (1, 2, 1)] == [
        [(f"line of batch {n}",)] for n in (1, 2, 1)
    ]
    latest_run, compacted_run = LineIndex(
        spark, str(tmp_path), buckets=2, fanout=2
    ).runs_before(3)
    assert (latest_run.count(), compacted_run.count()) == (1, 3)
    settings({"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
    plan = get_physical_plan(
        latest_run.join(compacted_run.hint("merge"), "hash", "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan and ") Sort\n" not in plan
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="batch 3 has not been added"):
        add_batch(4)
