"""Test the corpus jobs against reference SQL and on empty tables, and each pipeline stage."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from appvitals.llm import queries, sql
from appvitals.llm.storage import materialize_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    add_conflicting_columns,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(queries.decontamination, sql.CONTAMINATION, id="decontamination"),
        pytest.param(queries.line_dedup, sql.LINES_KEPT, id="line_dedup"),
        pytest.param(
            queries.substring_dedup, sql.WORDS_OUTSIDE_REPEATS, id="substring_dedup"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = job(spark, sample_dir).toArrow()
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "job",
    [
        *(queries.jaccard_join, queries.nearest_neighbours, queries.substring_dedup),
        *(
            queries.decontamination,
            queries.line_dedup,
            queries.quality_scores,
            queries.source_mix,
        ),
        *(
            queries.token_counts,
            queries.toxicity_scores,
            queries.suffix_dedup,
            corpus_pipeline.run,
        ),
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    # Synthetic data: "blorp" stands in for a toxic word, and the benchmark item is generated text.
    labelled_rows = [
        (100 + i, make_random_text(100 + i, 30) + " blorp" * (i % 2), "web")
        for i in range(80)
    ]
    injected_rows = [
        (200, f"blorp {make_random_text(200, 30)}", "web"),
        (201, f"{make_random_text(201, 30)}\nall rights reserved", "books"),
        (202, f"{make_random_text(202, 30)}\nAll rights reserved", "books"),
        (203, make_random_text(203, 100), "books"),
        (204, make_random_text(203, 101), "web"),
        (205, f"{make_random_text(205, 30)} {make_random_text(206, 12)}", "web"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=make_edge_case_rows() + labelled_rows + injected_rows,
        labels=[(doc_id, doc_id % 2) for doc_id, *_ in labelled_rows],
        benchmark=[(1, make_random_text(206, 40))],
    )
    docs, dropped_ids = (
        add_conflicting_columns(queries.read_table(spark, data_dir, "documents")),
        {},
    )
    counts_before = Counter(row.doc_id for row in docs.collect())
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_table(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs, counts_after = result, Counter(row.doc_id for row in result.collect())
        dropped_ids[name], counts_before = counts_before - counts_after, counts_after
    assert dropped_ids["toxicity"] == Counter([200, *range(101, 180, 2)])
    assert dropped_ids["line_dedup"] == Counter()
    assert dropped_ids["near_duplicates"] == Counter([2, 3, None, 6, 204])
    assert dropped_ids["decontamination"] == Counter([205])
    assert 1 in dropped_ids["mixing"] and counts_after[100] == 2
    assert {row.text for row in docs.where("doc_id = 202").collect()} == {
        make_random_text(202, 30)
    }
    assert_extra_columns_preserved(docs)
