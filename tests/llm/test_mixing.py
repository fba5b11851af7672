"""Test source mixing targets and pivotal rounding."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from appvitals.llm import mixing, queries
from tests.compare import rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    add_conflicting_columns,
)


def make_text(num_words: int) -> str:
    return "x " * num_words


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 100, "b": 400, "é": 300, None: 1190}
    docs = [
        (i, make_text(10), source)
        for source, size in sizes.items()
        for i in range(size // 10)
    ]
    plan = queries.mix_plan(make_documents(spark, docs + [(0, None, "a")]))
    sampled_size = F.sum(F.col("copies") * F.col("size"))
    # The weights are 5, 2, 1, 5, 2. Capped sources use 20 + 200 + 600 of the 3000 budget,
    # and the remainder is split 1:2.
    assert rows(
        plan.groupBy("source", "source_size", F.round("target", 2)).agg(sampled_size)
    ) == [
        ("B", 10, 20, 20),
        ("a", 100, 200, 200),
        ("b", 400, 726.67, 730),
        ("é", 300, 600, 600),
        (None, 1190, 1453.33, 1450),
    ]


def test_rounding_meets_target_without_size_bias(spark):
    docs = make_documents(
        spark, [(i, make_text((1, 10, 100)[i % 3]), "web") for i in range(15_000)]
    )
    sizes = mixing.measure_doc_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, [1])
    plan = mixing.plan_mix(sizes, weights, budget=1.3).toPandas()
    assert (
        set(plan["copies"]) == {1, 2}
        and plan["doc_id"].is_unique
        and len(plan) == 15_000
    )
    assert abs((plan["copies"] * plan["size"]).sum() - plan["target"][0]) <= 50
    assert list(plan.groupby("size")["copies"].mean()) == pytest.approx(
        [1.3] * 3, abs=0.025
    )
    repartitioned_plan = mixing.plan_mix(
        sizes.repartition(7), weights, budget=1.3
    ).toPandas()
    assert dict(
        zip(repartitioned_plan["doc_id"], repartitioned_plan["copies"])
    ) == dict(zip(plan["doc_id"], plan["copies"]))


def test_mixed_corpus_matches_plan_for_edge_case_rows(spark):
    input_rows = make_edge_case_rows() + [(9, make_text(3), "web")] * 500
    docs = add_conflicting_columns(make_documents(spark, input_rows))
    plan = queries.mix_plan(docs)
    plan_rows = plan.collect()
    expected_counts = Counter()
    assert Counter(row.doc_id for row in plan_rows) == Counter(
        row[0] for row in input_rows
    )
    for row in plan_rows:
        assert 0 <= row.copies <= (2 if row.size else 0)
        expected_counts[row.doc_id, row.source] += row.copies
    mixed_docs = mixing.apply_mix(docs, plan)
    assert (
        Counter(map(tuple, mixed_docs.select("doc_id", "source").collect()))
        == expected_counts
    )
    assert_extra_columns_preserved(mixed_docs)


def test_source_with_null_weight_gets_zero_copies(spark):
    sizes = mixing.measure_doc_sizes(
        make_documents(spark, [(1, make_text(5), "web"), (2, make_text(5), "spam")])
    )
    weight_rows = [("web", 1), ("web", 1), ("spam", None)]
    weights = add_conflicting_columns(
        spark.createDataFrame(weight_rows, "source string, weight int")
    )
    assert rows(mixing.plan_mix(sizes, weights).select("doc_id", "copies")) == [
        (1, 2),
        (2, 0),
    ]
