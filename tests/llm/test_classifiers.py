"""Tests for the quality and toxicity classifiers: held-out accuracy, edge cases and components."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appvitals.llm import queries
from appvitals.llm.boosting import CalibratedForests, fit_isotonic
from appvitals.llm.lexicon import Lexicon
from appvitals.llm.quality import QualityModel
from appvitals.llm.toxicity import FEATURES, ToxicityModel, features
from appvitals.llm.training import labelled_sample
from tests.compare import rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    "job, label, rare",
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_minority_class_precision_and_recall_on_held_out_documents(
    spark, large_dir, job, label, rare
):
    true_labels = dict(read_rows(large_dir, "labels", "doc_id", label))
    scored = job(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, large_dir, label).collect()
    }
    assert training_ids == set(true_labels) - {row.doc_id for row in held_out_rows}
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted == rare}
    minority_ids = {
        row.doc_id for row in held_out_rows if true_labels[row.doc_id] == rare
    }
    assert len(predicted_ids & minority_ids) >= 0.9 * max(
        len(predicted_ids), len(minority_ids)
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_training_handles_edge_case_rows_and_labels(spark, model):
    # The marker "blorp" is a made-up insult.
    synthetic_rows = [
        (100 + i, make_random_text(i, 20, 50) + " blorp" * (i % 2)) for i in range(300)
    ]
    labels = [(100 + i, i % 2) for i in range(200)]
    labels += [(None, 1), (1, 0), (2, None), (6, 1), (6, 0), (7, 0), (-8, 0), (999, 1)]
    docs = add_conflicting_columns(
        make_documents(spark, make_edge_case_rows() + synthetic_rows)
    )
    scored = model.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(docs)
    scored_rows = scored.select("doc_id", "text", "score").collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in scored_rows
        if (row.doc_id or 0) >= 300
    )
    assert_extra_columns_preserved(scored, "score")


@pytest.mark.parametrize("model, score", [(QualityModel, 0.5), (ToxicityModel, 0.0)])
def test_scores_are_constant_without_labels(spark, model, score):
    docs = make_documents(spark, make_edge_case_rows(), partitions=12)
    scored = model.fit(docs, spark.createDataFrame([], LABELS_SCHEMA)).score(docs)
    assert rows(scored.select("score")) == [(score,)] * len(make_edge_case_rows())


def test_generalizes_to_unseen_seed_words_and_ignores_harmless_ones(spark):
    # Made-up insults: only "blorp" predicts the label, and "zonk" appears in no labelled text.
    markers = ("blorp", "fizz", "", "")
    training_rows = [
        (i, f"{make_random_text(i, 20, 50)} {markers[i % 4]}") for i in range(200)
    ]
    held_out_rows = [
        (200 + i, f"{make_random_text(i, 20, 50)} {marker}")
        for i, marker in enumerate(["Z0nk", "fizz"])
    ]
    docs = make_documents(spark, training_rows + held_out_rows)
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    for seed_words, expected_ids in [
        (["blorp", "fizz", "Zonk"], [(200,)]),
        (["zonk"], []),
        ([], []),
    ]:
        scored = ToxicityModel.fit(docs, labels, seed_words=seed_words).score(docs)
        assert (
            rows(scored.where("doc_id >= 200 AND score > 0.5").select("doc_id"))
            == expected_ids
        )


def test_labelled_sample_respects_limits_and_deduplicates_texts(spark):
    docs = make_documents(
        spark, [(i, f"text {i % 20:02}") for i in range(100)] + [(100, "long " * 99)]
    )
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("label"))
    assert labelled_sample(docs, labels, max_rows=5, max_bytes=1000).count() == 5
    sample = rows(
        labelled_sample(docs, labels, max_rows=50, max_bytes=70).select("text", "label")
    )
    assert len(set(sample)) == len(sample) == 10 and {label for _, label in sample} == {
        1
    }


def test_toxicity_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["blorp ", "zonk"]), np.array([[0.9, 0.9], [0.0, 0.6]]))
    # Made-up insults, one of them obfuscated.
    texts = pa.array(["YOU utter bl0rp, zonkers!!", "blorps", None, "blorp", "you"])
    sentence, plural, empty, single_word, _ = (
        dict(zip(FEATURES, row)) for row in features(texts, lexicon)
    )
    expected = {
        **{
            "core_hits": 0.9,
            "core_density": 0.225,
            "core_variety": 1,
            "core_strongest": 0.9,
        },
        **{
            "wide_hits": 1.5,
            "wide_density": 0.375,
            "wide_variety": 2,
            "wide_strongest": 0.9,
        },
        **{"second_person_rate": 0.25, "second_person_proximity": 0.5, "words": 4},
        **{"capital_rate": 3 / 23, "shouted_rate": 0.25, "punctuation_rate": 3 / 23},
        **{"exclamation_rate": 0.5, "obfuscation_rate": 0.25},
    }
    assert sentence == pytest.approx(expected)
    assert plural["wide_hits"] == single_word["second_person_proximity"] == 0
    assert not any(empty.values())


def test_isotonic_regression_pools_adjacent_violators():
    knots, values = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, values).tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_forests_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    x = rng.random((8000, 3))
    true_probs = np.where((x[:, 0] > 0.3) != (x[:, 1] > 0.6), 0.8, 0.1)
    y = (rng.random(8000) < true_probs) * 1.0
    model = CalibratedForests.fit(x[:6000], y[:6000], np.arange(6000) % 4)
    assert np.abs(model.probabilities(x[6000:]) - true_probs[6000:]).mean() < 0.05
