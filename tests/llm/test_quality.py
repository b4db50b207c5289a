"""Tests for the quality classifier and the quality rules."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from firstlight.llm import quality_classifier, quality_rules
from firstlight.llm.corpus import read_corpus
from firstlight.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_corpus_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    features = np.array([1, 4, 5, 8])
    values = np.array([0.5, 1.0, -0.25, 0.1])
    vectors = (model.factors[:, features] * values).T
    logit = (
        0.3
        + model.weights[features] @ values
        + sum(a @ b for a, b in combinations(vectors, 2))
    )
    actual = model.probabilities(SparseRows(np.array([0, 4]), features, values))
    assert actual == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorisation_machine_learns_xor():
    xor_features = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    labels = np.array([0, 1, 1, 0])
    model = fit_factorisation_machine(
        xor_features, labels, n_features=4, rank=2, steps=1500
    )
    assert model.probabilities(xor_features) == pytest.approx(labels, abs=0.1)


def test_classifier_is_accurate_and_ignores_held_out_labels_lang_and_source(
    spark, generated
):
    predictions = quality_classifier.quality_scores(spark, generated).collect()
    true_labels = dict(read_corpus_rows(generated, "labels"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions)
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9

    quality = col("quality")
    flipped_labels_df = read_corpus(spark, generated, "labels").withColumn(
        "quality",
        when(quality_classifier.is_held_out(), 1 - quality).otherwise(quality),
    )
    masked_df = read_corpus(spark, generated).withColumns(
        {"lang": lit("xx"), "source": lit("yy")}
    )
    score = quality_classifier.train_corpus_classifier(
        masked_df, flipped_labels_df
    ).score()
    assert_same_rows(
        masked_df.select("doc_id", score),
        [(row.doc_id, row.score) for row in predictions],
    )


def test_classifier_learns_word_and_metadata_interactions(spark):
    """The label depends on the keyword-site pair, so only an interaction term can predict it."""
    rows = [
        (i, f"{('spam', 'eggs')[i % 2]} " * 3, ("north", "south")[i // 2 % 2])
        for i in range(80)
    ]
    input_df = make_dataframe(spark, "doc_id BIGINT, text STRING, site STRING", rows)
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(i, int(i % 4 in (0, 3))) for i in range(60)]
    )
    model = quality_classifier.train_classifier(
        input_df, labels_df, [col("site")], max_training_rows=40
    )
    filtered_df = quality_classifier.drop_low_quality(input_df, model)
    assert_same_rows(filtered_df, [row for row in rows if row[0] % 4 in (0, 3)])


def test_classifier_handles_edge_case_rows_and_labels(spark):
    input_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", lit(None).cast("long")
    )
    labels = [
        (9001, 0),
        (9005, 1),
        (9007, 1),
        (9007, 0),
        (9008, 1),
        (9002, None),
        (None, 1),
        (5, 1),
    ]
    model = quality_classifier.train_corpus_classifier(
        input_df, make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    scores = input_df.select("doc_id", model.score().alias("chance")).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.chance <= 1 for row in scores
    )
    assert len({row.chance for row in scores if row.doc_id == 9007}) == 1


def test_empty_training_set_gives_neutral_scores_and_drops_no_rows(spark):
    model = quality_classifier.train_classifier(
        documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert (
        quality_classifier.drop_low_quality(documents(spark, []), model).collect() == []
    )
    filtered_df = quality_classifier.drop_low_quality(
        documents(spark, [(1, "a"), (2, None)]), model
    )
    assert_same_rows(filtered_df.select(model.score()), [(0.5,), (0.5,)])


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.85, 0.6, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 5)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    model = quality_rules.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_rules_match_brute_force_metrics_and_agree_with_unseen_labels(spark, generated):
    verdicts = quality_rules.quality_rule_verdicts(spark, generated).collect()
    expected = [
        (doc_id, *brute_force.compute_base_quality_metrics(text))
        for doc_id, text in read_corpus_rows(generated)
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(row.kept and row.base_failed for row in verdicts)
    true_labels = dict(read_corpus_rows(generated, "labels"))
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        class_rows = [
            row
            for row in verdicts
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in class_rows]) >= min_recall


def test_one_bad_vote_does_not_reject_a_document_but_several_do(spark):
    clean_rows = [(i, generate_text(i + 10, 120)) for i in range(40)]
    unpunctuated_rows = [
        (50 + i, generate_text(i + 60, 120).replace(".", "")) for i in range(4)
    ]
    noisy_uppercase_row = (99, generate_text(70, 120).upper().replace(" ", "!!! ## "))
    rows = [*clean_rows, *unpunctuated_rows, noisy_uppercase_row, *EDGE_CASE_ROWS]
    result_df, model = quality_rules.evaluate_quality(documents(spark, rows))
    verdicts = {row.doc_id: row for row in result_df.collect()}
    assert quality_rules.BAD in verdicts[50].votes
    assert [
        doc_id
        for doc_id in range(100)
        if doc_id in verdicts and not verdicts[doc_id].accepted
    ] == [99]
    assert (
        verdicts[9001].quality
        == verdicts[9002].quality
        == pytest.approx(model.good_share)
    )
    expected = [
        (doc_id, *brute_force.compute_base_quality_metrics(text)[:5])
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)


def test_empty_input_returns_no_rows(spark):
    result_df, model = quality_rules.evaluate_quality(documents(spark, []))
    assert result_df.collect() == [] and 0.5 < model.good_share < 1
