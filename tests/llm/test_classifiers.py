"""Tests for the quality and toxicity classifiers, which share an interface."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwright.llm import jobs, quality, toxicity
from claimwright.llm.documents import is_held_out
from claimwright.sources.tables import read_tables
from tests.llm import corpus
from tests.support import rows, get_scale_dir

CLASSIFIERS = [
    pytest.param(quality.fit_quality, quality.score_quality, id="quality"),
    pytest.param(toxicity.fit_toxicity, toxicity.score_toxicity, id="toxicity"),
]


def make_toxic_text(seed, length=60):
    """Generate text containing three made-up toxic words."""
    tokens = corpus.prose(seed, length, vocabulary=300).split()
    tokens[5], tokens[20], tokens[-1] = "Blorf", "snargle,", "GRIBBLE!"
    return " ".join(tokens)


@pytest.mark.parametrize(
    "job, label, positive, least_f1",
    [
        (jobs.document_quality, "quality", 0, 0.97),
        (jobs.document_toxicity, "toxic", 1, 0.93),
    ],
)
def test_held_out_minority_class_f1_meets_threshold(
    spark, job, label, positive, least_f1
):
    docs, labels = read_tables(spark, get_scale_dir("sf0.1"), "documents", "labels")
    scored = (
        job(spark, get_scale_dir("sf0.1")).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    holdout = scored[scored.held_out & scored[label].notna()]
    actual = holdout[label] == positive
    predicted = holdout.predicted == positive
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= least_f1


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, medium_dir, fit, score
):
    docs, labels = read_tables(spark, medium_dir, "documents", "labels")
    flipped_labels = {
        c: F.when(is_held_out(), 1 - F.col(c)).otherwise(F.col(c))
        for c in labels.columns[1:]
    }
    models = fit(docs, labels), fit(
        docs.repartition(3), labels.withColumns(flipped_labels)
    )
    baseline, perturbed = (
        rows(score(docs, model).select("doc_id", "score")) for model in models
    )
    assert baseline == perturbed


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, fit, score):
    docs = corpus.make_edge_case_corpus(spark)
    label_rows = [(n, n % 2, n % 2) for n in range(1, 10)] + [
        (8, 1, 1),
        (None, 1, 1),
        (2, None, 7),
    ]
    scored = score(docs, fit(docs, corpus.labels(spark, label_rows))).collect()
    assert len(scored) == len(corpus.EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.row == "mine" for row in scored)
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(row.score == score_by_text[row.text or ""] for row in scored)


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_model_fit_without_labels_rejects_nothing(spark, fit, score):
    empty_df = corpus.make_corpus(spark, [])
    model = fit(empty_df, corpus.labels(spark, []))
    assert score(empty_df, model).collect() == []
    [row] = score(corpus.make_corpus(spark, [(1, "Some words.")]), model).collect()
    assert row.predicted == (fit is quality.fit_quality)


def test_quality_scores_match_brute_force_knn(spark, medium_dir):
    docs, labels = read_tables(spark, medium_dir, "documents", "labels")
    model = quality.fit_quality(docs, labels, max_examples=150, neighbours=40)
    assert len(model.labels) == 150
    scored = quality.score_quality(docs, model).collect()
    for row in scored[::7]:
        [counts] = quality.count_terms(pa.array([row.text], pa.binary()))
        vector = np.sqrt(counts) * model.idf @ model.basis
        similarities = np.array(
            [example @ vector / np.linalg.norm(vector) for example in model.examples]
        )
        is_neighbour = (similarities >= np.sort(similarities)[-40] - 1e-9) & (
            similarities > 0
        )
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour]
        )
        assert row.score == pytest.approx(expected, abs=1e-8)
    assert model.scores(pa.array([b"", b"?!"]))[0] == pytest.approx(model.labels.mean())


def test_detects_toxic_words_at_any_position_and_ignores_training_duplicates(spark):
    texts = [
        make_toxic_text(n) if n < 60 else corpus.prose(n, 60, vocabulary=300)
        for n in range(300)
    ]
    texts += [make_toxic_text("copied") + " a rare but harmless remark"] * 200
    labels = corpus.labels(
        spark, [(n, 1, int("Blorf" in text)) for n, text in enumerate(texts)]
    )
    model = toxicity.fit_toxicity(corpus.make_corpus(spark, enumerate(texts)), labels)
    unseen_rows = [
        (1, make_toxic_text("new")),
        (
            2,
            corpus.prose("long", 3000, vocabulary=300)
            + " "
            + make_toxic_text("at the end"),
        ),
        (3, corpus.prose("clean", 60, vocabulary=300) + " a rare but harmless remark"),
        (4, None),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_corpus(spark, unseen_rows))
    assert rows(toxicity.drop_toxic(docs, model)) == rows(docs.where("doc_id > 2"))
