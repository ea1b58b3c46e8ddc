import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwright.llm import jobs
from claimwright.llm.documents import is_held_out
from claimwright.llm.language import fit_language_identifier, identify_languages
from claimwright.sources.tables import read_table
from tests.llm import corpus
from tests.support import rows


def char_ngrams(text):
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def fit_kneser_ney(texts):
    counts = {4: Counter(ngram for text in texts for ngram in char_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + sum(count == n for count in ngram_counts.values()) for n in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        lower_order_prob = probability(ngram[1:])
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    return probability


def test_cross_entropy_matches_reference_kneser_ney(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("lang = 'fr'")
    probability = fit_kneser_ney(
        [row.text for row in docs.where(~is_held_out()).collect()]
    )
    unseen_docs = corpus.make_corpus(
        spark, enumerate(["Le 1er  ÉTÉ, que de l'eau!", "zzz", "...a"])
    )
    for row in identify_languages(unseen_docs, fit_language_identifier(docs)).collect():
        bits = [-math.log2(probability(ngram)) for ngram in char_ngrams(row.text)]
        assert row.n_symbols == len(bits)
        assert row.cross_entropy == pytest.approx(sum(bits) / len(bits), rel=1e-5)


def test_held_out_accuracy(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    predictions = (
        jobs.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.98 and held_out.rejected.mean() <= 0.05


def test_pruned_model_respects_max_grams_and_rejects_unknown_languages(
    spark, medium_dir
):
    docs = read_table(spark, medium_dir, "documents")
    identifier = fit_language_identifier(docs, max_grams=8000)
    assert sum(len(model.shares.hashes) for model in identifier.models.values()) <= 8000
    assert identify_languages(docs, identifier).where("lang = lang_pred").count() >= 970
    unknown_lang_texts = [
        "Съешь же ещё этих мягких булок",
        "Hyvää päivää, kuinka voitte tänään? " * 5,
    ]
    predictions = identify_languages(
        corpus.make_corpus(spark, enumerate(unknown_lang_texts)), identifier
    ).collect()
    assert all(
        row.rejected and row.lang_pred in identifier.models for row in predictions
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    docs = corpus.make_edge_case_corpus(spark)
    tied_labels_df = docs.withColumn(
        "lang", F.explode(F.array(F.lit("b"), F.lit("a"), F.lit(None)))
    )
    predictions = identify_languages(
        docs, fit_language_identifier(tied_labels_df)
    ).collect()
    assert len(predictions) == len(corpus.EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.score) == (("a", 0.5) if has_letter else ("und", 0))
        assert has_letter or row.rejected
    untrained = fit_language_identifier(tied_labels_df.limit(0))
    untrained_predictions_df = identify_languages(docs, untrained).select(
        "lang_pred", "score", "rejected"
    )
    assert rows(untrained_predictions_df.distinct()) == [("und", 0, True)]
    assert identify_languages(docs.limit(0), untrained).collect() == []
