"""Compression-based toxicity classification: measure the bytes a toxic dictionary saves per window.

Two Zstandard dictionaries are trained, one on ordinary text and one on toxic text. Three design
choices keep the signal from a few toxic words above the compressor's noise:

- Words are compressed as 8-byte hashes, so matches are whole words, never coincidental substrings.
- A toxic document consists mostly of ordinary words, so the toxic dictionary is trained only on
  discriminative words: those that occur in far more contexts in toxic documents than in others.
- The toxic dictionary is concatenated with the ordinary one. Ordinary words then cost the same in
  both runs, so the difference in compressed length comes only from toxic content.

The minimum saving per window and the mapping from savings to a probability are calibrated on all
labelled documents outside the 20% holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm import documents
from claimwright.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    expand_runs,
    build_list_array,
    mix64,
    lengths_to_offsets,
    iter_row_slices,
)
from claimwright.llm.words import TokenizedTexts
from claimwright.operators.execution import materialize, temporary_stages

WINDOW_WORDS = 32
CODE_BYTES = 8
ORDINARY_BYTES, TOXIC_BYTES = 16 * 1024, 96 * 1024
MAX_TRAINING_WINDOWS = 20_000
# Appended to every window and both dictionaries, because zstd seeks no matches in an input's last bytes.
WINDOW_SUFFIX = bytes(range(1, 33))
# Minimum toxic-to-ordinary odds ratio and log-likelihood ratio for a word to be discriminative.
MIN_ODDS_RATIO, MIN_EVIDENCE = 10, 7
# Candidate values for the minimum saving per window, in bytes. Calibration selects one.
SAVINGS_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12)
FEATURE_BIN_WIDTH = 1 / 8
RIDGE_PENALTY = 0.1


def _windows(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split each text's word hashes into windows, given the word count of each text."""
    window_counts = -(-counts // WINDOW_WORDS)
    text_idx, window_idx = expand_runs(window_counts)
    starts = np.append(
        lengths_to_offsets(counts)[text_idx] + WINDOW_WORDS * window_idx, len(hashes)
    )
    return build_list_array(
        build_binary_array(hashes, CODE_BYTES * starts),
        lengths_to_offsets(window_counts),
    )


def _compressed_lengths(dictionary: bytes, windows: list[bytes]) -> np.ndarray:
    # Faster strategies skip ahead when they find no match, so they would miss isolated words.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        window_log=17,
        hash_log=18,
        chain_log=18,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + WINDOW_SUFFIX, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.array(
        [len(compress(window + WINDOW_SUFFIX)) for window in windows], np.int64
    )


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Return the bytes saved per window by adding the toxic dictionary."""
        # The compressor sizes its tables from the dictionary length, so pad both to the same length.
        padding = np.random.default_rng(0).bytes(len(self.toxic))
        baseline_lengths = _compressed_lengths(padding + self.ordinary, windows)
        return baseline_lengths - _compressed_lengths(
            self.toxic + self.ordinary, windows
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log1p of each text's window count and of its total savings at or above each threshold."""
        words = TokenizedTexts.of(texts)
        windows = _windows(words.hashes(), words.counts)
        savings = self.savings(windows.values.to_pylist())
        window_counts = np.diff(windows.offsets)
        text_idx = expand_runs(window_counts)[0]
        total_savings = [
            np.bincount(text_idx, savings * (savings >= t), len(texts))
            for t in SAVINGS_THRESHOLDS
        ]
        return np.log1p(window_counts), np.log1p(np.column_stack(total_savings))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model. `weights` holds the intercept, then one coefficient per feature."""

    dictionaries: CompressionDictionaries
    min_saving: int
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        log_windows, log_savings = self.dictionaries.features(texts)
        intercept, windows_coef, savings_coef = self.weights
        log_savings = log_savings[:, SAVINGS_THRESHOLDS.index(self.min_saving)]
        scores = _sigmoid(
            intercept + windows_coef * log_windows + savings_coef * log_savings
        )
        return [np.where(log_windows > 0, scores, 0).round(9)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _select_toxic_words(sample: DataFrame) -> np.ndarray:
    """Return the hashes of the words most indicative of toxic text, up to the dictionary's capacity.

    Occurrences are deduplicated by context (previous and next word), so duplicates, boilerplate and
    repeated words do not inflate the counts.
    """

    def extract_word_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, labels in (batch.columns for batch in batches):
            for row_slice in iter_row_slices(texts):
                words = TokenizedTexts.of(texts[row_slice])
                hashes = words.hashes()
                padded = np.insert(hashes, words.bounds, 0)
                prev_idx = np.arange(len(hashes)) + words.owners
                contexts = mix64(
                    padded[prev_idx] * GOLDEN_GAMMA + padded[prev_idx + 2]
                ).astype(np.int32)
                columns = [
                    hashes.view(np.int64),
                    contexts,
                    labels[row_slice].to_numpy()[words.owners],
                ]
                yield pa.record_batch(columns, ["word", "context", "label"])

    toxic_count = F.col("toxic")
    ordinary_count = F.col("ordinary")
    counts = materialize(
        sample.select(documents.text_bytes(), "label")
        .mapInArrow(extract_word_contexts, "word long, context int, label int")
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    )
    total_toxic, total_ordinary = counts.agg(
        F.sum(toxic_count), F.sum(ordinary_count)
    ).first()
    if not total_toxic or not total_ordinary:
        return np.zeros(0, np.uint64)
    pooled_rate = (toxic_count + ordinary_count) / (total_toxic + total_ordinary)
    llr = toxic_count * F.log(toxic_count / (pooled_rate * total_toxic))
    llr += ordinary_count * F.log(
        F.greatest(ordinary_count, F.lit(1)) / (pooled_rate * total_ordinary)
    )
    toxic_words = (
        counts.where(
            toxic_count / total_toxic
            >= MIN_ODDS_RATIO * ordinary_count / total_ordinary
        )
        .where(llr >= MIN_EVIDENCE)
        .orderBy(llr.desc(), "word")
        .limit(TOXIC_BYTES // CODE_BYTES)
    )
    return np.array([row.word for row in toxic_words.collect()], np.int64).view(
        np.uint64
    )


def _train_dictionary(
    docs: DataFrame, max_bytes: int, vocabulary: np.ndarray | None = None
) -> bytes:
    """Train a dictionary on the documents' windows, restricted to the word hashes in `vocabulary` if given."""

    def build_training_windows(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        selected = slice(None) if vocabulary is None else np.isin(hashes, vocabulary)
        return [
            _windows(
                hashes[selected],
                np.bincount(words.owners[selected], minlength=len(texts)),
            )
        ]

    windowed = documents.with_struct_fields(
        docs, documents.map_text_batches(build_training_windows, "all array<binary>")
    )
    windows = windowed.select("doc_id", F.posexplode("all").alias("place", "window"))
    samples = (
        documents.hash_sample(windows, MAX_TRAINING_WINDOWS)
        .toArrow()["window"]
        .to_pylist()
    )
    sample_bytes = b"".join(samples)
    # Cap the size by the number of distinct words, or the trainer would fill the rest with duplicates.
    dict_size = min(
        max_bytes, 4096 + 6 * np.unique(np.frombuffer(sample_bytes, np.uint64)).nbytes
    )
    if len(sample_bytes) <= dict_size:
        return sample_bytes
    return zstandard.train_dictionary(
        dict_size, samples, k=64, d=8, split_point=1.0
    ).as_bytes()


def _fit_logistic(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression to (features, label, count) rows and return its loss and weights."""
    design_matrix = np.column_stack([np.ones(len(histogram)), histogram[:, :-2]])
    labels, counts = histogram[:, -2:].T
    # Without training data, the fit falls back to this prior: a low probability for every text.
    weights = prior_weights = np.array([-2.0, 0, 0])

    def compute_loss(candidate_weights: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ candidate_weights))
        return counts @ losses + RIDGE_PENALTY / 2 * np.sum(
            (candidate_weights - prior_weights) ** 2
        )

    for _ in range(30):
        probs = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (probs - labels)) + RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = (design_matrix.T * (counts * probs * (1 - probs))) @ design_matrix
        newton_step = np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights = min(
            (weights - newton_step / 4**backtrack for backtrack in range(4)),
            key=compute_loss,
        )
    return compute_loss(weights), weights


def _calibrate_model(
    labelled_docs: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Fit a logistic regression for each savings threshold and return the model with the lowest loss.

    Documents are aggregated into a histogram of binned log features, so few rows are collected to
    the driver regardless of how many are labelled.
    """

    def bin_features(texts: pa.Array) -> list[list]:
        features = dictionaries.features(texts)
        return [
            np.rint(feature / FEATURE_BIN_WIDTH).astype(int).tolist()
            for feature in features
        ]

    feature_bins = documents.map_text_batches(
        bin_features, "windows int, saved array<int>"
    )
    histogram = sorted(
        documents.with_struct_fields(labelled_docs, feature_bins)
        .select("label", "windows", F.posexplode("saved").alias("threshold", "saving"))
        .groupBy("threshold", "windows", "saving", "label")
        .count()
        .collect()
    )
    histogram = np.reshape(histogram, (-1, 5)) * [
        1,
        FEATURE_BIN_WIDTH,
        FEATURE_BIN_WIDTH,
        1,
        1,
    ]
    fits = [
        _fit_logistic(histogram[histogram[:, 0] == i, 1:])
        for i in range(len(SAVINGS_THRESHOLDS))
    ]
    best_idx = np.argmin([loss for loss, _ in fits])
    return ToxicityModel(dictionaries, SAVINGS_THRESHOLDS[best_idx], fits[best_idx][1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> ToxicityModel:
    """Fit a toxicity model on `labels.toxic`, excluding the 20% holdout set.

    The dictionaries are trained on at most `max_examples` documents per class, sampled by hash, and
    at most `MAX_TRAINING_WINDOWS` of their windows. Calibration uses every labelled training document.
    Without toxic examples, the model classifies nothing as toxic.
    """
    with temporary_stages(docs.sparkSession):
        training_labels = materialize(
            documents.get_training_labels(docs, labels, "toxic")
        )
        is_toxic = F.col("label") == 1
        toxic_labels, ordinary_labels = (
            documents.hash_sample(training_labels.where(condition), max_examples)
            for condition in (is_toxic, ~is_toxic)
        )
        sample = materialize(
            documents.get_labelled_texts(docs, toxic_labels.union(ordinary_labels))
        )
        dictionaries = CompressionDictionaries(
            ordinary=_train_dictionary(sample.where(~is_toxic), ORDINARY_BYTES),
            toxic=_train_dictionary(
                sample.where(is_toxic), TOXIC_BYTES, _select_toxic_words(sample)
            ),
        )
        return _calibrate_model(
            documents.get_labelled_texts(docs, training_labels), dictionaries
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (probability that the text is toxic) and `predicted` (1 if score >= `threshold`).

    Each row is scored independently on all windows of its text, so duplicate rows and null ids need
    no special handling. A null text or one without words scores 0. Existing `score` and `predicted`
    columns are replaced; others are preserved.
    """
    scored = documents.with_struct_fields(
        docs, documents.map_text_batches(model.scores, "score double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.where(F.col("predicted") == 0).select("row.*")
