"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text is represented as a TF-IDF vector of hashed features: words, separators between words,
and word shapes. A truncated SVD of the labelled vectors defines the latent space (Deerwester et
al., 1990). Every document is compared with every labelled vector, in blocks, and scored by a vote
of its nearest neighbours, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm import documents
from claimwright.llm.arrays import unpack_binary_array, iter_row_slices
from claimwright.llm.words import TokenizedTexts, hash_byte_ranges

WORD_TERMS = 1536
SEPARATOR_TERMS = 384
# 16 word lengths times 3 binary flags: starts in uppercase, ends in uppercase, repeats the previous word.
SHAPE_TERMS = 128
TOTAL_TERMS = WORD_TERMS + SEPARATOR_TERMS + SHAPE_TERMS
BLOCK_ROWS = 128
POWER_ITERATIONS = 3


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model. `examples` are unit vectors in the span of `basis`; `prior` is their mean label."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        vectors = _normalize_rows(
            _apply_tfidf(count_terms(texts), self.idf) @ self.basis
        )
        blocks = (
            vectors[row : row + BLOCK_ROWS] for row in range(0, len(texts), BLOCK_ROWS)
        )
        return [
            np.concatenate([self._vote(block @ self.examples.T) for block in blocks])
        ]

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each row's nearest neighbours.

        Ties with the k-th neighbour are included, so the result does not depend on example order.
        """
        scores = np.full(len(similarities), self.prior)
        if k := min(self.neighbours, len(self.labels)):
            kth_similarity = np.partition(similarities, -k)[:, -k, None]
            row_idx, neighbour_idx = np.nonzero(
                similarities >= np.maximum(kth_similarity - 1e-9, 1e-9)
            )
            weights = similarities[row_idx, neighbour_idx]
            total_weight = np.bincount(row_idx, weights, len(scores))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[neighbour_idx], len(scores)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return scores.round(9)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and one column per hashed term."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    text_idx = words.owners
    last_byte_idx = words.ends - 1
    text_ends = words.offsets[1:][text_idx]
    separator_ends = np.minimum(np.append(words.starts, len(words.raw))[1:], text_ends)
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    shapes = (
        np.minimum(last_byte_idx - words.starts, 15)
        + 16 * (words.raw[words.starts] != words.folded[words.starts])
        + 32 * (words.raw[last_byte_idx] != words.folded[last_byte_idx])
        + 64 * is_repeat
    )
    separators = (
        hash_byte_ranges(words.raw, words.ends, separator_ends) % SEPARATOR_TERMS
    )
    term_groups = [
        (hashes % WORD_TERMS, WORD_TERMS),
        (separators, SEPARATOR_TERMS),
        (shapes, SHAPE_TERMS),
    ]
    counts = (
        np.bincount(
            text_idx * num_buckets + terms.astype(np.int64),
            minlength=len(texts) * num_buckets,
        )
        for terms, num_buckets in term_groups
    )
    return np.hstack([count.reshape(len(texts), -1) for count in counts])


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.sqrt(counts) * idf


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        totals = np.zeros(TOTAL_TERMS + 1, np.int64)
        for texts in (batch.column(0) for batch in batches):
            totals[TOTAL_TERMS] += len(texts)
            for row_slice in iter_row_slices(texts):
                totals[:TOTAL_TERMS] += np.count_nonzero(
                    count_terms(texts[row_slice]), axis=0
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = docs.select(documents.text_bytes()).mapInArrow(
        count_doc_frequencies, "term long, texts long"
    )
    totals = np.zeros(TOTAL_TERMS + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("texts").collect():
        totals[term] = doc_count
    return 1 + np.log((1 + totals[TOTAL_TERMS]) / (1 + totals[:TOTAL_TERMS]))


def compute_svd_basis(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (TOTAL_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        subspace = np.linalg.qr(vectors.T @ (vectors @ subspace)).Q
    _, singular_values, vt = np.linalg.svd(vectors @ subspace, full_matrices=False)
    return (subspace @ vt[singular_values > 1e-3][:dimensions].T).astype(float)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model on `labels.quality`, excluding the 20% holdout set.

    At most `max_examples` labelled documents are sampled by hash as training examples. This bounds
    the data collected (4 KB per example) and broadcast (3 MB by default), regardless of corpus size.
    """
    idf = compute_idf(docs)

    def vectorize(texts: pa.Array) -> list[list[bytes]]:
        vectors = _normalize_rows(_apply_tfidf(count_terms(texts), idf))
        return [[vector.tobytes() for vector in vectors.astype(np.float16)]]

    sampled_labels = documents.hash_sample(
        documents.get_training_labels(docs, labels, "quality"), max_examples
    )
    examples = documents.get_labelled_texts(docs, sampled_labels)
    examples = documents.with_struct_fields(
        examples, documents.map_text_batches(vectorize, "vector binary")
    )
    table = documents.hash_sample(
        examples.drop("text").distinct(), max_examples
    ).toArrow()
    vectors = unpack_binary_array(table["vector"].combine_chunks())[0].view(np.float16)
    vectors, targets = (
        vectors.reshape(-1, TOTAL_TERMS).astype(np.float32),
        table["label"].to_numpy(),
    )
    basis = compute_svd_basis(vectors, dimensions)
    embeddings = _normalize_rows((vectors @ basis.astype(np.float32)).astype(float))
    return QualityModel(
        idf,
        basis,
        embeddings,
        targets,
        neighbours,
        targets.mean() if len(targets) else 0.5,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (weighted share of high-quality neighbours) and `predicted` (1 if score >= `threshold`).

    Each row is scored independently on its full text, so duplicate rows and null ids need no special
    handling. A null text or one without words has no neighbours and gets the mean label, or 0.5 if
    there were no labels. Existing `score` and `predicted` columns are replaced; others are preserved.
    """
    scored = documents.with_struct_fields(
        docs, documents.map_text_batches(model.scores, "score double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
