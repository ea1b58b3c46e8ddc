"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Spark counts the character 4-grams of all labelled documents and derives the lower orders from them
(Chen and Goodman, 1998). Each language's model is a pair of sorted hash arrays. A text is assigned
the language under which it has the lowest cross-entropy per character.

Letters are lowercased, and each run of non-letters collapses to one space. Symbols are 16 bits, so
a 4-gram is packed into one 64-bit integer with its last symbol in the high bits: a right shift
drops the first symbol, and masking off the high bits leaves the context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm import documents
from claimwright.llm.arrays import mix64, lengths_to_offsets, iter_row_slices
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    temporary_stages,
)
from claimwright.operators.shaping import alias_columns, union_all

UNDETERMINED_LANGUAGE = "und"
ORDER, SYMBOL_BITS = 4, 16
SPACE = ord(" ")
SLICE_BYTES = 2 * 1024 * 1024
# One fold, selected by text hash, is held out of a second model to calibrate rejection thresholds.
CALIBRATION_FOLDS = 10
EXCESS_STEP, MAX_EXCESS = 1 / 16, 256
# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
LENGTH_DAMPING_SCALE = 256


def _char_to_symbol(character: str) -> int:
    """Encode a letter or mark in lower case, folding codes above 16 bits into the surrogates."""
    if unicodedata.category(character)[0] not in "LM":
        return SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 2**SYMBOL_BITS else 0xD800 + code_point % 0x800


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened 4-grams, their per-text offsets, and whether each text has a letter.

    Every text yields at least one n-gram, the one for its trailing space.
    """
    padding = " " * (ORDER - 1)
    padded = [
        f"{padding}{text.decode(errors='replace')} " for text in texts.to_pylist()
    ]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(codes))
    symbol_lookup = np.zeros(alphabet[-1] + 1, "<u2")
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    symbol_lookup[alphabet] = [_char_to_symbol(chr(code)) for code in alphabet]
    is_letter[alphabet] = [chr(code).isalpha() for code in alphabet]

    symbols = symbol_lookup[codes]
    is_scored = symbols != SPACE
    is_scored[1:] |= is_scored[:-1].copy()
    is_scored[starts[~np.logical_or.reduceat(is_scored, starts)] + ORDER - 1] = True
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(len(symbols) - ORDER + 1, "<u8", symbols, strides=(2,))
    return (
        ngrams[is_scored[keep_mask][ORDER - 1 :]],
        lengths_to_offsets(np.add.reduceat(is_scored, starts, dtype=np.int64)),
        np.logical_or.reduceat(is_letter[codes], starts),
    )


class SortedHashMap(NamedTuple):
    """A key-to-float map that looks up values by binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashMap:
        hashes = mix64(keys)
        sort_order = hashes.argsort()
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharNgramModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`leftovers`)."""

    shares: SortedHashMap
    leftovers: SortedHashMap


def _hashed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct key hashes, sorted for faster lookups, and their inverse indices."""
    return np.unique(mix64(keys), return_inverse=True)


def compute_ngram_probabilities(
    models: list[CharNgramModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return, per model, the probability of each n-gram's last symbol given its context."""
    probabilities = np.full((len(models), len(ngrams)), 0.5**SYMBOL_BITS)
    for order in range(1, ORDER + 1):
        encoded = pa.array(ngrams >> SYMBOL_BITS * (ORDER - order)).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        key_indices = encoded.indices.to_numpy()
        ngram_hashes, ngram_indices = _hashed(keys)
        context_hashes, context_indices = _hashed(keys & _context_mask(order))
        ngram_indices = ngram_indices[key_indices]
        context_indices = context_indices[key_indices]
        for row, model in zip(probabilities, models):
            row *= model.leftovers.get(context_hashes, 1)[context_indices]
            row += model.shares.get(ngram_hashes, 0)[ngram_indices]
    return probabilities


def _context_mask(order: int) -> int:
    return 2 ** (SYMBOL_BITS * (order - 1)) - 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with a baseline cross-entropy and rejection threshold if calibrated."""

    models: Mapping[str, CharNgramModel]
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, texts: pa.Array) -> list:
        """Return each text's predicted language, posterior, bits per symbol and symbol count."""
        ngrams, offsets, has_letter = extract_char_ngrams(texts)
        lengths = np.diff(offsets)
        if not self.models:
            return [
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                lengths,
            ]
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        surprisals = -np.log2(
            compute_ngram_probabilities(
                [*self.models.values()], encoded.dictionary.to_numpy()
            )
        )
        bits = np.array(
            [np.add.reduceat(row[ngram_indices], offsets[:-1]) for row in surprisals]
        )
        best_model = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        posterior = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return [
            np.where(
                has_letter,
                np.array([*self.models], object)[best_model],
                UNDETERMINED_LANGUAGE,
            ),
            posterior * has_letter,
            pa.array(min_bits / lengths, mask=~has_letter),
            lengths,
        ]


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Count 4-grams per language, in all texts (`count`) and non-calibration texts (`others`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["lang", "calibrates"], use_threads=False)
            for group in groups.aggregate([]).to_pylist():
                masks = (pc.equal(batch[name], value) for name, value in group.items())
                texts = batch["text"].filter(pc.and_(*masks))
                for row_slice in iter_row_slices(texts, SLICE_BYTES):
                    frequencies = pc.value_counts(
                        extract_char_ngrams(texts[row_slice])[0].view(np.int64)
                    )
                    labels = {
                        name: pa.repeat(value, len(frequencies))
                        for name, value in group.items()
                    }
                    ngrams, counts = frequencies.flatten()
                    yield pa.record_batch({**labels, "gram": ngrams, "count": counts})

    texts = labelled_df.withColumn("text", documents.text_bytes())
    counts = texts.mapInArrow(
        count_partition, "lang string, calibrates boolean, gram long, count long"
    )
    train_count = F.sum(F.when(~F.col("calibrates"), F.col("count")))
    return counts.groupBy("lang", "gram").agg(
        *alias_columns(count=F.sum("count"), others=train_count)
    )


def _fit_kneser_ney(counts: DataFrame, max_grams: int) -> dict[str, CharNgramModel]:
    """Fit a Kneser-Ney model per language from the `count` of each `lang` and 4-`gram`."""
    # Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
    counts_by_order = []
    for order in range(ORDER, 0, -1):
        context = F.col("gram").bitwiseAND(_context_mask(order))
        counts_by_order.append(
            counts.withColumns({"order": F.lit(order), "context": context})
        )
        suffix = F.shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        counts = counts.groupBy("lang", suffix).count()
    # A context has at most one row per symbol, which bounds the window partition size.
    context_total = F.sum("count").over(Window.partitionBy("lang", "context"))
    ngrams_df = materialize(
        union_all(counts_by_order).withColumn("total", context_total)
    )

    # Bin the counts: exact up to 7, and rounded down to three significant bits above that.
    bin_width = F.pow(2, F.greatest(F.length(F.bin("count")) - 3, F.lit(0))).cast(
        "long"
    )
    count_bin = (F.col("count") - F.col("count") % bin_width).alias("tier")
    histograms: dict[tuple[str, int], dict[int, int]] = {}
    for lang, order, count, num_ngrams in (
        ngrams_df.groupBy("lang", "order", count_bin).count().collect()
    ):
        histograms.setdefault((lang, order), {})[count] = num_ngrams
    if not histograms:
        return {}
    budget = max_grams // len(histograms)
    min_counts = {
        f"{order} {lang}": _min_count_threshold(histogram, budget)
        for (lang, order), histogram in histograms.items()
    }
    min_count_map = F.map_from_arrays(
        F.lit([*min_counts]), F.lit([*min_counts.values()])
    )
    ngram_table = ngrams_df.where(
        F.col("count") >= min_count_map[F.concat_ws(" ", "order", "lang")]
    ).toArrow()
    ngram_table = ngram_table.sort_by("gram")
    return {
        lang: _build_ngram_model(
            ngram_table.filter(pc.field("lang") == lang),
            np.array(
                [
                    _estimate_discount(histograms[lang, order])
                    for order in range(1, ORDER + 1)
                ]
            ),
        )
        for lang in sorted(ngram_table["lang"].unique().to_pylist())
    }


def _min_count_threshold(histogram: Mapping[int, int], budget: int) -> int:
    """Return the minimum count cutoff that retains at most `budget` n-grams."""
    min_count = 2 * max(histogram)
    for count in sorted(histogram, reverse=True):
        budget -= histogram[count]
        min_count = count if budget >= 0 else min_count
    return min_count


def _estimate_discount(histogram: Mapping[int, int]) -> float:
    """Estimate the discount from n-grams seen once and twice, adding one to each to avoid zeros."""
    singletons = histogram.get(1, 0) + 1
    doubletons = histogram.get(2, 0) + 1
    return singletons / (singletons + 2 * doubletons)


def _build_ngram_model(ngram_table: pa.Table, discounts: np.ndarray) -> CharNgramModel:
    """Build a model that passes discounted and pruned probability mass to the lower order."""
    columns = ("gram", "context", "order", "count", "total")
    ngrams, contexts, orders, counts, totals = (
        ngram_table[name].to_numpy() for name in columns
    )
    probabilities = (counts - discounts[orders - 1]) / totals
    contexts, context_indices = np.unique(contexts, return_inverse=True)
    backoff_weights = np.maximum(1 - np.bincount(context_indices, probabilities), 1e-15)
    return CharNgramModel(
        SortedHashMap.of(ngrams.view(np.uint64), probabilities),
        SortedHashMap.of(contexts.view(np.uint64), backoff_weights),
    )


def _predict_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    schema = "lang_pred string, score double, cross_entropy double, n_symbols long"
    prediction = documents.map_text_batches(
        identifier.identify, schema, slice_bytes=SLICE_BYTES
    )
    return documents.with_struct_fields(docs, prediction)


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    map_keys = F.lit([*values]).cast("array<string>")
    map_values = F.lit([*values.values()]).cast("array<double>")
    return F.map_from_arrays(map_keys, map_values)[F.col("lang_pred")]


def _excess_entropy(baselines: Mapping[str, float]) -> Column:
    """Return cross-entropy above the language's baseline, scaled to allow for noisy short texts."""
    scale = F.sqrt(1 / F.col("n_symbols") + 1 / LENGTH_DAMPING_SCALE)
    return (F.col("cross_entropy") - _lookup_by_language(baselines)) / scale


def _calibrate_thresholds(
    calibration_df: DataFrame, identifier: LanguageIdentifier, rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Estimate each language's baseline cross-entropy and rejection threshold on unseen texts."""
    scored_df = _predict_language(calibration_df, identifier).where(
        F.col("lang_pred") == F.col("lang")
    )
    scored_df = materialize(
        scored_df.select("lang_pred", "cross_entropy", "n_symbols").dropna()
    )
    baselines = dict(
        scored_df.groupBy("lang_pred").agg(F.round(F.avg("cross_entropy"), 6)).collect()
    )
    excess = F.greatest(
        F.least(_excess_entropy(baselines), F.lit(MAX_EXCESS)), F.lit(0)
    )
    histogram = sorted(
        scored_df.groupBy("lang_pred", F.ceil(excess / EXCESS_STEP)).count().collect()
    )
    limits = {}
    for lang, baseline in baselines.items():
        bins, counts = np.array([row[1:] for row in histogram if row[0] == lang]).T
        quantile_index = np.searchsorted(
            counts.cumsum(), (1 - rejection_rate) * counts.sum()
        )
        # Small samples estimate the tail poorly, so they get a wider margin on the threshold.
        limits[lang] = (
            baseline,
            float(bins[quantile_index] * EXCESS_STEP + 16 / counts.sum()),
        )
    return limits


def fit_language_identifier(
    docs: DataFrame, max_grams: int = 2_000_000, rejection_rate: float = 0.005
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of all labelled documents that are not held out.

    The models retain at most `max_grams` n-grams in total, the most frequent per language and
    order, which bounds the broadcast size at 24 bytes per n-gram. Thresholds are calibrated to
    reject a fraction `rejection_rate` of each language's own unseen texts.
    """
    is_calibration = F.pmod(documents.text_digest(), F.lit(CALIBRATION_FOLDS)) == 0
    labelled_df = docs.where(F.col("lang").isNotNull() & ~documents.is_held_out())
    labelled_df = labelled_df.where(F.col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select("lang", is_calibration.alias("calibrates"), "text")
    with temporary_stages(docs.sparkSession):
        counts = materialize(_count_ngrams(labelled_df))
        train_counts = counts.select(
            "lang", "gram", F.col("others").alias("count")
        ).dropna()
        fit_tasks = (
            partial(_fit_kneser_ney, df, max_grams)
            for df in (counts.drop("others"), train_counts)
        )
        full_model, calibration_model = map(
            LanguageIdentifier, run_concurrently(docs.sparkSession, fit_tasks)
        )
        limits = _calibrate_thresholds(
            labelled_df.where("calibrates"), calibration_model, rejection_rate
        )
    return replace(full_model, limits=limits)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each full text. Adds these columns, overwriting existing ones:

    - `lang_pred`, the language with the lowest cross-entropy, with ties broken by name;
    - `score`, its posterior probability among the trained languages;
    - `cross_entropy` in bits per symbol, over `n_symbols` symbols;
    - `rejected`, true if even the best language exceeds its calibrated threshold.

    A text that is null or has no letters is labelled 'und', scores 0 and is rejected, as is every
    text if no language was trained. Each row is scored on its text alone, regardless of its id.
    """
    baselines = {lang: baseline for lang, (baseline, _) in identifier.limits.items()}
    threshold = _lookup_by_language(
        {lang: excess for lang, (_, excess) in identifier.limits.items()}
    )
    is_rejected = F.coalesce(
        _excess_entropy(baselines) > threshold, F.col("cross_entropy").isNull()
    )
    return _predict_language(docs, identifier).withColumn("rejected", is_rejected)
