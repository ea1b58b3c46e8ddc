"""Detect license notices in documents using the Dice coefficient over word bigrams.

A notice is a small part of its document, so templates are compared with passages rather than the
whole text. For a threshold t, a template of m bigrams needs at least m * t / (2 - t) of them in a
passage of at most m * (2 - t) / t bigrams. These bounds prune nearly all combinations of start
position and template, and the best passage at each remaining position is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import GOLDEN_GAMMA, build_binary_array, unpack_binary_array
from claimwright.llm.documents import map_text_batches, with_struct_fields
from claimwright.llm.license_templates import LicenseTemplate, default_templates
from claimwright.llm.words import SPACE, TokenizedTexts

MAX_TEMPLATE_BYTES = 16 * 1024 * 1024
TOLERANCE = 1e-9
# Maps each variant to its canonical spelling.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "v": "version",
    "https": "http",
}
MATCHES_SCHEMA = (
    "array<struct<license: string, category: string, dice: double, excerpt: string>>"
)


class LicenseMatch(NamedTuple):
    """A match spanning bigrams `first` to `last`. Scores are negated so the best sorts first."""

    minus_dice: float
    minus_overlap: int
    template: int
    first: int
    last: int


def _strip_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace U+00A0-U+00BF and U+2000-U+203F (quotes, dashes, special spaces) with spaces."""
    data, offsets = unpack_binary_array(texts)
    data = np.concatenate([data, np.zeros(2, np.uint8)])
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    data[two_byte_starts[data[two_byte_starts + 1] >= 0xA0, None] + np.arange(2)] = (
        SPACE
    )
    data[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = SPACE
    return build_binary_array(data, offsets)


def _hash_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the normalised words and the bigram hash starting at each (0 for a text's last)."""
    words = TokenizedTexts.of(_strip_unicode_punctuation(texts))
    hashes = words.hashes()
    spelling_hashes = TokenizedTexts.of(
        pa.array(map(" ".join, SPELLING_VARIANTS.items()), pa.binary())
    ).hashes()
    for variant, canonical in spelling_hashes.reshape(-1, 2):
        hashes[hashes == variant] = canonical
    bigrams = hashes * GOLDEN_GAMMA + np.roll(hashes, -1)
    bigrams[words.bounds[1:][words.counts > 0] - 1] = 0
    return words, bigrams


class LicenseScanner:
    """Match texts against templates as bags of bigrams, ignoring templates under two words."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        texts = pa.array([template.text or "" for template in templates], pa.binary())
        if texts.nbytes > MAX_TEMPLATE_BYTES or not 0 < threshold <= 1:
            raise ValueError(
                "Templates must fit into 16 MB, and the threshold be in (0, 1]"
            )
        words, bigrams = _hash_bigrams(texts)
        self._templates = list(templates)
        self._threshold = threshold
        self._known = np.unique(bigrams[bigrams != 0])
        self._bags = {
            template_index: np.unique_counts(
                np.searchsorted(self._known, bigrams[start : end - 1])
            )
            for template_index, (start, end) in enumerate(
                zip(words.bounds, words.bounds[1:])
            )
            if end - start > 1
        }

    def scan(self, texts: pa.Array) -> list[list]:
        """Return each text's matches, best first, dropping any that overlap a better match."""
        words, bigrams = _hash_bigrams(texts)
        vocab_indices = pc.index_in(bigrams, pa.array(self._known))
        positions = np.flatnonzero(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        bigram_ids = vocab_indices.drop_null().to_numpy()
        text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
        passages = []
        for template_index, bag in self._bags.items():
            in_template = np.isin(bigram_ids, bag.values)
            passages += self._passages(
                template_index,
                positions[in_template],
                bigram_ids[in_template],
                text_ends[in_template],
            )

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(bigrams), bool)
        for passage in sorted(passages):
            if not is_matched[passage.first : passage.last + 1].any():
                is_matched[passage.first : passage.last + 1] = True
                row = np.searchsorted(words.bounds, passage.first, "right") - 1
                start = words.starts[passage.first] - words.offsets[row]
                end = words.ends[passage.last + 1] - words.offsets[row]
                excerpt = (
                    texts[row]
                    .as_buffer()[start:end]
                    .to_pybytes()
                    .decode(errors="replace")
                )
                license_id, category, _ = self._templates[passage.template]
                matches[row].append(
                    (license_id, category, -passage.minus_dice, excerpt)
                )
        return [matches]

    def _passages(
        self,
        template_index: int,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[LicenseMatch]:
        """Yield the best passage starting at each template bigram, if it meets the threshold."""
        bag = self._bags[template_index]
        min_ratio = self._threshold / (2 - self._threshold)
        template_size = int(bag.counts.sum())
        min_overlap = math.ceil(template_size * min_ratio - TOLERANCE)
        max_length = int(template_size / min_ratio + TOLERANCE)
        hit_indices = np.arange(len(positions))
        hits_in_window = (
            np.searchsorted(positions, np.minimum(positions + max_length, text_ends))
            - hit_indices
        )
        starts = np.flatnonzero(hits_in_window >= min_overlap)
        if not len(starts):
            return
        # Multiset overlap: a bigram occurring c times in the template counts at most c times.
        sort_order = np.argsort(bigram_ids, kind="stable")
        lag_indices = (
            hit_indices
            - bag.counts[np.searchsorted(bag.values, bigram_ids[sort_order])]
        )
        has_earlier = (lag_indices >= 0) & (
            bigram_ids[sort_order.take(lag_indices, mode="clip")]
            == bigram_ids[sort_order]
        )
        cth_previous_hit = np.full(len(positions), -1)
        cth_previous_hit[sort_order[has_earlier]] = sort_order[lag_indices[has_earlier]]
        for start in starts.tolist():
            window = slice(start, start + hits_in_window[start])
            overlaps = np.cumsum(cth_previous_hit[window] < start)
            dice = (
                2
                * overlaps
                / (positions[window] - positions[start] + 1 + template_size)
            )
            best = dice.argmax()
            if dice[best] >= self._threshold - TOLERANCE:
                first = positions[start]
                last = positions[start + best]
                yield LicenseMatch(
                    -dice[best], -overlaps[best], template_index, first, last
                )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each full text for passages whose similarity to a license template meets `threshold`.

    Matching ignores case, punctuation, line breaks and a few spelling variants. `matches` lists
    each passage's `license`, `category`, `dice` and `excerpt`, best first: by Dice coefficient,
    then bigram overlap, then template order. The `license`, `category` and `dice` columns describe
    the best match, or are null. These four columns overwrite existing ones of the same name.

    Each row is scanned independently, regardless of its id. A null or empty text has no matches.
    """
    scanner = LicenseScanner(
        default_templates() if templates is None else templates, threshold
    )
    scanned_df = with_struct_fields(
        docs, map_text_batches(scanner.scan, f"matches {MATCHES_SCHEMA}")
    )
    best_match = F.get("matches", 0)
    return scanned_df.withColumns(
        {name: best_match[name] for name in ("license", "category", "dice")}
    )
