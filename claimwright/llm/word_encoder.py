"""Token ID encoding with the tokenizers library, cached so each distinct word is encoded once."""

from __future__ import annotations

import os
import string
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimwright.llm import arrays
from claimwright.llm.words import unpack_with_separators

MAX_REMEMBERED_BYTES = 40 * 1024 * 1024
WORDS_PER_STEP = 20_000
WHITE_SPACE = b" \t\n\r"
# Trailing punctuation is split off so that a word is not re-encoded for each mark that follows it.
CLOSING_SIGNS = b'.,;:!?")#$%&*'
OTHER, LETTER, CLOSING, BLANK = range(4)
KINDS = {
    **dict.fromkeys(string.ascii_letters.encode(), LETTER),
    **dict.fromkeys(CLOSING_SIGNS, CLOSING),
    **dict.fromkeys(WHITE_SPACE, BLANK),
}
KIND_OF_BYTE = bytes(KINDS.get(byte, OTHER) for byte in range(256))
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
ID_LISTS = pa.list_(pa.int32())
PROBE = " One, TWO.  Three;\tit's 4.5:\r\nÉté!? x...y \n"


class WordEncoder:
    """Encode texts using a tokenizer file, without adding special tokens.

    Many tokenizers discard whitespace and never merge a letter with trailing punctuation. For
    those, texts are split at these boundaries and token IDs are cached per word. Words made of
    Latin letters go directly to the tokenizer's model, using a precomputed per-letter mapping from
    its normalizer and pre-tokenizer. Probe texts check that this fast path gives the same IDs; if
    it does not, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._spelling = {ord(letter): self._spell(letter) for letter in LATIN_LETTERS}
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            PROBE,
            LATIN_LETTERS,
            *(f"a{token.content}. {token.content}" for token in added_tokens),
        ]
        probes = pa.array(probes, pa.binary())
        self._by_words = self._encode_by_words(probes).equals(
            self._encode_whole(probes)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token IDs for each UTF-8 text in a binary array. Invalid bytes become U+FFFD."""
        return (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array([], ID_LISTS)

    def _spell(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        pieces = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(piece for piece, _ in pieces)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    def _encode_new_words(self, words: pa.Array) -> pa.ListArray:
        decoded = b" ".join(words.to_pylist()).decode(errors="replace")
        is_latin = pc.match_substring_regex(
            pa.array(decoded.split(" ")), f"^[{LATIN_LETTERS}]+$"
        )
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        normalized = compress(
            decoded.translate(self._spelling).split(" "), is_latin.tolist()
        )
        tokenize = self._tokenizer.model.tokenize
        latin_ids = pa.array(
            [[token.id for token in tokenize(word)] for word in normalized], ID_LISTS
        )
        all_ids = pa.concat_arrays(
            [self._encode_whole(words.filter(~is_latin)), latin_ids]
        )
        return all_ids.take(is_latin.argsort(stable=True).argsort())

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = _split_words(texts)
        encoded = words.dictionary_encode()
        return arrays.concat_lists(
            self._ids_of(encoded.dictionary).take(encoded.indices), bounds
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for the given distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the input words, the smaller side, so it fits in the CPU cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batch_starts = range(0, len(misses), WORDS_PER_STEP)
        batches = [
            words.take(misses[start : start + WORDS_PER_STEP]) for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_new_words, batches)])
        self._words = pa.concat_arrays([self._words, *batches])
        return self._ids.take(cache_indices)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets of each text's words within it."""
    raw, offsets = unpack_with_separators(texts)
    raw = raw.tobytes()
    byte_classes = np.frombuffer((b" " + raw).translate(KIND_OF_BYTE), np.uint8)
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_punct_boundary = (previous == LETTER) & (current == CLOSING)
    starts = np.flatnonzero(
        is_punct_boundary | ((previous == BLANK) & (current != BLANK))
    )
    ends = np.flatnonzero(
        is_punct_boundary | ((previous != BLANK) & (current == BLANK))
    )
    words = arrays.build_binary_array(
        raw.translate(None, WHITE_SPACE), arrays.lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, offsets)
