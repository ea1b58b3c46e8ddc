import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from claimwright.llm.arrays import iter_row_slices
from claimwright.llm.words import TokenizedTexts
from tests.llm.corpus import words

TEXTS = st.lists(st.text("aB9 _\n\x00é東", max_size=40), min_size=1, max_size=8)


@given(TEXTS)
def test_tokens_match_reference_regex_and_hash_consistently(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.binary())[1:])
    expected = [word for text in texts for word in words(text)]
    assert [word.decode() for word in tokenized.to_arrow().to_pylist()] == expected
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_with_common_prefix_have_distinct_hashes():
    hashes = TokenizedTexts.of(
        pa.array(["a" * 999 + "b", "a" * 999 + "c", "a" * 999], pa.binary())
    ).hashes()
    assert len(np.unique(hashes)) == 3


@given(TEXTS, st.integers(1, 60))
def test_row_slices_cover_all_rows_and_respect_byte_limit(texts, max_bytes):
    array = pa.array(texts, pa.binary())
    chunks = [
        array[row_slice].to_pylist() for row_slice in iter_row_slices(array, max_bytes)
    ]
    assert sum(chunks, []) == array.to_pylist()
    assert all(len(chunk) == 1 or sum(map(len, chunk)) <= max_bytes for chunk in chunks)
