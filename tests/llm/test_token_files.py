import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimwright.llm import jobs, word_encoder
from claimwright.llm.token_files import TokenFile, read_documents, write_token_files
from claimwright.llm.word_encoder import WordEncoder
from tests.llm import corpus
from tests.support import load, rows

TEXT_FRAGMENTS = [*"aAJΣİ \n\t.,!?*`'s1éÉßµª×東\u030c\xa0\x1c", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(jobs.resolve_tokenizer_path(jobs.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.WORD_BPE_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
        *map(library, texts)
    ]


def test_encodes_correctly_when_full_cache_is_reset(encoder, library, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_BYTES", 100)
    for text in map(corpus.prose, range(3)):
        assert encoder.encode(pa.array([text], pa.binary())).to_pylist() == [
            library(text)
        ]


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    path = jobs.resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces, one\nline."
    [ids] = WordEncoder(path).encode(pa.array([text], pa.binary())).to_pylist()
    assert (
        ids == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_job_matches_reference_tokenizer(spark, small_dir, library):
    expected, start = [], 0
    for doc in load(small_dir, "documents").sort_by("doc_id").to_pylist():
        ids = np.array([*library(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(jobs.packed_token_files(spark, small_dir)) == expected


@pytest.mark.parametrize("end_id, length", [(1, 2048), (70_000, 7)])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, encoder, library, end_id, length
):
    write_token_files(
        corpus.make_edge_case_corpus(spark),
        str(tmp_path),
        encoder,
        end_id,
        length,
        shards=3,
    )
    (tmp_path / "shard-000000-of-a-lost-task.arrow").write_bytes(b"ARROW1")
    results = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in results] == [
        None,
        None,
        None,
        -3,
        *range(1, 9),
        8,
        8,
        9,
    ]
    assert [row.start for row in results[1:]] == np.cumsum(
        [r.n_tokens for r in results]
    )[:-1].tolist()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in results]
    expected = [
        (doc_id, [*library(text), end_id]) for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sequences_are_zero_copy_views(spark, tmp_path, encoder, library):
    texts = [corpus.prose(n) for n in range(30)]
    docs = corpus.make_corpus(spark, enumerate(texts))
    [shard] = write_token_files(docs, str(tmp_path), encoder, 1, 16, shards=1).collect()
    expected = [token for text in texts for token in [*library(text), 1]]
    with TokenFile(str(tmp_path / shard.file)) as token_file:
        assert len(token_file) == shard.sequences == -(-len(expected) // 16) > 256
        allocated_before = pa.total_allocated_bytes()
        sequences = [token_file[index] for index in range(len(token_file))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
        assert [t for ids, mask in sequences for t in ids[mask.to_pylist()]] == expected
        with pytest.raises(IndexError):
            token_file[len(token_file)]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, encoder):
    assert (
        write_token_files(
            corpus.make_corpus(spark, []), str(tmp_path), encoder, 1
        ).count()
        == 0
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus.make_corpus(spark, []), str(tmp_path), encoder, 1)
