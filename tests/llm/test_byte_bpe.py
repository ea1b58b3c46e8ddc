import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimwright.llm import jobs
from claimwright.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from tests.llm import corpus
from tests.support import load, rows

ALPHABET = "aaeeht  \n\t'sll1209.!=-éß東京🙂\u0301\x00\x1c\x85\xa0\u2003²"


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **encoding_kwargs).encode_ordinary


@settings(deadline=None)
@given(texts=st.lists(st.text(ALPHABET, max_size=60), min_size=1, max_size=6))
@example(
    texts=[
        unit * n
        for unit in ("a", " ", "=", "the", "東")
        for n in (2, 3, 64, 256, 257, 900)
    ]
)
@example(texts=["<|endoftext|>", ""])
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == [library(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_rejects_incomplete_vocabulary_and_unknown_ids(vocabulary):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="3 ids"):
        vocabulary.decode(pa.array([[5, -1, None, 10**6]]))
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library):
    encoded_df = encode_texts(corpus.make_edge_case_corpus(spark), vocabulary)
    actual_rows = encoded_df.withColumn(
        "again", decode_ids("ids", vocabulary)
    ).collect()
    assert len(actual_rows) == len(corpus.EDGE_CASE_ROWS)
    for row in actual_rows:
        assert (row.ids, row.again.decode()) == (
            library(row.text or ""),
            row.text or "",
        )
    assert encode_texts(corpus.make_corpus(spark, []), vocabulary).collect() == []


def test_job_digests_match_tiktoken(spark, medium_dir, library):
    def expected_row(doc_id, text, **kwargs):
        payloads = ",".join(map(str, library(text))), text
        return (
            doc_id,
            len(library(text)),
            *(hashlib.sha256(p.encode()).hexdigest() for p in payloads),
        )

    docs = load(medium_dir, "documents").to_pylist()
    assert rows(jobs.byte_bpe_round_trip(spark, medium_dir)) == sorted(
        expected_row(**d) for d in docs
    )
