from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.operators.shaping import create_local_df
from claimwright.plans import explanation, policies, policies_sql
from claimwright.retrieval import letters, vectors
from claimwright.retrieval.cells import CellIndex
from claimwright.retrieval.chunking import Packer
from claimwright.retrieval.encoders import HashingEncoder, SentenceEncoder
from claimwright.schemas import FEATURES
from claimwright.sources.tables import read_tables
from tests import brute_force
from tests.support import (
    force_large_table_paths,
    assert_tables_equal,
    column,
    load,
    query,
    rows,
    get_scale_dir,
    write_tables,
)


@pytest.mark.parametrize(
    ("text", "passages"),
    [
        (" \n ", []),
        ("a b\n\nc\nd", ["a b c\nd"]),
        ("a b c\n\nd e f", ["a b c", "c d e f"]),
        ("a b\n\nc d e f g\n\nh", ["a b", "b c d e f g", "g h"]),
        ("a b c. d e f.", ["a b c", "c d e f."]),
        ("a b c\nd e\n\nf g", ["a b c", "c d e", "f g"]),
        ("a b c d e f g", ["a b c d", "d e f g"]),
        ("a\tb\tc\xa0d\te\tf\tg", ["a b c d", "d e f g", "g"]),
    ],
)
def test_chunk_boundaries(text, passages):
    assert list(Packer(max_words=4, overlap=1).passages(text)) == passages


@given(
    st.lists(st.sampled_from([" ", " ", "\t", "\n", "\n\n", ". "]), max_size=80),
    st.booleans(),
)
def test_chunking_preserves_all_words_in_order(separators, strict):
    text = "".join(f"{i}{separator}" for i, separator in enumerate(separators))
    passages = [p.replace(".", "").split() for p in Packer(6, 2, strict).passages(text)]
    first_seen = dict.fromkeys(int(word) for words in passages for word in words)
    assert list(first_seen) == list(range(len(separators)))
    assert not strict or all(len(words) <= 6 for words in passages)


def test_overlap_must_be_less_than_max_words():
    with pytest.raises(ValueError, match="overlap"):
        Packer(max_words=4, overlap=4)


def test_policy_chunks_are_normalised_and_numbered(spark, odd_dir):
    chunks = {row[0]: row[1:] for row in rows(policies.chunk_policies(spark, odd_dir))}
    expected_text = (
        "Rule 1\nThe CHARGE must match the tariff. Rule 2\nA form\xa0is due."
    )
    assert chunks["rules.txt__chunk_0"] == ("rules.txt", 0, expected_text)
    assert chunks["tabs.txt__chunk_2"][2].split() == [
        f"w{n % 7}" for n in range(310, 400)
    ]
    chunk_counts = Counter(source for source, _, _ in chunks.values())
    single_chunk_docs = dict.fromkeys(["rules.txt", "copy.txt", "marks.txt"], 1)
    assert chunk_counts == {".hidden é.txt": 5, "tabs.txt": 3, **single_chunk_docs}


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def chunks(spark, data_dir):
    return policies.chunk_policies(spark, data_dir).collect()


@pytest.fixture(scope="module")
def written(spark, data_dir):
    return policies.policy_letters(spark, data_dir).collect()


def test_lexical_search_matches_brute_force(spark, data_dir, chunks):
    expected = sorted(
        (row["feature"], reason_type, rank, *match)
        for row in load(data_dir, "reason_catalog").to_pylist()
        for reason_type in ("denial", "approval")
        for rank, match in enumerate(
            brute_force.find_top_k_chunks(row[f"{reason_type}_text"], chunks, 2), 1
        )
    )
    assert rows(policies.retrieve_policies_for_reasons(spark, data_dir)) == expected
    with force_large_table_paths(spark):
        assert rows(policies.retrieve_policies_for_reasons(spark, data_dir)) == expected


def test_letters_quote_top_passage_for_each_reason(spark, data_dir, chunks, written):
    explanations = {
        row.claim_id: row
        for row in explanation.explain_claims(spark, data_dir).collect()
    }
    reason_texts = {row[f"reason_{rank}_text"] for row in written for rank in (1, 2, 3)}
    top_matches = {
        text: brute_force.find_top_k_chunks(text, chunks, 1) for text in reason_texts
    }
    assert sorted(row.claim_id for row in written) == sorted(explanations)
    for row in written:
        expected, letter = explanations[row.claim_id], row.full_explanation
        assert all(
            row[name] == expected[name]
            for name in row.asDict().keys() & expected.asDict()
        )
        assert row.claim_id in letter and row.predicted_status in letter
        assert f"{100 * row.denial_probability + 1e-6:.1f}%" in letter
        for rank in (1, 2, 3):
            reason = row[f"reason_{rank}_text"]
            citation = tuple(
                row[f"policy_{rank}_{field}"]
                for field in ("source", "text", "similarity")
            )
            if row.predicted_status == "APPROVED":
                assert (
                    citation == ("N/A", letters.APPROVED_TEXT, 0)
                    and "Policy" not in letter
                )
                continue
            [match] = top_matches[reason] or [(None, "N/A", letters.NO_MATCH_TEXT, 0)]
            assert citation == match[1:]
            for part in (reason, citation[0], citation[1][:350]):
                letter = letter[letter.index(part) + len(part) :]


def test_letter_summaries(spark, data_dir, written):
    denials = [row for row in written if row.predicted_status == "DENIED"]
    shares = rows(policies.policy_source_share(spark, data_dir))
    assert {source: n for source, n, _ in shares} == Counter(
        r.policy_1_source for r in denials
    )
    assert all(
        pct == pytest.approx(100 * n / len(denials), abs=0.0501) for _, n, pct in shares
    )
    quality = rows(policies.retrieval_quality(spark, data_dir))
    assert [row[:2] for row in quality] == [(rank, len(denials)) for rank in (1, 2, 3)]
    for rank, _, mean_similarity, rating in quality:
        expected = np.mean([row[f"policy_{rank}_similarity"] for row in denials])
        assert mean_similarity == pytest.approx(expected, abs=0.0000501)
        assert rating == ("Good" if expected > 0.5 else "Review")


def test_hashed_embeddings_approximate_bag_of_words_similarity(spark, small_dir):
    index = policies.build_policy_index(spark, small_dir).collect()
    embeddings = np.array([row.embedding for row in index])
    assert embeddings.shape == (policies.chunk_policies(spark, small_dir).count(), 384)
    np.testing.assert_allclose(np.linalg.norm(embeddings, axis=1), 1, atol=1e-5)
    pairs = np.triu_indices(len(index), 1)
    actual = (embeddings @ embeddings.T)[pairs]
    texts = [row.chunk_text for row in index]
    expected = [
        brute_force.word_cosine_similarity(texts[a], texts[b]) for a, b in zip(*pairs)
    ]
    assert (
        np.abs(actual - expected).mean() < 0.05
        and np.corrcoef(actual, expected)[0, 1] > 0.9
    )


def test_hashing_encoder_normalises_text_and_handles_signed_hash_collisions(spark):
    texts = ["A b, b!", "b a B", "§", None, *(f"word0 word{n}" for n in range(1, 30))]
    df = create_local_df(spark, ([text] for text in texts), "text string")
    embeddings = np.array(
        column(HashingEncoder(dimensions=2).embed(df, "text"), "embedding")
    )
    assert (embeddings[0] == embeddings[1]).all() and not embeddings[2:4].any()
    np.testing.assert_allclose(np.linalg.norm(embeddings[4:], axis=1), 1, atol=1e-6)


def test_index_search_scores_by_exact_bag_of_words_similarity(
    spark, odd_dir, workspace
):
    result_df = policies.search_policy_index(spark, odd_dir, workspace)
    assert result_df.where("feature = 'billing_ratio'").isEmpty()
    matches_df = result_df.where(
        "feature = 'cost_diff' AND wording = 'approval'"
    ).orderBy("match_rank")
    assert column(matches_df, "source_doc") == ["copy.txt", "rules.txt"]
    indexed_chunks = workspace.table(policies.VECTOR_INDEX_TABLE).collect()
    expected = brute_force.find_top_k_chunks(
        "The charge matches the tariff.", indexed_chunks, 2
    )
    assert column(matches_df, "similarity") == [match[-1] for match in expected]


def test_index_search_matches_exact_search_on_large_corpus(spark):
    expected_df = policies.retrieve_policies_for_reasons(
        spark, get_scale_dir("sf0.1"), k=1
    )
    result_df = policies.search_policy_index(spark, get_scale_dir("sf0.1"), k=1)
    assert_tables_equal(result_df, expected_df.drop("chunk_text"))


def test_hashed_index_letters_match_lexical_search_letters(
    spark, data_dir, written, workspace
):
    letters_df = policies.letters_from_policy_index(spark, data_dir, workspace)
    assert rows(letters_df) == sorted(map(tuple, written))
    assert "processed_at" in workspace.table(policies.LETTER_TABLE).columns
    for summary_fn in (letters.policy_source_share, letters.retrieval_quality):
        assert_tables_equal(
            workspace.folder(f"reports/letters/{summary_fn.__name__}"),
            summary_fn(letters_df),
        )


def _encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a single varint or length-delimited protobuf field."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


@pytest.fixture
def sentence_model(tmp_path):
    """Build a stub ONNX model with a single lookup that maps each token to a one-hot vector.

    'fee' and 'charge' share an embedding, so the model treats them as synonyms.
    """
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    vocabulary = {"[CLS]": 0, "[UNK]": 1, "charge": 2, "tariff": 3, "fee": 4}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    template = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.post_processor = template
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_protobuf_field(1, name) + _encode_protobuf_field(
            2, _encode_protobuf_field(1, _encode_protobuf_field(1, element_type))
        )

    weights = np.eye(4, 384, dtype=np.float32)[[0, 1, 2, 3, 2]].tobytes()
    embedding_table = (
        _encode_protobuf_field(1, 5)
        + _encode_protobuf_field(1, 384)
        + _encode_protobuf_field(2, 1)
        + _encode_protobuf_field(8, b"table")
        + _encode_protobuf_field(9, weights)
    )
    node_inputs = _encode_protobuf_field(1, b"table") + _encode_protobuf_field(
        1, b"input_ids"
    )
    gather_node = (
        node_inputs
        + _encode_protobuf_field(2, b"out")
        + _encode_protobuf_field(4, b"Gather")
    )
    graph_io = _encode_protobuf_field(
        11, encode_value_info(b"input_ids", 7)
    ) + _encode_protobuf_field(12, encode_value_info(b"out", 1))
    graph = (
        _encode_protobuf_field(1, gather_node)
        + _encode_protobuf_field(2, b"lookup")
        + _encode_protobuf_field(5, embedding_table)
        + graph_io
    )
    model = (
        _encode_protobuf_field(1, 8)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    )
    (tmp_path / "model.onnx").write_bytes(model)
    return str(tmp_path)


def test_sentence_encoder_does_not_truncate_long_texts(spark, sentence_model):
    long_text = "charge " * 7 + "tariff"
    df = create_local_df(spark, [[long_text], ["tariff"], [""], [None]], "text string")
    encoder = SentenceEncoder(sentence_model, max_tokens=4, batch_windows=2)
    embeddings = np.array(column(encoder.embed(df, "text"), "embedding"))[:, :4]
    np.testing.assert_allclose(
        embeddings[0], np.array([3, 0, 7, 1]) / 59**0.5, atol=1e-6
    )
    np.testing.assert_allclose(
        embeddings[1], np.array([1, 0, 0, 1]) / 2**0.5, atol=1e-6
    )
    assert not embeddings[2:].any()


def test_pretrained_job_encodes_passages_and_reasons(spark, odd_dir, sentence_model):
    with pytest.raises(MissingInputError, match="model.onnx"):
        policies.embed_policies_pretrained(spark, odd_dir)
    encoded_df = policies.embed_policies_pretrained(
        spark, odd_dir, model_dir=sentence_model
    )
    assert Counter(column(encoded_df, "kind")) == {"passage": 11, "reason": 24}
    assert {len(embedding) for embedding in column(encoded_df, "embedding")} == {384}


def test_sentence_encoder_retrieves_passage_without_lexical_overlap(
    spark, odd_dir, sentence_model, tmp_path
):
    reason_texts = dict.fromkeys(
        ["denial_text", "approval_text"], ["charge"] * len(FEATURES)
    )
    documents = {
        "file_name": ["a.txt", "b.txt"],
        "policy_text": ["tariff tariff charge", "fee"],
    }
    data_dir = write_tables(
        tmp_path / "data",
        **{name: load(odd_dir, name) for name in ("precheck_claims", "model_trees")},
        reason_catalog=pa.table({"feature": FEATURES, **reason_texts}),
        policy_documents=pa.table(documents),
    )
    encoder = SentenceEncoder(sentence_model)
    letters_df = policies.letters_from_policy_index(spark, data_dir, encoder=encoder)
    denials_df = letters_df.where("predicted_status = 'DENIED'")
    assert rows(
        denials_df.select("policy_1_text", "policy_1_similarity").distinct()
    ) == [("fee", 1)]


def read_vector_tables(spark, data_dir):
    return read_tables(spark, data_dir, "question_vectors", "passage_vectors")


def test_blockwise_search_matches_full_scan(spark, data_dir):
    result_df = vectors.find_nearest_passages(
        *read_vector_tables(spark, data_dir), question_block=5, passage_block=7
    )
    assert_tables_equal(result_df, query(data_dir, policies_sql.NEAREST_PASSAGES))


def test_persisted_index_is_exact_on_small_corpus(spark, data_dir, workspace):
    questions_df, passages_df = read_vector_tables(spark, data_dir)
    CellIndex.build(workspace, "index", passages_df)
    result_df = CellIndex.open(workspace, "index").search(
        questions_df, question_block=50, passage_block=3
    )
    assert_tables_equal(result_df, query(data_dir, policies_sql.NEAREST_PASSAGES))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_search_has_high_recall(spark, scale):
    expected = query(get_scale_dir(scale), policies_sql.NEAREST_PASSAGES).to_pylist()
    second_best = {
        row["question_id"]: row["similarity"]
        for row in expected
        if row["match_rank"] == 2
    }
    actual = policies.nearest_passages_approx(spark, get_scale_dir(scale)).collect()
    assert len(actual) == len(expected)
    assert (
        np.mean([row.similarity >= second_best[row.question_id] for row in actual])
        > 0.95
    )


def test_approximate_search_probes_more_cells_for_large_clusters(
    spark, workspace, tmp_path, monkeypatch
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(3, 384))

    def make_vector_table(id_col, num_rows):
        points = centroids[np.arange(num_rows) % 3] + rng.normal(size=(num_rows, 384))
        columns = [
            range(num_rows),
            ["circular"] * num_rows,
            list(points.astype(np.float32)),
        ]
        return pa.table(columns, [id_col, "source_doc", "embedding"])

    corpus = {"passage_vectors": make_vector_table("passage_id", 15_000)}
    data_dir = write_tables(
        tmp_path / "data",
        question_vectors=make_vector_table("question_id", 60),
        **corpus,
    )
    expected = rows(policies.nearest_passages(spark, data_dir))
    actual = rows(policies.nearest_passages_approx(spark, data_dir, workspace))
    assert len(set(actual) & set(expected)) >= 0.95 * len(expected)

    monkeypatch.setattr(CellIndex, "build", None)
    assert rows(policies.nearest_passages_approx(spark, data_dir, workspace)) == actual
    monkeypatch.undo()
    write_tables(tmp_path / "data", passage_vectors=make_vector_table("passage_id", 1))
    assert policies.nearest_passages_approx(spark, data_dir, workspace).count() == 60


def test_searches_return_no_rows_without_valid_vectors(spark, odd_dir, workspace):
    questions_df, passages_df = read_vector_tables(spark, odd_dir)
    invalid_df = passages_df.where(F.col("passage_id") <= 4)
    assert vectors.find_nearest_passages(questions_df, invalid_df).isEmpty()
    assert vectors.find_nearest_passages(questions_df.limit(0), passages_df).isEmpty()
    assert (
        CellIndex.build(workspace, "index", invalid_df).search(questions_df).isEmpty()
    )
