"""Job entry points that run each corpus operator on the tables in a data directory.

`documents` has `doc_id`, `text` and `lang`; `labels` has `doc_id`, `quality` and `toxic`;
`benchmark` has `item_id` and `text`; `pages` has `page_id`, `url` and `html`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.llm import token_files
from claimwright.llm.byte_bpe import ByteBpe, encode_texts
from claimwright.llm.decontamination import find_contamination
from claimwright.llm.documents import is_held_out, repartition_small_input
from claimwright.llm.exact_duplicates import find_exact_duplicates
from claimwright.llm.language import fit_language_identifier, identify_languages
from claimwright.llm.licenses import scan_licenses
from claimwright.llm.near_duplicates import find_near_duplicates
from claimwright.llm.quality import fit_quality, score_quality
from claimwright.llm.toxicity import fit_toxicity, score_toxicity
from claimwright.llm.url_filter import UrlRule, filter_urls, is_junk_page
from claimwright.llm.word_encoder import WordEncoder
from claimwright.session import new_scratch_dir
from claimwright.sources.tables import read_table

__all__ = [
    "document_quality",
    "benchmark_contamination",
    "near_duplicate_classes",
    "document_toxicity",
    "exact_duplicate_groups",
    "byte_bpe_round_trip",
    "document_licenses",
    "packed_token_files",
    "document_languages",
    "url_verdicts",
]

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Path(base_dir, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _held_out_column() -> Column:
    return is_held_out().alias("held_out")


def _list_sha256(values: str) -> Column:
    return F.sha2(F.array_join(F.col(values).cast("array<string>"), ","), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-nearest-neighbours vote over labelled documents."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", _held_out_column(), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_sha256("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to retain."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("digest")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity by how well a dictionary of toxic text compresses it."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out_column(), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to retain."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash the ids and decoded text."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return encode_texts(
        _read_documents(spark, data_dir), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license notice and all licenses detected in it."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("license").isNotNull().alias("has_license"),
        "license",
        "category",
        "dice",
        F.get("matches", 0)["excerpt"].alias("excerpt"),
        F.array_join(F.array_sort(F.array_distinct("matches.license")), ",").alias(
            "all_licenses"
        ),
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_dir: str | None = None,
) -> DataFrame:
    """Write packed token sequences to Arrow files, then read back and checksum each document."""
    output_dir = token_dir or new_scratch_dir(spark, "tokens")
    encoder = WordEncoder(resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_ID
    )
    tokens_df = token_files.read_documents(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using character-level language models."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_identifier(docs))
    return predictions.select(
        "doc_id", _held_out_column(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on explicit rules or its host's junk-page history."""
    pages = read_table(spark, data_dir, "pages")
    url_labels = pages.select("url", is_junk_page().alias("bad"))
    return filter_urls(pages.select("page_id", "url"), url_labels, URL_RULES).drop(
        "url"
    )
