"""Corpus preparation pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, whatever their names, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.byte_bpe import ByteBpe, encode_texts
from claimwright.llm.decontamination import remove_contamination
from claimwright.llm.documents import repartition_small_input, text_bytes
from claimwright.llm.exact_duplicates import drop_exact_duplicates
from claimwright.llm.jobs import BYTE_BPE_FILE, resolve_tokenizer_path
from claimwright.llm.near_duplicates import drop_near_duplicates
from claimwright.llm.toxicity import drop_toxic, fit_toxicity
from claimwright.operators.execution import materialize, temporary_stages
from claimwright.sources.tables import read_table, read_tables


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Documents with no words are kept.
    """
    training_docs, labels = read_tables(spark, sf_dir, "documents", "labels")
    return drop_toxic(
        repartition_small_input(docs),
        fit_toxicity(repartition_small_input(training_docs), labels),
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null IDs sort last."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that contain nothing else.

    `n_chars` is recomputed for modified documents. All other rows are unchanged.
    """
    return remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), length="n_chars"
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `ids`, `n_tokens` and `round_trip_ok`.

    `round_trip_ok` is true if the IDs decode to the original text. Null text yields no tokens.
    """
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    return encode_texts(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_bytes()).alias("round_trip_ok"),
    )


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Intermediate outputs are deleted once the token IDs have been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with temporary_stages(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(encode(spark, docs, sf_dir))
