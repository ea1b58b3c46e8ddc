"""Jobs that index and search policy documents and cite their passages in decision letters."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.ml import reasons
from claimwright.ml.reasons import ReasonTemplates
from claimwright.ml.scoring import denied_only
from claimwright.operators.execution import (
    run_concurrently,
    releases_stages,
    repartition_if_small,
)
from claimwright.operators.lineage import PROCESSED_AT_COLUMN, add_processed_at
from claimwright.operators.ranking import top_k
from claimwright.operators.shaping import alias_columns, union_with_label
from claimwright.plans.explanation import explained_denials, read_wording
from claimwright.plans.serving import model_and_claims
from claimwright.retrieval import encoded, letters, lexical, vectors
from claimwright.retrieval.cells import CellIndex
from claimwright.retrieval.chunking import chunk_documents
from claimwright.retrieval.encoders import Encoder, HashingEncoder, SentenceEncoder
from claimwright.schemas import PRODUCTION_RUN_ID, PRECHECK_TABLE, REASON_TABLE
from claimwright.sources.documents import (
    resolve_policy_dir,
    read_documents,
    read_policies,
)
from claimwright.sources.tables import read_table, read_tables
from claimwright.sources.workspace import Workspace

__all__ = [
    "chunk_policies",
    "retrieve_policies_for_reasons",
    "policy_letters",
    "policy_source_share",
    "retrieval_quality",
    "build_policy_index",
    "search_policy_index",
    "letters_from_policy_index",
    "embed_policies_pretrained",
    "nearest_passages",
    "nearest_passages_approx",
]

log = logging.getLogger(__name__)

WORD_INDEX_TABLE = "policy_word_index"
VECTOR_INDEX_TABLE = "policy_vector_index"
LETTER_TABLE = "claim_letters"
PASSAGE_INDEX_FOLDER = "passage_index"
SAMPLE_LETTERS = 3


def chunk_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the policy files into passages of about 180 words, keeping each rule intact."""
    return chunk_documents(read_documents(spark, resolve_policy_dir(spark, data_dir)))


def _passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_documents(read_policies(spark, data_dir))


def write_lexical_index(workspace: Workspace, data_dir: str) -> DataFrame:
    """Rebuild the lexical index table used to match reason sentences to policy passages."""
    index = lexical.build_lexical_index(_passages(workspace.spark, data_dir))
    return workspace.save_table(WORD_INDEX_TABLE, index)


def _write_index(
    workspace: Workspace, data_dir: str, encoder: Encoder | None
) -> DataFrame:
    if encoder is None:
        return write_lexical_index(workspace, data_dir)
    return build_policy_index(workspace.spark, data_dir, workspace, encoder)


def write_denial_letters(
    workspace: Workspace,
    explanations: DataFrame,
    templates: ReasonTemplates,
    index: DataFrame,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Overwrite the letter table and report the letters for the highest-confidence denials."""
    with_policies_df = letters.attach_policies(
        explanations, letters.retrieve_best_policies(templates, index, encoder)
    )
    saved_df = workspace.save_table(
        LETTER_TABLE, add_processed_at(letters.render_letters(with_policies_df))
    )
    denials_df = denied_only(saved_df).select(
        "claim_id", "denial_probability", "full_explanation"
    )
    top_denials_df = top_k(
        denials_df, [F.desc("denial_probability"), "claim_id"], SAMPLE_LETTERS
    )
    write_report = partial(workspace.report, "surest_denial_letters", top_denials_df)
    log.info(
        "%s: %d rows",
        LETTER_TABLE,
        run_concurrently(workspace.spark, [saved_df.count, write_report])[0],
    )
    return saved_df.drop(PROCESSED_AT_COLUMN)


def _load_reason_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the reason catalog into rows of `feature`, `wording` and `query`."""
    return (
        read_table(spark, data_dir, REASON_TABLE)
        .withColumnsRenamed({"denial_text": "denial", "approval_text": "approval"})
        .unpivot("feature", ["denial", "approval"], "wording", "query")
    )


def retrieve_policies_for_reasons(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, k: int = 2
) -> DataFrame:
    """Retrieve the top `k` passages for each reason catalog sentence by lexical similarity."""
    queries_df = _load_reason_queries(spark, data_dir)
    index = write_lexical_index(workspace or Workspace(spark), data_dir)
    return queries_df.join(lexical.search(queries_df, index, k), "query").drop("query")


@releases_stages
def policy_letters(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    source: str = PRECHECK_TABLE,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write a letter for every claim in `source`. Denial letters cite a policy for each reason.

    Passages are matched by term frequency, or by embedding similarity if `encoder` is given.
    """
    workspace = workspace or Workspace(spark)
    index, templates, (model, claims) = run_concurrently(
        spark,
        [
            partial(_write_index, workspace, data_dir, encoder),
            partial(read_wording, spark, data_dir),
            partial(model_and_claims, spark, data_dir, workspace, run_id, source),
        ],
    )
    attributions_df = reasons.score_with_attributions(
        model, repartition_if_small(claims, "claim_id")
    )
    return write_denial_letters(
        workspace,
        reasons.build_explanations(attributions_df, templates),
        templates,
        index,
        encoder,
    )


def _get_denials_with_policies(
    workspace: Workspace, data_dir: str, run_id: str, encoder: Encoder | None
) -> DataFrame:
    spark = workspace.spark
    templates = read_wording(spark, data_dir)
    denials_df, index = run_concurrently(
        spark,
        [
            partial(explained_denials, spark, data_dir, workspace, run_id, templates),
            partial(_write_index, workspace, data_dir, encoder),
        ],
    )
    return letters.attach_policies(
        denials_df, letters.retrieve_best_policies(templates, index, encoder)
    )


def policy_source_share(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Compute each policy document's share of the citations for primary denial reasons."""
    denials_df = _get_denials_with_policies(
        workspace or Workspace(spark), data_dir, run_id, encoder
    )
    return letters.policy_source_share(denials_df)


def retrieval_quality(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Measure the similarity between denial reasons and the passages cited for them."""
    denials_df = _get_denials_with_policies(
        workspace or Workspace(spark), data_dir, run_id, encoder
    )
    return letters.retrieval_quality(denials_df)


def build_policy_index(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Write every policy passage with its embedding. The default encoder needs no model weights."""
    index = encoder.embed(_passages(spark, data_dir).drop("chunk_index"), "chunk_text")
    saved_df = (workspace or Workspace(spark)).save_table(VECTOR_INDEX_TABLE, index)
    log.info("%s: %d passages", VECTOR_INDEX_TABLE, saved_df.count())
    return saved_df


def search_policy_index(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    encoder: Encoder = HashingEncoder(),
    k: int = 2,
) -> DataFrame:
    """Retrieve the top `k` passages for each reason sentence from the vector index."""
    index = build_policy_index(spark, data_dir, workspace, encoder)
    queries_df = _load_reason_queries(spark, data_dir)
    matches_df = encoded.search(queries_df, index, encoder, k)
    return queries_df.join(matches_df, "query").drop("query", "chunk_text")


@releases_stages
def letters_from_policy_index(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    source: str = PRECHECK_TABLE,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Write a letter for every claim, retrieving passages from the vector index with `encoder`.

    Reports on the cited documents and retrieval quality are written to `reports/letters`.
    """
    workspace = workspace or Workspace(spark)
    letters_df = policy_letters(spark, data_dir, workspace, run_id, source, encoder)
    workspace.reports(
        "letters",
        policy_source_share=letters.policy_source_share(letters_df),
        retrieval_quality=letters.retrieval_quality(letters_df),
    )
    return letters_df


def embed_policies_pretrained(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Embed all passages and reason sentences with a pretrained model and save the vectors.

    The model is loaded from `model_dir`, which defaults to `sentence_model/` under `data_dir`.
    """
    passages_df = _passages(spark, data_dir).select(
        *alias_columns(
            text_id=F.col("chunk_id"),
            source_doc=F.col("source_doc"),
            text=F.col("chunk_text"),
        )
    )
    reasons_df = _load_reason_queries(spark, data_dir).select(
        *alias_columns(
            text_id=F.concat_ws(":", "feature", "wording"), text=F.col("query")
        )
    )
    encoder = SentenceEncoder(model_dir or f"{data_dir}/sentence_model")
    texts_df = repartition_if_small(
        union_with_label({"passage": passages_df, "reason": reasons_df}, "kind"),
        "text_id",
    )
    workspace = workspace or Workspace(spark)
    return workspace.save_table("sentence_vectors", encoder.embed(texts_df, "text"))


def nearest_passages(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Find the `k` nearest passages for each question embedding by brute-force search."""
    return vectors.find_nearest_passages(
        *read_tables(spark, data_dir, "question_vectors", "passage_vectors"), k
    )


def nearest_passages_approx(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, k: int = 2
) -> DataFrame:
    """Find each question's approximate nearest passages by probing the closest index cells.

    The index is persisted in the workspace and rebuilt only when the passages change.
    """
    questions_df, passages_df = read_tables(
        spark, data_dir, "question_vectors", "passage_vectors"
    )
    index = CellIndex.open_or_build(
        workspace or Workspace(spark), PASSAGE_INDEX_FOLDER, passages_df
    )
    return index.search(questions_df, k)
