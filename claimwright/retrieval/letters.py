"""Decision letters that pair each denial reason with its supporting policy passage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import round_half_up
from claimwright.ml.reasons import REASON_RANKS, ReasonTemplates
from claimwright.ml.scoring import DENIED_STATUS, denied_only
from claimwright.operators.execution import materialize
from claimwright.operators.joins import enrich
from claimwright.operators.profiling import value_counts
from claimwright.operators.shaping import (
    aggregate_to_rows,
    alias_columns,
    create_local_df,
)
from claimwright.retrieval import encoded, lexical
from claimwright.retrieval.encoders import Encoder

# Placeholder values for the policy columns when no passage is attached.
NO_SOURCE = "N/A"
NO_MATCH_TEXT = "No matching policy found."
APPROVED_TEXT = "N/A — Claim meets all adjudication standards."

MAX_EXCERPT_CHARS = 350
GOOD_MATCH_THRESHOLD = 0.5


def retrieve_best_policies(
    templates: ReasonTemplates, index: DataFrame, encoder: Encoder | None = None
) -> DataFrame:
    """Return the best passage for each of the 24 reason templates, independent of claim volume.

    The index must contain word counts or, if `encoder` is given, that encoder's embeddings.
    """
    rows = ([text] for text in [*templates.denial, *templates.approval])
    queries = create_local_df(index.sparkSession, rows, "query string")
    if encoder is None:
        return materialize(lexical.search(queries, index, k=1))
    return materialize(encoded.search(queries, index, encoder, k=1))


def attach_policies(explanations: DataFrame, policies: DataFrame) -> DataFrame:
    """Add each reason's policy text, source and similarity. Expects one passage per `query`."""
    is_denied = F.col("predicted_status") == DENIED_STATUS
    cites_policy = is_denied & F.col("source_doc").isNotNull()
    fallback_text = F.when(is_denied, NO_MATCH_TEXT).otherwise(APPROVED_TEXT)
    policies = policies.select("query", "chunk_text", "source_doc", "similarity")
    output_columns = ["claim_id", "predicted_status", "denial_probability"]
    for rank in REASON_RANKS:
        reason_column = f"reason_{rank}_text"
        policy_columns = {
            f"policy_{rank}_text": F.when(cites_policy, F.col("chunk_text")).otherwise(
                fallback_text
            ),
            f"policy_{rank}_source": F.when(
                cites_policy, F.col("source_doc")
            ).otherwise(NO_SOURCE),
            f"policy_{rank}_similarity": F.when(
                cites_policy, F.col("similarity")
            ).otherwise(0.0),
        }
        joined = enrich(explanations, policies, {reason_column: "query"})
        explanations = joined.withColumns(policy_columns).drop(*policies.columns)
        output_columns += [reason_column, *policy_columns]
    return explanations.select(*output_columns)


def render_letters(explanations: DataFrame) -> DataFrame:
    """Add `full_explanation`, the letter text shown to the claim submitter."""
    per_mille = F.floor((F.rint(F.col("denial_probability") * 10_000) + 5) / 10)
    heading = F.concat(
        F.lit("Claim "),
        F.coalesce("claim_id", F.lit("without an id")),
        F.lit(": "),
        "predicted_status",
        F.lit(", with a denial probability of "),
        (per_mille / 10).cast("string"),
        F.lit("%."),
    )
    reason_sections = (
        F.concat(
            F.lit(f"Reason {rank}: "),
            f"reason_{rank}_text",
            F.lit("\nPolicy ("),
            f"policy_{rank}_source",
            F.lit('): "'),
            F.substring(f"policy_{rank}_text", 1, MAX_EXCERPT_CHARS),
            F.when(
                F.length(f"policy_{rank}_text") > MAX_EXCERPT_CHARS, '..."'
            ).otherwise('"'),
        )
        for rank in REASON_RANKS
    )
    body = F.when(
        F.col("predicted_status") == DENIED_STATUS,
        F.concat_ws("\n\n", *reason_sections),
    )
    body = body.otherwise("The check found no grounds for a denial.")
    return explanations.withColumn(
        "full_explanation", F.concat_ws("\n\n", heading, body)
    )


def policy_source_share(letters: DataFrame) -> DataFrame:
    """Return the count and share of denials by the document cited for their top reason."""
    sources = denied_only(letters).select(F.col("policy_1_source").alias("source_doc"))
    return value_counts(sources, ["source_doc"], name="claim_count", share="pct")


def retrieval_quality(
    letters: DataFrame, threshold: float = GOOD_MATCH_THRESHOLD
) -> DataFrame:
    """Return the mean similarity of the passages attached to denials, per reason rank."""

    def build_metrics(rank: int) -> list:
        # Similarities have 4 decimals. Sum them as whole numbers to avoid floating-point error.
        scaled_sum = F.sum(F.rint(F.col(f"policy_{rank}_similarity") * 10_000))
        mean = F.try_divide(scaled_sum, F.count("*") * 10_000.0)
        return alias_columns(
            reason_slot=F.lit(rank),
            denied_claims=F.count("*"),
            avg_similarity=round_half_up(mean, 4),
            verdict=F.when(mean > threshold, "Good").otherwise("Review"),
        )

    return aggregate_to_rows(denied_only(letters), map(build_metrics, REASON_RANKS))
