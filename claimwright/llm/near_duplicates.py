"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Documents with the same bag of shingles are collapsed into one node.
2. LSH banding of BagMinHash signatures assigns similar nodes to shared buckets.
3. Each bucket member is verified against the bucket's pivot (its most central member) only, and the
   resulting edges form connected components. This resolves a group of near duplicates with about
   one comparison per member.
4. Where a bucket still spans several components, an exact prefix filter finds the edges between
   them. It starts with a few candidates per bag and raises the limit each iteration until all are
   covered. Merged components are not compared again, so two large groups with many edges between
   them cost a few comparisons per member. Bucket sizes are not capped.

Every edge is verified on the full bags. A pair is missed only if it shares no band, which with the
default settings has a probability of three in a million at the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm import documents
from claimwright.llm.arrays import build_binary_array, build_list_array
from claimwright.llm.bag_minhash import ShingleBags, compute_band_keys
from claimwright.llm.components import connected_components
from claimwright.llm.documents import ROW_KEY
from claimwright.operators.execution import materialize, temporary_stages
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import alias_columns

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
TOLERANCE = 1e-6
# Initial candidates per bag and token in the prefix filter, and the growth factor per iteration.
FIRST_PARTNERS, PARTNER_GROWTH = 8, 32
SKETCH = "fingerprint binary, size int, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and the other settings positive"
            )

    def sketches(self, texts: pa.Array) -> list:
        """Compute the fields of the `SKETCH` schema for each text."""
        bags = ShingleBags.of(texts, self.shingle_words)
        row_offsets = np.arange(len(texts) + 1)
        band_keys = compute_band_keys(
            bags.signatures(self.bands * self.band_size), self.bands
        )
        fingerprints = build_binary_array(
            bags.fingerprints().tobytes(), 16 * row_offsets
        )
        return [
            fingerprints,
            bags.sizes,
            build_list_array(band_keys.ravel(), self.bands * row_offsets),
        ]

    def tokens(self, texts: pa.Array) -> list:
        bags = ShingleBags.of(texts, self.shingle_words)
        return [build_list_array(bags.tokens(), bags.bounds)]


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `group_size`, `kept` and the text `digest` for each input row.

    A cluster holds all transitively connected near duplicates. The document with the smallest id
    (nulls last) provides its `class_id` and is kept. Rows with identical id and text each count
    towards `group_size` and get the same `kept` value. A text too short for a shingle matches only
    texts with the same words, and a text without words matches only identical texts, with null
    treated as empty. Other columns are ignored.
    """
    with temporary_stages(docs.sparkSession) as keep_result:
        texts = documents.select_texts_with_digest(docs)
        sketch = documents.map_text_batches(config.sketches, SKETCH)
        sketches = materialize(documents.with_struct_fields(texts, sketch).drop("text"))
        min_row_key = F.min(
            F.struct(F.col("doc_id").isNull().alias("has_no_id"), *ROW_KEY)
        )
        sketch_aggs = {name: F.first(name) for name in ("size", "buckets")}
        bags = sketches.groupBy("fingerprint").agg(
            *alias_columns(first=min_row_key, count=F.count("*"), **sketch_aggs)
        )
        bags = materialize(bags.withColumn("node", F.monotonically_increasing_id()))

        clusters = _build_duplicate_clusters(
            bags, _find_components(texts, bags, config)
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        is_canonical &= F.col("digest") == F.col("first.digest")
        return keep_result(
            enrich(sketches, clusters, "fingerprint", counts=clusters).select(
                "doc_id",
                F.coalesce("first.doc_id", "doc_id").alias("class_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (F.col("first").isNull() | is_canonical).alias("kept"),
                "digest",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with its columns unchanged."""
    return documents.filter_kept_documents(docs, find_near_duplicates(docs, config))


def _find_components(
    texts: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = _get_bucket_members(bags)
    threshold = config.threshold
    candidates = bags.join(members.select("node").distinct(), "node", "left_semi")
    candidates = documents.join_on_keys(
        texts, candidates.select("first.doc_id", "first.digest", "node")
    )
    tokens_struct = documents.map_text_batches(config.tokens, "tokens array<long>")
    tokens = materialize(
        documents.with_struct_fields(candidates, tokens_struct).select("node", "tokens")
    )

    size_cols = ("size", "pivot.size")
    non_pivots = members.where(F.col("node") != F.col("pivot.node"))
    pairs = non_pivots.where(
        F.least(*size_cols) + TOLERANCE >= threshold * F.greatest(*size_cols)
    )
    pairs = materialize(
        pairs.select("node", F.col("pivot.node").alias("other")).distinct()
    )
    components = connected_components(_verified(pairs, tokens, threshold))

    unresolved = materialize(_find_unresolved_nodes(non_pivots, components))
    if unresolved.isEmpty():
        return components
    prefixes = _build_prefix_tokens(
        unresolved.hint("shuffle_hash").join(tokens, "node"), threshold
    )
    return _merge_components_by_prefix(components, prefixes, tokens, threshold)


def _merge_components_by_prefix(
    components: DataFrame, prefixes: DataFrame, tokens: DataFrame, threshold: float
) -> DataFrame:
    """Merge components joined by an edge, raising the candidate limit until all are checked."""
    candidate_limit = FIRST_PARTNERS
    while True:
        candidate_tokens = _filter_candidate_tokens(prefixes, threshold)
        max_candidates, total_candidates = candidate_tokens.agg(
            F.max("outsiders"), F.sum("outsiders")
        ).first()
        if not max_candidates:
            return components
        # If all remaining candidates fit in this iteration's budget, check them all and finish.
        if total_candidates <= candidate_limit * prefixes.count():
            candidate_limit = max_candidates
        pairs = materialize(
            _generate_candidate_pairs(candidate_tokens, threshold, candidate_limit)
        )
        paired_nodes = pairs.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        bags = documents.join_on_keys(tokens, paired_nodes, ["node"])
        edges = materialize(_verified(pairs, materialize(bags), threshold))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        if max_candidates <= candidate_limit:
            return components
        prefixes = candidate_tokens.select("node", "size", "token", "slack")
        prefixes = materialize(_with_component(prefixes, components))
        candidate_limit *= PARTNER_GROWTH


def _get_bucket_members(bags: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, with each bucket's `count` and `pivot`.

    The pivot is the member with the largest sum of bucket sizes. In a group of near duplicates
    this is the least edited one, so most buckets pick the same pivot.
    """
    entries = bags.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_counts = materialize(
        entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    members = enrich(
        entries, bucket_counts, "bucket", "inner", counts=bucket_counts, salt_by="node"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(members.withColumn("company", centrality))
    most_central = F.max(F.struct("company", "node", "size"))
    pivots = members.groupBy("bucket").agg(most_central.alias("pivot"))
    return materialize(
        enrich(members, pivots, "bucket", counts=bucket_counts, salt_by="node")
    )


def _verified(pairs: DataFrame, tokens: DataFrame, threshold: float) -> DataFrame:
    """Return the (`node`, `other`) pairs whose multiset overlap meets the threshold."""
    # Build the hash join on the narrow pairs to avoid sorting the wide token arrays.
    joined = pairs.hint("shuffle_hash")
    for join_key, salt_col in (("node", "other"), ("other", "node")):
        bags = tokens.toDF(join_key, f"{join_key}_tokens")
        counts = pairs.withColumn("count", F.lit(1))
        joined = enrich(
            joined, bags, join_key, "inner", counts=counts, salt_by=salt_col
        )
    overlap = F.size(F.array_intersect("node_tokens", "other_tokens"))
    total_size = F.size("node_tokens").cast("long") + F.size("other_tokens")
    is_match = overlap + TOLERANCE >= _min_overlap_fraction(threshold) * total_size
    return joined.where(is_match).select("node", "other")


def _min_overlap_fraction(threshold: float) -> float:
    """Return the overlap two bags need to match, as a fraction of their combined size."""
    return threshold / (1 + threshold)


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(non_pivots: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` and `component` sharing a bucket with an unchecked node of another."""
    members = non_pivots.where(F.col("count") > 2).select("bucket", "node")
    members = materialize(_with_component(members, components))
    mixed_buckets = materialize(_find_cross_component_keys(members, "bucket"))
    unresolved = enrich(
        members,
        mixed_buckets,
        "bucket",
        "left_semi",
        counts=mixed_buckets,
        salt_by="node",
    )
    return unresolved.select("node", "component").distinct()


def _find_cross_component_keys(entries: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component, with their row `count`."""
    spans_components = F.min("component") < F.max("component")
    key_counts = entries.groupBy(key).agg(
        *alias_columns(count=F.count("*"), spans=spans_components)
    )
    return key_counts.where("spans").drop("spans")


def _build_prefix_tokens(bags: DataFrame, threshold: float) -> DataFrame:
    """Return each bag's prefix tokens. Any near duplicate in another component must share one.

    Only tokens that span components can contribute to such an overlap. With these sorted by
    ascending frequency, a pair's overlap is bounded by the suffix starting at its first shared
    token (Xiao et al., 2008). `slack` is the suffix length minus the bag's own part of the required
    overlap, and must cover the other bag's part. Boilerplate sorts last, so it does not generate
    candidate pairs by itself.
    """
    sized_bags = bags.withColumn("size", F.size("tokens"))
    entries = sized_bags.select(
        "node", "component", "size", F.explode("tokens").alias("token")
    )
    shared_tokens = materialize(_find_cross_component_keys(entries, "token"))
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "token")
    )
    return materialize(
        enrich(
            entries,
            shared_tokens,
            "token",
            "inner",
            counts=shared_tokens,
            salt_by="node",
        )
        .withColumn("rest", suffix_length)
        .where(F.col("rest") + TOLERANCE >= threshold * F.col("size"))
        .withColumn(
            "slack", F.col("rest") - _min_overlap_fraction(threshold) * F.col("size")
        )
        .drop("count", "rest")
    )


def _can_reach_threshold(size: str, slack: str, threshold: float) -> Column:
    """Check that a bag and a candidate with this `size` and `slack` can reach the needed overlap."""
    min_fraction = _min_overlap_fraction(threshold)
    has_enough_slack = F.col("slack") + TOLERANCE >= min_fraction * F.col(size)
    return has_enough_slack & (F.col(slack) + TOLERANCE >= min_fraction * F.col("size"))


def _filter_candidate_tokens(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Keep the prefix tokens that could still connect two components.

    Adds each token's `largest` component and its number of bags in other components (`outsiders`).
    """
    bound_aggs = alias_columns(least_size=F.min("size"), most_slack=F.max("slack"))
    component_stats = prefixes.groupBy("token", "component").agg(
        *alias_columns(count=F.count("*"), size=F.min("size"), slack=F.max("slack"))
    )
    largest_component = F.max(F.struct("count", "component"))["component"]
    count_outside_largest = F.sum("count") - F.max("count")
    token_stats = component_stats.groupBy("token").agg(
        *bound_aggs,
        *alias_columns(
            count=F.sum("count"),
            largest=largest_component,
            outsiders=count_outside_largest,
        ),
    )
    token_stats = materialize(token_stats.where(F.col("outsiders") > 0))
    candidate_tokens = enrich(
        prefixes, token_stats, "token", "inner", counts=token_stats, salt_by="node"
    )
    candidate_tokens = candidate_tokens.where(
        _can_reach_threshold("least_size", "most_slack", threshold)
    )
    return materialize(candidate_tokens.drop("count", "least_size", "most_slack"))


def _generate_candidate_pairs(
    candidate_tokens: DataFrame, threshold: float, candidate_limit: int
) -> DataFrame:
    """Generate cross-component pairs that share a token and a hash block (`cell`).

    Blocks are sized for about `candidate_limit` bags outside the token's largest component. A token
    within that limit has a single block, so all of its candidate pairs are generated.
    """
    # Power-of-two block counts give a bag the same candidates across most of its tokens.
    log2_blocks = F.greatest(
        F.ceil(F.log2(F.col("outsiders") / candidate_limit)), F.lit(0)
    )
    blocked = candidate_tokens.withColumn(
        "cell", F.pmod(F.hash("node"), F.pow(2, log2_blocks).cast("long"))
    )
    # Every cross-component pair has a bag outside the token's largest component, so excluding that
    # component from one side of the join avoids pairing it with itself.
    outside_largest = blocked.where(F.col("component") != F.col("largest")).selectExpr(
        "token",
        "cell",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "slack AS other_slack",
    )
    return (
        enrich(blocked, outside_largest, ["token", "cell"], "inner", salt_by="node")
        .where(F.col("component") != F.col("other_component"))
        .where(_can_reach_threshold("other_size", "other_slack", threshold))
        .select(
            *alias_columns(
                node=F.greatest("node", "other"), other=F.least("node", "other")
            )
        )
        .distinct()
    )


def _build_duplicate_clusters(bags: DataFrame, components: DataFrame) -> DataFrame:
    """Return each bag with duplicates, its `count`, and its cluster's `first` and `group_size`."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    members = (
        bags.join(components.union(roots), "node", "left")
        .where(F.col("component").isNotNull() | (F.col("count") > 1))
        .select(
            "fingerprint",
            "first",
            "count",
            F.coalesce("component", "node").alias("component"),
        )
    )
    members = materialize(members)
    cluster_aggs = alias_columns(first=F.min("first"), group_size=F.sum("count"))
    clusters = members.groupBy("component").agg(*cluster_aggs)
    return materialize(
        enrich(members.drop("first"), clusters, "component", salt_by="fingerprint")
    )
