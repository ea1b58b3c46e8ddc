"""Exact deduplication of a batch of documents, within itself and against immutable snapshots.

A snapshot stores a 64-bit digest per row and a binary fuse filter per bucket of digests. The
filters prefilter a batch's distinct digests. Only filter hits are joined to the snapshot's hash
entries, and only texts that share a digest are fetched and compared byte by byte.

Only identical texts are duplicates, with null treated as empty. The largest id is retained.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm import documents
from claimwright.llm.documents import ROW_KEY
from claimwright.llm.fuse_filter import FuseFilter
from claimwright.operators.execution import (
    materialize,
    get_shuffle_partitions,
    temporary_stages,
)
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import union_all

# Building or probing a filter holds about this many digests in memory.
BUCKET_DIGESTS = 1_000_000


class Snapshot(NamedTuple):
    """An immutable set of documents with their hash entries and one `filter` per `bucket`."""

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def seal(cls, docs: DataFrame, entries: DataFrame | None = None) -> Snapshot:
        """Create a snapshot of `docs` and build its filters, reusing `entries` if provided."""
        entries = build_hash_entries(docs) if entries is None else entries
        min_buckets = math.ceil(entries.count() / BUCKET_DIGESTS)
        num_buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))

        def build_filter(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(bucket["digest"].to_numpy())
            return pa.table(
                {"bucket": [key[0].as_py()], "filter": [fuse_filter.to_bytes()]}
            )

        digests = (
            entries.select("digest")
            .distinct()
            .withColumn("bucket", _bucket(num_buckets))
        )
        filters = digests.groupBy("bucket").applyInArrow(
            build_filter, "bucket long, filter binary"
        )
        return cls(docs, entries, materialize(filters), num_buckets)

    def save(self, folder: str) -> None:
        """Write the entries and filters to a new directory. The documents are not copied."""
        self.entries.write.parquet(f"{folder}/entries")
        self.filters.withColumn("buckets", F.lit(self.buckets)).write.parquet(
            f"{folder}/filters"
        )

    @classmethod
    def load(cls, docs: DataFrame, folder: str) -> Snapshot:
        read_parquet = docs.sparkSession.read.parquet
        filters = read_parquet(f"{folder}/filters")
        num_buckets = filters.agg(F.max("buckets")).first()[0] or 1
        return cls(
            docs,
            read_parquet(f"{folder}/entries"),
            filters.drop("buckets"),
            num_buckets,
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct digests to those that may be present in the snapshot.

        Digests are cogrouped with their bucket's filter, so nothing is broadcast. If there are too
        many per bucket, they are salted and each filter is replicated across several tasks.
        """
        num_salts = max(math.ceil(digests.count() / self.buckets / BUCKET_DIGESTS), 1)

        def probe_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
            values = incoming["digest"].to_numpy()
            is_candidate = np.zeros(len(values), bool)
            for filter_bytes in filters["filter"].to_pylist():
                is_candidate |= FuseFilter.from_bytes(filter_bytes).may_contain(values)
            return pa.table({"digest": values[is_candidate]})

        salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("part")
        incoming = digests.select("digest", _bucket(self.buckets).alias("bucket"), salt)
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = incoming.groupBy("bucket", "part").cogroup(
            filters.groupBy("bucket", "part")
        )
        return cogrouped.applyInArrow(probe_filters, "digest long")


def _bucket(num_buckets: int) -> Column:
    return F.pmod("digest", F.lit(num_buckets))


def _sha256() -> Column:
    return F.unhex(F.sha2(documents.text_bytes(), 256)).alias("sha256")


def build_hash_entries(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `digest` and the `sha256` that identifies its text."""
    return materialize(docs.select("doc_id", documents.text_digest(), _sha256()))


def _find_duplicate_groups(
    docs: DataFrame, entries: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return `sha256`, `keep_id` and `group_size` for each text in the batch that has duplicates."""

    def fetch_texts(source_docs: DataFrame, candidate_entries: DataFrame) -> DataFrame:
        keys = candidate_entries.select(*ROW_KEY).distinct()
        return documents.join_on_keys(
            documents.select_texts_with_digest(source_docs), keys
        )

    digest_counts = materialize(entries.groupBy("digest").count())
    digest_dfs = [digest_counts.where(F.col("count") > 1)]
    text_dfs = []
    for snapshot in snapshots:
        filter_hits = materialize(snapshot.screen(digest_counts))
        matched_entries = materialize(
            enrich(snapshot.entries, filter_hits, "digest", "left_semi")
        )
        digest_dfs.append(matched_entries)
        text_dfs.append(fetch_texts(snapshot.docs, matched_entries))
    candidate_digests = materialize(union_all(digest_dfs).select("digest").distinct())
    text_dfs.append(
        fetch_texts(
            docs,
            enrich(
                entries, candidate_digests, "digest", "left_semi", counts=digest_counts
            ),
        )
    )
    # Group by bytes to rule out hash collisions. Partial aggregation emits hot keys once per task.
    return (
        union_all(text_dfs)
        .groupBy(documents.text_bytes().alias("text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.unhex(F.sha2("text", 256)).alias("sha256"), "keep_id", "group_size")
    )


def _build_dedup_decisions(entries: DataFrame, groups: DataFrame) -> DataFrame:
    counts = groups.withColumnRenamed("group_size", "count")
    keep_id = F.coalesce("keep_id", "doc_id")
    return enrich(entries, groups, "sha256", counts=counts).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "digest",
    )


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Like `find_exact_duplicates` for a batch, but groups also include matching snapshot rows."""
    entries = build_hash_entries(batch)
    with temporary_stages(batch.sparkSession) as persist_result:
        groups = persist_result(_find_duplicate_groups(batch, entries, snapshots))
    return _build_dedup_decisions(entries, groups)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `digest` for each row.

    The upper half of the id range, whose rows take precedence in their groups, becomes a snapshot.
    The remaining rows are deduplicated against it as a batch.

    Null ids rank lowest. Rows with the same id and text each count toward the group size and get
    the same decision. Texts are compared in full, and other columns are ignored.
    """
    entries = build_hash_entries(docs)
    min_id, max_id = entries.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_snapshot = F.coalesce(
        F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2, F.lit(False)
    )
    with temporary_stages(docs.sparkSession) as persist_result:
        snapshot = Snapshot.seal(docs.where(in_snapshot), entries.where(in_snapshot))
        snapshot_groups = _find_duplicate_groups(snapshot.docs, snapshot.entries, [])
        batch_groups = _find_duplicate_groups(
            docs.where(~in_snapshot), entries.where(~in_snapshot), [snapshot]
        )
        # A batch group includes its snapshot rows, so it supersedes the snapshot-only group.
        max_aggs = [F.max(name).alias(name) for name in ("keep_id", "group_size")]
        groups = persist_result(
            snapshot_groups.union(batch_groups).groupBy("sha256").agg(*max_aggs)
        )
    return _build_dedup_decisions(entries, groups)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row with the largest id for each distinct text, with its columns unchanged."""
    return documents.filter_kept_documents(docs, find_exact_duplicates(docs))
