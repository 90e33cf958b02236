"""Incremental exact deduplication against immutable snapshots of earlier batches.

A snapshot buckets its distinct texts by a 64-bit digest and stores one binary fuse filter per
bucket. A new batch is first deduplicated internally. Its digests then probe the filters, which
rule out nearly all new texts at about one byte per stored text. The remaining candidates are
looked up in the buckets and confirmed byte for byte. Only those texts are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import select_document_texts, filter_documents
from skytally.llm.fuse_filter import FuseFilter
from skytally.llm.workers import ship_library
from skytally.operators.joins import lookup_join, salted_lookup, union_all
from skytally.session import shuffle_partitions
from skytally.sources.scratch import materialize, scratch_folder

# Target number of digests a task holds in memory when building or probing a filter.
_DIGESTS_PER_TASK = 1_000_000


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (hex) for each document.

    Among byte-identical texts, the document with the largest id is kept. The upper half of the
    ids is written as a snapshot and the lower half is matched against it, so a later batch never
    supersedes a snapshot's document. Null text is treated as empty, and empty input returns no
    rows. See `select_document_texts` for the handling of invalid ids and extra columns.
    """
    batch = DocumentBatch.of(docs)
    median_id = batch.members.agg(
        F.zeroifnull(F.approx_percentile("doc_id", 0.5))
    ).first()[0]
    upper = batch.where(F.col("doc_id") > median_id)
    lower = batch.where(F.col("doc_id") <= median_id)
    snapshot = DedupSnapshot.seal(upper, scratch_folder(docs.sparkSession).path)

    keep_id = F.coalesce("stored_id", "keep_id")
    incoming_groups = match_batch_to_snapshots(lower, [snapshot]).withColumn(
        "keep_id", keep_id
    )
    by_text = union_all([snapshot.buckets(), incoming_groups]).groupBy(
        "keep_id", "sha256"
    )
    groups = by_text.agg(F.sum("copies").alias("group_size"))
    return salted_lookup(batch.members, groups, ["sha256"], ["doc_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def match_batch_to_snapshots(
    batch: DocumentBatch, snapshots: Sequence[DedupSnapshot]
) -> DataFrame:
    """Return the batch's `groups` with `stored_id`: the largest matching snapshot id, or null."""
    groups = materialize(batch.groups())
    if not snapshots:
        return groups.withColumn("stored_id", F.lit(None).cast("long"))
    matches = union_all(snapshot.find(groups, batch.texts) for snapshot in snapshots)
    stored_ids = matches.groupBy("keep_id").agg(F.max("stored_id").alias("stored_id"))
    return lookup_join(groups, stored_ids, ["keep_id"])


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of documents (`doc_id`, `text`) with their precomputed `sha256` hashes."""

    texts: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBatch:
        texts = select_document_texts(docs)
        sha256 = F.unhex(F.sha2("text", 256)).alias("sha256")
        return cls(texts, materialize(texts.select("doc_id", sha256)))

    def where(self, id_predicate: Column) -> DocumentBatch:
        return DocumentBatch(
            self.texts.where(id_predicate), self.members.where(id_predicate)
        )

    def groups(self) -> DataFrame:
        """Return `sha256`, `keep_id` (largest id), `copies` and `digest` per distinct text."""
        groups = self.members.groupBy("sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
        )
        return groups.withColumn("digest", _digest())


@dataclass(frozen=True)
class DedupSnapshot:
    """The buckets and filters stored at `path`, along with their source documents."""

    path: str
    texts: DataFrame

    @classmethod
    def seal(cls, batch: DocumentBatch, path: str) -> DedupSnapshot:
        """Write a batch's buckets and filters to a new directory as an immutable snapshot."""
        spark = batch.texts.sparkSession
        ship_library(spark)
        n_buckets = _get_partition_count(batch.members)
        bucketed = batch.groups().withColumn(
            "bucket", F.pmod("digest", F.lit(n_buckets))
        )
        bucketed.repartition("bucket").sortWithinPartitions("bucket").write.parquet(
            f"{path}/buckets"
        )
        snapshot = cls(path, batch.texts)
        buckets = snapshot.buckets().select("bucket", "digest").groupBy("bucket")
        filters = buckets.applyInArrow(_build_filter, "bucket long, fuse binary")
        filters.withColumn("n_buckets", F.lit(n_buckets)).write.parquet(
            f"{path}/filters"
        )
        return snapshot

    def buckets(self) -> DataFrame:
        return self.texts.sparkSession.read.parquet(f"{self.path}/buckets")

    def find(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return `keep_id` and `stored_id` for groups whose text exists in the snapshot."""
        stored = self.buckets().select("digest", F.col("keep_id").alias("stored_id"))
        candidates = materialize(self.positives(groups).join(stored, "digest"))

        def fetch_texts(source: DataFrame, id_col: str, text_col: str) -> DataFrame:
            doc_ids = candidates.select(F.col(id_col).alias("doc_id"))
            return filter_documents(select_document_texts(source), doc_ids).toDF(
                id_col, text_col
            )

        text_pairs = candidates.join(fetch_texts(texts, "keep_id", "text"), "keep_id")
        text_pairs = text_pairs.join(
            fetch_texts(self.texts, "stored_id", "stored_text"), "stored_id"
        )
        same_bytes = F.col("text").cast("binary") == F.col("stored_text").cast("binary")
        return text_pairs.where(same_bytes).select("keep_id", "stored_id")

    def positives(self, groups: DataFrame) -> DataFrame:
        """Return `digest` and `keep_id` for groups that pass their bucket's filter.

        Digests are cogrouped with the filters, so nothing is broadcast. If the batch is larger
        than the snapshot, the digests are salted and each filter is replicated once per salt.
        """
        spark = groups.sparkSession
        ship_library(spark)
        filters = spark.read.parquet(f"{self.path}/filters")
        n_buckets = filters.agg(F.max("n_buckets")).first()[0] or 1
        n_salts = math.ceil(_get_partition_count(groups) / n_buckets)
        bucket = F.pmod("digest", F.lit(n_buckets)).alias("bucket")
        salt = F.pmod(F.hash("keep_id"), F.lit(n_salts)).alias("share")
        probes = groups.select("digest", "keep_id", bucket, salt).groupBy(
            "bucket", "share"
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        salted_filters = filters.withColumn("share", all_salts).groupBy(
            "bucket", "share"
        )
        return probes.cogroup(salted_filters).applyInArrow(
            _probe_filter, "digest long, keep_id long"
        )


def _digest() -> Column:
    return F.xxhash64("sha256")


def _get_partition_count(df: DataFrame) -> int:
    return max(
        shuffle_partitions(df.sparkSession), math.ceil(df.count() / _DIGESTS_PER_TASK)
    )


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(bucket["digest"].to_numpy())
    return pa.table({"bucket": bucket["bucket"][:1], "fuse": [fuse_filter.to_bytes()]})


def _probe_filter(asking: pa.Table, filters: pa.Table) -> pa.Table:
    asking = asking.select(["digest", "keep_id"])
    if not len(filters):
        return asking.slice(0, 0)
    fuse_filter = FuseFilter.from_bytes(filters["fuse"][0].as_py())
    return asking.filter(fuse_filter.might_contain(asking["digest"].to_numpy()))
