"""Near-duplicate detection by exact Jaccard similarity of word shingles, with adaptive prefixes.

Sort the shingles of all sets in one global order. If two sets must share `overlap` shingles, their
first k common shingles lie within the first `size - overlap + k` of each. Extending a prefix by
k - 1 therefore lets us require k matches, leaving fewer pairs to verify (Wang, Li and Feng, 2012).

1. Prefilter. Long prefixes in hash order must have many matches anywhere in the corpus. This prunes
   most documents with one aggregation over a quarter of the shingles, without generating pairs.
2. Index. The remaining sets are deduplicated. Shingles are sorted by exact frequency, and each
   set uses the prefix length with the lowest estimated cost.
3. Join. A match counts if it passes the size, position and bitmap filters (Sandes, Teodoro and
   Melo, 2020). Pairs with enough matches are verified against their full sets.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm.corpus import select_document_texts, filter_documents
from skytally.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from skytally.llm.words import hash_strings, ngram_hashes, split_words
from skytally.llm.workers import map_texts
from skytally.operators.graph import connected_components
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.sources.scratch import materialize

# The prefilter extends each prefix by one shingle for every this many shingles in the set.
_PREFILTER_STEP = 10
# Maximum number of matches an indexed prefix can require.
_MAX_MATCHES = 8
# Cost of verifying one shingle of a pair, relative to joining one prefix entry.
_VERIFY_COST = 0.1
# Each shingle flips one bit, so bitmap Hamming distance is at most the sets' symmetric difference.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and minimum Jaccard similarity (`threshold`) for a pair.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than
    `shingle_words` forms one shingle. A text with no words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidArgumentError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of each size and any similar set."""
        numerator, denominator = self._ratio
        return -(-sizes * numerator // denominator)

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap two sets of the given sizes need to reach the threshold."""
        numerator, denominator = self._ratio
        return F.ceil((size + other_size) * numerator / (numerator + denominator))


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id) per document.

    To avoid generating all pairs within a cluster of near duplicates, each set is first compared
    with the hub (most representative set) of each prefix shingle. A second pass considers only
    pairs that are not already connected through a hub.

    Null text is treated as empty, the threshold is inclusive, and empty input returns no rows.
    See `select_document_texts` for the handling of invalid ids and extra columns.
    """
    index = _PrefixIndex(docs, similarity)
    hub_edges = materialize(index.verify(index.matches_with_hubs()))
    hub_labels = hub_edges.groupBy("set_id").agg(
        F.min_by("other_id", "other_rank").alias("label")
    )
    cross_edges = index.verify(index.matches_across(hub_labels))
    edges = (
        hub_edges.unionByName(cross_edges)
        .select("set_id", "other_id")
        .toDF("source", "target")
    )

    components = materialize(connected_components(edges).toDF("set_id", "component"))
    component_ids = components.groupBy("component").agg(
        F.min("set_id").alias("component_id")
    )
    set_components = salted_lookup(components, component_ids, ["component"], ["set_id"])
    members = salted_lookup(index.members, set_components, ["set_id"], ["doc_id"])
    return members.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have `set_id` < `other_id` and `jaccard`. The mapping has `doc_id`, `n_shingles` and
    `set_id` (the smallest id with the same set). See `cluster_similar_documents` for edge cases.
    """
    index = _PrefixIndex(docs, similarity)
    empty_labels = index.members.select("set_id", F.col("set_id").alias("label")).limit(
        0
    )
    pairs = index.verify(index.matches_across(empty_labels)).select(
        F.least("set_id", "other_id").alias("set_id"),
        F.greatest("set_id", "other_id").alias("other_id"),
        "jaccard",
    )
    return pairs, index.members


class _PrefixIndex:
    """An inverted index over the prefix shingles of the distinct sets that pass the prefilter."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        docs = select_document_texts(docs)
        pruned = materialize(_find_prunable_documents(docs, similarity))
        candidates = filter_documents(
            docs, docs.select("doc_id").join(pruned, "doc_id", "left_anti")
        )
        schema = "doc_id long, size long, least_overlap long, digest binary, shingles array<long>"
        sets = materialize(
            map_texts(candidates, partial(_build_set_records, similarity), schema)
        )

        canonical_ids = sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        doc_to_set = salted_lookup(
            sets.drop("shingles"), canonical_ids, ["digest"], ["doc_id"]
        )
        set_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
        doc_to_set = materialize(
            doc_to_set.select("doc_id", "size", set_id.alias("set_id"))
        )
        members = doc_to_set.unionByName(pruned.withColumn("set_id", F.col("doc_id")))
        self.members = members.withColumnRenamed("size", "n_shingles")

        distinct_sets = filter_documents(
            sets, doc_to_set.where("doc_id = set_id and size > 0")
        )
        self._sets = distinct_sets.withColumnRenamed("doc_id", "set_id")
        self._entries = materialize(_build_prefix_entries(self._sets, similarity))

    def matches_with_hubs(self) -> DataFrame:
        """Pair each prefix entry with that of its shingle's hub (most representative set)."""
        entries = self._entries
        hubs = entries.groupBy("shingle").agg(F.min("own").alias("other"))
        matches = salted_lookup(entries, hubs, ["shingle"], ["own.set_id"], "inner")
        return matches.where("own.set_id != other.set_id")

    def matches_across(self, labels: DataFrame) -> DataFrame:
        """Pair entries that share a shingle but differ in `label`, which defaults to the set id.

        Only entries outside the shingle's largest label group act as probes, so pairs within that
        group are never generated. Probes join only with sets of compatible sizes.

        The largest group varies by shingle, so the smaller id is always assigned to `own`. This
        lets `verify` count all matches of a pair together.
        """
        entries = self._entries.select("*", "own.set_id", "own.size")
        labelled = lookup_join(entries, labels, ["set_id"])
        entries = materialize(
            labelled.withColumn("label", F.coalesce("label", "set_id"))
        )
        entry_counts = entries.groupBy("shingle", "label", "size").count()
        shingle_stats = entry_counts.groupBy("shingle").agg(
            F.max_by("label", F.struct("count", "label")).alias("largest"),
            F.collect_set("size").alias("sizes"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )

        def is_compatible_size(size: Column) -> Column:
            overlap = self._similarity.needed_overlap(F.col("own.size"), size)
            return (size >= overlap) & _passes_position_filter(
                F.col("own"), overlap, F.col("own.matches")
            )

        with_stats = salted_lookup(
            entries, shingle_stats.where("mixed"), ["shingle"], ["set_id"], "inner"
        )
        probes = with_stats.where("label != largest").select(
            "shingle",
            "largest",
            F.explode(F.filter("sizes", is_compatible_size)).alias("size"),
            F.col("own").alias("other"),
            F.col("label").alias("other_label"),
        )
        matches = salted_lookup(
            entries, probes, ["shingle", "size"], ["set_id"], "inner"
        )
        own, other = F.col("own"), F.col("other")
        in_order = own["set_id"] < other["set_id"]
        return matches.where("label = largest or label > other_label").select(
            F.when(in_order, own).otherwise(other).alias("own"),
            F.when(in_order, other).otherwise(own).alias("other"),
        )

    def verify(self, matches: DataFrame) -> DataFrame:
        """Verify pairs with enough matches; return similar pairs' ids, `other_rank`, `jaccard`."""
        overlap = self._similarity.needed_overlap(
            F.col("own.size"), F.col("other.size")
        )
        required_matches = F.least("own.matches", "other.matches")
        for side in ("own", "other"):
            matches = matches.where(
                _passes_position_filter(F.col(side), overlap, required_matches)
            )
        bitmap_diffs = (
            F.col(f"own.{word}").bitwiseXOR(F.col(f"other.{word}"))
            for word in _BITMAP_COLUMNS
        )
        max_distance = F.col("own.shared") + F.col("other.shared") - 2 * overlap
        pairs = matches.where(
            sum(map(F.bit_count, bitmap_diffs)) <= max_distance
        ).groupBy(
            F.col("own.set_id").alias("set_id"),
            F.col("other.set_id").alias("other_id"),
            F.col("other.rank").alias("other_rank"),
            required_matches.alias("demanded"),
        )
        candidates = materialize(
            pairs.count().where(F.col("count") >= F.col("demanded"))
        )

        sets = self._sets.select("set_id", "shingles")
        other_sets = sets.toDF("other_id", "other_shingles")
        with_shingles = salted_lookup(
            candidates, sets, ["set_id"], ["other_id"], "inner"
        )
        set_pairs = salted_lookup(
            with_shingles, other_sets, ["other_id"], ["set_id"], "inner", candidates
        )
        n_common = F.size(F.array_intersect("shingles", "other_shingles"))
        size, other_size = (
            F.size(name).cast("long") for name in ("shingles", "other_shingles")
        )
        jaccard = (n_common / (size + other_size - n_common)).alias("jaccard")
        verified = set_pairs.where(
            n_common >= self._similarity.needed_overlap(size, other_size)
        )
        return verified.select("set_id", "other_id", "other_rank", jaccard)


def _passes_position_filter(
    entry: Column, overlap: Column, n_matches: Column
) -> Column:
    """Check whether an entry can be among the first `n_matches` of `overlap` common shingles."""
    return (entry["shared"] >= overlap) & (
        entry["place"] < entry["shared"] - overlap + n_matches
    )


def _find_prunable_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `size` of documents with too many shingles unique to their prefix."""
    schema = "shingle long, doc_id long, size long, spare long"
    prefixes = map_texts(docs, partial(_build_prefilter_prefixes, similarity), schema)
    doc_columns = ("doc_id", "size", "spare")
    shingle_counts = prefixes.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in doc_columns),
    )
    unmatched = shingle_counts.where("holders = 1").groupBy(*doc_columns).count()
    return unmatched.where(F.col("count") > F.col("spare")).select("doc_id", "size")


def _build_prefix_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `shingle` and `own` (set metadata and shingle position) for each prefix shingle.

    Shingles unique to one set sort first. They cannot match, so they are not indexed, and `place`
    is the position among the set's `shared` shingles only.
    """
    postings = sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles", "digest"
    )
    n_other_sets = (F.count("*") - 1).alias("others")
    shared_shingles = postings.groupBy("shingle").agg(n_other_sets).where("others > 0")
    by_rarity = F.sort_array(F.collect_list(F.struct("others", "shingle"))).alias(
        "by_rarity"
    )
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    word = F.shiftright("shingle", 6)
    bitmap = (
        F.bit_xor(
            F.when(F.pmod(word, len(_BITMAP_COLUMNS)) == i, bit_mask).otherwise(0)
        ).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    sorted_sets = (
        salted_lookup(postings, shared_shingles, ["shingle"], ["set_id"], "inner")
        .groupBy("set_id", "size", "least_overlap")
        .agg(
            by_rarity,
            *bitmap,
            F.count("*").alias("shared"),
            F.sum("others").alias("meetings"),
        )
        .withColumn(
            "shortest", (F.col("shared") - F.col("least_overlap") + 1).cast("int")
        )
        .where("shortest > 0")
        .withColumn("matches", _optimal_match_count(similarity))
    )
    prefix = F.slice("by_rarity.shingle", 1, F.col("shortest") + F.col("matches") - 1)
    # Sets with frequent shingles rank first: they most likely match others that share a shingle.
    rank = (-F.col("meetings") / F.col("size")).alias("rank")
    entries = sorted_sets.select("*", F.posexplode(prefix).alias("place", "shingle"))
    metadata = F.struct(
        rank, "set_id", "size", "shared", "matches", "place", *_BITMAP_COLUMNS
    )
    return entries.select("shingle", metadata.alias("own"))


def _optimal_match_count(similarity: SimilarityConfig) -> Column:
    """Return the required match count that minimizes estimated join and verification cost.

    Each prefix shingle joins one entry per other set containing it. A candidate needs `matches`
    of those entries, which bounds the candidate count. Assumes both sets have the same size.
    """
    max_unmatched = F.col("shared") - similarity.needed_overlap(
        F.col("size"), F.col("size")
    )

    def estimate_cost(n_matches: Column) -> Column:
        frequencies = F.slice(
            "by_rarity.others", 1, F.greatest(max_unmatched + n_matches, F.lit(0))
        )
        join_size = F.aggregate(frequencies, F.lit(0.0), lambda acc, x: acc + x)
        cost = join_size + join_size / n_matches * F.col("size") * _VERIFY_COST
        return F.struct(cost.alias("cost"), n_matches.alias("matches"))

    max_matches = F.least("least_overlap", F.lit(_MAX_MATCHES)).cast("int")
    return F.array_min(F.transform(F.sequence(F.lit(1), max_matches), estimate_cost))[
        "matches"
    ]


def _shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(
        RaggedArray(hash_strings(vocabulary)[words.values], words.offsets), width
    )
    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = ngrams.values[ranges(ngrams.offsets[:-1], shingle_counts)].view(np.int64)
    return RaggedArray(shingles, lengths_to_offsets(shingle_counts)).distinct()


def _build_prefilter_prefixes(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per prefix shingle; `spare` is the document's limit on unmatched rows."""
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = sets.lengths
    overlaps = similarity.least_overlap(sets.lengths)
    prefix_lengths = np.minimum(sizes - overlaps + sizes // _PREFILTER_STEP + 1, sizes)
    # A similar set is at least as large as the overlap, so its prefix supports this many matches.
    required_matches = overlaps // _PREFILTER_STEP + 1
    return pa.record_batch(
        {
            "shingle": sets.values[ranges(sets.offsets[:-1], prefix_lengths)],
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), prefix_lengths),
            "size": np.repeat(sizes, prefix_lengths),
            "spare": np.repeat(prefix_lengths - required_matches, prefix_lengths),
        }
    )


def _build_set_records(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sets.lengths,
            "least_overlap": similarity.least_overlap(sets.lengths),
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets.lists()],
            "shingles": sets.to_arrow(),
        }
    )
