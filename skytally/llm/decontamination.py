"""Benchmark contamination detection with a prefix-filtered set join, using only Spark built-ins.

Each benchmark item is split into sliding windows of 13 words, and each window is a set of
shingles. A document containing a window contains all of its shingles, so the rarest one is a
sufficient prefix. Candidate generation scans the corpus twice and shuffles only counts and matches:

1. Compute the corpus frequency of each benchmark shingle.
2. Join the document shingles with the prefixes. The shingle's offset in the window gives the
   window's start position, and the window must lie within the document's bounds.

Each candidate is then verified by an exact comparison of its words with the window's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm.corpus import select_document_texts, lower_ascii, filter_documents
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.sources.scratch import materialize

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    contaminated_percent: int = 5,
    max_broadcast_shingles: int = 2_000_000,
) -> DataFrame:
    """Find the words in each document that match a window of the benchmark (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any match), `item_ids` (sorted),
    `spans` (zero-based `start` and `stop` of each run of matched words) and `contaminated`
    (at least one word matches, and matches cover at least `contaminated_percent` of the words).

    An item shorter than `window_words` forms a single window. Null and empty texts have no words
    in either input, items with a null id are ignored, and duplicate items count once. An empty
    benchmark matches nothing. See `select_document_texts` for the handling of invalid document
    ids and extra columns.

    Falls back to a salted shuffle join if the benchmark exceeds `max_broadcast_shingles`.
    """
    if window_words < 1:
        raise InvalidArgumentError("a window needs at least one word")
    docs = select_document_texts(docs)
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    candidates = materialize(_find_candidates(docs, windows, max_broadcast_shingles))
    hits = _aggregate_matches(
        _find_exact_matches(docs, candidates.where(F.size("places") > 0), windows)
    )

    n_hit = F.zeroifnull("n_hit").cast("long")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * F.col("n_words")
    )
    return lookup_join(candidates.drop("places"), hits, ["doc_id"]).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        is_contaminated.alias("contaminated"),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _shingle_hash(position: Column, width: Column) -> Column:
    """Hash `width` consecutive words of the row, starting at `position`."""
    words = (
        F.when(width > i, F.get("words", position + i)) for i in range(_SHINGLE_WORDS)
    )
    return F.xxhash64(*words)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as `item_id`, `words` and `phrase` (the joined words)."""
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        "item_id", _extract_words()
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.where(F.size("words") > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    windows = starts.select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )
    return windows.distinct().withColumn("phrase", F.array_join("words", " "))


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return `doc_id`, `n_words`, `place` (null if the document has no words) and `shingle`."""
    positions = docs.select("doc_id", _extract_words()).select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    shingles = [_shingle_hash(F.col("place"), F.lit(width)) for width in widths]
    shingle = F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]
    n_words = F.size("words").cast("long")
    return positions.select(
        "doc_id", n_words.alias("n_words"), "place", shingle.alias("shingle")
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, max_broadcast_shingles: int
) -> DataFrame:
    """Return `doc_id`, `n_words` and candidate window positions (`places`) for every document."""
    length = F.size("words")
    width = F.least(length, F.lit(_SHINGLE_WORDS))
    window_shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), length - width))
    ).select(
        "phrase",
        "offset",
        length.alias("length"),
        width.alias("width"),
        _shingle_hash(F.col("offset"), width).alias("shingle"),
    )
    stats = window_shingles.agg(
        F.collect_set("width"), *map(F.count_distinct, ("shingle", "phrase"))
    )
    widths, *distinct_counts = stats.first()
    doc_shingles = _document_shingles(docs, widths or [_SHINGLE_WORDS])

    def join_shingles(lookup: DataFrame, how: str) -> DataFrame:
        if max(distinct_counts) <= max_broadcast_shingles:
            return doc_shingles.join(F.broadcast(lookup), "shingle", how)
        return salted_lookup(
            doc_shingles, lookup, ["shingle"], ["doc_id", "place"], how
        )

    frequencies = (
        join_shingles(window_shingles.select("shingle").distinct(), "inner")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.zeroifnull("count").alias("count"), "shingle", "offset", "length"
    )
    by_phrase = salted_lookup(
        window_shingles, frequencies, ["shingle"], ["phrase"]
    ).groupBy("phrase")
    prefixes = (
        by_phrase.agg(F.min(sort_key).alias("rarest")).select("rarest.*").drop("count")
    )

    start = F.col("place") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    span = F.when(in_bounds, F.struct(start.alias("start"), "length"))
    # Also keep each document's first row so its word count survives when it has no candidates.
    is_first = F.zeroifnull("place") == 0
    filtered = join_shingles(materialize(prefixes.distinct()), "left").where(
        in_bounds | is_first
    )
    return filtered.groupBy("doc_id", "n_words").agg(
        F.collect_set(span).alias("places")
    )


def _find_exact_matches(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return `doc_id`, `start`, `length` and `item_id` for each exact match of a window."""
    candidate_docs = filter_documents(docs, candidates).join(candidates, "doc_id")
    spans = candidate_docs.select("doc_id", "places", _extract_words()).select(
        "*", F.inline("places")
    )
    phrase = F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
    phrases = spans.select("doc_id", "start", "length", phrase.alias("phrase"))
    return salted_lookup(
        phrases, windows.drop("words"), ["phrase"], ["doc_id"], "inner"
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Compute `n_hit`, `item_ids` and `spans` for each document with at least one match."""
    word_position = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    by_document = matches.withColumn("word", word_position).groupBy("doc_id")
    hits = by_document.agg(
        F.sort_array(F.collect_set("word")).alias("words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    next_positions = F.transform("words", lambda position: position + 1)
    starts = F.array_except("words", next_positions).alias("start")
    stops = F.array_except(next_positions, "words").alias("stop")
    spans = F.arrays_zip(starts, stops).alias("spans")
    return hits.select("doc_id", F.size("words").alias("n_hit"), "item_ids", spans)
