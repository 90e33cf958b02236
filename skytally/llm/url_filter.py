"""Match pages against an allowlist and blocklist of canonical URLs of any size.

A rule matches its host, all subdomains and every path that starts with the rule's path. Each page
is expanded into lookup keys that combine its host suffixes with its path prefixes. A blocked Bloom
filter rules out most keys with no false negatives; an exact join with the rules checks the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm.bloom_filter import BlockedBloomFilter
from skytally.llm.corpus import lower_ascii, deduplicate_by_id
from skytally.llm.urls import url_host, url_path
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = ALLOW,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Match each page (`page_id`, `url`) against the rules (`host`, `path`, `verdict`).

    Returns `page_id`, `host`, `path`, `rule` (the longest match, as host plus path) and its
    `verdict`. Unmatched pages get a null rule and the `unlisted` verdict. Ties in rule length go
    to the longer host, and block takes precedence if a rule is listed with both verdicts.

    A null URL, or one without `://`, has an empty host and path. A rule without a host is ignored,
    and one without a path matches all paths. Null and duplicate page IDs are handled by
    `deduplicate_by_id`. Extra columns are ignored, and either input may be empty.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    max_labels, path_lengths, invalid_verdict_count = normalized_rules.agg(
        F.zeroifnull(F.max("labels")),
        F.collect_set("path_length"),
        F.count_if(~F.col("known")),
    ).first()
    if invalid_verdict_count or unlisted not in (ALLOW, BLOCK):
        raise InvalidArgumentError(f"a verdict must be {ALLOW} or {BLOCK}")
    bloom = BlockedBloomFilter.build(normalized_rules, "rule", max_filter_bytes)

    url = F.col("url").cast("string")
    pages = deduplicate_by_id(
        pages.select("page_id", url.alias("url")), "page_id", "url"
    )
    pages = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    lookup_keys = (
        pages.withColumn("suffix", F.explode(_host_suffixes(max_labels)))
        .withColumn("length", F.explode(F.lit(path_lengths).cast("array<int>")))
        .where(F.col("length") <= F.length("path"))
        .select("page_id", F.concat("suffix", F.left("path", "length")).alias("rule"))
    )
    candidates = materialize(lookup_keys.where(bloom.might_contain(F.col("rule"))))
    matches = salted_lookup(
        candidates,
        normalized_rules.hint("shuffle_hash"),
        ["rule"],
        ["page_id"],
        "inner",
    )

    precedence = F.struct(F.length("rule"), -F.col("path_length"), "rule", "verdict")
    best_matches = matches.groupBy("page_id").agg(F.max(precedence).alias("winner"))
    verdict = F.coalesce("winner.verdict", F.lit(unlisted)).alias("verdict")
    return lookup_join(pages, best_matches, ["page_id"]).select(
        *pages.columns, "winner.rule", verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    grouped_rules = rules.where(F.col("host") != "").groupBy(
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    is_valid = F.bool_and(F.coalesce("verdict", F.lit("")).isin(ALLOW, BLOCK))
    return grouped_rules.agg(F.max("verdict").alias("verdict"), is_valid.alias("known"))


def _host_suffixes(max_labels: int) -> Column:
    """Return the host's distinct domain suffixes of up to `max_labels` labels."""
    label_counts = F.sequence(F.lit(1), F.lit(max(max_labels, 1)))
    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    return F.array_distinct(suffixes)
