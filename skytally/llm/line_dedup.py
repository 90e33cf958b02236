"""Per-site boilerplate line removal, using only Spark built-ins.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages. Each
host is evaluated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm.corpus import deduplicate_by_id
from skytally.llm.urls import url_host
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.sources.scratch import materialize

# HTML elements that start a new line, and the common HTML entities to decode.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h[1-6] header hr li "
    "main nav ol p pre section table td th title tr ul"
).split()
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_HIDDEN_HTML_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments and tags from HTML, leaving one line per block element."""
    break_pattern = (
        rf"(?is)<(?:{_HIDDEN_HTML_PATTERN}|/?(?:{'|'.join(_BLOCK_TAGS)})\b[^<>]*+>)"
    )
    text = F.regexp_replace(
        F.regexp_replace(html, break_pattern, "\n"), r"<[/!?a-zA-Z][^<>]*+>", ""
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_join(F.array_remove(F.split(text, "\n"), ""), "\n")


def drop_boilerplate(
    pages: DataFrame, max_share: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages (`page_id`, `url`, `text`).

    A line is boilerplate if it appears on more than `max_share` of the host's pages and on at
    least `min_pages`, which protects unique lines on small sites. Returns `page_id`, `host`, the
    cleaned `text`, `n_lines` (before removal) and `n_dropped`.

    Lines are trimmed, compared by 64-bit hash and counted once per page. Blank lines and lines
    exactly at `max_share` are kept. Null text is treated as empty and still counts as a page.
    Pages without a host are left unchanged. Extra columns are ignored, and empty input returns no
    rows. See `deduplicate_by_id` for the handling of invalid or duplicate page ids.
    """
    if not 0 <= max_share <= 1:
        raise InvalidArgumentError("max_share must lie between 0 and 1")
    host = url_host(F.col("url").cast("string")).alias("host")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    # Materialize because the text is read twice and may be expensive to extract.
    pages = materialize(
        deduplicate_by_id(pages.select("page_id", host, text), "page_id")
    )
    pages_with_host = pages.where(F.col("host") != "").withColumn(
        "site", F.xxhash64("host")
    )
    lines = materialize(_line_hashes(pages_with_host))

    # The distinct count aggregates by page first, which avoids skew from very frequent lines.
    line_counts = lines.groupBy("site", "line").agg(
        F.count_distinct("page_id").alias("holders")
    )
    repeated_lines = materialize(line_counts.where(F.col("holders") >= min_pages))
    page_counts = pages_with_host.groupBy("site").agg(F.count("*").alias("pages"))
    line_stats = salted_lookup(repeated_lines, page_counts, ["site"], ["line"], "inner")
    boilerplate = materialize(
        line_stats.where(F.col("holders") / F.col("pages") > max_share)
    )

    matches = salted_lookup(lines, boilerplate, ["site", "line"], ["page_id"], "inner")
    dropped_positions = matches.groupBy("page_id").agg(
        F.collect_list("place").alias("dropped")
    )
    annotated_pages = lookup_join(pages, dropped_positions, ["page_id"]).withColumns(
        {"lines": F.split("text", "\n"), "dropped": F.coalesce("dropped", F.array())}
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return annotated_pages.select(
        "page_id",
        "host",
        F.array_join(
            F.transform(retained_positions, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _line_hashes(pages: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("place", "raw")
    lines = pages.select("page_id", "site", exploded_lines)
    trimmed = F.btrim("raw", F.lit(" \t\r"))
    return (
        lines.where(trimmed != "").withColumn("line", F.xxhash64(trimmed)).drop("raw")
    )
