"""URL rules and benchmark decontamination."""

import pyarrow as pa
import pytest

from skytally.errors import InvalidArgumentError
from skytally.llm.bloom_filter import BlockedBloomFilter
from skytally.llm.decontamination import find_contamination
from skytally.llm.queries import URL_RULES, benchmark_contamination, url_verdicts
from skytally.llm.url_filter import apply_url_rules
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    resolve_texts,
    run_reference_sql,
    table,
    random_words,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_VERDICT_CASES = {
    "ftp://WWW.Example.com/en/A?x=/": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.c.example.com/en/#top": (
        "a.b.c.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
    "://net/fr/" + "x" * 100_000: ("net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
    "http://É.net/es": ("É.net", "/es", None, "allow"),
    "http://ab.org/xyz": ("ab.org", "/xyz", "ab.org/", "allow"),
    "http://twice.test": ("twice.test", "", "twice.test", "block"),
    "example.com/en/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
EDGE_CASE_RULES = [
    ("AB.org", "/", "allow"),
    ("org", "/xyz", "block"),
    ("twice.test", None, "allow"),
    ("twice.test", "", "block"),
    (None, "/", "block"),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_rules_df(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000), "id", max_bytes=1 << 20)
    matched_ids = {
        row.id
        for row in spark.range(120_000).where(bloom.might_contain("id")).collect()
    }
    assert matched_ids >= set(range(20_000))
    assert len(matched_ids) < 20_300


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64])
def test_longest_matching_rule_applies_even_with_saturated_filter(
    spark, as_if_huge, filter_bytes
):
    unrelated_rules = [(f"site{i}.test", "/", "block") for i in range(2_000)]
    rows = [
        *enumerate(URL_VERDICT_CASES),
        *enumerate(URL_VERDICT_CASES),
        (None, "http://a.net/es/"),
    ]
    rules_df = make_rules_df(spark, [*URL_RULES, *EDGE_CASE_RULES, *unrelated_rules])
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows), rules_df, max_filter_bytes=filter_bytes
    )
    assert [row[1:] for row in sorted(collect_tuples(verdicts_df))] == list(
        URL_VERDICT_CASES.values()
    )


def test_url_rules_handle_empty_input_and_reject_unknown_verdicts(spark):
    single_page_df = make_pages_df(spark, [(1, "http://a.test/")])
    unlisted_df = apply_url_rules(
        single_page_df, make_rules_df(spark, []), unlisted="block"
    )
    assert collect_tuples(unlisted_df, "verdict") == [("block",)]
    assert apply_url_rules(
        make_pages_df(spark, []), make_rules_df(spark, URL_RULES)
    ).isEmpty()
    with pytest.raises(InvalidArgumentError):
        apply_url_rules(
            single_page_df, make_rules_df(spark, [("a.test", "/", "maybe")])
        )


@pytest.mark.parametrize("query", [url_verdicts, benchmark_contamination])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_reference_sql(query.__name__, sample_dir)
    )


@pytest.mark.parametrize("max_broadcast", [1_000, 0])
def test_finds_exact_contaminated_spans(spark, as_if_huge, max_broadcast):
    item_words = random_words("item", 20)
    items = [
        (1, " ".join(item_words)),
        *[(10, " ".join(item_words[:13]))] * 2,
        (2, "Short, item"),
    ]
    items += [(3, "École"), (4, None), (5, "?!"), (None, "one")]
    rows = [
        (1, f"{random_text(1, 5)} {'-'.join(item_words).replace('a', 'A')}."),
        (2, " ".join(item_words[:12])),
        (3, " ".join([*item_words[:9], "other", *item_words[10:]])),
        (4, " ".join([*item_words[7:], *random_words(4, 247)])),
        (5, " ".join([*random_words(5, 248), *item_words[7:]])),
        (6, "short item short SHORT item école École short"),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *rows])
    actual = find_contamination(
        docs_df, make_benchmark_df(spark, items), max_broadcast_shingles=max_broadcast
    )
    actual = {
        row.pop("doc_id"): row | {"spans": collect_tuples(row["spans"])}
        for row in collect_dicts(actual)
    }
    assert [tuple(actual[doc_id].values()) for doc_id, _ in rows] == [
        (25, 20, [1, 10], [(5, 25)], True),
        (12, 0, [], [], False),
        (20, 0, [], [], False),
        (260, 13, [1], [(0, 13)], True),
        (261, 13, [1], [(248, 261)], False),
        (8, 5, [2, 3], [(0, 2), (3, 5), (6, 7)], True),
    ]
    assert [actual[doc_id]["n_words"] for doc_id in (-1, -2, -3, -7)] == [
        0,
        0,
        0,
        30_000,
    ]
    assert not any(actual[doc_id]["n_hit"] for doc_id in resolve_texts(EDGE_CASE_ROWS))


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    rows = [(1, "a few words")]
    clean_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_tuples(clean_df) == [(1, 3, 0, [], [], False)]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
