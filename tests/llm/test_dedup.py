"""Exact deduplication, near-duplicate detection and boilerplate removal, checked against brute force."""

import hashlib
import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm.exact_dedup import (
    DocumentBatch,
    DedupSnapshot,
    find_exact_duplicates,
    match_batch_to_snapshots,
)
from skytally.llm.fuse_filter import FuseFilter
from skytally.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    cluster_similar_documents,
)
from skytally.llm.line_dedup import drop_boilerplate, extract_visible_text
from skytally.llm.queries import exact_copy_groups, pages_without_boilerplate
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    resolve_texts,
    make_revision_chains,
    run_reference_sql,
    table,
    random_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


@pytest.mark.parametrize("count", [0, 1, 2, 11, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, count + 50_000)
    members = keys[:count]
    fuse = FuseFilter.from_bytes(FuseFilter.build(np.repeat(members, 2)).to_bytes())
    assert fuse.might_contain(members).all()
    assert fuse.might_contain(keys[count:]).mean() < 0.006
    assert len(fuse.slots) < 1.2 * count + 600


def test_exact_duplicates_match_group_by_text(spark, as_if_huge):
    rows = [*EDGE_CASE_ROWS, *((i, random_text(i % 7 * (i % 3))) for i in range(60))]
    texts, expected = resolve_texts(rows), []
    for doc_id, text in texts.items():
        duplicate_ids = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(duplicate_ids),
                len(duplicate_ids),
                doc_id == max(duplicate_ids),
                digest,
            )
        )
    assert (
        sorted(collect_tuples(find_exact_duplicates(make_documents_df(spark, rows))))
        == expected
    )


def test_byte_comparison_resolves_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "skytally.llm.exact_dedup._digest", lambda: F.lit(5).cast("long")
    )
    monkeypatch.setattr("skytally.llm.exact_dedup._DIGESTS_PER_TASK", 1)
    rows_by_day = {"monday": [(1, "a"), (2, "b")], "tuesday": [(3, "b"), (4, "c")]}
    for day, rows in rows_by_day.items():
        DedupSnapshot.seal(
            DocumentBatch.of(make_documents_df(spark, rows)), f"{tmp_path}/{day}"
        )
    snapshots = [
        DedupSnapshot(f"{tmp_path}/{day}", make_documents_df(spark, rows_by_day[day]))
        for day in rows_by_day
    ]
    batch = DocumentBatch.of(
        make_documents_df(spark, list(enumerate("aabcdefghijkl", start=10)))
    )
    matched_df = match_batch_to_snapshots(batch, snapshots).where(
        "stored_id IS NOT NULL"
    )
    actual = sorted(collect_tuples(matched_df, "keep_id", "copies", "stored_id"))
    assert actual == [(11, 2, 1), (12, 1, 3), (13, 1, 4)]


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copy_groups(spark, sample_dir),
        run_reference_sql("exact_copy_groups", sample_dir),
    )


def make_near_duplicates():
    """Generate repeatedly edited texts, so many pairs fall near any threshold and matches form chains."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([6, 12, 21, 40, 40, 90, 200]):
        versions = [random_words(seed, length)]
        for _ in range(25):
            edited = list(rng.choice(versions))
            position = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[position : position + rng.randrange(2)] = random_words(
                rng.randrange(3), rng.randrange(3)
            )
            versions.append(edited)
        texts += map(" ".join, versions)
    texts += [f"{random_text('banner', 50)} {random_text(i, i)}" for i in range(20)]
    exactly_85_percent = [
        random_text("edge", 17 + 3),
        random_text("edge", 20 + 3).replace("a", "A"),
    ]
    texts += [*exactly_85_percent, "École", "école"]
    return [*EDGE_CASE_ROWS, *enumerate(rng.sample(texts, len(texts)))]


def brute_force_links(rows, similarity):
    def extract_shingles(text):
        words = text.encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        return frozenset(tuple(words[start : start + width]) for start in starts)

    shingles = {
        doc_id: extract_shingles(text) for doc_id, text in resolve_texts(rows).items()
    }
    pairs = itertools.combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    )
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    jaccard = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    threshold = Fraction(str(similarity.threshold))
    return shingles, {
        pair: score for pair, score in jaccard.items() if score >= threshold
    }


def brute_force_groups(rows, similarity):
    shingles, edges = brute_force_links(rows, similarity)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in edges:
        clusters |= dict.fromkeys(
            merged := clusters[left_id] | clusters[right_id], merged
        )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    ]


def assert_groups_equal_brute_force(spark, similarity):
    expected = brute_force_groups(make_near_duplicates(), similarity)
    assert (
        sorted(
            collect_tuples(
                cluster_similar_documents(
                    make_documents_df(spark, make_near_duplicates()), similarity
                )
            )
        )
        == expected
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    assert_groups_equal_brute_force(spark, SimilarityConfig(4, 0.85))


def test_near_duplicate_clusters_match_brute_force_with_hot_keys_split(
    spark, as_if_huge
):
    assert_groups_equal_brute_force(spark, SimilarityConfig())


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(5, 0.8)]
)
def test_revision_chain_clusters_match_brute_force(spark, similarity):
    rows = make_revision_chains()
    actual = sorted(
        collect_tuples(
            cluster_similar_documents(make_documents_df(spark, rows), similarity)
        )
    )
    expected = brute_force_groups(rows, similarity)
    assert len({row[2] for row in actual}) == len({row[2] for row in expected})
    assert actual == expected


def test_similar_pairs_of_distinct_shingle_sets_are_listed_once(spark):
    similarity = SimilarityConfig(2, 0.6)
    shingles, edges = brute_force_links(make_near_duplicates(), similarity)
    canonical_ids = set(
        {shingles[doc_id]: doc_id for doc_id in reversed(shingles)}.values()
    )
    expected = [
        (*pair, float(score))
        for pair, score in edges.items()
        if canonical_ids.issuperset(pair)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, make_near_duplicates()), similarity
    )
    assert sorted(collect_tuples(pairs_df)) == expected
    assert all(
        shingles[doc_id] == shingles[set_id]
        for doc_id, set_id in collect_tuples(members_df, "doc_id", "set_id")
    )


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), text=pa.string())


def test_boilerplate_is_detected_per_host(spark, as_if_huge):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, "http://A.test/1", "menu\nfirst\n\nhalf\nmenu"),
        (2, "http://a.test/2", " menu\r\nhalf\n\nsecond"),
        *[(3, "https://a.test", "menu")] * 2,
        (4, "http://a.test/4", None),
        (5, "http://b.test/", f"menu\nmenu\n{long_text}"),
        (6, None, "no site"),
        (7, "not a url", "no site"),
        (None, "http://b.test/", "menu"),
    ]
    assert sorted(
        collect_tuples(drop_boilerplate(make_pages_df(spark, rows), max_share=0.5))
    ) == [
        (1, "a.test", "first\n\nhalf", 5, 2),
        (2, "a.test", "half\n\nsecond", 4, 1),
        (3, "a.test", "", 1, 1),
        (4, "a.test", "", 1, 0),
        (5, "b.test", f"menu\nmenu\n{long_text}", 50_002, 0),
        (6, "", "no site", 1, 0),
        (7, "", "no site", 1, 0),
    ]


def test_visible_text_has_one_line_per_html_block(spark):
    html = '<title>T</title><script>x="</p>"</script><!-- c -->'
    html += "<P>a <b>b</b><br>1 < 2 &amp;lt;<style>p{"
    assert collect_tuples(spark.range(1).select(extract_visible_text(F.lit(html)))) == [
        ("T\na b\n1 < 2 &lt;",)
    ]


def test_all_pages_are_cleaned_without_python_udfs(spark, sample_dir):
    cleaned_df = pages_without_boilerplate(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(cleaned_df))
    n_pages, n_lines, n_dropped = cleaned_df.selectExpr(
        "count(*)", "sum(n_lines)", "sum(n_dropped)"
    ).first()
    assert n_pages == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert 0 < n_dropped < n_lines / 5


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert cluster_similar_documents(make_documents_df(spark, [])).isEmpty()
    assert drop_boilerplate(make_pages_df(spark, [])).isEmpty()
