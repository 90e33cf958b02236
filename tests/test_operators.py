"""Compare the generic operators to brute-force implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators import joins
from skytally.operators.graph import connected_components, find_roots
from skytally.operators.intervals import find_latest_covering_interval
from skytally.operators.joins import KeyFilter
from skytally.operators.keyed import first_per_key, last_per_key
from skytally.operators.ordered import ordered_groups
from skytally.operators.pagerank import pagerank
from skytally.operators.quantiles import medians
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING, find_hot_keys
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_plan(request, settings):
    if request.param == "sliced groups":
        settings({MAX_GROUP_ROWS_SETTING: 1})
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_keeps_whole_row_and_sorts_nulls_first(spark):
    rows = [(1, 5, None), (1, 5, "a"), (1, 6, None), (1, 6, "￿"), (1, 6, "\U0001f600")]
    df = spark.createDataFrame(rows, "key int, version int, note string")
    assert collect_tuples(first_per_key(df, ["key"], ["version"])) == [(1, 5, None)]
    assert collect_tuples(last_per_key(df, ["key"], ["version"])) == [
        (1, 6, "\U0001f600")
    ]


def test_key_filter_broadcasts_only_small_key_sets(spark, monkeypatch):
    df = spark.range(10)
    keys_df = spark.createDataFrame([(3,), (3,), (8,)], "id long")
    assert sorted(collect_tuples(KeyFilter(keys_df, "id")(df))) == [(3,), (8,)]
    assert KeyFilter(keys_df.limit(0), "id")(df).isEmpty()
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert sorted(collect_tuples(KeyFilter(keys_df, "id")(df))) == [
        (key,) for key in range(3, 9)
    ]


def test_sampling_detects_hot_key(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert collect_tuples(find_hot_keys(df, ["key"])) == [(-1,)]


def test_running_aggregates_and_lag(spark, either_plan):
    rng = random.Random(0)
    rows = [(rng.choice("aaaaabc"), time, rng.randrange(-9, 9)) for time in range(300)]
    rows.append(("d", 0, 1))
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        values = []
        for row in group:
            previous_value = values[-1] if values else None
            values.append(row[2])
            expected.append((*row, sum(values), min(values), previous_value))

    df = spark.createDataFrame(rows, "key string, time int, value int")
    groups = ordered_groups(df, ["key"], ["time"])
    groups = groups.running_sum("sum", F.col("value")).running_min(
        "min", F.col("value")
    )
    actual_df = groups.previous("before", ["value"]).rows.withColumn(
        "before", F.col("before.value")
    )
    assert sorted(collect_tuples(actual_df)) == expected


def test_medians_from_histogram(spark, either_plan):
    counts = [
        ("odd", 1, 2),
        ("odd", 7, 1),
        ("even", 1, 2),
        ("even", 4, 1),
        ("even", 9, 1),
    ]
    counts += [("long", value, 1 + value % 3) for value in range(200)]
    histogram_df = spark.createDataFrame(counts, "key string, value int, count long")
    long_median = np.median(
        [value for value in range(200) for _ in range(1 + value % 3)]
    )
    actual = dict(
        collect_tuples(medians(histogram_df, ["key"], "value"), "key", "median")
    )
    assert actual == {"odd": 1, "even": 2.5, "long": long_median}


def test_latest_covering_interval(spark, either_plan):
    rng = random.Random(0)
    points = [
        (rng.randrange(2), rng.randrange(-70, 70), rng.randrange(9)) for _ in range(400)
    ]
    starts = [rng.randrange(-70, 70) for _ in range(60)]
    intervals = [
        (
            rng.randrange(2),
            start,
            start + rng.randrange(-3, 32),
            rng.randrange(9),
            i - 30,
        )
        for i, start in enumerate(starts)
    ] + [(0, -32, -1, 8, 99)]
    expected = set()
    for key, position, time in points:
        candidates = [
            (-interval_time, interval_id)
            for interval_key, start, end, interval_time, interval_id in intervals
            if interval_key == key
            and start <= position <= end
            and interval_time <= time
        ]
        if candidates:
            expected.add((key, position, time, min(candidates)[1]))

    actual_df = find_latest_covering_interval(
        spark.createDataFrame(points, "key int, position long, time int"),
        spark.createDataFrame(
            intervals, "key int, first long, last long, time int, id long"
        ),
        ["key"],
        longest=32,
    )
    assert sorted(collect_tuples(actual_df)) == sorted(expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(-1, -node) for node in range(2, 30)]
    edges = [*chain, *star, (500, 501), (501, 500), (7, 7)]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in collect_tuples(components_df)) == [
        (-29, 29),
        (0, 201),
        (500, 2),
    ]


def test_find_roots_in_deep_forest(spark):
    edges = [(0, None), (-5, None), (100, 20)] + [
        (node, node - 1) for node in range(1, 70)
    ]
    roots_df = find_roots(spark.createDataFrame(edges, "node long, parent long"))
    chain = [(node, 0, node) for node in range(70)]
    assert sorted(collect_tuples(roots_df)) == [(-5, -5, 0), *chain, (100, 0, 21)]


def test_pagerank_matches_linear_system_solution(spark):
    cycle = [(node, (node + 1) % 13, 1) for node in range(13)]
    edges = [*cycle, (13, 0, 3), (13, 14, 1), (15, 16, 1), (16, 15, 9), (17, 16, 2)]
    weights = np.zeros((18, 18))
    for source, target, weight in edges:
        weights[target, source] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(18) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(18, 0.15 / 18))

    ranks_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight long"), 0.85
    )
    scores = [row["score"] for row in collect_dicts(ranks_df.orderBy("node"))]
    assert scores == pytest.approx(expected, abs=1e-9)
