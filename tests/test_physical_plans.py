"""Test the physical plan properties that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from skytally.jobs import JOBS
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.operators.keyed import first_per_key
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING
from skytally.plans.legs import compute_net_sales, join_sales_to_flights
from skytally.plans.wide import widen_passes
from skytally.sources.feeds import Sources
from skytally.sources.tables import Load
from skytally.warehouse.colocation import widen_stored_passes
from skytally.warehouse.layout import Warehouse
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 5 = 0, id, 0) AS key"
    )
    versions_df = spark.range(2_000).selectExpr("id div 2 AS key", "id AS n")
    lookup_df = first_per_key(versions_df, ["key"], ["n"])
    totals_df = lookup_join(skewed_df, lookup_df, ["key"]).selectExpr(
        "count(*)", "sum(id + n)"
    )
    assert "skew=true" in get_executed_plan(totals_df)


def test_salting_distributes_hot_key_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({MAX_GROUP_ROWS_SETTING: 500})
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    joined_df = salted_lookup(skewed_df, spark.range(9).toDF("key"), ["key"], ["id"])
    sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 15_000


def test_sales_join_distributes_skewed_flight_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({MAX_GROUP_ROWS_SETTING: 500})
    sales_df = spark.range(60_000).selectExpr(
        "id AS ticket_no", "if(id % 3 = 0, id, 0) AS flight_id", "now() AS received_at"
    )
    flights_df = spark.range(60_000).selectExpr(
        "id AS flight_id", "current_date() AS departure_date"
    )
    partition_counts_df = (
        join_sales_to_flights(sales_df, flights_df, sales_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in collect_tuples(partition_counts_df)]
    assert sum(sizes) == 60_000 and max(sizes) < 15_000


def test_widen_passes_shuffles_tickets_once_unless_already_stored(spark, tiny_dir):
    sources = Sources(spark, tiny_dir)
    warehouse = Warehouse(spark)
    shuffle_pattern = r"Exchange hashpartitioning\(ticket_no"
    plan = get_executed_plan(
        widen_passes(sources.passes, sources.tickets, sources.flights)
    )
    assert (
        len(re.findall(shuffle_pattern, plan)) == 2
    ), "one for the passes and one for the tickets"

    for day in ("monday", "tuesday"):
        warehouse.raw_tickets.append(sources.tickets, Load(day))
    passes = warehouse.raw_passes.append(sources.passes, Load("tuesday"))
    wide_df = widen_stored_passes(warehouse, passes, sources.flights)
    assert not re.search(shuffle_pattern, get_executed_plan(wide_df))


def test_net_sales_shuffles_tickets_once_unless_keys_are_skewed(
    spark, settings, messy_dir
):
    tickets_df = Sources(spark, messy_dir).tickets
    baseline_df = compute_net_sales(tickets_df)
    assert get_executed_plan(baseline_df).count("Exchange hashpartitioning") == 1

    settings({MAX_GROUP_ROWS_SETTING: 1})
    skew_aware_df = compute_net_sales(tickets_df)
    assert get_executed_plan(skew_aware_df).count("Exchange hashpartitioning") == 2
    assert_same_rows(skew_aware_df, baseline_df)


def test_colocated_tables_join_without_shuffle(spark, tiny_dir):
    plan = get_executed_plan(JOBS["colocated_ticket_pass_match"](spark, tiny_dir))
    assert plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan


def test_monthly_report_prunes_ticket_scan(spark, settings, tiny_dir):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(JOBS["route_performance"](spark, tiny_dir))
    scans = [line for line in plan.splitlines() if "ticket_flights.parquet" in line]
    assert scans
    assert all(
        "LessThanOrEqual(flight_id" in scan and "received_at" not in scan
        for scan in scans
    )


@pytest.mark.parametrize(
    "job", ["route_scorecard", "hub_connectivity", "city_pair_markets", "ticket_legs"]
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, messy_dir, job):
    plan = get_executed_plan(JOBS[job](spark, messy_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
