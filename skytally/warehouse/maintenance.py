"""Table maintenance: mart compaction and monthly restatement."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import REPORT_MONTH
from skytally.functions.dates import DateWindow
from skytally.operators.joins import union_all
from skytally.plans.dictionaries import get_latest_versions
from skytally.plans.flights import normalize_flights
from skytally.plans.keys import MART_KEY
from skytally.plans.mart import build_mart, has_any_measure, measure_sums, restate_mart
from skytally.sources.feeds import Dictionaries, Sources
from skytally.sources.scratch import materialize
from skytally.warehouse.deltas import capacity_deltas, revenue_deltas, traffic_deltas
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import SOURCES_LOAD, replace_mart, require_matching_totals
from skytally.warehouse.summaries import rebuild_summaries


def compact_mart(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> DataFrame:
    """Compact partial rows to one row per key and return the result with a `merged_rows` count.

    The rows are replaced atomically, so totals never change.
    """
    mart = warehouse.mart
    version = mart.version()
    partial_rows = mart.read(months)
    sums = partial_rows.groupBy(*MART_KEY).agg(
        *measure_sums(), F.count("*").alias("merged_rows")
    )
    compacted = materialize(sums.where(has_any_measure()))
    mart.replace(compacted, months, if_version=version)
    return compacted


def restate_month(
    warehouse: Warehouse, month: int, flights: DataFrame, dictionaries: Dictionaries
) -> None:
    """Recompute ASK and RPK for one month partition, leaving the other partitions untouched.

    Revenue and passenger counts come from the mart. Nothing is committed if their totals change.
    """
    mart = warehouse.mart
    in_month = DateWindow.of_month(month).holds_day("departure_date")
    version = mart.version()
    stored = mart.read([month])
    restated = materialize(restate_mart(stored, flights.where(in_month), dictionaries))
    require_matching_totals(restated, stored)
    mart.replace(restated, [month], if_version=version)
    rebuild_summaries(warehouse)


def mart_compaction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the mart's partial sums to one stored row per key.

    If the mart does not exist, it is initialized with the daily deltas of all three feeds.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.mart.exists():
        delta_builders = (capacity_deltas, revenue_deltas, traffic_deltas)
        partial_rows = union_all(
            build_deltas(spark, source_dir) for build_deltas in delta_builders
        )
        warehouse.mart.append(partial_rows, SOURCES_LOAD)
    return compact_mart(warehouse)


def month_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Restate a month with the latest seat counts and airport coordinates; return the full mart.

    If the mart does not exist, it is first built using the initial dictionary versions.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.mart.exists():
        replace_mart(warehouse, build_mart(sources.delivery, sources.dictionaries))
    latest_dictionaries = get_latest_versions(
        sources.dictionaries, sources.dictionary_changes
    )
    built_from_sources = warehouse.mart.has(SOURCES_LOAD)
    flights = (
        normalize_flights(sources.flights)
        if built_from_sources
        else warehouse.flights.read()
    )
    restate_month(warehouse, month, flights, latest_dictionaries)
    return warehouse.metrics()
