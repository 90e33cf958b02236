"""Data profiling for the source feeds: nulls, blanks, cardinality and skew."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skytally.operators.joins import union_all
from skytally.sources.feeds import FEEDS, Sources
from skytally.sources.schemas import TIMESTAMP, PRICE, TEXT


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per table and column, computed from value counts.

    Parquet is columnar, so one scan per column reads no more data than a single full scan. The
    narrow rows then share one aggregation, whereas multiple distinct counts would replicate every
    full row.
    """
    table_fields = [
        (table_name, field) for table_name, df in tables.items() for field in df.schema
    ]
    unpivoted = union_all(
        tables[table_name].selectExpr(
            f"{position} AS position", *_as_number_or_text(field)
        )
        for position, (table_name, field) in enumerate(table_fields)
    )
    count = F.col("count")
    is_null = F.col("number").isNull() & F.col("text").isNull()
    count_exprs = {
        "row_count": F.sum(count),
        "null_count": F.sum(F.when(is_null, count)),
        "blank_count": F.sum(F.when(F.trim("text") == "", count)),
        "distinct_count": F.count_if(~is_null),
    }
    value_counts = unpivoted.groupBy("position", "number", "text").count()
    profiles = value_counts.groupBy("position").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(F.length("text")).alias("max_length"),
    )
    # Left join from the full column list so that columns of empty tables still appear.
    name_structs = (
        F.struct(F.lit(table_name), F.lit(field.name))
        for table_name, field in table_fields
    )
    all_columns = unpivoted.sparkSession.range(1).select(
        F.posexplode(F.array(*name_structs))
    )
    all_columns = all_columns.select("pos", "col.*").toDF(
        "position", "table_name", "column_name"
    )
    return (
        all_columns.join(profiles, "position", "left")
        .fillna(0, list(count_exprs))
        .drop("position")
    )


def _as_number_or_text(field: StructField) -> tuple[str, str]:
    """Return SQL expressions that encode a column as text or bigint, preserving distinct values."""
    if field.dataType == TEXT:
        return "bigint(NULL) AS number", f"{field.name} AS text"
    scaled_exprs = {
        TIMESTAMP: f"unix_micros({field.name})",
        PRICE: f"{field.name} * 100",
    }
    return (
        f"bigint({scaled_exprs.get(field.dataType, field.name)}) AS number",
        "string(NULL) AS text",
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values of `column` that account for at least `min_share` of all rows.

    Map-side aggregation reduces the shuffle to one row per task and value, so exact counts cost
    no more than a sketch would.
    """
    value_counts = df.groupBy(column).agg(F.count("*").alias("estimated_rows"))
    total_rows = df.select(F.count("*")).scalar()
    is_heavy_hitter = F.col("estimated_rows") / F.col("total_rows") >= min_share
    return value_counts.withColumn("total_rows", total_rows).where(is_heavy_hitter)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null, blank and distinct counts and maximum text length for every feed column."""
    return profile_columns(
        dict(zip(FEEDS, Sources(spark, source_dir).read_all(*FEEDS)))
    )


def flight_source_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the flight source schema and count rows, IDs, missing aircraft and departure airports."""
    has_aircraft = F.col("aircraft_code").isNotNull()
    served_airport = F.when(has_aircraft, F.col("departure_airport"))
    return Sources(spark, source_dir).flights.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("flight_id").alias("flight_ids"),
        F.count_if(~has_aircraft).alias("without_aircraft"),
        F.count_distinct(served_airport).alias("departure_airports"),
    )


def heavy_flight_numbers(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find flight numbers with enough tickets to skew a table partitioned by flight number."""
    return find_heavy_hitters(
        Sources(spark, source_dir).tickets, "flight_no", min_share
    )
