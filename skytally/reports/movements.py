"""Airport traffic and fleet utilisation reports, based on actual aircraft movements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.dates import DAY, HOUR, to_micros, time_slot, utc_day, utc_hour
from skytally.plans.keys import FLIGHT_KEY
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources


def compute_daily_traffic(flights: DataFrame, passes: DataFrame) -> DataFrame:
    """Compute departures, arrivals, passenger counts and the peak hour per airport and UTC day."""
    passenger_counts = passes.groupBy(*FLIGHT_KEY).agg(
        F.count_distinct("ticket_no").alias("passengers")
    )
    flown_flights = (
        flights.where("flown")
        .join(passenger_counts, "flight_id", "left")
        .fillna(0, ["passengers"])
    )
    departure_cols = (F.lit(True), "departure_airport", "actual_departure")
    arrival_cols = (F.lit(False), "arrival_airport", "actual_arrival")
    unpivot_expr = F.stack(F.lit(2), *departure_cols, *arrival_cols).alias(
        "leaves", "airport_code", "at"
    )
    movements = flown_flights.select("passengers", unpivot_expr).where(
        F.col("at").isNotNull()
    )

    is_departure = F.col("leaves")
    passengers = F.col("passengers")
    count_exprs = {
        "departures": F.count_if(is_departure),
        "arrivals": F.count_if(~is_departure),
        "passengers_out": F.sum(F.when(is_departure, passengers).otherwise(0)),
        "passengers_in": F.sum(F.when(~is_departure, passengers).otherwise(0)),
    }
    hourly_traffic = movements.groupBy(
        "airport_code",
        utc_day("at").alias("traffic_date"),
        utc_hour("at").alias("hour"),
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    peak_hour_sort_key = F.struct(
        F.col("departures") + F.col("arrivals"), -F.col("hour")
    )
    return hourly_traffic.groupBy("airport_code", "traffic_date").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.max_by("hour", peak_hour_sort_key).alias("peak_hour"),
    )


def compute_utilisation(flights: DataFrame) -> DataFrame:
    """Compute flight count, flight hours and peak concurrent flights per aircraft model and UTC day.

    Flights are split at midnight. Take-offs and landings are netted per timestamp before the running
    sum, so each window partition has at most one row per timestamp regardless of flight volume.
    """
    day_start = F.col("day") * to_micros(DAY)
    days = F.sequence(
        time_slot("actual_departure", DAY), time_slot("actual_arrival", DAY)
    )
    daily_intervals = (
        flights.where(
            F.col("flown") & (F.col("actual_arrival") > F.col("actual_departure"))
        )
        .withColumn("day", F.explode(days))
        .withColumn("up", F.greatest(F.unix_micros("actual_departure"), day_start))
        .withColumn(
            "down", F.least(F.unix_micros("actual_arrival"), day_start + to_micros(DAY))
        )
        .where(F.col("up") < F.col("down"))
    )
    unpivot_expr = F.stack(F.lit(2), "up", F.lit(1), "down", F.lit(-1)).alias(
        "at", "change"
    )
    is_start = F.col("change") == 1
    net_changes = (
        daily_intervals.select("*", unpivot_expr)
        .groupBy("aircraft_code", "day", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_start).alias("flights"),
            F.sum(
                F.when(is_start, (F.col("down") - F.col("up")) / to_micros(HOUR))
            ).alias("hours"),
        )
    )
    daily_window = Window.partitionBy("aircraft_code", "day").orderBy("at")
    return (
        net_changes.withColumn("airborne", F.sum("change").over(daily_window))
        .groupBy("aircraft_code", "day")
        .agg(
            F.date_from_unix_date(F.col("day").cast("int")).alias("flying_date"),
            F.sum("flights").alias("flights"),
            F.sum("hours").alias("hours"),
            F.max("airborne").alias("peak_airborne"),
        )
        .drop("day")
    )


def airport_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report actual movements and inbound and outbound passengers per airport and day."""
    sources = Sources(spark, source_dir)
    return compute_daily_traffic(
        build_flight_outcomes(sources.flights, sources.statuses), sources.passes
    )


def fleet_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report flight hours and the peak number of airborne aircraft per model and day."""
    sources = Sources(spark, source_dir)
    return compute_utilisation(build_flight_outcomes(sources.flights, sources.statuses))
