"""Connected components of flights linked by passenger connections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.graph import connected_components
from skytally.operators.joins import lookup_join, salted_lookup
from skytally.plans.flights import build_timetable
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.plans.legs import build_itineraries
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize


def group_connected_flights(flights_raw: DataFrame, tickets: DataFrame) -> DataFrame:
    """Label each flight with the smallest flight id and the size of its connected component."""
    booked_legs = tickets.select(*LEG_KEY).distinct()
    legs = salted_lookup(
        booked_legs,
        build_timetable(flights_raw),
        FLIGHT_KEY,
        ["ticket_no"],
        "inner",
        tickets,
    )
    connections = build_itineraries(legs, tickets).rows.where("connects")
    edges = connections.select("inbound.flight_id", "flight_id").toDF(
        "source", "target"
    )

    components = materialize(
        connected_components(edges).withColumnRenamed("node", "flight_id")
    )
    groups = components.groupBy("component").agg(
        F.min("flight_id").alias("group_id"), F.count("*").alias("group_size")
    )
    connected_flights = lookup_join(components, groups, ["component"])
    return (
        flights_raw.select(*FLIGHT_KEY)
        .distinct()
        .join(connected_flights, "flight_id", "left")
        .select(
            "flight_id",
            F.coalesce("group_id", "flight_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_flight_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group flights linked by connecting passengers to assess the impact of a timetable change."""
    sources = Sources(spark, source_dir)
    return group_connected_flights(sources.flights, sources.tickets)
