"""Reassign flights on routes with a demand issue to smaller aircraft.

These routes have sufficient yield but a low load factor, so reducing capacity raises their RASK. A
flight is only reassigned to a model with enough range, enough seats for all tickets sold and an
aircraft available for the whole flight. There is no fleet table, so each model's fleet size is
inferred from its peak concurrent usage in the timetable. The locations of idle aircraft are also
unknown, so the result is a set of model assignments for schedulers to build rotations from.

In each round, all flights bid for the smallest available model, and the bids that save the most
seat-kilometres win each time slot. Rounds repeat until no flight can be reassigned.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import time_slot
from skytally.functions.kpis import KpiTargets, performance_class, safe_divide
from skytally.operators.joins import lookup_join
from skytally.operators.keyed import first_per_key
from skytally.operators.ordered import ordered_groups
from skytally.plans.dictionaries import filter_known_airports, with_aircraft
from skytally.plans.flights import with_route_distance
from skytally.plans.keys import FLIGHT_KEY, ROUTE_KEY
from skytally.plans.legs import with_sales_metrics
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Dictionaries, Sources
from skytally.sources.scratch import materialize

# An aircraft is occupied in every slot that overlaps its flight or the following turnaround.
SLOT = timedelta(minutes=30)
TURNAROUND = timedelta(minutes=30)

_MODEL_SLOT_KEY = ("model", "slot")
_BID_COLUMNS = (*FLIGHT_KEY, "model", "capacity", "ask_change")


def reassign_fleet(
    flights: DataFrame, dictionaries: Dictionaries, targets: KpiTargets
) -> DataFrame:
    """Reassign aircraft models and return one row per non-cancelled flight.

    `flights` contains flight outcomes enriched by `with_sales_metrics`.
    """
    operating = with_route_distance(
        flights.where(~F.col("cancelled")), dictionaries.airports
    )
    with_capacity = with_aircraft(operating, dictionaries.aircrafts, "capacity").fillna(
        0, ["capacity"]
    )
    timetable = materialize(
        _with_demand_issue(materialize(with_capacity), dictionaries.airports, targets)
    )

    is_reassignable = F.col("demand_issue") & (
        F.col("scheduled_arrival") > F.col("scheduled_departure")
    )
    fixed_usage = materialize(
        _count_aircraft_in_use(_build_assignments(timetable.where(~is_reassignable)))
    )
    plan = _build_assignments(timetable.where(is_reassignable))
    fleet = materialize(
        _infer_fleet(_count_aircraft_in_use(plan, fixed_usage), dictionaries.aircrafts)
    )
    while not (
        bids := materialize(
            _generate_bids(plan, _count_aircraft_in_use(plan, fixed_usage), fleet)
        )
    ).isEmpty():
        updates = {name: F.coalesce(f"won.{name}", name) for name in ("model", "seats")}
        updated_plan = plan.join(
            _select_winning_bids(bids), "flight_id", "left"
        ).withColumns(updates)
        plan = materialize(updated_plan.drop("won"))
    return _build_reassignment_report(timetable, plan, targets)


def _with_demand_issue(
    flights: DataFrame, airports: DataFrame, targets: KpiTargets
) -> DataFrame:
    """Flag routes with a known distance whose flown flights are classified as "Demand Issue"."""
    distance_km = F.col("distance_km")
    routes = filter_known_airports(flights.where("flown"), airports).groupBy(*ROUTE_KEY)
    totals = routes.agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("capacity") * distance_km).alias("ask"),
        F.sum(F.col("boarded") * distance_km).alias("rpk"),
    )
    has_demand_issue = (performance_class(targets) == "Demand Issue").alias(
        "demand_issue"
    )
    return lookup_join(
        flights, totals.select(*ROUTE_KEY, has_demand_issue), ROUTE_KEY
    ).fillna(False, ["demand_issue"])


def _build_assignments(flights: DataFrame) -> DataFrame:
    available_at = F.greatest("scheduled_departure", "scheduled_arrival") + TURNAROUND
    return flights.select(
        *FLIGHT_KEY,
        "sold",
        "distance_km",
        F.col("aircraft_code").alias("model"),
        F.col("capacity").alias("seats"),
        time_slot("scheduled_departure", SLOT).alias("first_slot"),
        time_slot(available_at, SLOT).alias("last_slot"),
    )


def _explode_slots(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn(
        "slot", F.explode(F.sequence("first_slot", "last_slot"))
    )


def _count_aircraft_in_use(
    assignments: DataFrame, base_usage: DataFrame | None = None
) -> DataFrame:
    """Count the aircraft `in_use` per model and slot, adding `base_usage` if given."""
    usage = _explode_slots(assignments).select(
        *_MODEL_SLOT_KEY, F.lit(1).alias("in_use")
    )
    if base_usage is not None:
        usage = usage.unionByName(base_usage)
    return usage.groupBy(*_MODEL_SLOT_KEY).agg(F.sum("in_use").alias("in_use"))


def _infer_fleet(usage: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Infer the fleet size (`owned`) of each scheduled passenger model from its peak usage."""
    peak_usage = usage.groupBy("model").agg(F.max("in_use").alias("owned"))
    model_specs = aircrafts.selectExpr("aircraft_code AS model", "capacity", "range_km")
    return model_specs.where(F.col("capacity") > 0).join(peak_usage, "model")


def _generate_bids(plan: DataFrame, usage: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each flight's smallest available model, as one row per slot with its `spare` count."""

    def is_eligible(model: Column) -> Column:
        capacity_in_bounds = model["capacity"].between(
            F.col("sold"), F.col("seats") - 1
        )
        return capacity_in_bounds & (model["range_km"] >= F.col("distance_km"))

    # The array stays small: at most one entry per row of the aircraft lookup table.
    catalogue = fleet.select(F.collect_list(F.struct("*"))).scalar()
    candidates = (
        plan.withColumn("catalogue", catalogue)
        .drop("model")
        .select("*", F.inline(F.filter("catalogue", is_eligible)))
        .withColumn(
            "ask_change", (F.col("capacity") - F.col("seats")) * F.col("distance_km")
        )
    )
    spare = (F.col("owned") - F.zeroifnull("in_use")).alias("spare")
    available = (
        lookup_join(_explode_slots(candidates), usage, _MODEL_SLOT_KEY)
        .groupBy(*_BID_COLUMNS)
        .agg(F.collect_list(F.struct("slot", spare)).alias("slots"))
        .where(F.array_min("slots.spare") > 0)
    )
    return first_per_key(available, FLIGHT_KEY, ["capacity", "model"]).select(
        *_BID_COLUMNS, F.inline("slots")
    )


def _select_winning_bids(bids: DataFrame) -> DataFrame:
    """Select bids ranked within the `spare` count in all their slots. The top bid always wins."""
    ranked = (
        ordered_groups(bids, _MODEL_SLOT_KEY, ["ask_change", "flight_id"])
        .position("place")
        .rows
    )
    evaluated = ranked.groupBy(*_BID_COLUMNS).agg(
        F.every(F.col("place") <= F.col("spare")).alias("fits")
    )
    assignment = F.struct("model", F.col("capacity").alias("seats"))
    return evaluated.where("fits").select(*FLIGHT_KEY, assignment.alias("won"))


def _build_reassignment_report(
    timetable: DataFrame, plan: DataFrame, targets: KpiTargets
) -> DataFrame:
    """Report each flight's new model and its route's RASK before and after, over flown flights."""
    flights = timetable.join(
        plan.select(*FLIGHT_KEY, "model", "seats"), "flight_id", "left"
    )
    flights = flights.withColumn("new_capacity", F.coalesce("seats", "capacity"))

    def rask(capacity_col: str) -> Column:
        return safe_divide(
            F.sum("revenue"), F.sum(F.col(capacity_col) * F.col("distance_km"))
        )

    routes = flights.where("flown").groupBy(*ROUTE_KEY)
    route_rask = routes.agg(
        rask("capacity").alias("route_rask_before"),
        rask("new_capacity").alias("route_rask_after"),
    )
    return lookup_join(flights, route_rask, ROUTE_KEY).select(
        "flight_id",
        "scheduled_departure",
        "scheduled_arrival",
        *ROUTE_KEY,
        "distance_km",
        "sold",
        "demand_issue",
        "aircraft_code",
        "capacity",
        F.coalesce("model", "aircraft_code").alias("new_aircraft_code"),
        "new_capacity",
        ((F.col("capacity") - F.col("new_capacity")) * F.col("distance_km")).alias(
            "ask_saved"
        ),
        "route_rask_before",
        "route_rask_after",
        (F.col("route_rask_after") >= targets.target_rask).alias("route_meets_target"),
    )


def fleet_reassignment(
    spark: SparkSession, source_dir: str, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Assign smaller aircraft to low-demand routes to raise RASK, within range and fleet limits."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    flights = with_sales_metrics(flights, sources.tickets, sources.passes)
    return reassign_fleet(flights, sources.dictionaries, targets)
