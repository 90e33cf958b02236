"""Compare the graph jobs to brute-force Python implementations."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np

from skytally.network.delays import delay_propagation
from skytally.network.groups import connected_flight_groups
from skytally.network.paths import earliest_arrivals, network_shortest_paths
from skytally.network.ranking import airport_pagerank
from skytally.sources.feeds import Sources
from tests.datasets import MINUTE, utc_time, flight, status, write_sources
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_tuples,
)

AIRPORT_COLUMNS = ("departure_airport", "arrival_airport")


def test_pagerank_converges_to_fixed_point(spark, messy_dir):
    trips = collect_tuples(
        run_reference_sql("boardings_wide", messy_dir), *AIRPORT_COLUMNS
    )
    weights = Counter((src, dst) for src, dst in trips if src and dst and src != dst)
    ranks = {
        row["airport_code"]: row
        for row in collect_dicts(airport_pagerank(spark, messy_dir))
    }
    assert set(ranks) == set(itertools.chain(*weights))

    dangling_mass = sum(
        row["score"] for row in ranks.values() if not row["passengers_out"]
    )
    for code, row in ranks.items():
        assert row["passengers_out"] == sum(
            n for (src, _), n in weights.items() if src == code
        )
        inflow = sum(
            ranks[src]["score"] * n / ranks[src]["passengers_out"]
            for (src, dst), n in weights.items()
            if dst == code
        )
        expected = (0.15 + 0.85 * dangling_mass) / len(ranks) + 0.85 * inflow
        assert math.isclose(row["score"], expected, rel_tol=1e-8)


def test_shortest_paths_match_floyd_warshall(spark, sample_dir):
    codes = [
        code
        for (code,) in collect_tuples(
            Sources(spark, sample_dir).airports, "airport_code"
        )
    ]
    index = {code: i for i, code in enumerate(codes)}
    legs, km = np.full((2, len(codes), len(codes)), np.inf)
    flights = run_reference_sql("flights_enriched", sample_dir)
    for src, dst, distance in collect_tuples(flights, *AIRPORT_COLUMNS, "distance_km"):
        if src in index and dst in index:
            legs[index[src], index[dst]], km[index[src], index[dst]] = 1, distance
    for costs, via in itertools.product((legs, km), range(len(codes))):
        np.minimum(costs, costs[:, [via]] + costs[[via], :], out=costs)
    expected = [
        dict(
            origin=codes[a],
            destination=codes[b],
            min_legs=int(legs[a, b]),
            min_km=km[a, b],
        )
        for a, b in np.argwhere(np.isfinite(legs))
        if a != b
    ]
    assert_same_rows(network_shortest_paths(spark, sample_dir), expected)


def test_earliest_arrivals_match_connection_scan(spark, sample_dir):
    flights = sorted(
        (departure, arrival, src, dst)
        for departure, arrival, src, dst, cancelled in collect_tuples(
            run_reference_sql("flight_outcomes", sample_dir),
            *(
                "scheduled_departure",
                "scheduled_arrival",
                *AIRPORT_COLUMNS,
                "cancelled",
            ),
        )
        if not cancelled and utc_time("09-01") <= departure < arrival
    )
    expected = {}
    for origin in {src for _, _, src, _ in flights}:
        arrivals = defaultdict(list)
        for departure, arrival, src, dst in flights:
            inbound_leg_counts = [
                legs for time, legs in arrivals[src] if time + 40 * MINUTE <= departure
            ]
            if dst != origin and (inbound_leg_counts or src == origin):
                arrivals[dst].append((arrival, min(inbound_leg_counts, default=0) + 1))
        expected |= {
            (origin, airport): min(trips)
            for airport, trips in arrivals.items()
            if trips
        }
    assert {
        row[:2]: row[2:] for row in collect_tuples(earliest_arrivals(spark, sample_dir))
    } == expected


def test_earliest_arrivals_prefer_fewer_legs_despite_later_hub_arrival(spark, tmp_path):
    flights = [
        flight(1, "A", "AAA-BBB", "09-01 00:00", minutes=20),
        flight(2, "B", "BBB-CCC", "09-01 01:00", minutes=20),
        flight(3, "C", "AAA-CCC", "09-01 20:00", minutes=200),
        flight(4, "SLOW", "CCC-DDD", "09-02 00:00", minutes=9000),
        flight(5, "FAST", "CCC-DDD", "09-05 00:00", minutes=60),
        flight(6, "TOO SOON", "BBB-DDD", "09-01 00:59:59", minutes=60),
    ]
    trips_df = earliest_arrivals(
        spark, write_sources(tmp_path, {"flights_raw": flights})
    )
    assert sorted(collect_tuples(trips_df.where("origin = 'AAA'").drop("origin"))) == [
        ("BBB", utc_time("09-01 00:20"), 1),
        ("CCC", utc_time("09-01 01:20"), 2),
        ("DDD", utc_time("09-05 01:00"), 2),
    ]


def test_flight_groups_match_disjoint_set_union(spark, messy_dir):
    groups = {
        row["flight_id"]: {row["flight_id"]}
        for row in run_reference_sql("first_flights", messy_dir)
    }
    columns = ("ticket_no", "leg_no", "flight_id", "connects")
    legs = sorted(collect_tuples(run_reference_sql("ticket_legs", messy_dir), *columns))
    for (*_, inbound, _), (*_, outbound, is_connection) in itertools.pairwise(legs):
        if is_connection:
            merged = groups[inbound] | groups[outbound]
            groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (flight_id, min(group), len(group)) for flight_id, group in groups.items()
    )
    assert sorted(collect_tuples(connected_flight_groups(spark, messy_dir))) == expected


def test_delay_propagation_uses_subsecond_precision(spark, tmp_path):
    flights = [
        flight(1, "IN", "AAA-BBB", "09-01 08:00:00.500", minutes=60),
        flight(2, "AT THE LIMIT", "BBB-CCC", "09-01 11:00:00.500"),
        flight(3, "JUST AFTER", "BBB-CCC", "09-01 11:00:00.501"),
        flight(4, "JUST BEFORE", "BBB-CCC", "09-01 09:00:00.499"),
    ]
    delayed_statuses = [
        status(
            row,
            "Arrived",
            "09-02",
            left=row[2] + 90 * MINUTE,
            landed=row[3] + 30 * MINUTE,
        )
        for row in flights
    ]
    source_dir = write_sources(
        tmp_path, {"flights_raw": flights, "flight_statuses": delayed_statuses}
    )
    causes = dict(
        collect_tuples(
            delay_propagation(spark, source_dir), "flight_id", "cause_flight_id"
        )
    )
    assert causes == {1: None, 2: 1, 3: None, 4: None}
