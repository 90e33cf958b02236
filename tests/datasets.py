"""Small source tables for tests. All airports, flights and tickets are synthetic."""

import itertools
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.sources.schemas import SOURCE_SCHEMAS

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def utc_time(value):
    """Parse '09-01' or '09-01 10:00:50' as a UTC timestamp in 2016. Non-strings pass through."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(f"2016-{value}").replace(tzinfo=timezone.utc)


def airport(code, longitude, latitude=0.0, city=None, zone="UTC", name=None):
    name = name or f"{code} International"
    return (
        code,
        name,
        f"{code} City" if city is None else city,
        longitude,
        latitude,
        zone,
    )


def flight(
    flight_id, flight_no, route, departure, aircraft="S10", minutes=90, received="03-01"
):
    departure = utc_time(departure)
    arrival = departure + minutes * MINUTE
    return (
        flight_id,
        flight_no,
        departure,
        arrival,
        *route.split("-"),
        aircraft,
        utc_time(received),
    )


def status(of_flight, status_name, updated, left=None, landed=None, received=None):
    return (
        *of_flight[:3],
        status_name,
        utc_time(left),
        utc_time(landed),
        utc_time(updated),
        utc_time(received or updated),
    )


def ticket(ticket_no, of_flight, amount, fare="Economy", received="08-01"):
    return (ticket_no, *of_flight[:2], fare, Decimal(amount), utc_time(received))


def boarding_pass(ticket_no, of_flight, received=None, seat="1A", order=1):
    return (ticket_no, *of_flight[:2], order, seat, utc_time(received or of_flight[2]))


DICTIONARIES = {
    "airports": [airport("AAA", 10.0), airport("BBB", 19.0), airport("CCC", 28.0)],
    "aircrafts": [("S10", "Ten seats", 5000, 10), ("S02", "Two seats", 1500, 2)],
}


def write_table(path, name, rows):
    arrow_schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_sources(folder, tables):
    """Write one file per source table. Omitted dimensions use defaults; omitted feeds are empty."""
    for name in SOURCE_SCHEMAS:
        write_table(
            Path(folder) / f"{name}.parquet",
            name,
            (DICTIONARIES | tables).get(name, []),
        )
    return str(folder)


class Landing:
    """A landing zone with one directory per source table, to which files are added over time."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._numbers = itertools.count()
        for name in SOURCE_SCHEMAS:
            Path(folder, f"{name}.parquet").mkdir(parents=True)
        self.deliver(**DICTIONARIES)

    def deliver(self, **tables):
        for name, rows in tables.items():
            # Write, then rename atomically, so a running stream never reads a partial file.
            temp_path = Path(self.folder, f"{name}.parquet", ".draft")
            write_table(temp_path, name, rows)
            temp_path.rename(temp_path.with_name(f"{next(self._numbers)}.parquet"))


def tiny_airline():
    """Build a dataset of nine flights on the equator, whose reports can be computed by hand."""
    # flight, tickets sold, ticket price, passengers boarded
    timetable = [
        (flight(1, "FL1", "AAA-BBB", "09-01 00:00:00"), 8, 12000, 7),
        (flight(2, "FL2", "BBB-AAA", "09-10 10:00:50"), 3, 15000, 3),
        (flight(3, "FL3", "AAA-CCC", "09-15 10:00:00"), 9, 10000, 9),
        (flight(4, "FL4", "CCC-AAA", "09-30 23:59:59"), 2, 5000, 2),
        (flight(5, "FL5", "BBB-CCC", "09-20 10:00:00"), 1, 9000, 0),
        (flight(6, "FL6", "CCC-BBB", "09-21 10:00:00"), 0, 0, 1),
        (flight(7, "FL1", "AAA-BBB", "10-01 00:00:00"), 1, 7000, 1),
        (flight(8, "FL2", "BBB-AAA", "08-31 10:00:00"), 0, 0, 0),
        (flight(9, "FL9", "ZZZ-AAA", "09-05 10:00:00", aircraft="X99"), 1, 1000, 0),
    ]
    flights = {row[0]: row for row, *_ in timetable}
    tickets = [
        ticket(n, row, price) for row, sold, price, _ in timetable for n in range(sold)
    ]
    return {
        "flights_raw": list(flights.values()),
        "ticket_flights": [*tickets, ticket(0, (99, "FL99"), 500)],
        "boarding_passes": [
            boarding_pass(n, row)
            for row, *_, boarded in timetable
            for n in range(boarded)
        ],
        "flight_statuses": [
            status(flights[1], "Scheduled", "08-01"),
            status(flights[1], "Arrived", "09-02", left="09-01 00:15:59"),
            status(flights[2], "Arrived", "09-11", left="09-10 10:16:10"),
            status(flights[3], "Arrived", "09-16", left="09-15 09:55:00"),
            status(flights[5], "Cancelled", "09-19"),
            status(flights[8], "Cancelled", "08-30"),
        ],
    }


def messy_airline(seed=1):
    """Generate a small, dense flight network with many edge-case rows.

    Timestamps lie on a coarse grid around month ends and cutoff dates, so ties and boundary
    values are frequent.
    """
    rng = random.Random(seed)
    flights = [_messy_flight(rng, flight_id) for flight_id in range(-2, 420)]
    statuses = [row for of_flight in flights for row in _messy_statuses(rng, of_flight)]
    legs = [
        (ticket_no, leg)
        for ticket_no in range(1500)
        for leg in _messy_trip(rng, flights)
    ]
    tickets = [
        row for ticket_no, leg in legs for row in _messy_tickets(rng, ticket_no, leg)
    ]
    passes = [
        row for ticket_no, leg in legs for row in _messy_passes(rng, ticket_no, leg)
    ]
    conflicting_versions = [
        _messy_flight(rng, row[0]) for row in rng.sample(flights, 25)
    ]
    feeds = {
        "flights_raw": rng.sample(flights, len(flights) - 10) + conflicting_versions,
        "flight_statuses": statuses,
        "ticket_flights": tickets,
        "boarding_passes": passes,
    }
    return {
        **{name: _shuffle_with_duplicates(rng, rows) for name, rows in feeds.items()},
        **_messy_dictionaries(),
        "ticket_exports": [
            (n, "agency/tickets.csv", line) for n, line in enumerate(EXPORT_LINES)
        ],
    }


# Synthetic, deliberately corrupted lines, mapped to their expected validation results.
EXPORT_LINES = {
    "7,8,FL1,Economy,100.50": "ok",
    " 007 , 8 , fl1 ,, -0.5 ": "ok",
    f"{'0' * 40}9223372036854775807,0,FL1,{'Эконом' * 3000},99999999.99": "ok",
    "7,8,\n,Economy,1": "ok",
    None: "empty",
    "": "empty",
    "   ": "empty",
    "\t": "field_count",
    "7;8;FL1;Economy;1": "field_count",
    "7,8,FL1,Economy,100,50": "field_count",
    "7,8,FL1,Economy,1,,,": "field_count",
    "ticket_no,flight_id,flight_no,fare_conditions,amount": "ticket_no",
    "9223372036854775808,8,FL1,Economy,1": "ticket_no",
    "+7,8,FL1,Economy,1": "ticket_no",
    "٧,8,FL1,Economy,1": "ticket_no",
    "7,8\n,FL1,Economy,1": "flight_id",
    "7,\\N,,Economy,1": "flight_id",
    "7,8, ,Economy,NaN": "flight_no",
    "7,8,FL1,Economy,": "amount",
    "7,8,FL1,Economy,1.": "amount",
    "7,8,FL1,Economy,1.234": "amount",
    "7,8,FL1,Economy,123456789": "amount",
    "7,8,FL1,Economy,1\r": "amount",
}


def _messy_dictionaries():
    return {
        "airports": [
            airport("HUB", 37.4, 55.9, "Grand", "Europe/Helsinki"),
            airport("TWN", 37.9, 55.4, "Grand", "Asia/Kathmandu", "Twin international"),
            airport("EST", 179.5, 52.0, "", "America/Adak"),
            airport("WST", -179.5, 51.0, " Ünter ", "Local/Unknown"),
            airport("STH", 30.3, 47.0, "Юг", "+03:00", "South Field"),
            airport("NIL", 5.0, 5.0, zone=""),
        ],
        "aircrafts": [
            ("S04", "Four", 1200, 4),
            ("S08", 'Eight, "long"', 7000, 8),
            ("S20", "Twenty ", 9000, 20),
            ("FRT", "Freighter", 8000, 0),
        ],
        "airport_changes": [
            (*airport("HUB", 37.0, 56.0), utc_time("06-01")),
            (*airport("HUB", 38.0, 56.0), utc_time("06-01")),
            (*airport("HUB", 36.0, 55.0), utc_time("09-15")),
            (*airport("NEW", 50.0, 50.0), utc_time("09-10")),
            (*airport("NEW", 50.0, 50.0), utc_time("09-10")),
        ],
        "aircraft_changes": [
            ("S04", "Four, emptied", 1200, 0, utc_time("06-01")),
            ("FRT", "Freighter, refitted", 8000, 5, utc_time("09-16")),
            ("X99", "Newcomer", 3000, 6, utc_time("03-01")),
        ],
    }


def _messy_flight(rng, flight_id):
    codes = ("HUB", "TWN", "STH", "EST", "WST", "NEW", "hub")
    route = "-".join(rng.choices(codes, (12, 7, 7, 2, 2, 1, 0.4), k=2))
    day = utc_time(
        rng.choice(
            ("07-20", "08-31", "08-31", "09-01", "09-01", "09-14", "09-30", "10-01")
        )
    )
    departure = (
        day
        + rng.randrange(72) * 20 * MINUTE
        + timedelta(seconds=rng.choice((0, 0, 0, 50)))
    )
    flight_no = rng.choice(
        ("SHUTTLE", "SHUTTLE", "FL1", f"FL{flight_id}", f"FL{flight_id}")
    )
    aircraft = rng.choices(
        ("S08", "S04", "S20", "FRT", "X99", None, ""), (20, 5, 5, 1, 1, 1, 1)
    )[0]
    minutes = rng.choices((40, 60, 120, 1500, 0, -40), (10, 10, 5, 1, 1, 1))[0]
    received = rng.choices(("03-01", "06-01", "09-15", "10-01"), (10, 10, 2, 1))[0]
    return flight(flight_id, flight_no, route, departure, aircraft, minutes, received)


def _messy_statuses(rng, of_flight):
    invalid_names = ("cancelled", "Cancelled ", "", "Задержан")
    status_names = ("Arrived", "Departed", "Scheduled", "Cancelled", *invalid_names)
    for _ in range(rng.choice((0, 1, 2, 3, 3, 5))):
        status_name = rng.choices(status_names, (14, 4, 2, 3, 1, 1, 1, 1))[0]
        delay = rng.choice((-5, 0, 15, 15.5, 16, 20, 40, 40, 60)) * MINUTE
        actual_departure = of_flight[2] + delay if rng.random() < 0.85 else None
        has_landed = rng.random() < 0.8
        actual_arrival = (
            of_flight[3] + delay + rng.choice((0, -20)) * MINUTE if has_landed else None
        )
        reported_flight = (*of_flight[:2], of_flight[2] + DAY * (rng.random() < 0.1))
        updated = of_flight[2] + rng.randrange(-2, 3) * DAY
        yield status(
            reported_flight,
            status_name,
            updated,
            actual_departure,
            actual_arrival,
            updated + rng.choice((0, 0, 3)) * DAY,
        )


def _messy_trip(rng, flights):
    trip = [rng.choice(flights)]
    while rng.random() < 0.25:
        arrival, hub = trip[-1][3], trip[-1][5]
        connections = [
            row
            for row in flights
            if row[4] == hub and abs(row[2] - arrival) <= 1.1 * DAY
        ]
        trip.append(rng.choice(connections or flights))
    return trip


def _messy_tickets(rng, ticket_no, leg):
    fares = ("Economy", "Business", "Comfort", " ECONOMY ", "Buſiness", "")
    fare = rng.choices(fares, (20, 4, 2, 1, 1, 1))[0]
    amount = Decimal(rng.randrange(900_000, 1_400_000, 12_345)) / 100
    amount *= rng.choices((1, 0, 100), (60, 1, 1))[0]
    flight_key = (leg[0], leg[1].lower() if rng.random() < 0.03 else leg[1])
    sold_at = leg[2] - rng.choice((95, 60, 30, 14, 14, 7, 1, 0, -2)) * DAY
    if rng.random() < 0.96:
        yield ticket(ticket_no, flight_key, amount, fare, sold_at)
    if rng.random() < 0.1:
        adjustment = rng.choice((-amount, Decimal(50)))
        yield ticket(
            ticket_no, flight_key, adjustment, fare, sold_at + rng.choice((0, 20)) * DAY
        )


def _messy_passes(rng, ticket_no, leg):
    for _ in range(rng.choices((0, 1, 2), (3, 15, 1))[0]):
        scanned_at = leg[2] - rng.choice((0, 10, 20, 20.5, 30, 45, -3000)) * MINUTE
        seat = rng.choice(
            (f"{rng.randrange(1, 9)}A", "1a", " 1A ", "", " ", f"{ticket_no}B")
        )
        flight_key = (leg[0], leg[1] + " " if rng.random() < 0.03 else leg[1])
        yield boarding_pass(
            ticket_no, flight_key, scanned_at, seat, order=rng.randrange(3)
        )


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order with added duplicates, some exact and some received later."""
    duplicates = rng.sample(rows, len(rows) // 12)
    rows = rows + [
        (*row[:-1], row[-1] + rng.choice((0, 1, 20)) * DAY) for row in duplicates
    ]
    return rng.sample(rows, len(rows))
