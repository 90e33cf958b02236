"""Schema definitions for the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skytally.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(18, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    inherited = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


AIRCRAFTS = schema(aircraft_code=TEXT, model=TEXT, range_km=INT, capacity=INT)
AIRPORTS = schema(
    airport_code=TEXT,
    airport_name=TEXT,
    city=TEXT,
    longitude=FLOAT,
    latitude=FLOAT,
    timezone=TEXT,
)

FLIGHT_IDENTITY = schema(flight_id=LONG, flight_no=TEXT)
SCHEDULE = schema(
    scheduled_departure=TIMESTAMP,
    scheduled_arrival=TIMESTAMP,
    departure_airport=TEXT,
    arrival_airport=TEXT,
    aircraft_code=TEXT,
)
STATUS = schema(
    FLIGHT_IDENTITY,
    scheduled_departure=TIMESTAMP,
    status=TEXT,
    actual_departure=TIMESTAMP,
    actual_arrival=TIMESTAMP,
)
SALE = schema(
    ticket_no=LONG, flight_id=LONG, flight_no=TEXT, fare_conditions=TEXT, amount=PRICE
)
LEG_EVENT = schema(flight_id=LONG, ticket_no=LONG, received_at=TIMESTAMP)

FLIGHTS = schema(FLIGHT_IDENTITY, SCHEDULE, received_at=TIMESTAMP)
STATUSES = schema(STATUS, updated_at=TIMESTAMP, received_at=TIMESTAMP)
TICKETS = schema(SALE, received_at=TIMESTAMP)
PASSES = schema(
    ticket_no=LONG,
    flight_id=LONG,
    flight_no=TEXT,
    boarding_no=INT,
    seat_no=TEXT,
    received_at=TIMESTAMP,
)

SOURCE_SCHEMAS = {
    "aircrafts": AIRCRAFTS,
    "airports": AIRPORTS,
    "aircraft_changes": schema(AIRCRAFTS, changed_at=TIMESTAMP),
    "airport_changes": schema(AIRPORTS, changed_at=TIMESTAMP),
    "flights_raw": FLIGHTS,
    "flight_statuses": STATUSES,
    "ticket_flights": TICKETS,
    "boarding_passes": PASSES,
    "ticket_exports": schema(line_id=LONG, file_name=TEXT, raw_line=TEXT),
}


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise SchemaMismatchError unless column names and types match exactly, ignoring order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{col} is {actual_types.get(col, 'absent')}, expected {expected_types.get(col, 'absent')}"
        for col in expected_types | actual_types
        if actual_types.get(col) != expected_types.get(col)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
