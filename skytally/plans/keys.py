"""Key columns shared across the warehouse layers."""

FLIGHT_KEY = ("flight_id",)
# `ticket_no` comes first: it is nearly unique, so a sort rarely has to compare the second column.
LEG_KEY = ("ticket_no", "flight_id")
ROUTE_KEY = ("departure_airport", "arrival_airport")
ROUTE_MONTH_KEY = ("departure_month", *ROUTE_KEY)
STATUS_KEY = ("flight_no", "departure_date")
MART_KEY = ("departure_date", *ROUTE_KEY, "aircraft_code", "flight_no")
ROLLUP_KEY = ("departure_date", "aircraft_code")

# Sorts flights chronologically, with `flight_id` as the tiebreaker.
DEPARTURE_ORDER = ("scheduled_departure", "flight_id")
