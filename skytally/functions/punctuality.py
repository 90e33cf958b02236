"""On-time, late and cancelled flight definitions. `departure_delay` is expected in minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME_MINUTES = 15
CANCELLED = "Cancelled"


def is_on_time() -> Column:
    """Return whether a flight is on time. A null delay gives null: neither on time nor late."""
    return F.col("departure_delay") <= ON_TIME_MINUTES


def is_late() -> Column:
    """Return whether a flight is late, or null if the delay is null."""
    return F.col("departure_delay") > ON_TIME_MINUTES


def is_cancelled() -> Column:
    """Return whether the status is exactly 'Cancelled'; false for a null status."""
    return F.col("status").eqNullSafe(CANCELLED)


def positive_delay() -> Column:
    """Return the departure delay if it is positive, otherwise null."""
    return F.when(F.col("departure_delay") > 0, F.col("departure_delay"))


def punctuality_metrics() -> list[Column]:
    """Return aggregates for flight count, on-time rate over all flights and mean positive delay."""
    return [
        F.count("*").alias("total_flights"),
        (F.count_if(is_on_time()) / F.count("*")).alias("otp"),
        F.avg(positive_delay()).alias("avg_delay"),
    ]
