"""Fare class normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FARE_CLASSES = ("Economy", "Comfort", "Business")


def normalize_fare_class(column: str) -> Column:
    """Return the canonical fare class or 'Other', ignoring ASCII case and surrounding spaces."""
    raw_value = F.col(column)
    # Fast path: nearly all values are already canonical and skip regex matching.
    normalized = F.when(raw_value.isin(*FARE_CLASSES), raw_value)
    for fare_class in FARE_CLASSES:
        normalized = normalized.when(
            raw_value.rlike(rf"(?i)\A *{fare_class} *\z"), fare_class
        )
    return normalized.otherwise("Other")
