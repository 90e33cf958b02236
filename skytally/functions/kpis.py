"""Commercial KPIs: yield, load factor, RASK and route performance class.

The expressions read the aggregated measures `ask` (available seat-kilometres), `revenue` and `rpk`
(revenue passenger-kilometres), so every ratio is a ratio of sums and never a mean of ratios.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare ratios at this precision so that summation order cannot change a classification.
RATIO_PLACES = 9


@dataclass(frozen=True)
class KpiTargets:
    """Yield (per passenger-km), load factor and RASK (per seat-km) targets for a healthy route."""

    min_yield: float = 11.0
    min_load: float = 0.7
    target_rask: float = 7.7


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all revenue totals."""
    return amount.cast("decimal(18,2)")


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return to_money(F.coalesce(F.sum(amount), F.lit(0)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def commercial_ratios() -> dict[str, Column]:
    """Return yield, load factor (not capped at 1) and RASK expressions, keyed by column name."""
    return {
        "yield": safe_divide("revenue", "rpk"),
        "load_factor": safe_divide("rpk", "ask"),
        "rask": safe_divide("revenue", "ask"),
    }


def round_for_display(value: Column, scale: int) -> Column:
    """Round half to even, after removing floating-point error that could mask a tie."""
    return F.bround(F.round(value, RATIO_PLACES), scale)


def revenue_gap(targets: KpiTargets) -> Column:
    """Return actual revenue minus the revenue the capacity would earn at the target RASK."""
    return _as_double("revenue") - targets.target_rask * F.col("ask")


def performance_class(targets: KpiTargets, load_tolerance: float = 0.0) -> Column:
    """'Healthy', 'Demand Issue' (too empty), 'Pricing Issue' (too cheap) or 'Poor'.

    Revenue without passengers is an infinite yield, and 0/0 passes no test. A cheap route whose
    load misses the target by at most `load_tolerance` still counts as a pricing issue.
    """
    route_yield = _comparable_ratio("revenue", "rpk")
    load_factor = _comparable_ratio("rpk", "ask")
    meets_yield_target = route_yield >= targets.min_yield
    load_within_tolerance = load_factor >= round(
        targets.min_load - load_tolerance, RATIO_PLACES
    )
    return (
        F.when(meets_yield_target & (load_factor >= targets.min_load), "Healthy")
        .when(meets_yield_target & (load_factor < targets.min_load), "Demand Issue")
        .when(~meets_yield_target & load_within_tolerance, "Pricing Issue")
        .otherwise("Poor")
    )


def route_label() -> Column:
    """Format a directed route as 'DEP - ARR'."""
    return F.concat("departure_airport", F.lit(" - "), "arrival_airport")


def _comparable_ratio(numerator: str, denominator: str) -> Column:
    inf_if_positive = F.when(F.col(numerator) > 0, float("inf"))
    return F.coalesce(
        F.round(safe_divide(numerator, denominator), RATIO_PLACES), inf_if_positive
    )


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
