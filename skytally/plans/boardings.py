"""Matching of boarding passes to tickets, for jobs that only need pass counts.

This is the only join between the two largest tables, and it shuffles only their keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.operators.joins import never_broadcast
from skytally.operators.skew import collapse_duplicates_if_skewed
from skytally.plans.keys import LEG_KEY


def ticketed_passes(passes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the keys of passes with a matching ticket. Each row represents `copies` passes."""
    return _join_tickets(passes.select(*LEG_KEY), tickets, "left_semi")


def count_passes_per_flight(
    passes: DataFrame, tickets: DataFrame, *group_by: str
) -> DataFrame:
    """Count `passes` per flight id and `group_by` columns; passes without a ticket get a null id.

    All passes are counted, then the few unmatched ones are moved from their flight to the null id.
    """
    unmatched = _join_tickets(passes.select(*LEG_KEY, *group_by), tickets, "left_anti")
    adjustments = unmatched.selectExpr(
        "stack(2, flight_id, -copies, NULL, copies)", *group_by
    )
    counts = passes.selectExpr("flight_id", "1L AS passes", *group_by).union(
        adjustments
    )
    totals = counts.groupBy("flight_id", *group_by).agg(F.sum("passes").alias("passes"))
    return totals.where(F.col("passes") > 0)


def _join_tickets(passes: DataFrame, tickets: DataFrame, how: str) -> DataFrame:
    pass_counts, ticket_counts = run_concurrently(
        passes.sparkSession,
        lambda: collapse_duplicates_if_skewed(passes, LEG_KEY),
        lambda: collapse_duplicates_if_skewed(tickets.select(*LEG_KEY), LEG_KEY),
    )
    return pass_counts.join(
        never_broadcast(ticket_counts.drop("copies")), list(LEG_KEY), how
    )
