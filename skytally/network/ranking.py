"""Airport ranking by PageRank over passenger flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.pagerank import pagerank
from skytally.plans.boardings import count_passes_per_flight
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.wide import with_flight
from skytally.sources.feeds import Sources


def rank_airports(boardings: DataFrame, damping: float) -> DataFrame:
    """Run PageRank on the route graph, weighting edges by `passes` and excluding self-loops."""
    origin, destination = map(F.col, ROUTE_KEY)
    valid_boardings = boardings.where(
        (origin != "") & (destination != "") & (origin != destination)
    )
    edges = (
        valid_boardings.groupBy(*ROUTE_KEY)
        .sum("passes")
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, damping).select(
        F.col("node").alias("airport_code"),
        "score",
        F.col("weight_out").alias("passengers_out"),
    )


def airport_pagerank(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank airports by their importance in the network of passenger flows; scores sum to 1."""
    sources = Sources(spark, source_dir)
    passes = count_passes_per_flight(sources.passes, sources.tickets)
    return rank_airports(with_flight(passes, sources.flights), damping)
