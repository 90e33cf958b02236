"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration. All run to convergence, regardless of path length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import lookup_join
from skytally.sources.scratch import materialize


def cheapest_paths(
    direct_paths: DataFrame, extend_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum `cost` from each `origin` to every other reachable `destination`.

    `direct_paths` holds the single-leg paths, and `extend_paths` returns all one-leg extensions of
    its input. Only paths improved in the last iteration are extended. The result also has `legs`,
    the fewest legs at that cost, and `fewest_legs`, the fewest at any cost.
    """
    initial_cols = {"legs": F.lit(1), "fewest_legs": F.lit(1), "improved": F.lit(True)}
    incremented_cols = {
        "legs": F.col("legs") + 1,
        "fewest_legs": F.col("fewest_legs") + 1,
    }
    best_paths = materialize(
        _keep_cheapest_paths(direct_paths.withColumns(initial_cols))
    )
    while not (frontier := best_paths.where("improved")).isEmpty():
        extended = (
            extend_paths(frontier)
            .withColumns(incremented_cols)
            .select(*best_paths.columns)
        )
        paths = best_paths.withColumn("improved", F.lit(False)).unionByName(extended)
        best_paths = materialize(_keep_cheapest_paths(paths))
    return best_paths.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with its `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into whichever
    of itself and its neighbors has the smallest hash. The graph shrinks by a constant factor per
    iteration, so even long chains converge quickly. The label is an arbitrary member node.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_to_simple_graph(edges))
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("source", "target"):
            edges = lookup_join(
                edges,
                representatives.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_to_simple_graph(edges))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        resolved = lookup_join(
            representatives, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def find_roots(forest: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for a (`node`, `parent`) forest; a root's parent is null.

    Uses pointer jumping, so a chain of n nodes takes log2(n) iterations.
    """
    has_parent = F.col("parent").isNotNull()
    initial_state = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        has_parent.cast("int").alias("depth"),
        has_parent.alias("climbing"),
    )
    state = materialize(initial_state)
    while not (unresolved := state.where("climbing")).isEmpty():
        ancestors = state.select(
            F.col("node").alias("root"), F.struct("*").alias("above")
        )
        updated = lookup_join(unresolved, ancestors, ["root"], "inner").select(
            "node",
            "above.root",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            "above.climbing",
        )
        resolved = state.where(~F.col("climbing"))
        state = materialize(resolved.unionByName(updated))
    return state.drop("climbing")


def _keep_cheapest_paths(paths: DataFrame) -> DataFrame:
    """Keep the cheapest path per pair. New paths must all have `improved` set and equal `legs`."""
    previous_cost = F.min(F.when(~F.col("improved"), F.col("cost")))
    is_improved = previous_cost.isNull() | (F.min("cost") < previous_cost)
    pairs = paths.where(F.col("origin") != F.col("destination")).groupBy(
        "origin", "destination"
    )
    return pairs.agg(
        F.min("cost").alias("cost"),
        F.when(is_improved, F.max("legs")).otherwise(F.min("legs")).alias("legs"),
        F.min("fewest_legs").alias("fewest_legs"),
        is_improved.alias("improved"),
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    return (
        edges.where(low != high)
        .select(low.alias("source"), high.alias("target"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(build_candidate("source"), build_candidate("target")).alias(
        "candidate"
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("candidate")["node"].alias("component"))
