"""Route segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.errors import ConvergenceError
from skytally.functions.kpis import commercial_ratios
from skytally.models.learning import max_iterations, require_convergence
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.mart import build_mart, sum_measures, filter_valid_months
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

# k-means can produce an empty cluster. Retry with a new seed, up to this many attempts in total.
MAX_STARTS = 20


def segment_routes(mart: DataFrame, segments: int) -> DataFrame:
    """Cluster routes by k-means on standardized ln(yield), load factor and ln(ASK)."""
    totals = sum_measures(filter_valid_months(mart), ROUTE_KEY)
    active = totals.where("revenue > 0 AND rpk > 0 AND ask > 0").withColumns(
        commercial_ratios()
    )
    routes = materialize(active.select(*ROUTE_KEY, "yield", "load_factor", "ask"))
    features = [F.log("yield"), F.col("load_factor"), F.log("ask")]
    distinct_count, *stats = routes.agg(
        F.count_distinct(*features), *map(_scaling_stats, features)
    ).first()
    num_clusters = min(segments, distinct_count)
    if num_clusters < 2:
        return routes.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    points = routes.withColumn("features", array_to_vector(F.array(*scaled_features)))
    spark = mart.sparkSession
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=max_iterations(spark),
        tol=0.0,
        predictionCol="segment",
    )
    for seed in range(MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        require_convergence(spark, model.summary.numIter)
        if all(model.summary.clusterSizes):
            return model.transform(points).drop("features")
    raise ConvergenceError(
        f"each of {MAX_STARTS} starts left a segment empty; ask for fewer"
    )


def _scaling_stats(axis: Column) -> Column:
    return F.struct(F.avg(axis), F.stddev_pop(axis), F.min(axis) < F.max(axis))


def route_segments(
    spark: SparkSession, source_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster routes by yield, load factor and size to cross-check the fixed health classes."""
    sources = Sources(spark, source_dir)
    return segment_routes(build_mart(sources.delivery, sources.dictionaries), segments)
