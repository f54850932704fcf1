"""Cluster towns into market segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from deedlake import scratch
from deedlake.layers.gold import aggregate_price_stats
from deedlake.layers.silver import market_sales

SEGMENTS = 4
MIN_SALES = 10
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 1000


def segment_towns(
    silver: DataFrame, segments: int = SEGMENTS, min_sales: int = MIN_SALES
) -> DataFrame:
    """Cluster towns with at least `min_sales` market sales by price, volume and residential share.

    K-means runs to convergence on standardized features; the lowest-cost of several runs is kept.
    """
    is_residential = col("property_type").eqNullSafe("RESIDENTIAL").cast("int")
    profiles = (
        aggregate_price_stats(
            market_sales(silver), ["town"], {"homes": (F.sum, is_residential)}
        )
        .filter(col("total_sales") >= min_sales)
        .select(
            "town",
            "total_sales",
            col("median").cast("decimal(13,3)").alias("median_price"),
            (col("homes") / col("total_sales")).alias("residential_share"),
        )
    )
    features = [log("median_price"), log("total_sales"), col("residential_share")]
    towns = scratch.materialize_with_metrics(
        profiles.orderBy("town"),
        means=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    if not any(towns.metrics["deviations"]):
        return towns.rows.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            features, towns.metrics["means"], towns.metrics["deviations"]
        )
    ]
    features_df = towns.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=segments, predictionCol="segment", maxIter=_MAX_ITERATIONS, tol=1e-9
    )
    models = [
        kmeans.setSeed(seed).fit(features_df) for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
