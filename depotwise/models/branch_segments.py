"""K-means segmentation of branches by area and rent."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, lit, log, sqrt, stddev_pop

from depotwise.functions.numbers import is_finite
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import materialize

MEASURES = ("total_area", "sales_area", "rental_rate")

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3


def standardize_branch_features(branches_df: DataFrame) -> DataFrame:
    """Return ``id`` and z-scored log measures for branches with all measures finite and positive."""
    is_valid = reduce(
        and_, (is_finite(col(name)) & (col(name) > 0) for name in MEASURES)
    )
    log_df = branches_df.filter(is_valid).select(
        "id", *(log(name).alias(name) for name in MEASURES)
    )
    moments = log_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in MEASURES)
    ).first()
    z_scores = (
        ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(MEASURES, moments, strict=True)
    )
    return log_df.select("id", *z_scores)


def branch_segments(
    spark: SparkSession, source: Source, segments: int = 6
) -> DataFrame:
    """Return each branch's segment and distance to its centroid; both null for invalid measures."""
    branches_df = open_tables(spark, source)["branch"]
    points_df = _assign_segments(
        materialize(standardize_branch_features(branches_df), "points"), segments
    )
    centroids_df = points_df.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in MEASURES)
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in MEASURES))
    # Safe to broadcast: there is only one centroid per segment.
    joined_df = points_df.join(broadcast(centroids_df), "segment")
    return branches_df.select("id").join(
        joined_df.select("id", "segment", distance.alias("distance")), "id", "left"
    )


def _assign_segments(points_df: DataFrame, num_segments: int) -> DataFrame:
    if len(points_df.take(2)) < 2:
        return points_df.withColumn("segment", lit(0))
    features_df = points_df.withColumn("features", array_to_vector(array(*MEASURES)))
    models = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        ).fit(features_df)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
