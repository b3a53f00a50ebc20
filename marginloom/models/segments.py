"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    zeroifnull,
)

from marginloom.concurrency import run_concurrently
from marginloom.functions.money import sum_money
from marginloom.operators.relational import deduplicate
from marginloom.settings import AS_OF
from marginloom.sources.scratch import checkpoint

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.05
# K-means has converged once no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.002


def customer_value_clusters(
    orders: DataFrame, as_of: date = AS_OF, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return each customer's RFM metrics and k-means `segment`, numbered by ascending revenue.

    The features are standardised recency, ln(orders) and ln(1 + revenue). Restarts run on a fine grid,
    so their cost is independent of the number of customers. The best fit initialises Lloyd's
    algorithm, which then runs on all customers until convergence.
    """
    customers = checkpoint(
        deduplicate(orders.where(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("orders"),
            zeroifnull(sum_money("net_revenue_before_refunds")).alias("revenue"),
        )
    )
    raw_features = [
        F.col("recency_days"),
        log("orders"),
        log1p(greatest("revenue", lit(0))),
    ]
    stats = customers.agg(
        *[array(avg(col), stddev_pop(col)) for col in raw_features]
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", lit(0))
    features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(raw_features, stats, strict=True)
    ]

    centroids, max_shift = (
        _init_centroids(customers, features, num_segments, num_restarts),
        math.inf,
    )
    while max_shift > _CONVERGENCE_TOLERANCE:
        clusters = customers.groupBy(_nearest_centroid_index(features, centroids))
        means = dict(clusters.agg(array([avg(col) for col in features])).collect())
        max_shift = max(
            math.dist(mean, centroids[segment]) for segment, mean in means.items()
        )
        centroids = sorted(means.values(), key=lambda centroid: centroid[::-1])
    return customers.withColumn("segment", _nearest_centroid_index(features, centroids))


def _nearest_centroid_index(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col - coordinate) ** 2
            for col, coordinate in zip(features, centroid, strict=True)
        )

    distances = array([squared_distance(centroid) for centroid in centroids])
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(
    customers: DataFrame, features: list[Column], k: int, num_restarts: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost seeded k-means fit on grid cells weighted by customer count."""
    cells = checkpoint(
        customers.groupBy([floor(col / _GRID_CELL_SIZE) for col in features]).agg(
            array_to_vector(array([avg(col) for col in features])).alias("features"),
            count("*").alias("weight"),
        )
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, weightCol="weight", seed=seed, maxIter=60, tol=_GRID_CELL_SIZE / 10
        ).fit(cells)

    if cells.count() <= k:
        centroids = [cell.features for cell in cells.collect()]
    else:
        models = run_concurrently(customers.sparkSession, fit, range(num_restarts))
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return [[float(coordinate) for coordinate in centroid] for centroid in centroids]
