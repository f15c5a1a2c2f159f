"""K-means segmentation by activity usage, as an alternative to the engagement tiers."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    greatest,
    lit,
    sqrt,
    transform,
    xxhash64,
)

from trialmetry.config import MART_TIERS
from trialmetry.functions.labels import engagement_tier
from trialmetry.ml.examples import Examples
from trialmetry.ml.logistic import array_sum
from trialmetry.schemas import ORG_ID_COL
from trialmetry.sources.local import collect_bounded, collection_literal

log = logging.getLogger("trialmetry")

MAX_KMEANS_ATTEMPTS = 10


def _distance_to_centroid(centroids: list[np.ndarray], cluster_no: Column) -> Column:
    """Return the Euclidean distance from sparse ``cells`` to centroid ``cluster_no`` (1-based)."""
    centroid = collection_literal(
        [c.tolist() for c in centroids], "array<array<double>>"
    )[cluster_no - 1]
    squared_norms = collection_literal(
        [np.cumsum(c * c)[-1] for c in centroids], "array<double>"
    )

    def sum_squares(term_fn) -> Column:
        terms = transform(
            "cells", lambda entry: term_fn(entry, centroid[entry.position])
        )
        return array_sum(transform(terms, lambda term: term * term))

    zero_entries_sum = greatest(
        squared_norms[cluster_no - 1] - sum_squares(lambda _, mean: mean), lit(0.0)
    )
    return sqrt(zero_entries_sum + sum_squares(lambda entry, mean: entry.value - mean))


def _compute_tier_inertia(points: DataFrame) -> float:
    """Compute the within-cluster sum of squares, using engagement tiers as the clusters."""
    tier = engagement_tier(greatest("unique_acts", lit(1)), MART_TIERS)
    tier_stats = points.groupBy(tier).agg(
        count("*").alias("n"), Summarizer.variance(col("features")).alias("variances")
    )
    return tier_stats.agg(
        F.sum((col("n") - 1) * array_sum(vector_to_array("variances")))
    ).first()[0]


def _with_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column using k-means.

    Retries with new seeds until no cluster is empty and inertia is at most that of the engagement
    tiers, falling back to the best attempt.
    """
    if len(points.select("cells").distinct().take(k + 1)) <= k:
        return points.withColumn("cluster", xxhash64("cells"))
    baseline_inertia = _compute_tier_inertia(points)
    models = {}
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        inertia = model.summary.trainingCost
        models[n_empty, inertia] = model
        if n_empty == 0 and inertia <= baseline_inertia:
            break
    else:
        log.warning(
            "No start of %d gave %d clusters tighter than the tiers.",
            MAX_KMEANS_ATTEMPTS,
            k,
        )
    return models[min(models)].transform(points)


def cluster_by_usage(examples: Examples, k: int = 4, seed: int = 42) -> DataFrame:
    """Return each organisation's cluster (1 is the largest) and its distance to the centroid."""
    points = examples.in_fixed_order(examples.featured(), min_rows=2_000)
    clustered = _with_clusters(points, k, seed)
    cluster_stats = clustered.groupBy("cluster").agg(
        count("*").alias("size"), Summarizer.mean(col("features")).alias("mean")
    )
    clusters = sorted(
        collect_bounded(cluster_stats, k, "clusters"),
        key=lambda c: (-c.size, c.cluster),
    )
    ids_by_size = lit([row.cluster for row in clusters]).cast("array<bigint>")
    cluster_no = array_position(ids_by_size, col("cluster").cast("long")).cast("int")
    distance = _distance_to_centroid(
        [row.mean.toArray() for row in clusters], cluster_no
    ).alias("distance")
    return clustered.select(
        ORG_ID_COL, "unique_acts", cluster_no.alias("cluster_no"), distance
    )
