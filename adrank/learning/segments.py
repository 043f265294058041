"""K-means clustering of advertisers by their weekday distribution of ad traffic."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    weekday,
    zip_with,
)

from adrank.operators.active import filter_active
from adrank.operators.counts import drop_incomplete_events
from adrank.session import run_concurrently
from adrank.sources.scratch import materialize

log = logging.getLogger(__name__)

WEEKDAYS = range(7)

# K-means is sensitive to initialisation, so run several restarts of a few iterations each.
TRIAL_STARTS, TRIAL_ITERATIONS = 12, 8

MAX_ITERATIONS = 200

# Centroids have converged once every coordinate changes by less than this.
CONVERGENCE_TOLERANCE = 1e-4


def segment_advertisers(
    ads: DataFrame, active: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each active advertiser's ``events``, ``segment`` and ``distance`` to the segment mean.

    An advertiser's profile is the share of its ad events on each weekday. Every restart uses all
    profiles. The best run is refined until convergence, with one aggregation to ``num_segments``
    rows per iteration. Logs a warning if it does not converge.
    """
    shares = [count_if(weekday("date") == day) / count("*") for day in WEEKDAYS]
    all_profiles = (
        drop_incomplete_events(ads)
        .groupBy("advertiser_id")
        .agg(count("*").alias("events"), array(*shares).alias("profile"))
    )
    profiles = materialize(filter_active(all_profiles, active), "profiles")
    if profiles.isEmpty():
        centroids = means = np.zeros((1, len(WEEKDAYS)))
    else:
        centroids, means = _refine_centroids(
            profiles, _init_centroids(profiles, num_segments, seed)
        )
    squared_distance = _squared_distances(means)[col("segment")]
    assigned = profiles.withColumn("segment", _nearest_centroid(centroids))
    return assigned.withColumn("distance", sqrt(squared_distance)).drop("profile")


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the segment means."""
    means = _update_centroids(profiles, centroids)
    for _ in range(MAX_ITERATIONS):
        if np.abs(means - centroids).max() < CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means
        means = _update_centroids(profiles, means)
    log.warning("the segments have not settled after %d iterations", MAX_ITERATIONS)
    return centroids, means


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: np.ndarray) -> Column:
        squared_diffs = zip_with(
            "profile", lit(centroid), lambda x, y: (x - y) * (x - y)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return array(*map(squared_distance_to, centroids))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    indexed = arrays_zip(
        _squared_distances(centroids), lit(list(range(len(centroids))))
    )
    return array_min(indexed)["1"]


def _update_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each segment's mean profile, reseeding empty segments with the farthest profile."""
    by_segment = profiles.groupBy(_nearest_centroid(centroids).alias("segment"))
    mean_shares = [avg(col("profile")[day]) for day in WEEKDAYS]
    means = centroids.copy()
    empty_segments = set(range(len(centroids)))
    for segment, *mean in by_segment.agg(*mean_shares).collect():
        means[segment] = mean
        empty_segments.remove(segment)
    for segment in empty_segments:
        distance_and_profile = struct(array_min(_squared_distances(means)), "profile")
        means[segment] = profiles.agg(F.max(distance_and_profile)["profile"]).first()[0]
    return means


def _init_centroids(profiles: DataFrame, num_segments: int, seed: int) -> np.ndarray:
    """Return the best k-means|| run's centroids, or the distinct profiles if at most ``num_segments``."""
    distinct_profiles = profiles.select("profile").distinct().sort("profile")
    first_profiles = [
        row["profile"] for row in distinct_profiles.take(num_segments + 1)
    ]
    if len(first_profiles) <= num_segments or num_segments == 1:
        return np.array(first_profiles[:num_segments])
    points = profiles.select(array_to_vector(col("profile")).alias("features"))

    def run_kmeans(run_index: int) -> tuple[float, list[np.ndarray]]:
        kmeans = KMeans(
            k=num_segments,
            seed=seed * TRIAL_STARTS + run_index,
            maxIter=TRIAL_ITERATIONS,
        )
        model = kmeans.fit(points)
        return model.summary.trainingCost, model.clusterCenters()

    runs = run_concurrently(profiles.sparkSession, run_kmeans, range(TRIAL_STARTS))
    _, centroids = min(runs, key=lambda run: run[0])
    # A run can return too few centroids. Pad with duplicates, which stay empty and get reseeded.
    return np.resize(centroids, (num_segments, len(WEEKDAYS)))
