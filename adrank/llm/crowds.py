"""Dense clusters of unit vectors, whose members are known to match without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the full angle of each
other. The number of matches inside a cluster therefore follows from its size.
"""

import math
from dataclasses import dataclass

import numpy as np

from adrank.llm.quantisation import l2_normalize

# Minimum number of sampled vectors per cluster. This also bounds the number of clusters.
MIN_SAMPLED_MEMBERS = 4

# Margin inside the cluster boundary, so that rounding cannot push a pair below the threshold.
BOUNDARY_EPSILON = 1e-9

ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class DenseClusters:
    """Cluster centroids and the minimum cosine similarity to a centroid required for membership."""

    centres: np.ndarray
    least_cosine: float

    def names(self, unit_vectors: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
        """Return each vector's first matching cluster as a negative id, or its item id if none."""
        if not len(self.centres):
            return item_ids
        is_member = unit_vectors @ self.centres.T >= self.least_cosine
        return np.where(is_member.any(axis=1), -1 - is_member.argmax(axis=1), item_ids)


def find_dense_clusters(sample: np.ndarray, threshold: float) -> DenseClusters:
    """Find dense clusters in a sample, largest first. Missing one only affects performance."""
    min_cosine = math.sqrt((1 + threshold) / 2) + BOUNDARY_EPSILON
    batches = np.split(sample, range(ROWS_PER_BATCH, len(sample), ROWS_PER_BATCH))
    neighbour_counts = np.concatenate(
        [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
    )
    centroids = []
    is_candidate = neighbour_counts >= MIN_SAMPLED_MEMBERS
    for pivot in np.argsort(-neighbour_counts, kind="stable"):
        if not is_candidate[pivot]:
            continue
        is_neighbour = is_candidate & (sample @ sample[pivot] >= threshold)
        is_neighbour[pivot] = True
        is_candidate &= ~is_neighbour
        (centroid,) = l2_normalize(sample[is_neighbour].sum(axis=0, keepdims=True))
        if (sample[is_neighbour] @ centroid >= min_cosine).sum() >= MIN_SAMPLED_MEMBERS:
            centroids.append(centroid)
    return DenseClusters(np.array(centroids), min_cosine)
