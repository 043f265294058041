"""Binary codes for unit vectors using iterative quantisation (Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal axes and rotated to minimise their distance to
the vertices of a hypercube. Rotations from several random initialisations form one long code, split
into one substring per hash table (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_AXES = 64
ROTATION_ITERATIONS = 20
MAX_TABLES = 128
MAX_KEY_BITS = 30

# Target bucket size, which determines the number of bits per substring.
VECTORS_PER_BUCKET = 64

CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class Quantiser:
    """Hyperplanes in ``tables`` groups of ``key_bits``, and the Hamming radius for a match."""

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as one key per hash table."""
        bits = (unit_vectors - self.centre) @ self.planes > 0
        bit_weights = 1 << np.arange(self.key_bits, dtype=np.int32)
        return bits.reshape(len(unit_vectors), self.tables, self.key_bits) @ bit_weights


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on unit vectors to reach the target ``recall`` at the similarity threshold.

    Recall is the fraction of synthetic pairs, with cosine similarity exactly ``threshold``, that
    share a key. Key length is derived from ``num_vectors`` and reduced if it needs too many tables.
    """
    rng = np.random.default_rng(seed)
    anchors, neighbours = _generate_calibration_pairs(sample, threshold, rng)
    # Pad with random directions so that a tiny or low-rank sample leaves no axis undefined.
    padding = l2_normalize(rng.standard_normal((2 * MAX_AXES, sample.shape[1])))
    points = np.concatenate([sample, padding])
    centre = points.mean(axis=0)
    centred = points - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_AXES:]
    projected = (centred @ axes).astype(np.float32)

    planes = np.empty((len(centre), 0))
    max_bits = min(
        MAX_KEY_BITS, max(0, math.ceil(math.log2(num_vectors / VECTORS_PER_BUCKET)))
    )
    layouts = (
        (bits, n) for bits in range(max_bits, -1, -1) for n in range(1, MAX_TABLES + 1)
    )
    bit_flips = np.empty((CALIBRATION_PAIRS, 0), bool)
    for key_bits, num_tables in layouts:
        while planes.shape[1] < key_bits * num_tables:
            planes = np.hstack([planes, axes @ learn_rotation(projected, rng)])
            bit_flips = ((anchors - centre) @ planes > 0) != (
                (neighbours - centre) @ planes > 0
            )
        table_flips = bit_flips[:, : key_bits * num_tables].reshape(
            CALIBRATION_PAIRS, num_tables, key_bits
        )
        if 1 - table_flips.any(axis=2).all(axis=1).mean() >= recall:
            break
    radius = int(table_flips.sum(axis=(1, 2)).max())
    return Quantiser(
        centre, planes[:, : key_bits * num_tables], num_tables, key_bits, radius
    )


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each sampled vector with a copy rotated towards another sample plus random noise."""
    anchors, directions = (rng.choice(sample, CALIBRATION_PAIRS) for _ in range(2))
    orthogonal = directions + l2_normalize(rng.standard_normal(anchors.shape))
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
