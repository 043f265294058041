"""Deterministic random sampling based on hashing a seed with a row's identifying columns.

Unlike ``rand(seed)``, the values do not depend on partitioning or row order, so task retries
produce the same results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    cos,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

UNIFORM_STEPS = 2**52

# The gamma acceptance rate exceeds 95%, so the probability of 24 rejections is below 1e-31.
GAMMA_PROPOSALS = 24


def random_key(seed: int, salt: str, *id_cols: Column | str) -> Column:
    """Hash ``id_cols`` to a 64-bit random key. Different salts give independent keys."""
    return xxhash64(lit(seed).cast("long"), lit(salt), *id_cols)


def uniform(key: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(key, 12) + 0.5) / float(UNIFORM_STEPS)


def random_index(key: Column, size: int) -> Column:
    """Sample an integer uniformly from 0 to ``size`` - 1, inclusive."""
    return pmod(key, lit(size)).cast("int")


def random_string(key: Column, alphabet: str, length: int) -> Column:
    """Generate a random string of ``length`` characters from ``alphabet``."""
    indices = [
        random_index(xxhash64(key, lit(i)), len(alphabet)) for i in range(length)
    ]
    return concat(*[lit(alphabet).substr(index + 1, lit(1)) for index in indices])


def sample_gamma(key: Column, shape: Column) -> Column:
    """Sample a gamma variate for ``shape`` >= 1 by Marsaglia-Tsang (2000) rejection sampling."""
    shifted_shape = shape - 1 / 3

    def propose(attempt: Column) -> Column:
        u1, u2, u_accept = (uniform(xxhash64(key, attempt, lit(i))) for i in range(3))
        normal = sqrt(-2 * log(u1)) * cos(2 * math.pi * u2)
        cube = F.pow(1 + normal / sqrt(9 * shifted_shape), 3)
        log_threshold = F.pow(normal, 2) / 2 + shifted_shape * (1 - cube + log(cube))
        return when(log(u_accept) < log_threshold, shifted_shape * cube)

    return aggregate(
        sequence(lit(1), lit(GAMMA_PROPOSALS)),
        lit(None).cast("double"),
        lambda acc, attempt: coalesce(acc, propose(attempt)),
    )


def sample_beta(key: Column, a: Column, b: Column) -> Column:
    """Sample a beta variate for shape parameters >= 1."""
    key_a, key_b = (xxhash64(key, lit(salt)) for salt in ("a", "b"))
    return 1 / (1 + sample_gamma(key_b, b) / sample_gamma(key_a, a))
