"""Empirical Bayes smoothing of click rates with a beta prior, and ranking by Thompson sampling."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from adrank.functions.draws import sample_beta, random_key
from adrank.functions.scores import ranking_order
from adrank.operators.active import filter_active
from adrank.operators.counts import count_ad_events, count_trials
from adrank.operators.ordering import top_k
from adrank.policy import LIST_LENGTH
from adrank.schemas import PRODUCT_KEY
from adrank.sources.scratch import materialize

# Lower and upper bounds for alpha and beta.
LOWEST, HIGHEST = 0.01, 10_000.0

# Number of alpha + beta values in the grid search that precedes refinement.
GRID_POINTS = 40

# Stopping criteria for root finding: relative interval width and maximum iterations.
PRECISION, MOST_STEPS = 1e-12, 200

# Shift applied to arguments via the gamma recurrence, so that the asymptotic series is accurate.
GAMMA_RECURRENCE_SHIFT = 10


def compute_smoothed_rates(ads: DataFrame) -> DataFrame:
    """Return each product's click rate, shrunk towards a beta prior fitted to all products."""
    products = materialize(count_trials(ads, PRODUCT_KEY), "trials")
    alpha, beta = fit_beta_prior(products)
    rate = (col("click") + alpha) / (col("trials") + alpha + beta)
    return products.withColumns(
        {"alpha": lit(alpha), "beta": lit(beta), "smoothed_rate": rate}
    )


def rank_by_thompson_sampling(
    ads: DataFrame,
    active: DataFrame,
    seed: int = 0,
    prior: tuple[float, float] = (1, 99),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Sample a click rate from each product's posterior and flag the top ``k`` per advertiser.

    Rarely shown products have wide posteriors, so they are sometimes selected. Both ``prior``
    parameters must be at least 1. Samples are deterministic for a given seed and counts.
    """
    if min(prior) < 1:
        raise ValueError("both parameters of the prior must be at least 1")
    rng_key = random_key(seed, "explore", *PRODUCT_KEY)
    samples = (
        filter_active(count_ad_events(ads, PRODUCT_KEY), active)
        .filter(col("click") + col("impression") > 0)
        .withColumn(
            "draw",
            sample_beta(rng_key, col("click") + prior[0], col("impression") + prior[1]),
        )
    )
    top_products = top_k(samples, ["advertiser_id"], ranking_order("draw"), k).select(
        *PRODUCT_KEY, "rank"
    )
    ranked = samples.join(top_products, list(PRODUCT_KEY), "left")
    return ranked.withColumn("selected", col("rank").isNotNull()).drop("rank")


def fit_beta_prior(products: DataFrame) -> tuple[float, float]:
    """Fit alpha and beta by maximising the beta-binomial likelihood of ``click`` given ``trials``.

    The likelihood depends only on three histograms: clicks, non-clicks and trials. At most
    sqrt(2N) + 1 distinct counts can sum to N, so even a trillion events give fewer than 1.5 million
    bins each. The histograms are collected to the driver, so optimisation needs no further scans.
    """
    counts = array("click", col("trials") - col("click"), "trials")
    bins = products.select(posexplode(counts)).groupBy("pos", "col").count().toArrow()
    histogram_ids, values, weights = (
        column.to_numpy() for column in bins.sort_by("col").columns
    )
    if not len(histogram_ids):
        return 1.0, 1.0
    histograms = [
        _Histogram(values[histogram_ids == i], weights[histogram_ids == i])
        for i in range(3)
    ]
    return _maximize_likelihood(*histograms)


@dataclass(frozen=True)
class _Histogram:
    values: np.ndarray
    weights: np.ndarray

    def log_rising(self, x: float) -> float:
        """Return the weighted sum of ln Gamma(value + x) - ln Gamma(x)."""
        return float(self.weights @ (_log_gamma(self.values + x) - _log_gamma(x)))

    def slope(self, x: float) -> float:
        """Return the derivative of ``log_rising`` at ``x``."""
        return float(self.weights @ (_digamma(self.values + x) - _digamma(x)))


def _maximize_likelihood(
    clicks: _Histogram, non_clicks: _Histogram, trials: _Histogram
) -> tuple[float, float]:
    """Maximise the profile likelihood over alpha + beta. For a fixed sum, the problem is concave."""

    def fit_alpha_beta(concentration: float) -> tuple[float, float]:
        min_alpha = max(LOWEST, concentration - HIGHEST)
        max_alpha = min(HIGHEST, concentration - LOWEST)
        alpha = _maximize_concave(
            lambda x: clicks.slope(x) - non_clicks.slope(concentration - x),
            min_alpha,
            max_alpha,
        )
        return alpha, min(max(concentration - alpha, LOWEST), HIGHEST)

    def log_likelihood(concentration: float) -> float:
        alpha, beta = fit_alpha_beta(concentration)
        return (
            clicks.log_rising(alpha)
            + non_clicks.log_rising(beta)
            - trials.log_rising(concentration)
        )

    def gradient(concentration: float) -> float:
        alpha, beta = fit_alpha_beta(concentration)
        free_param_grad = (
            non_clicks.slope(beta)
            if alpha in (LOWEST, HIGHEST)
            else clicks.slope(alpha)
        )
        return free_param_grad - trials.slope(concentration)

    grid = np.geomspace(2 * LOWEST, 2 * HIGHEST, GRID_POINTS).tolist()
    best_index = max(range(GRID_POINTS), key=lambda i: log_likelihood(grid[i]))
    low = grid[max(best_index - 1, 0)]
    high = grid[min(best_index + 1, GRID_POINTS - 1)]
    # The gradient is discontinuous where a parameter reaches its bound, so bisect on its sign.
    while high - low > PRECISION * high:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return fit_alpha_beta(high)


def _maximize_concave(
    gradient: Callable[[float], float], low: float, high: float
) -> float:
    """Find a smooth concave function's argmax on an interval, by the Illinois method on its gradient."""
    grad_low = gradient(low)
    grad_high = gradient(high)
    if grad_low <= 0 or grad_high >= 0:
        return low if grad_low <= 0 else high
    endpoint = low
    grad_endpoint = grad_low
    x = high
    grad_x = grad_high
    for _ in range(MOST_STEPS):
        if grad_x == 0 or abs(x - endpoint) <= PRECISION * x:
            break
        x_next = x - grad_x * (x - endpoint) / (grad_x - grad_endpoint)
        grad_next = gradient(x_next)
        endpoint, grad_endpoint = (
            (x, grad_x) if grad_next * grad_x < 0 else (endpoint, grad_endpoint / 2)
        )
        x, grad_x = x_next, grad_next
    return x


def _log_gamma(x: np.ndarray | float) -> np.ndarray:
    """Approximate ln Gamma up to an additive constant, using Stirling's series."""
    y = x + GAMMA_RECURRENCE_SHIFT
    series = (
        (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    )
    return series - np.log(np.add.outer(x, np.arange(GAMMA_RECURRENCE_SHIFT))).sum(
        axis=-1
    )


def _digamma(x: np.ndarray | float) -> np.ndarray:
    y = x + GAMMA_RECURRENCE_SHIFT
    inv_square = 1 / (y * y)
    tail = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(y)
        - 0.5 / y
        - tail
        - (1 / np.add.outer(x, np.arange(GAMMA_RECURRENCE_SHIFT))).sum(axis=-1)
    )
