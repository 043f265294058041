"""Column expressions for scores, ratios and ranking order."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, desc_nulls_last, sqrt, struct, when

from adrank.policy import LIST_LENGTH


def ctr(click_col: str = "click", impression_col: str = "impression") -> Column:
    """Compute the click-through rate (clicks per impression).

    Returns Infinity for clicks without impressions, null if both are zero, and never NaN.
    Clicks do not require a matching impression, so the rate can exceed 1.
    """
    clicks = col(click_col)
    impressions = col(impression_col)
    return when(impressions > 0, clicks / impressions).when(clicks > 0, float("inf"))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 with no successes."""
    rate = successes / trials
    z2_over_n = z * z / trials
    margin = z * sqrt((rate * (1 - rate) + z2_over_n / 4) / trials)
    return when(
        successes > 0, (rate + z2_over_n / 2 - margin) / (1 + z2_over_n)
    ).otherwise(0.0)


def slot_fraction(product_count: Column, num_slots: int = LIST_LENGTH) -> Column:
    """Return ``product_count`` as a fraction of a full list, as a decimal with scale 2."""
    return (product_count.cast("decimal(20,0)") / num_slots).cast("decimal(22,2)")


def format_slot_fraction(product_count: Column, num_slots: int = LIST_LENGTH) -> Column:
    """Format ``slot_fraction`` as an unpadded string, such as ``0.05`` or ``1.00``."""
    return slot_fraction(product_count, num_slots).cast("string")


def ranking_order(score_col: str = "score") -> list[Column]:
    """Return the sort order for all lists: score descending, nulls last, product id ascending."""
    return [desc_nulls_last(score_col), asc("product_id")]


def ranking_sort_key(score_col: str = "score") -> Column:
    """Build a struct whose ascending order matches ``ranking_order``, for use in aggregates."""
    score = col(score_col)
    return struct(
        score.isNull().alias("unscored"), (-score).alias("negated"), "product_id"
    )
