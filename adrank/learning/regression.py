"""Generalised linear models, fitted by Spark ML and applied as plain column expressions."""

import logging
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

log = logging.getLogger(__name__)

INTERCEPT = "intercept"

# The ridge penalty is PENALTY + PRIOR_EXAMPLES / total weight, so small datasets are shrunk more.
PENALTY, PRIOR_EXAMPLES = 0.01, 30


def fit_correction(
    examples: DataFrame, family: str, offset: Column, features: Mapping[str, Column]
) -> dict[str, float]:
    """Fit an additive correction to ``offset``, a baseline prediction on the family's link scale.

    ``examples`` must have ``label`` and ``weight`` columns. With little data, a ridge penalty keeps
    the coefficients near 0 and the prediction near the baseline. Logs a warning and returns no
    coefficients only if the labels are degenerate, that is, if no example or every example is a
    success.
    """
    feature_columns = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    inputs = examples.select(
        "label", "weight", offset.alias("offset"), *feature_columns
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(inputs)
    training = assembled.drop(*features).persist()
    try:
        min_label, max_label, total_weight = training.agg(
            F.min("label"), F.max("label"), F.sum("weight")
        ).first()
        if not max_label or (family == "binomial" and min_label == 1):
            log.warning(
                "the examples do not differ in outcome, so the first guess stands"
            )
            return {}
        penalty = PENALTY + PRIOR_EXAMPLES / total_weight
        model = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            offsetCol="offset",
            regParam=penalty,
            tol=1e-3,
        ).fit(training)
    finally:
        training.unpersist()
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.tolist())),
    }


def apply_correction(
    offset: Column, features: Mapping[str, Column], coefficients: Mapping[str, float]
) -> Column:
    """Return the linear predictor, which equals ``offset`` if there are no coefficients."""
    terms = {INTERCEPT: lit(1.0), **features}
    return sum(
        (terms[name] * coefficient for name, coefficient in coefficients.items()),
        offset,
    )
