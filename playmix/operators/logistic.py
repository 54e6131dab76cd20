"""Logistic regression on aggregated binomial counts, scored with a native column expression."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, greatest, least, lit

INTERCEPT = "intercept"
RIDGE = 1e-4
# Clipping the log-odds keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 12.0


def fit_logistic(counts_df: DataFrame, features: Mapping[str, str]) -> dict[str, float]:
    """Fit weights for ``INTERCEPT`` and for ``features``, a mapping of names to SQL expressions.

    ``counts_df`` has ``trials`` and ``hits`` for each combination of feature values. Fitting scans it several times,
    so it should be materialized to read the underlying plays only once. If it is empty, all weights are 0.
    """
    if counts_df.isEmpty():
        return dict.fromkeys([*features, INTERCEPT], 0.0)
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({sql})' for sql in features.values())})")
    )
    train_df = counts_df.select(
        vector.alias("features"), expr("hits / trials AS label"), "trials"
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="trials", regParam=RIDGE, tol=1e-3
    ).fit(train_df)
    return {
        **dict(zip(features, map(float, model.coefficients))),
        INTERCEPT: model.intercept,
    }


def log_odds(weights: Mapping[str, float], features: Mapping[str, str]) -> Column:
    """Return the linear predictor of a fitted model."""
    terms = [f"{weights[name]!r}D * double({sql})" for name, sql in features.items()]
    return expr(" + ".join([f"{weights[INTERCEPT]!r}D", *terms]))


def probability(logit: Column) -> Column:
    """Convert log-odds to a probability, after clipping them to +/-``MAX_LOG_ODDS``."""
    return 1 / (1 + exp(-greatest(least(logit, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))))
