"""Bootstrap standard errors of shares, resampling whole weeks because plays within a game are not independent."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_standard_errors(
    weekly_counts: Column, seed: int, num_resamples: int
) -> Column:
    """Estimate the standard error of each category's share from one team's array of weekly count arrays."""

    @pandas_udf("ARRAY<DOUBLE>")
    def compute_standard_errors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        plans = {}
        for batch in batches:
            for num_weeks in set(batch.map(len)) - set(plans):
                plans[num_weeks] = build_resampling_plan(num_weeks, seed, num_resamples)
            yield batch.map(
                lambda counts: compute_share_stddevs(
                    np.stack(counts), *plans[len(counts)]
                )
            )

    return compute_standard_errors(weekly_counts)


def build_resampling_plan(
    num_weeks: int, seed: int, num_resamples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-week draw counts and probability weights of approximately ``num_resamples`` resamples.

    Rare resamples with very few distinct weeks can dominate the variance, and simple random sampling would miss them.
    Resamples are therefore stratified by distinct week count, and every rotation is used to treat all weeks equally.
    """
    rng = np.random.default_rng([seed, num_weeks])
    distinct_counts = np.arange(num_weeks + 1)
    transition_matrix = np.diag(distinct_counts / num_weeks) + np.diag(
        1 - distinct_counts[:-1] / num_weeks, 1
    )
    # probs[n][a, b] is the probability of going from a to b distinct weeks in n more draws.
    probs = [np.linalg.matrix_power(transition_matrix, n) for n in range(num_weeks + 1)]
    stratum_probs = probs[num_weeks][0, 1:]
    stratum_sizes = np.ceil(
        num_resamples / num_weeks * (stratum_probs + 1 / num_weeks) / 2
    ).astype(int)

    targets = np.repeat(distinct_counts[1:], stratum_sizes)
    draws, seen = np.zeros((len(targets), num_weeks)), np.zeros(len(targets), int)
    for n in reversed(range(num_weeks)):
        is_repeat = (
            rng.random(len(targets)) * probs[n + 1][seen, targets]
            < seen / num_weeks * probs[n][seen, targets]
        )
        draws[
            np.arange(len(targets)),
            np.where(is_repeat, rng.integers(np.maximum(seen, 1)), seen),
        ] += 1
        seen += ~is_repeat
    draws = rng.permuted(draws, axis=1)
    rotations = np.vstack([np.roll(draws, shift, axis=1) for shift in range(num_weeks)])
    return (
        rotations,
        np.tile(np.repeat(stratum_probs / stratum_sizes, stratum_sizes), num_weeks)
        / num_weeks,
    )


def compute_share_stddevs(
    counts: np.ndarray, draws: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each category share's standard deviation under a resampling plan, from counts by week and category."""
    shares = (draws @ counts) / (draws @ counts.sum(axis=1))[:, None]
    # Subtract the first resample so that the result is exactly 0 when all resamples agree.
    shares -= shares[0].copy()
    return np.sqrt(weights @ (shares - weights @ shares) ** 2)
