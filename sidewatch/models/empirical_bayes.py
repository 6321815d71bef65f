"""The gamma-Poisson shrinker (DuMouchel, 1999), for reporting ratios that are robust to small counts.

Each pair's count is Poisson with mean equal to its expected count times a reporting ratio, and the
ratios follow a mixture of two gamma distributions. Each fitting step is one Spark pass over the
exact counts of all pairs, and only a few sums are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.gamma import digamma, log_gamma
from sidewatch.operators.contingency import count_pairs, with_margins
from sidewatch.schema import PAIR
from sidewatch.storage.scratch import materialize

# The fit has converged when a 1% change in any parameter moves the mean log-likelihood by under 1e-7.
_GRADIENT_TOLERANCE = 1e-5
_MAX_STEPS = 300
# Argument multipliers for the central-difference derivative of the log-gamma function.
_FINITE_DIFFERENCE_FACTORS = (1 - 1e-5, 1, 1 + 1e-5)


class Prior(NamedTuple):
    """A mixture prior: Gamma(shape1, rate1) with probability weight1, otherwise Gamma(shape2, rate2)."""

    shape1: float = 0.2
    rate1: float = 0.1
    shape2: float = 2.0
    rate2: float = 4.0
    weight1: float = 1 / 3


_LOWER_BOUNDS = Prior(0.001, 0.001, 0.001, 0.001, 1e-12)
_UPPER_BOUNDS = Prior(1000.0, 1000.0, 1000.0, 1000.0, 1 - 1e-12)


def compute_ebgm(reports: DataFrame) -> DataFrame:
    """Return each observed pair with its empirical Bayes geometric mean (``ebgm``) and the fitted prior."""
    expected = (
        F.col("drug_reports").cast("double")
        * F.col("event_reports")
        / F.col("all_reports")
    )
    pairs = materialize(
        with_margins(count_pairs(reports)).select(
            *PAIR, "pair_reports", expected.alias("expected_reports")
        )
    )
    prior = fit_prior(pairs)
    prior_columns = {name: F.lit(value) for name, value in prior._asdict().items()}
    return pairs.withColumns({"ebgm": posterior_geometric_mean(prior), **prior_columns})


def posterior_geometric_mean(prior: Prior) -> Column:
    """Return the exponential of the posterior mean of a pair's log reporting ratio."""
    n = F.col("pair_reports")
    expected = F.col("expected_reports")
    log_ratios, log_evidence = [], []
    for shape, rate, weight in _mixture_components(prior):
        log_rate = F.log(expected + rate)
        log_ratios.append(digamma(n + shape) - log_rate)
        constant = math.log(weight) + shape * math.log(rate) - math.lgamma(shape)
        log_evidence.append(log_gamma(n + shape) - (n + shape) * log_rate + constant)
    posterior_weight1 = 1 / (1 + F.exp(log_evidence[1] - log_evidence[0]))
    return F.exp(log_ratios[1] + posterior_weight1 * (log_ratios[0] - log_ratios[1]))


def fit_prior(pairs: DataFrame, max_steps: int = _MAX_STEPS) -> Prior:
    """Fit the prior by maximizing the zero-truncated likelihood, as every pair has at least one report.

    Raises:
        ArithmeticError: The optimizer has not converged after ``max_steps``.
    """
    frequencies = materialize(pairs.groupBy("pair_reports", "expected_reports").count())
    if frequencies.isEmpty():
        return Prior()
    best_params = _maximize_bhhh(
        partial(_evaluate_likelihood, frequencies),
        *map(_encode_prior, (Prior(), _LOWER_BOUNDS, _UPPER_BOUNDS)),
        max_steps,
    )
    return Prior(
        *np.clip(_decode_prior(best_params), _LOWER_BOUNDS, _UPPER_BOUNDS).tolist()
    )


class _LikelihoodStats(NamedTuple):
    """The log-likelihood, its gradient and the gradient's outer product, each averaged over all pairs."""

    level: float
    slope: np.ndarray
    curvature: np.ndarray


def _evaluate_likelihood(
    frequencies: DataFrame, params: np.ndarray
) -> _LikelihoodStats:
    """Compute likelihood statistics from per-batch partial sums, omitting constant terms."""
    shape, rate, weight = np.array(_mixture_components(_decode_prior(params))).T[
        :, :, None
    ]

    def compute_partial_sums(
        n: np.ndarray, expected: np.ndarray, num_pairs: np.ndarray
    ) -> np.ndarray:
        counts, inverse = np.unique(np.append(0, n), return_inverse=True)
        lgamma_lower, lgamma_mid, lgamma_upper = np.vectorize(math.lgamma)(
            np.multiply.outer(_FINITE_DIFFERENCE_FACTORS, counts + shape)
        )
        digamma_approx = (lgamma_upper - lgamma_lower) / (
            np.ptp(_FINITE_DIFFERENCE_FACTORS) * (counts + shape)
        )
        lgamma_diff, digamma_diff = (
            values[:, inverse[1:]] - values[:, :1]
            for values in (lgamma_mid, digamma_approx)
        )

        log_rate_ratio = np.log1p(expected / rate)
        log_joint = (
            np.log(weight)
            + lgamma_diff
            - shape * log_rate_ratio
            - n * np.log1p(rate / expected)
        )
        log_marginal = np.logaddexp(*log_joint)
        nonzero_prob = -weight * np.expm1(-shape * log_rate_ratio)
        responsibility = np.exp(log_joint - log_marginal)
        truncation_term = (weight - nonzero_prob) / sum(nonzero_prob)
        shape_grad = shape * (
            responsibility * digamma_diff
            - (responsibility + truncation_term) * log_rate_ratio
        )
        rate_grad = (
            (responsibility + truncation_term) * shape * expected
            - responsibility * n * rate
        ) / (expected + rate)
        gradients = np.array(
            [
                shape_grad[0],
                rate_grad[0],
                shape_grad[1],
                rate_grad[1],
                responsibility[0] - nonzero_prob[0] / sum(nonzero_prob),
            ]
        )
        log_likelihood = (log_marginal - np.log(sum(nonzero_prob))) @ num_pairs
        return np.hstack(
            [
                num_pairs.sum(),
                log_likelihood,
                gradients @ num_pairs,
                *(gradients * num_pairs @ gradients.T),
            ]
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute_partial_sums(
                *(np.asarray(column, float) for column in batch.columns)
            )
            yield pa.record_batch({"term": np.arange(len(values)), "value": values})

    terms = (
        frequencies.mapInArrow(aggregate_batches, "term long, value double")
        .groupBy("term")
        .sum("value")
    )
    count, *totals = (value for _, value in sorted(terms.collect()))
    (log_likelihood,), gradient, outer_product = np.split(
        np.array(totals) / count, [1, 1 + len(params)]
    )
    return _LikelihoodStats(
        log_likelihood, gradient, outer_product.reshape(len(params), -1)
    )


def _maximize_bhhh(
    evaluate: Callable[[np.ndarray], _LikelihoodStats],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Find a local maximum within the bounds by damped BHHH (Berndt, Hall, Hall and Hausman, 1974)."""
    stats, damping = evaluate(params), 0.03
    for _ in range(max_steps):
        is_free = np.where(
            stats.slope > 0, params < upper_bounds, params > lower_bounds
        )
        if np.abs(stats.slope * is_free).max() < _GRADIENT_TOLERANCE:
            return params
        damped_information = stats.curvature * np.outer(
            is_free, is_free
        ) + damping * np.eye(len(params))
        trial_params = np.clip(
            params + np.linalg.solve(damped_information, stats.slope * is_free),
            lower_bounds,
            upper_bounds,
        )
        if (trial_stats := evaluate(trial_params)).level > stats.level:
            params = trial_params
            stats = trial_stats
            damping = damping / 3
        else:
            damping *= 4
    raise ArithmeticError(f"The prior has not converged after {max_steps} steps.")


def _mixture_components(prior: Prior) -> list[tuple[float, float, float]]:
    return [
        (prior.shape1, prior.rate1, prior.weight1),
        (prior.shape2, prior.rate2, 1 - prior.weight1),
    ]


def _encode_prior(prior: Prior) -> np.ndarray:
    """Convert a prior to optimizer parameters: log shapes, log rates and the weight's log-odds."""
    return np.log([*prior[:-1], prior.weight1 / (1 - prior.weight1)])


def _decode_prior(params: np.ndarray) -> Prior:
    *shapes_and_rates, odds = np.exp(params).tolist()
    return Prior(*shapes_and_rates, odds / (1 + odds))
