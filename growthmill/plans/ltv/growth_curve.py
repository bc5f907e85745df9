"""Fit an S-curve to a short series of cumulative values.

The first month is a fixed offset, since every buyer in a cohort pays in it. Later growth is log-logistic, so the value
in period ``p`` is ``first month + growth * p**steepness / (p**steepness + half_period**steepness)``.

With few points, curves with very different ceilings fit equally well. Parameter bounds would silently determine the
result, so none are used. Instead, the fit is regularized toward a prior curve, whose influence decreases as the data
become more informative.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prior standard deviation of growth, as a multiple of the series' scale (its largest absolute value). Very weak.
GROWTH_PRIOR_STD = 3.0

# Weight of the prior noise, in pseudo-observations, when estimating the noise of a series.
NOISE_PRIOR_WEIGHT = 4

# Noise floor, relative to the series' scale, used for the ceiling's standard error however close the fit is.
MIN_NOISE = 0.01

TOLERANCE = 1e-10
FINITE_DIFFERENCE_STEP = 1e-6


class CurvePrior(NamedTuple):
    """The prior used to regularize a fit, with growth expressed as a ``multiple`` of the first month.

    The spreads are standard deviations in log space, and ``noise`` is relative to the scale of the series.
    """

    multiple: float
    half_period: float
    steepness: float
    noise: float
    half_period_spread: float = 0.35
    steepness_spread: float = 0.2


WEAK_PRIOR = CurvePrior(
    0.0,
    half_period=6.0,
    steepness=1.0,
    noise=1e-5,
    half_period_spread=1.5,
    steepness_spread=1.0,
)


class FittedCurve(NamedTuple):
    """Fitted parameters and errors. ``ceiling_error`` is the ceiling's standard error using only the weak prior."""

    growth: float
    half_period: float
    steepness: float
    rmse: float
    ceiling_error: float


def smooth(series: np.ndarray) -> np.ndarray:
    """Apply a centred three-month moving average, leaving the endpoints unchanged."""
    smoothed = series.copy()
    smoothed[1:-1] = (series[:-2] + series[1:-1] + series[2:]) / 3
    return smoothed


def estimate_prior(series: np.ndarray) -> CurvePrior:
    """Estimate a prior from a representative series normalized to start at 1."""
    curve = fit_curve(series, WEAK_PRIOR)
    noise = max(curve.rmse / np.abs(series).max(), WEAK_PRIOR.noise)
    return CurvePrior(curve.growth, curve.half_period, curve.steepness, noise)


def fit_curve(series: np.ndarray, prior: CurvePrior) -> FittedCurve:
    """Fit the maximum a posteriori (MAP) curve with Gauss-Newton. A single point yields exactly the prior curve.

    Candidate curves are smoothed like the data; otherwise smoothing would bias the fit wherever there is curvature.
    """
    scale = np.abs(series).max()
    normalized = series / (scale or 1)
    target = smooth(normalized - normalized[0])
    log_periods = np.log(np.arange(1, len(series)))
    prior_mean = np.array(
        [
            prior.multiple * normalized[0],
            np.log(prior.half_period),
            np.log(prior.steepness),
        ]
    )
    effective_n = len(series) - 1 + NOISE_PRIOR_WEIGHT

    def residuals(params: np.ndarray) -> np.ndarray:
        growth_fractions = (
            1 + np.tanh(np.exp(params[2]) * (log_periods - params[1]) / 2)
        ) / 2
        return params[0] * smooth(np.append(0.0, growth_fractions)) - target

    def variance(params: np.ndarray) -> float:
        return (
            np.sum(residuals(params) ** 2) + NOISE_PRIOR_WEIGHT * prior.noise**2
        ) / effective_n

    def cost(params: np.ndarray) -> float:
        return effective_n * np.log(variance(params)) + (
            params - prior_mean
        ) @ _prior_precision(prior) @ (params - prior_mean)

    def jacobian(params: np.ndarray) -> np.ndarray:
        perturbed = [
            residuals(params + delta) for delta in FINITE_DIFFERENCE_STEP * np.eye(3)
        ]
        return (np.array(perturbed) - residuals(params)) / FINITE_DIFFERENCE_STEP

    def minimize_cost(params: np.ndarray) -> np.ndarray:
        while True:
            jac = jacobian(params)
            noise_var = variance(params)
            gradient = jac @ residuals(params) / noise_var + _prior_precision(prior) @ (
                params - prior_mean
            )
            step = np.linalg.solve(
                jac @ jac.T / noise_var + _prior_precision(prior), gradient
            )
            step /= max(1, np.abs(step).max())
            best_params = min(
                (params - step / 2**halvings for halvings in range(12)), key=cost
            )
            if not cost(best_params) < cost(params) - TOLERANCE:
                return params
            params = best_params

    # Try two initial guesses: the prior mean, and a curve that assumes the series has already saturated.
    saturated_guess = np.array(
        [
            target[-1],
            np.log(0.5 + np.argmax(np.abs(target) >= abs(target[-1]) / 2)),
            0.0,
        ]
    )
    params = min(minimize_cost(prior_mean), minimize_cost(saturated_guess), key=cost)
    precision = jacobian(params) @ jacobian(params).T / max(
        variance(params), MIN_NOISE**2
    ) + _prior_precision(WEAK_PRIOR)
    rmse = np.sqrt(np.mean(residuals(params) ** 2))
    std_error = np.sqrt(np.linalg.inv(precision)[0, 0])
    return FittedCurve(
        scale * params[0], *np.exp(params[1:]), scale * rmse, scale * std_error
    )


def _prior_precision(prior: CurvePrior) -> np.ndarray:
    return np.diag(
        np.array([GROWTH_PRIOR_STD, prior.half_period_spread, prior.steepness_spread])
        ** -2
    )
