"""Least-squares fits as aggregate expressions, so one ``groupBy`` fits every group at once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    count,
    covar_pop,
    lit,
    regr_avgy,
    regr_count,
    regr_intercept,
    regr_slope,
    reverse,
    try_divide,
    var_pop,
    when,
)


def fit_line(x: Column, y: Column) -> Column:
    """Return the coefficients ``[a, b]`` of ``y = a + b*x``, or null with fewer than two points."""
    return when(regr_count(y, x) >= 2, array(regr_intercept(y, x), regr_slope(y, x)))


def fit_parabola(x: Column, y: Column) -> Column:
    """Return the coefficients ``[a, b, c]`` of ``y = a + b*x + c*x**2``, or null with fewer than three points."""
    x = when(y.isNotNull(), x.cast("double"))
    x2 = x * x
    # Solve the normal equations on centred terms using Cramer's rule.
    var_x = var_pop(x)
    cov_x_x2 = covar_pop(x, x2)
    var_x2 = var_pop(x2)
    cov_x_y = covar_pop(x, y)
    cov_x2_y = covar_pop(x2, y)
    determinant = var_x * var_x2 - cov_x_x2 * cov_x_x2
    b = try_divide(cov_x_y * var_x2 - cov_x2_y * cov_x_x2, determinant)
    c = try_divide(cov_x2_y * var_x - cov_x_y * cov_x_x2, determinant)
    a = regr_avgy(y.cast("double"), x) - b * avg(x) - c * avg(x2)
    return when(count(x) >= 3, array(a, b, c))


def evaluate_polynomial(coefficients: Column, x: Column) -> Column:
    """Evaluate a fitted line or parabola at ``x``."""
    return aggregate(
        reverse(coefficients), lit(0.0), lambda acc, coefficient: acc * x + coefficient
    )
