"""Ratios, money and other numeric expressions. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnan,
    length,
    lit,
    reflect,
    sqrt,
    try_divide,
    when,
)

MONEY_TOTAL_TYPE = "decimal(22,2)"


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def rounded_percent(
    part: Column, total: Column, places: int = 1, half_even: bool = False
) -> Column:
    """Return one count as a rounded percentage of another, using decimal arithmetic so that ties round correctly."""
    unrounded = try_divide(
        part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return (bround if half_even else F.round)(unrounded, places).cast(
        f"decimal({places + 3},{places})"
    )


def money_ratio(amount: Column, divisor: Column) -> Column:
    """Divide a decimal amount and round to two places, with ties rounded away from zero."""
    return F.round(try_divide(amount, divisor), 2).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts without widening the type at every level of a roll-up. Return null if all amounts are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as greater than every number."""
    return when(~isnan(value), value)


def finite(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def power_of_two_floor(count: Column) -> Column:
    """Round a count down to a power of two. Return 0 for 0 and null for a negative count."""
    return when(count == 0, 0).when(
        count > 0, F.pow(2, length(F.bin(count)) - 1).cast("bigint")
    )


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper-tail probability (p-value) of a chi-square statistic with one degree of freedom.

    Computed as ``erfc(sqrt(x / 2))``. Spark SQL has no error function, so this calls the bundled Apache Commons Math.
    """
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), sqrt(statistic / 2)
    )
    return when(statistic.isNotNull(), erfc.cast("double"))
