"""Statistical tests, as Spark expressions, of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    cbrt,
    coalesce,
    create_map,
    exp,
    get,
    greatest,
    instr,
    least,
    lit,
    octet_length,
    regexp_count,
    replace,
    rlike,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from growthmill.llm.arrays import index_range, let, array_sum

# Alphabets are listed smallest first, with symbols ordered by value. Single-case, letters-only alphabets are omitted
# because they make long words hard to distinguish from keys.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")

# Small discrete counts inflate the chi-squared statistic. Half of Yates's correction minimises error in both directions.
CONTINUITY_CORRECTION = 0.25


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding covering a token: ``letters`` if it is all letters, and null if it is all digits."""
    candidates = (
        when(token.rlike(rf"\A[\Q{ENCODINGS[name]}\E]*+\z"), name)
        for name in dict.fromkeys(["letters", *ENCODINGS])
    )
    return when(token.rlike("[^0-9]"), coalesce(*candidates))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for a token of two or more characters. Small values indicate non-randomness.

    * ``symbols``: chi-squared uniformity test over the alphabet.
    * ``classes``: chi-squared test over upper-case, lower-case and other characters; more powerful on short tokens.
    * ``runs``: runs test over the lower and upper halves of the alphabet.
    * ``serial``: lag-1 serial correlation test on the symbol values.
    """
    alphabets = create_map(
        *(lit(item) for entry in ENCODINGS.items() for item in entry)
    )

    def compute_p_values(alphabet: Column, values: Column) -> Column:
        return struct(
            _symbol_uniformity_p_value(token, alphabet, values).alias("symbols"),
            _class_uniformity_p_value(token, alphabet).alias("classes"),
            _runs_p_value(values, F.length(alphabet)).alias("runs"),
            _serial_correlation_p_value(values, F.length(alphabet)).alias("serial"),
        )

    def run_for_alphabet(alphabet: Column) -> Column:
        values = transform(split(token, ""), lambda symbol: instr(alphabet, symbol) - 1)
        return when(
            alphabet.isNotNull(),
            let(
                values, lambda symbol_values: compute_p_values(alphabet, symbol_values)
            ),
        )

    return let(try_element_at(alphabets, encoding), run_for_alphabet)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the combined p-value, or 0 without an encoding. Uses Bonferroni correction as the tests are correlated."""

    def combine(results: Column) -> Column:
        p_values = [results[name] for name in ("symbols", "classes", "runs", "serial")]
        return least(coalesce(len(p_values) * least(*p_values), lit(0.0)), lit(1.0))

    return let(run_randomness_tests(token, encoding), combine)


def _symbol_uniformity_p_value(
    token: Column, alphabet: Column, values: Column
) -> Column:
    """Return the symbol uniformity p-value. With expected cell counts below one, the statistic is more skewed than
    chi-squared, so the tail probability comes from a distribution matched to its exact first three moments.
    """
    length = F.size(values).cast("bigint")
    alphabet_size = F.length(alphabet)

    def squared_count(value: Column) -> Column:
        count = length - octet_length(replace(token, substring(alphabet, value + 1, 1)))
        return F.pow(count, 2).cast("bigint")

    statistic = (
        alphabet_size
        / length
        * array_sum(transform(array_distinct(values), squared_count))
        - length
    )
    variance = 2 * (alphabet_size - 1) * (1 - 1 / length)
    third_moment = 2 * variance * (2 + (alphabet_size - 6) / length)
    dof = 8 * F.pow(variance, 3) / F.pow(third_moment, 2)
    return _chi_squared_tail(
        dof + (statistic - alphabet_size + 1) * sqrt(2 * dof / variance), dof
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    statistic, dof = lit(0.0), lit(-1)
    for pattern in map(lit, CHARACTER_CLASSES):
        expected = (
            regexp_count(alphabet, pattern) / F.length(alphabet) * octet_length(token)
        )
        deviation = greatest(
            F.abs(regexp_count(token, pattern) - expected) - CONTINUITY_CORRECTION,
            lit(0.0),
        )
        statistic += zeroifnull(try_divide(F.pow(deviation, 2), expected))
        dof += rlike(alphabet, pattern).cast("int")
    return _chi_squared_tail(statistic, dof)


def _runs_p_value(values: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value. Alphabet sizes are even, so random symbols switch halves with probability 0.5."""

    def compute_z_score(is_upper_half: Column) -> Column:
        transitions = F.size(
            F.filter(is_upper_half, lambda half, i: half != get(is_upper_half, i - 1))
        )
        return (2 * transitions - (F.size(values) - 1)) / sqrt(F.size(values) - 1)

    upper_half_flags = let(
        alphabet_size, lambda size: transform(values, lambda value: 2 * value >= size)
    )
    return 2 * _normal_tail(F.abs(let(upper_half_flags, compute_z_score)))


def _serial_correlation_p_value(values: Column, alphabet_size: Column) -> Column:
    """Return the lag-1 serial correlation p-value.

    Values are doubled and centred, so they remain integers and have variance ``(alphabet_size**2 - 1) / 3``.
    """
    pair_count = F.size(values) - 1
    centred = let(
        alphabet_size,
        lambda size: transform(values, lambda value: 2 * value - size + 1),
    )
    product_sum = let(
        centred,
        lambda xs: array_sum(
            transform(index_range(pair_count), lambda i: xs[i] * xs[i + 1])
        ),
    )
    return 2 * _normal_tail(
        F.abs(3 * product_sum / (alphabet_size * alphabet_size - 1) / sqrt(pair_count))
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability using the Wilson-Hilferty cube-root transformation."""

    def compute_z_score(dof: Column) -> Column:
        return (cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof))

    return _normal_tail(let(degrees_of_freedom, compute_z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability to within 0.3% (Börjesson and Sundberg, 1979)."""

    def compute_tail(z: Column) -> Column:
        tail_probability = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, compute_tail)
