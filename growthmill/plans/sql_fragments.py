"""DuckDB SQL fragments shared by the ``sql`` modules of several domains."""

from __future__ import annotations

from collections.abc import Iterable

# Regex character class for the Unicode White_Space property.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def rounded_ratio(num: str, denom: str, scale: int, result_type: str) -> str:
    """Build SQL for a ratio rounded half away from zero, using integers because DuckDB divides decimals as doubles."""
    num = f"(({num}) * 10000)::HUGEINT"
    denom = f"nullif((({denom}) * 10000)::HUGEINT, 0)"
    unscaled = f"sign({num}) * sign({denom}) * ((2 * {10**scale} * abs({num}) + abs({denom})) // (2 * abs({denom})))"
    return f"(({unscaled})::BIGINT * {10**-scale})::{result_type}"


def rounded_percent(num: str, denom: str) -> str:
    """Build SQL for a percentage rounded to one decimal place."""
    return rounded_ratio(f"100 * ({num})", denom, 1, "DECIMAL(4,1)")


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
