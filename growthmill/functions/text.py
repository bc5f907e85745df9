"""Unicode-aware string expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    try_element_at,
)

# The characters with the Unicode White_Space property. Spark's ``trim`` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches anything except Unicode letters, numbers and underscores. Java's ``\W`` is not Unicode-aware.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return empty_to_null(strip(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Return null for null input."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def is_padded(text: Column) -> Column:
    """Check whether the text has leading or trailing whitespace. Return null for null input."""
    return strip(text) != text


def contains(text: Column, substring: str) -> Column:
    """Check whether the text contains the substring. Return false for null input."""
    return coalesce(text.contains(substring), lit(False))


def plain_ascii(text: Column) -> Column:
    """Normalize the text to lowercase ASCII alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(lower(text), "[^a-z0-9]+", " "))


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def extract_number_before(text: Column, unit: str) -> Column:
    """Extract the first integer directly followed by ``unit``, such as 95 in ``95 min``, or null if there is none."""
    return extract_first_group(text, f"(?<![0-9])([0-9]++){_escape_regex(unit)}").cast(
        "double"
    )


def split_list(text: Column, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty elements."""
    return split(text, _escape_regex(separator))


def split_words(text: Column) -> Column:
    """Split text into lowercase words. Leading or trailing punctuation yields an empty token; see :func:`is_word`."""
    return split(lower(text), WORD_SEPARATOR_PATTERN)


def is_word(token: Column, stop_words: Iterable[str] = ()) -> Column:
    """Check that a token from :func:`split_words` is neither empty nor a stop word."""
    return ~token.isin("", *(word.lower() for word in stop_words))


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, plus the tokens :func:`split_words` yields for their contractions."""
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted(
        {
            *default_words,
            *(token for word in default_words for token in word.split("'")),
        }
    )


def map_code_to_label(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Look up a code's label in a small static mapping, falling back to ``default``."""
    if not labels:
        return lit(default)
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, code), lit(default))


def position_in(value: Column, ordered_values: Iterable[str]) -> Column:
    """Return the 1-based position of a value in ``ordered_values``, or null if it is not found."""
    return nullif(array_position(lit(list(ordered_values)), value), lit(0)).cast("int")


def _escape_regex(text: str) -> str:
    """Escape the text so that it matches literally in a Java regex."""
    return "".join(char if char.isalnum() else "\\" + char for char in text)
