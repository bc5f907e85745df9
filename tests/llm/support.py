"""Helpers for building small test corpora."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthmill.llm.corpus import SCHEMAS
from growthmill.sources.tables import table_path
from tests.support import make_df, sample_data_dir

SAMPLE = "sf0.001"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row content_key text_key spans removed count kept reasons n_words score predicted first start end pivot group "
    "component representative curve_key ids stretch number segment key page payload original listed_id _salt a.b"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | Sequence]
) -> DataFrame:
    """Build a documents DataFrame from plain texts (IDs start at 0) or ``(id, text[, language, source])`` tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    records = [
        (doc_id, text, *(metadata or ("en", "web")), text and len(text) or 0)
        for doc_id, text, *metadata in rows_with_ids
    ]
    return make_df(spark, SCHEMAS["documents"], records)


def sample_rows(table_name: str, scale: str = SAMPLE) -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(sample_data_dir(scale), table_name)
        ).to_pylist()
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(result: DataFrame, input_df: DataFrame) -> None:
    """Assert that ``result`` keeps the input schema and the values added by :func:`with_clashing_columns`."""
    assert result.dtypes == input_df.dtypes
    assert {tuple(row[-len(CLASHING_NAMES) :]) for row in result.collect()} == {
        tuple(CLASHING_NAMES)
    }


def random_words(
    seed: int, num_words: int, lengths: tuple[int, int] = (3, 7)
) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(*lengths)))
        for _ in range(num_words)
    ]


def random_text(
    seed: int, num_words: int = 60, lengths: tuple[int, int] = (3, 7)
) -> str:
    """Generate random text with ten words per line."""
    words = random_words(seed, num_words, lengths)
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    )
