"""Corpus table schemas, and helpers that filter documents while preserving any extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, xxhash64

from growthmill.llm.sparse_join import sparse_join
from growthmill.sources.tables import table_path
from growthmill.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_KEYS = ["doc_id", "content_key"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def content_key(content_cols: Sequence[str] = ("text",)) -> Column:
    """Hash the columns an operator evaluates. Combined with ``doc_id``, this distinguishes rows that share an id."""
    return xxhash64(*content_cols, *(isnull(col_name) for col_name in content_cols))


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id`` and ``content_key``, leaving its columns unchanged."""
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        content_key(content_cols).alias("content_key"),
    )
    return sparse_join(
        keyed_docs, excluded.select(*DOCUMENT_KEYS), DOCUMENT_KEYS, "left_anti"
    ).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row whose text sorts last. Rows with a null id are all kept.

    The uniqueness check scans only the ids. If they are unique, as is typical, the input is returned unchanged.
    """
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    deduplicated = (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(max_by(struct("*"), null_to_empty("text")).alias("row"))
    )
    return materialize(deduplicated.select("row.*").union(docs.filter(~has_id)))
