"""Queries that run each operator on a full table in a data directory and format the result for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from growthmill.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    toxicity,
)
from growthmill.llm.corpus import read_corpus_table
from growthmill.llm.parity_sketch import Similarity
from growthmill.llm.spans import span_report_columns
from growthmill.llm.warc import pages
from growthmill.workspace import create_scratch_folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.pack_documents(_read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity over four-word shingles."""
    return jaccard_join.find_similarity_groups(
        _read_documents(spark, data_dir), Similarity(shingle_words=4, percent=85)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, and of terms that could disclose it, in each document."""
    return pii.sanitise_documents(_read_documents(spark, data_dir)).select(
        "doc_id", *span_report_columns(col("spans"), pii.DETECTORS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    held_out = toxicity.is_held_out(col("doc_id"))
    model = toxicity.train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line sequences that occur earlier in the corpus."""
    return line_dedup.deduplicate_lines(_read_documents(spark, data_dir)).withColumn(
        "removed", _format_ranges(col("removed"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of known credential patterns and random-looking tokens in each document."""
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *span_report_columns(col("spans"), secret_scan.DETECTORS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the archive contents."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    pages.write_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return pages.list_pages(spark, archive_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it meets the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality.assess_quality(_read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "reasons")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark: its size, the matched items and the spans."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_ranges(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_ranges(ranges: Column) -> Column:
    return array_join(
        transform(ranges, lambda span: concat_ws(":", span["start"], span["end"])), ","
    )
