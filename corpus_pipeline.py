"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last return the document columns and
pass through extra columns regardless of name; the last returns the chunks of the packed sequences. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.

To run it as a job that resumes after the last completed stage::

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from growthmill.llm.corpus import read_corpus_table
from growthmill.llm.decontamination import drop_contaminated
from growthmill.llm.jaccard_join import drop_near_duplicates
from growthmill.llm.line_dedup import remove_repeated_lines
from growthmill.llm.packing import pack_documents
from growthmill.llm.quality import drop_low_quality_documents
from growthmill.session import build_session
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import table_path
from growthmill.workspace import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    return drop_low_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of three consecutive lines, and drop documents that become empty as a result.

    The first occurrence by id (nulls first) is kept. Null texts, empty texts and duplicate rows are retained.
    """
    return remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% Jaccard similarity of five-word shingles.

    Keeps the smallest id in each cluster and one row per duplicate id. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack related ones into sequences of 2,048 tokens.

    A null or empty text yields only the end token. Duplicate rows are each packed, and id breaks ties in curve order.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final stage's result.

    Each stage's result is written as Parquet under ``output_dir`` (a scratch folder by default) and read back by the
    next stage. See each stage's operator for how it handles null, empty, long and duplicate rows.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    report = ReportFolder(
        spark, output_dir or create_scratch_folder(spark, "corpus"), input_paths
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = report.write(name, lambda: stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "input", help="a data folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="where each stage's result is written")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
