"""Test the corpus queries against their reference SQL statements. The edge-case texts are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthmill.llm import queries, sql
from growthmill.llm.corpus import SCHEMAS
from growthmill.sources.tables import table_path
from tests.llm.support import SAMPLE, random_words, random_text
from tests.support import make_arrow_table, assert_matches_sql, sample_data_dir

STATEMENTS = {
    queries.similarity_components: sql.SIMILARITY_COMPONENTS_SQL,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
}

# Consecutive texts meet the similarity threshold, but the first and last do not.
OVERLAPPING_TEXTS = [
    " ".join(random_words(0, 130)[start : start + 100]) for start in (0, 6, 12, 18)
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n\t",
        "Red fox",
        "red  FOX",
        "É😀 red-fox, red fox!",
        "é😀 red-fox, red fox!",
    ),
    *(
        "a\nb\nc\na\nb\nc\n",
        " a\r\n\nb\t\nc\nd",
        random_text(1),
        random_text(1),
        random_text(1) + "\nlast line",
        *OVERLAPPING_TEXTS,
    ),
]
EDGE_CASE_BENCHMARK_ITEMS = [
    (2, "red fox"),
    (10, "Fox; red"),
    (3, None),
    (4, "?!"),
    (5, OVERLAPPING_TEXTS[0][:120]),
    (6, "É😀"),
]


def write_corpus(
    data_dir: Path, texts: list[str | None], benchmark_items: list[tuple]
) -> str:
    records = [
        {"doc_id": i, "page_id": i, "text": text, "html": text}
        for i, text in enumerate(texts)
    ]
    for name, rows in {
        "documents": records,
        "pages": records,
        "benchmark": benchmark_items,
    }.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_query_matches_reference_sql(spark, tmp_path, query, data):
    data_dir = (
        sample_data_dir(SAMPLE)
        if data == "sample"
        else write_corpus(tmp_path, EDGE_CASE_TEXTS, EDGE_CASE_BENCHMARK_ITEMS)
    )
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])
