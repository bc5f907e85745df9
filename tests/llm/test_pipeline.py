"""Test the corpus pipeline end to end, checking that each stage processes the previous stage's output."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from growthmill.llm.corpus import SCHEMAS
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_packing import encode_text, stream
from tests.support import make_arrow_table, list_output_tables

QUESTION = random_text(99, 10)
INJECTED_DOCUMENTS = {
    100: "too short",
    101: random_text(50).upper(),
    102: random_text(0),
    103: random_text(1) + "\n" + random_text(51),
    104: random_text(2).replace("\n", " ") + " again",
    105: random_text(52) + " " + QUESTION,
}


def write_corpus(data_dir: Path, rows: list[tuple]) -> str:
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in rows]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(SCHEMAS["benchmark"], [(0, QUESTION)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_stages_filter_injected_documents_and_interrupted_run_resumes(
    spark, tmp_path, stopped_while_writing
):
    clean_texts = {doc_id: random_text(doc_id) for doc_id in range(30)}
    data_dir = write_corpus(tmp_path, list((clean_texts | INJECTED_DOCUMENTS).items()))
    output_dir = f"{tmp_path}/out"
    with stopped_while_writing("out/decontamination"):
        run(spark, data_dir, output_dir)
    assert list_output_tables(output_dir) == {
        "quality_rules",
        "line_dedup",
        "jaccard_join",
    }

    pieces = run(spark, data_dir, output_dir)
    remaining_ids = [
        set(pq.read_table(f"{output_dir}/{name}")["doc_id"].to_pylist())
        ^ set(clean_texts)
        for name, _ in STAGES
    ]
    assert remaining_ids == [
        {102, 103, 104, 105},
        {103, 104, 105},
        {103, 105},
        {103},
        {103},
    ]
    assert dict(stream(pieces, 2048)) == {
        doc_id: encode_text(text)
        for doc_id, text in (clean_texts | {103: random_text(51)}).items()
    }


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(3)),
        (3, random_text(3)),
        (None, random_text(4)),
        (5, random_text(5, 30_000), None, None),
    ]
    docs = input_df = with_clashing_columns(make_documents(spark, rows))
    for _, stage in STAGES:
        assert_columns_preserved(docs, input_df)
        docs = stage(spark, docs, write_corpus(tmp_path, []))
    assert sorted((doc_id for doc_id, _ in stream(docs, 2048)), key=repr) == [
        3,
        5,
        None,
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).collect() == []
