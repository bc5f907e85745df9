"""Tests that arbitrary text round-trips through CSV. The malformed files are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from growthmill.sources import csv_files
from growthmill.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows, make_df

EDGE_CASE_FRAGMENTS = [*'a",\\\n\r\t\0 #é😀\N{BOM}', '""', '\\"', "\r\n", "NA", "null"]
TEXT_STRATEGY = st.none() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=5
).map("".join)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=100, max_size=200))
@example(
    [
        (a + b, b + a)
        for a in ["", *EDGE_CASE_FRAGMENTS]
        for b in ["", *EDGE_CASE_FRAGMENTS]
    ]
)
def test_text_round_trips_with_empty_strings_read_as_null(
    spark, tmp_path_factory, rows
):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(make_df(spark, "a string, b string", rows).coalesce(2), path)
    assert_rows(
        read_csv(spark, path, "a string, b string"),
        [(a or None, b or None) for a, b in rows],
    )


def test_typed_values_round_trip_and_pandas_reads_same_text(spark, tmp_path):
    schema = "time timestamp_ntz, day date, amount decimal(12,2), ratio double, flag boolean, note string"
    rows = [
        (
            "2024-03-10 02:30:00.000001",
            "1899-12-31",
            "-0.05",
            float("inf"),
            True,
            'a "b",\nc',
        ),
        (None,) * 6,
    ]
    write_csv(make_df(spark, schema, rows).coalesce(1), str(tmp_path / "table"))
    assert_rows(read_csv(spark, str(tmp_path / "table"), schema), rows)
    assert (
        pd.read_csv(next((tmp_path / "table").glob("*.csv")))["note"][0] == rows[0][-1]
    )


def test_write_csv_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 4)
    write_csv(spark.range(10, numPartitions=1), str(tmp_path / "table"))
    assert len(list((tmp_path / "table").glob("*.csv"))) == 3


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_handles_crlf_and_whole_second_timestamps(spark, tmp_path, multiline):
    (tmp_path / "in.csv").write_bytes(b"time,note\r\n2024-01-02 03:04:05,x\r\n")
    df = read_csv(
        spark, str(tmp_path / "in.csv"), "time timestamp_ntz, note string", multiline
    )
    assert_rows(df, [("2024-01-02 03:04:05", "x")])


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_fails_on_header_mismatch_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "in.csv"), "a int, b int").collect()
