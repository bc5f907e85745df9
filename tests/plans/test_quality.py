"""Tests for the data quality report."""

from __future__ import annotations

import pytest

from growthmill.plans.quality import report, sql
from tests.support import assert_matches_sql, list_output_tables


def test_report_writes_one_table_per_audit(spark, awkward_data, tmp_path):
    assert_matches_sql(
        report.run(spark, awkward_data, str(tmp_path)),
        awkward_data,
        sql.DUPLICATE_COUNTS,
    )
    assert list_output_tables(tmp_path) == {audit.__name__ for audit in report.AUDITS}
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/primary_key_audit"),
        awkward_data,
        sql.KEY_VIOLATIONS,
    )


def test_missing_input_raises_with_file_name_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="installs.parquet"):
        report.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert list_output_tables(tmp_path) == set()
