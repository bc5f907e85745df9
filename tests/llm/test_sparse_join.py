"""Tests comparing the prefiltered sparse join with a regular null-safe join."""

from __future__ import annotations

import pytest

from growthmill.llm.sparse_join import sparse_join
from growthmill.operators.joins import join_null_safe
from tests.support import assert_rows


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_prefilters_join_input_without_changing_result(at_scale, how):
    large_df = at_scale.range(20_000).selectExpr(
        "nullif(int(id), 40) AS key", "id AS payload"
    )
    small_df = at_scale.range(0, 20_000, 20).selectExpr(
        "nullif(id, 40) AS key", "-id AS decision"
    )
    left_row_counts = []

    def counting_join(left_df, *args):
        left_row_counts.append(left_df.count())
        return join_null_safe(left_df, *args)

    assert_rows(
        sparse_join(large_df, small_df, ["key"], how, counting_join),
        join_null_safe(large_df, small_df, ["key"], how).collect(),
    )
    assert 1_000 <= left_row_counts[0] < 1_300
