"""Test that results are unchanged when all executor state is lost partway through reading them."""

from __future__ import annotations

import itertools

import pytest

from growthmill.llm.jaccard_join import drop_near_duplicates
from growthmill.llm.line_dedup import remove_repeated_lines
from growthmill.llm.packing import pack_documents
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "operator", [remove_repeated_lines, drop_near_duplicates, pack_documents]
)
def test_partitions_are_consistent_across_executor_loss(at_scale, operator):
    texts = [f"{random_text(i % 100)}\nown {i}" for i in range(130)]
    result = operator(make_documents(at_scale, texts).repartition(4, "doc_id"))
    expected = result.collect()
    row_iterator = result.toLocalIterator()
    rows_before_loss = list(itertools.islice(row_iterator, len(expected) // 10))
    simulate_executor_loss(at_scale)
    assert_rows([*rows_before_loss, *row_iterator], expected)
