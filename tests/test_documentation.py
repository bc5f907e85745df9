"""Check that the documentation lists every job."""

from __future__ import annotations

import ast
import re
from pathlib import Path

from growthmill import cli

ROOT = Path(__file__).parents[1]


def read_first_column(doc_path: str) -> set[str]:
    return set(
        re.findall(r"^\| `([\w-]+)", (ROOT / doc_path).read_text(), re.MULTILINE)
    )


def test_readme_lists_every_job():
    assert read_first_column("README.md") == set(cli.JOBS)
