"""Tests for secret scanning: regex patterns, randomness test calibration and false discovery rate control.

All keys and passwords here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from growthmill.llm import queries
from growthmill.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from growthmill.llm.secret_scan import ScanConfig, find_secrets, compute_score_cutoffs
from tests.llm.support import (
    SAMPLE,
    make_documents,
    random_words,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_data_dir

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NON_SECRET_TOKENS = [
    "internationalisation",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "how-to-bake-sourdough-bread-2024",
    "usr/local/share/documentation",
    "MAXIMUM_CONNECTION_TIMEOUT",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "------------------------",
    "31415926535897932384626",
]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def p_values(spark, tokens: list[str], encoding: str) -> list:
    results_df = make_df(spark, "token string", zip(tokens)).select(
        run_randomness_tests(col("token"), lit(encoding))
    )
    return [token_p_values for (token_p_values,) in results_df.collect()]


def get_detected_random_tokens(findings_df) -> set[str]:
    return {
        span.value
        for row in findings_df.collect()
        for span in row.spans
        if span.kind == "random"
    }


def test_pattern_spans_match_reference_regexes(spark, assert_native):
    parts = [
        *" =:\"'😀\n",
        "Token",
        "toKen",
        "API_KEY=",
        "passwd: ",
        "abc",
        "AKIA",
        "B7" * 4,
        "0123456789ab",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1_500)]
    findings_df = find_secrets(make_documents(spark, texts))
    rows = sorted(findings_df.collect())
    actual = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "random"
        ]
        for row in rows
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)
    assert_native(findings_df)


def test_infers_smallest_matching_encoding(spark):
    extra_cases = [("letters", "abc"), (None, "a+b_c"), (None, "2024")]
    tokens_df = make_df(
        spark, "expected string, token string", [*ENCODINGS.items(), *extra_cases]
    )
    assert (
        tokens_df.filter(
            ~infer_encoding(col("token")).eqNullSafe(col("expected"))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 40), ("base64", 20), ("base32", 200)]
)
def test_randomness_p_values_are_calibrated(spark, encoding, length):
    p_value_matrix = np.array(
        p_values(spark, random_keys(encoding, length, 3_000), encoding)
    )
    assert (p_value_matrix < 0.1).mean(axis=0) == pytest.approx(0.1, abs=0.05)
    assert (p_value_matrix < 0.002).mean(axis=0).max() < 0.008


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens_by_test = dict(
        symbols="1ff111f1f1" * 4,
        classes="afbecdfdbace" * 3,
        runs="78695a4b" * 5,
        serial="0f1e" * 9,
    )
    for name, token_p_values in zip(
        tokens_by_test, p_values(spark, list(tokens_by_test.values()), "hex")
    ):
        assert token_p_values[name] < 1e-6


def test_detects_unprefixed_keys_and_ignores_non_secret_tokens(spark):
    keys = [
        key
        for encoding in ENCODINGS
        for length in (20, 32, 64)
        for key in random_keys(encoding, length, 15)
    ]
    texts = [
        f"{random_text(seed)} {token}, {random_text(-seed)}"
        for seed, token in enumerate(keys + NON_SECRET_TOKENS)
    ]
    detected = get_detected_random_tokens(find_secrets(make_documents(spark, texts)))
    assert detected <= set(keys) and len(detected) >= 0.95 * len(keys)


def test_cutoff_increases_only_for_lengths_with_false_positives(spark):
    # When words are very short, identifiers often pass the randomness tests unless they are long.
    def make_identifier(seed: int) -> str:
        return re.sub(r"\s", "", random_text(seed, 20, (2, 4)).title())[:20]

    keys = random_keys("letters", 200, 20)
    tokens = [make_identifier(seed) for seed in range(300)] + keys
    docs_df = make_documents(
        spark,
        [
            f"{random_text(1_000 + seed, 100, (2, 4))} {token}"
            for seed, token in enumerate(tokens)
        ],
    )
    assert (
        len(
            get_detected_random_tokens(
                find_secrets(docs_df, ScanConfig(false_discovery_rate=1.0))
            )
            - set(keys)
        )
        > 200
    )
    detected = get_detected_random_tokens(find_secrets(docs_df))
    assert detected >= set(keys) and len(detected - set(keys)) <= 5


def embed_in_text(tokens: list[str]) -> list[str]:
    return [f"{random_text(1_000 + seed)} {token}" for seed, token in enumerate(tokens)]


def test_isolated_identifiers_with_separators_are_not_flagged(spark):
    identifiers = [
        "Content-Security-Policy",
        "Annual_Report_2024_Final",
        "Users/Shared/Photos/2019",
    ]
    docs_df = make_documents(
        spark, [*embed_in_text(identifiers), "Budget_Review_2023_Draft"]
    )
    assert get_detected_random_tokens(
        find_secrets(docs_df, ScanConfig(false_discovery_rate=float("inf")))
    ) > set(identifiers)
    assert get_detected_random_tokens(find_secrets(docs_df)) == set()


def test_false_discovery_rate_is_controlled_for_identifier_encodings(spark):
    templates = ["{}-{}-{}-{}", "{}_{}_2024_{}", "{}/{}/{}/{}"]
    word_lists = [
        [word.title() for word in random_words(seed, 4, (6, 7))] for seed in range(40)
    ]
    identifiers = [
        template.format(*words) for template in templates for words in word_lists
    ]
    numbered_variants = [(str.lower, 2024), (str.upper, 2024), (str.upper, 365)]
    identifiers += [
        case_fn(f"{a}{b}{number}{c}")
        for case_fn, number in numbered_variants
        for a, b, c, _ in word_lists
    ]
    keys = random_keys("base64url", 28, 100) + random_keys("base64", 28, 100)
    detected = get_detected_random_tokens(
        find_secrets(make_documents(spark, embed_in_text(identifiers + keys)))
    )
    assert len(detected - set(keys)) <= 0.05 * len(detected) and len(
        detected & set(keys)
    ) >= 0.9 * len(set(keys))


def test_duplicate_documents_do_not_change_cutoffs(spark):
    keys = random_keys("base64url", 24, 30)
    texts = embed_in_text(["Annual_Report_2024_Final", "AsItIsToBeOrNotToBeSo", *keys])
    unique_df = make_documents(spark, texts)
    duplicated_df = make_documents(spark, texts + texts[:4] * 1_000)
    assert sorted(compute_score_cutoffs(duplicated_df).collect()) == sorted(
        compute_score_cutoffs(unique_df).collect()
    )
    assert "Annual_Report_2024_Final" not in get_detected_random_tokens(
        find_secrets(duplicated_df)
    )


def test_handles_null_empty_duplicate_and_large_documents(spark):
    (blob,), (key,) = random_keys("base64", 300_000, 1), random_keys("base62", 40, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "é token=abcdef!"),
        (3, "é token=abcdef!"),
        (3, "token=abc"),
        (None, f"({key})"),
    ]
    rows += [
        (4, f"{blob} end"),
        (5, "z" * 300_000),
        (6, "é secret: hunter22 " * 30_000),
    ]
    expected = [
        (1, None),
        (2, ""),
        (3, "é [ASSIGN]!"),
        (3, "é [ASSIGN]!"),
        (3, "token=abc"),
        (None, "([RANDOM])"),
    ]
    expected += [(4, "[RANDOM] end"), rows[7], (6, "é [ASSIGN] " * 30_000)]
    assert_rows(
        find_secrets(with_clashing_columns(make_documents(spark, rows))).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_secret_findings_query_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text, *_ in sample_rows("documents"):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert_rows(
        queries.secret_findings(spark, sample_data_dir(SAMPLE)).drop("spans"), expected
    )
