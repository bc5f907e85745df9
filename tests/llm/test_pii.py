"""Test PII detection against reference regexes and disclosure scoring against its formula.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import when

from growthmill.llm import queries
from growthmill.llm.pii import SanitisationPolicy, sanitise_documents
from tests.llm.support import (
    SAMPLE,
    make_documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitised_texts(
    spark, texts: list[str], policy: SanitisationPolicy = SanitisationPolicy()
) -> list[str]:
    return [
        row.text
        for row in sorted(
            sanitise_documents(make_documents(spark, texts), policy).collect()
        )
    ]


def test_detected_spans_match_reference_patterns(spark, assert_native):
    fragments = [
        *"a@.-+ (😀\n10",
        "a@b.c",
        "10.0.",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 555 010",
        "9" * 12,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ]
    result = sanitise_documents(
        make_documents(spark, texts), SanitisationPolicy(max_disclosure=2)
    )
    detected_spans = [
        [(span.kind, span.start, span.end) for span in row.spans]
        for row in sorted(result.collect())
    ]
    assert detected_spans == [reference_spans(text) for text in texts]
    assert {span[0] for spans in detected_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )
    assert_native(result)


def test_overlapping_spans_are_replaced_together(spark):
    texts = ["😀 4111111111111111@example.com\ufeff, 10.0.0.1+1 (555) 010-0000 é"]
    assert sanitised_texts(spark, texts) == ["😀 [EMAIL]\ufeff, [IP][PHONE] é"]


def test_quasi_identifiers_are_generalised_or_redacted(at_scale):
    pii_texts = [
        f"Ask Quillfeather of Marlowe at ann@example.com on day{day}"
        for day in range(4)
    ]
    clean_texts = [f"Ask of the market at noon on day{day}" for day in range(60)]
    texts = sanitised_texts(at_scale, pii_texts + clean_texts)
    assert (
        texts
        == [f"Ask [REMOVED] of mar… at [EMAIL] on day{day}" for day in range(4)]
        + clean_texts
    )


def test_generalises_terms_with_custom_taxonomy(spark):
    policy = SanitisationPolicy(
        generalise=lambda term: when(term.isin("marlowe", "bigton"), "a town")
    )
    texts = [f"{day} Quill in Marlowe: ann@example.com" for day in range(3)] + [
        f"{n % 3} in Bigton" for n in range(40)
    ]
    assert sanitised_texts(spark, texts, policy)[0] == "0 [REMOVED] in a town: [EMAIL]"


@pytest.mark.parametrize("copies", [1, 10, 2_000])
def test_entity_in_single_text_is_redacted_regardless_of_duplicate_count(spark, copies):
    texts = ["Quillfeather: ann@example.com"] * copies + [
        random_text(seed) for seed in range(30)
    ]
    assert (
        sanitised_texts(spark, texts)
        == ["[REMOVED]: [EMAIL]"] * copies + texts[copies:]
    )


def test_proximity_matters_for_single_but_not_repeated_cooccurrence(at_scale):
    filler = " and so on" * 60
    single_cooccurrence = (
        f"Quillfeather{filler} zymurgy{filler} Quillfeather ann@example.com"
    )
    repeated_cooccurrences = [
        f"Marlowe{filler} 4111 1111 1111 1111{suffix}" for suffix in ".!"
    ]
    assert sanitised_texts(
        at_scale, [single_cooccurrence, *repeated_cooccurrences, *[filler] * 60]
    )[:3] == [
        f"[REMOVED]{filler} zymurgy{filler} [REMOVED] [EMAIL]",
        *(f"[REMOVED]{filler} [CARD]{suffix}" for suffix in ".!"),
    ]


def test_proximity_is_measured_to_nearest_entity(spark):
    filler = " and so on" * 20
    contact_list = "".join(
        f"name{n} u{n}@example.com town{n}{filler} aside{n}{filler} " for n in range(11)
    )
    expected = "".join(
        f"[REMOVED] [EMAIL] [REMOVED]{filler} aside{n}{filler} " for n in range(11)
    )
    assert sanitised_texts(spark, [contact_list, *[filler] * 30])[0] == expected


def test_disclosure_threshold_matches_formula(spark):
    # The term "wordN" appears in all five PII documents and in N of the clean documents.
    terms = [f"word{i}" for i in range(30)]
    pii_texts = [" ".join([*terms, "ann@example.com", "." * i]) for i in range(5)]
    clean_texts = [" ".join(terms[i + 1 :]) for i in range(95)]
    row = (
        sanitise_documents(
            make_documents(spark, pii_texts + clean_texts),
            SanitisationPolicy(max_disclosure=0.6),
        )
        .filter("doc_id = 0")
        .first()
    )
    disclosure = {
        term: math.log(5 / (5 + n) / 0.05) / -math.log(0.05)
        for n, term in enumerate(terms)
    }
    quasi_identifiers = [term for term in terms if disclosure[term] >= 0.6]
    assert [span.value for span in row.spans[:-1]] == quasi_identifiers == terms[:12]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.cd"),
        (3, "a@b.cd"),
        (3, "plain"),
        (None, "at 10.1.2.3"),
    ]
    long_texts = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "x@" + "y." * 100_000 + "z",
        "é u@example.com " * 30_000,
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + list(enumerate(long_texts, 10)))
    )
    expected = [
        (1, None),
        (2, ""),
        (3, "[EMAIL]"),
        (3, "[EMAIL]"),
        (3, "plain"),
        (None, "[REMOVED] [IP]"),
    ]
    # In these rows "at" and "é" only occur next to an address, so they are also redacted.
    expected += enumerate([*long_texts[:3], "[EMAIL]", "… [EMAIL] " * 30_000], 10)
    assert_rows(sanitise_documents(docs).select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise_documents(make_documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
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
        queries.personal_data(spark, sample_data_dir(SAMPLE)).drop("spans"), expected
    )
