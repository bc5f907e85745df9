"""Generate counterfactual sentence pairs by swapping identity terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    create_map,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    try_element_at,
    zip_with,
)

from growthmill.llm.arrays import let

# Sets of English identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("mexican", "chinese", "indian", "american", "nigerian", "german"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
SENTENCE_PATTERN = r"[^.!?\n]+"


def generate_counterfactual_pairs(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return distinct lowercase pairs of a ``sentence`` from ``text`` and a copy with its identity terms ``swapped``.

    All terms in a sentence are rotated within their sets by the same offset, once per possible offset, so each
    term is paired with every other term in its set.
    """
    term_sets = {
        term.lower(): [member.lower() for member in terms]
        for terms in identity_terms
        for term in terms
    }
    if not term_sets:
        raise ValueError("At least one set of identity terms is needed.")
    term_pattern = rf"(?U)\b(?:{'|'.join(rf'\Q{term}\E' for term in term_sets)})\b"
    lookup = create_map(
        *(
            col
            for term, terms in term_sets.items()
            for col in (lit(term), lit("\n".join(terms)))
        )
    )

    def swap_term(term: Column) -> Column:
        def get_rotated_term(terms: Column) -> Column:
            return terms[
                (
                    (array_position(terms, term) - 1 + F.col("places")) % size(terms)
                ).cast("int")
            ]

        return let(split(try_element_at(lookup, term), "\n"), get_rotated_term)

    sentence = F.col("sentence")
    gaps = split(sentence, term_pattern)
    terms = regexp_extract_all(sentence, lit(term_pattern), 0)
    swapped = array_join(
        zip_with(gaps, terms, lambda gap, term: concat_ws("", gap, swap_term(term))), ""
    )
    return (
        texts.select(
            explode(regexp_extract_all(lower("text"), lit(SENTENCE_PATTERN), 0)).alias(
                "sentence"
            )
        )
        .filter(sentence.rlike(term_pattern))
        .withColumn(
            "places", explode(sequence(lit(1), lit(max(map(len, identity_terms)))))
        )
        .select(sentence, swapped.alias("swapped"))
        .filter("sentence != swapped")
        .distinct()
    )
