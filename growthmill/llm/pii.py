"""Redact personally identifiable information (PII) and terms that could re-identify it.

Regex detectors find the protected *entities*: e-mail addresses, IP addresses, card numbers and phone numbers. Masking
them is not enough if a nearby surname or street name is rare in the corpus. Following Sánchez and Batet
("C-sanitized", 2016), a term's *disclosure* of an entity is their document-level pointwise mutual information (PMI),
normalised by the entity's information content::

    disclosure = log(p(entity | term) / p(entity)) / -log(p(entity))

Disclosure is 0 for a term independent of the entity and 1 for a term that occurs only with it. If an address appears
on a single page, every word unique to that page scores 1, so the estimate is discounted for chance co-occurrence::

    smoothed = disclosure * (1 - (1 - proximity) * chance ** (texts - 1))

``proximity`` is 1 when the term and entity are adjacent and decays with their minimum distance. ``texts`` is the number
of distinct texts containing both, and ``chance`` is the number of distinct texts containing the entity divided by the
total document count. A single co-occurrence is thus weighted by proximity, while repeated ones count at any distance.

In documents containing the entity, every occurrence of a term that meets the threshold is generalised, or removed if
its generalisation also meets it. The implementation uses only Spark expressions. Every entity is scored against every
term in its texts, and all counts are computed over the full corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from growthmill.llm.arrays import POWERS_OF_TWO, let, array_sum
from growthmill.llm.corpus import null_to_empty
from growthmill.llm.spans import (
    Detector,
    detect_spans,
    merge_ranges,
    empty_spans,
    placeholder,
    replace_spans,
    span,
)
from growthmill.llm.sparse_join import sparse_join
from growthmill.operators.joins import lookup_join
from growthmill.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"
TERM_DETECTOR = Detector("term", r"[\p{L}\p{N}\p{M}]+")
KEPT_INITIALS = 3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# The possessive quantifiers and look-behinds do not affect what matches. They keep matching linear-time and avoid
# stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)


def initials(term: Column) -> Column:
    """Truncate a term to a strictly shorter prefix and append an ellipsis. This is the default generalisation."""
    return concat(left(term, least(length(term) - 1, lit(KEPT_INITIALS))), lit("…"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for entity detection and the disclosure threshold.

    A term's proximity to an entity halves with every ``half_gap`` characters between them. By default, a term that
    occurs in only one text is redacted if it is within about a line of an entity. ``generalise`` maps a lower-case
    term to a broader one (e.g. using a taxonomy), or to null if there is none.
    """

    max_disclosure: float = 0.9
    half_gap: float = 500.0
    generalise: Callable[[Column], Column] = initials
    detectors: Sequence[Detector] = DETECTORS


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and the ``spans`` replaced in the original text.

    A span's kind is a detector kind, ``generalised`` or ``removed``. Overlapping spans are replaced together.

    Null text stays null, and null or empty text has no spans. Long texts are not truncated. IDs are only passed
    through, so they may be null or duplicated. Duplicate texts each count as a document and get the same result. A term
    exactly at the disclosure threshold is redacted. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select(
        "doc_id", "text", unhex(md5(null_to_empty("text"))).alias("text_key")
    )
    pii_texts = _find_texts_with_entities(keyed_docs, policy)
    term_spans = _find_term_spans(
        pii_texts, _find_revealing_terms(keyed_docs, pii_texts, policy), policy
    )
    spans = sort_array(
        concat(
            detect_spans(null_to_empty("text"), policy.detectors),
            coalesce("term_spans", empty_spans()),
        )
    )

    def get_replacement(match: Column) -> Column:
        return when(
            match["kind"] == GENERALISED, policy.generalise(match["value"])
        ).otherwise(placeholder(match))

    annotated_docs = sparse_join(
        keyed_docs, term_spans, ["text_key"], "left", lookup_join
    ).select("doc_id", "text", spans.alias("spans"))
    return annotated_docs.withColumn(
        "text", replace_spans(col("text"), col("spans"), get_replacement)
    )


def _find_texts_with_entities(
    keyed_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each distinct ``text`` that contains an entity, with its ``spans``, ``copies`` and ``subjects``.

    Entities that occur in exactly the same texts have the same statistics, so they are grouped into one *subject*. This
    avoids a cross product of entities and words for texts such as large address directories. Each subject holds its
    counts and its sorted character ranges in the text (``places``).
    """
    non_empty_spans = F.filter(
        array(detect_spans(null_to_empty("text"), policy.detectors)),
        lambda spans: size(spans) > 0,
    )
    pii_texts = materialize(
        keyed_docs.select("text_key", "text", explode(non_empty_spans).alias("spans"))
        .groupBy("text_key")
        .agg(
            first("text").alias("text"),
            first("spans").alias("spans"),
            count("*").alias("copies"),
        )
    )

    def hash_entity(match: Column) -> Column:
        is_number = match["kind"].isin("card", "phone")
        return xxhash64(
            match["kind"],
            when(is_number, _extract_digits(match["value"])).otherwise(
                lower(match["value"])
            ),
        )

    entities = explode(array_distinct(transform("spans", hash_entity)))
    mentions = pii_texts.select("text_key", "copies", entities.alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_key")).alias("subject"),
        F.sum("copies").alias("with_subject"),
        count("*").alias("subject_texts"),
    )
    entity_ranges = pii_texts.select("text_key", explode("spans").alias("at")).select(
        "text_key", "at.start", "at.end", hash_entity(col("at")).alias("entity")
    )
    subject_columns = ["subject", "with_subject", "subject_texts"]
    subjects = (
        lookup_join(entity_ranges, entity_stats, ["entity"])
        .groupBy("text_key", *subject_columns)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("places"))
        .withColumn("places", merge_ranges(col("places")))
        .groupBy("text_key")
        .agg(collect_list(struct(*subject_columns, "places")).alias("subjects"))
    )
    return materialize(pii_texts.join(subjects, "text_key"))


def _find_revealing_terms(
    keyed_docs: DataFrame, pii_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the (``subject``, ``term``) pairs that meet the disclosure threshold. Generalisations count as terms."""

    def with_generalisations(words: Column) -> Column:
        return array_union(
            words, transform(words, lambda word: policy.generalise(word))
        )

    words = array_distinct(
        regexp_extract_all(null_to_empty("text"), lit(TERM_DETECTOR.pattern), 0)
    )
    term = explode(
        let(transform(words, lambda word: lower(word)), with_generalisations)
    ).alias("term")
    doc_frequencies = (
        keyed_docs.select(term).groupBy("term").agg(count("*").alias("with_term"))
    )
    doc_count = keyed_docs.count()
    proximity = F.pow(0.5, col("gap") / policy.half_gap)
    confidence = 1 - (1 - proximity) * F.pow(
        col("subject_texts") / doc_count, col("texts") - 1
    )
    cooccurrences = materialize(
        pii_texts.select("text", "copies", inline("subjects"))
        .select(
            "subject",
            "with_subject",
            "subject_texts",
            "copies",
            inline(_min_term_gaps(policy)),
        )
        .groupBy("subject", "with_subject", "subject_texts", "term")
        .agg(
            F.sum("copies").alias("with_both"),
            count("*").alias("texts"),
            F.min("gap").alias("gap"),
        )
        # Prune before the join: disclosure is at most 1, so lower-confidence pairs can never meet the threshold.
        .filter(confidence >= policy.max_disclosure)
    )
    prior = col("with_subject") / doc_count
    # An entity present in every document has zero information content, so its disclosure is null and no term is flagged.
    disclosure = 1 - try_divide(log(col("with_both") / col("with_term")), log(prior))
    pair_stats = lookup_join(cooccurrences, doc_frequencies, ["term"])
    return pair_stats.filter(disclosure * confidence >= policy.max_disclosure).select(
        "subject", "term"
    )


def _min_term_gaps(policy: SanitisationPolicy) -> Column:
    """Return each distinct ``term`` in ``text``, including generalisations, with its minimum ``gap`` to ``places``."""

    def compute_term_gaps(steps: Column) -> Column:
        def build_entries(match: Column) -> Column:
            def with_generalisation(entry: Column) -> Column:
                return array(
                    entry, entry.withField("term", policy.generalise(entry["term"]))
                )

            gap = _gap_to_nearest_range(match, col("places"), steps)
            return let(
                struct(lower(match["value"]).alias("term"), gap.alias("gap")),
                with_generalisation,
            )

        return sort_array(
            flatten(
                transform(detect_spans(col("text"), [TERM_DETECTOR]), build_entries)
            )
        )

    def deduplicate_terms(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["term"].eqNullSafe(
                get(sorted_entries, i - 1)["term"]
            ),
        )

    search_steps = reverse(
        F.filter(expr(POWERS_OF_TWO), lambda step: step < size("places"))
    )
    return let(let(search_steps, compute_term_gaps), deduplicate_terms)


def _gap_to_nearest_range(word: Column, ranges: Column, steps: Column) -> Column:
    """Return the character distance from a word to the nearest merged range, by binary search with the given ``steps``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(ranges, index + step)["start"] <= word["start"], index + step
        ).otherwise(index)

    def gap_to(entity_range: Column) -> Column:
        return greatest(
            entity_range["start"] - word["end"], word["start"] - entity_range["end"]
        )

    def get_min_gap(index: Column) -> Column:
        return greatest(
            least(gap_to(ranges[index]), gap_to(get(ranges, index + 1))), lit(0)
        )

    return aggregate(steps, lit(0), advance, get_min_gap)


def _find_term_spans(
    pii_texts: DataFrame, revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each text's ``term_spans``: the spans of non-entity words that disclose one of its entities."""
    masked_text = replace_spans(
        col("text"),
        col("spans"),
        lambda match: repeat(lit(" "), match["end"] - match["start"]),
    )
    subjects = col("subjects.subject").alias("subjects")
    texts = pii_texts.select("text_key", "text", "spans", subjects)
    words = texts.select(
        "text_key",
        "subjects",
        inline(let(masked_text, lambda text: detect_spans(text, [TERM_DETECTOR]))),
    )
    word = lower("value")
    # Fall back to the word itself, so a revealing word with no generalisation matches at both levels and is removed.
    term_hierarchy = array(word, coalesce(policy.generalise(word), word))
    occurrences = words.select(
        "text_key",
        "start",
        "end",
        word.alias("word"),
        explode("subjects").alias("subject"),
        posexplode(term_hierarchy).alias("level", "term"),
    )
    flagged_words = (
        sparse_join(
            occurrences, revealing_terms, ["subject", "term"], "left_semi", lookup_join
        )
        .groupBy("text_key", "start", "end", "word")
        .agg(F.min("level").alias("lowest"), F.max("level").alias("highest"))
        .filter("lowest = 0")
    )
    kind = when(col("highest") == 0, GENERALISED).otherwise(REMOVED)
    term_span = span(col("start"), len(policy.detectors), col("end"), kind, col("word"))
    return flagged_words.groupBy("text_key").agg(
        collect_list(term_span).alias("term_spans")
    )
