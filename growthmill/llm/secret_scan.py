"""Detect credentials using known patterns and, for tokens with no recognisable format, randomness tests.

Every long token is scored with the tests in :mod:`growthmill.llm.randomness`. Passing them is weak evidence, especially
for short tokens, so the false positive rate on ordinary text is estimated from the corpus. Each distinct token gets
*decoys*: identifiers built from the surrounding words that match its length, shape and alphabet and are tested in its
encoding. Within each encoding and length bucket, the decoys above a score estimate the false discoveries among the
candidates above it. The cutoff is the lowest score that satisfies the target false discovery rate. This is the
Benjamini-Hochberg step-up procedure with an empirical null (Elias and Gygi, 2007). The texts are scanned twice using
only Spark expressions, and only the tokens and the source letters for their decoys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    desc_nulls_last,
    floor,
    forall,
    initcap,
    inline,
    lit,
    log10,
    log2,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from growthmill.llm.arrays import index_range, let
from growthmill.llm.corpus import null_to_empty
from growthmill.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from growthmill.llm.spans import Detector, detect_spans, placeholder, replace_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda match: F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Score buckets per factor of ten. Scores are logarithmic, and are discretised so they can be grouped and counted.
SCORE_STEPS = 20

# Length buckets per doubling of token length.
BAND_STEPS = 2

# Character budget for each token's decoys. Short tokens are the most prone to false positives and get the most decoys.
DECOY_CHARS = 400

# Matches one part of a token: interleaved letters and digits, letters only, a number, or a separator.
TOKEN_PART_PATTERN = (
    r"[A-Za-z]*+[0-9]++[A-Za-z]++[0-9][A-Za-z0-9]*+|[A-Za-z]++|[0-9]++|."
)

# Matches words and numbers, split at case and character class boundaries. Matches under three characters are fragments.
WORD = r"[A-Z]?+[a-z]++|[A-Z]+(?![a-z])|[0-9]++"
WORD_CHARS = 3


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings. Candidates have at least ``min_length`` characters and pass the randomness tests at ``significance``."""

    false_discovery_rate: float = 0.05
    significance: float = 0.001
    min_length: int = 20
    detectors: Sequence[Detector] = DETECTORS

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.significance <= 0:
            raise ValueError(
                "Tokens need at least two characters, and the significance must be positive."
            )

    @property
    def token_pattern(self) -> str:
        """Regex matching a run of at least ``min_length`` characters that can appear in a key."""
        return rf"[A-Za-z0-9+/_-]{{{self.min_length},}}"


def find_secrets(docs: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``text`` and the ``spans`` replaced in the original text.

    A span's kind is a detector kind or ``random``. A secret matching several kinds is replaced only once.

    Null text stays null, and null or empty text has no spans. Long texts and tokens are not truncated. IDs are only
    passed through, so they may be null or duplicated. Tokens are deduplicated when computing cutoffs, and all tokens
    tied at the cutoff are reported. Other columns are ignored, and empty input returns no rows.
    """
    # Safe to collect: at most one row per encoding and length bucket, a few hundred in total.
    entries = [
        lit(item)
        for row in compute_score_cutoffs(docs, config).collect()
        for item in row
    ]
    cutoffs = create_map(*entries).cast("map<string,bigint>")

    def is_likely_secret(token: Column) -> Column:
        def meets_cutoff(encoding: Column) -> Column:
            return _score_token(token, encoding, config) >= try_element_at(
                cutoffs, _stratum(token, encoding)
            )

        return let(infer_encoding(token), meets_cutoff)

    spans = detect_spans(
        null_to_empty("text"),
        [*config.detectors, Detector("random", config.token_pattern, is_likely_secret)],
    )
    annotated_docs = docs.select("doc_id", "text", spans.alias("spans"))
    return annotated_docs.withColumn(
        "text", replace_spans(col("text"), col("spans"), placeholder)
    )


def compute_score_cutoffs(
    docs: DataFrame, config: ScanConfig = ScanConfig()
) -> DataFrame:
    """Compute the score ``cutoff`` for each ``stratum`` (encoding and length bucket) that has reportable tokens.

    Tokens with too little surrounding text to build a decoy rely on the other decoys in their stratum. If a stratum
    has no decoys, only the randomness tests apply.
    """
    text = null_to_empty("text")
    token = col("token")
    encoding = col("encoding")
    token_contexts = let(
        regexp_extract_all(text, lit(config.token_pattern), 0),
        lambda matches: _with_decoy_context(text, matches, config),
    )
    tokens = (
        docs.select(inline(token_contexts))
        .groupBy("token")
        .agg(F.min("prose").alias("prose"))
    )
    scored = (
        tokens.withColumn("encoding", infer_encoding(token))
        .select("encoding", inline(_with_decoys(token, encoding, col("prose"))))
        .select(
            _stratum(token, encoding).alias("stratum"),
            _score_token(token, encoding, config).alias("score"),
            "weight",
        )
    )
    score_counts = scored.groupBy("stratum", "score").agg(
        F.sum("weight").alias("decoys"), count_if(col("weight") == 0).alias("tokens")
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy(desc_nulls_last("score"))

    def cumulative_fraction(column: str) -> Column:
        return try_divide(
            F.sum(column).over(cumulative_window).cast("double"),
            F.sum(column).over(stratum_window),
        )

    fdr_estimates = score_counts.withColumn(
        "rate",
        try_divide(
            zeroifnull(cumulative_fraction("decoys")), cumulative_fraction("tokens")
        ),
    )
    eligible_scores = fdr_estimates.filter(
        col("score").isNotNull() & (col("rate") <= config.false_discovery_rate)
    )
    return eligible_scores.groupBy("stratum").agg(F.min("score").alias("cutoff"))


def _stratum(token: Column, encoding: Column) -> Column:
    return concat_ws("/", encoding, floor(BAND_STEPS * log2(octet_length(token))))


def _score_token(token: Column, encoding: Column, config: ScanConfig) -> Column:
    """Score a token by its log10 p-value plus its fragment count. Return null if it fails the randomness tests.

    For short tokens, the p-value alone ranks many keys below identifiers, but keys split into far more fragments.
    """
    words = regexp_extract_all(token, lit(WORD), 0)
    fragment_count = size(F.filter(words, lambda word: octet_length(word) < WORD_CHARS))

    def compute_score(p_value: Column) -> Column:
        return when(
            p_value >= config.significance,
            floor(SCORE_STEPS * (log10(p_value) + fragment_count)),
        )

    return let(randomness_p_value(token, encoding), compute_score)


def _with_decoy_context(text: Column, tokens: Column, config: ScanConfig) -> Column:
    """Pair each ``token`` with source text for its decoys (``prose``), or null if the other words have too few letters."""

    def build_contexts(letters: Column) -> Column:
        letter_count = octet_length(letters)

        def attach_context(token: Column, buffer: Column) -> Column:
            length = octet_length(token)
            context_length = (length * ceil(DECOY_CHARS / length)).cast("int")
            context = when(
                length <= letter_count,
                substring(
                    buffer, pmod(F.hash(token), letter_count) + 1, context_length
                ),
            )
            return struct(token.alias("token"), context.cast("string").alias("prose"))

        # Repeat the letters so a substring can wrap around. Cast to binary for constant-time access by offset.
        repeated = repeat(
            letters, 2 + ceil(try_divide(lit(DECOY_CHARS), letter_count)).cast("int")
        ).cast("binary")
        return let(
            repeated,
            lambda buffer: transform(
                tokens, lambda token: attach_context(token, buffer)
            ),
        )

    context_letters = regexp_replace(
        initcap(regexp_replace(text, config.token_pattern, "")), "[^A-Za-z]+", ""
    )
    return when(size(tokens) > 0, let(context_letters, build_contexts))


def _with_decoys(token: Column, encoding: Column, context: Column) -> Column:
    """Return an array of the ``token`` with ``weight`` 0, followed by its decoys, whose weights sum to 1."""
    length = octet_length(token)
    decoy_count = (octet_length(context) / length).cast("int")
    translation_tables = create_map(
        *(
            lit(item)
            for name in ENCODINGS
            for item in (name, _map_letters_to_alphabet(ENCODINGS[name]))
        )
    )

    def with_weight(value: Column, weight: Column) -> Column:
        # Use decimals so that sums do not depend on row order.
        return struct(
            value.alias("token"), weight.cast("decimal(10,9)").alias("weight")
        )

    def fill_slot(slot: Column, letter: Column) -> Column:
        cased = when(slot == "A", upper(letter)).when(slot == "a", lower(letter))
        return cased.when(slot == "?", letter).otherwise(slot)

    def build_decoys(template: Column) -> Column:
        def build_decoy(index: Column) -> Column:
            letters = split(substring(context, index * length + 1, length), "")
            filled_template = array_join(zip_with(template, letters, fill_slot), "")
            decoy = call_function(
                "translate",
                filled_template,
                lit(ascii_letters),
                try_element_at(translation_tables, encoding),
            )
            return with_weight(decoy, 1 / decoy_count)

        return transform(
            index_range(when(encoding.isNotNull(), decoy_count)), build_decoy
        )

    return concat(
        array(with_weight(token, lit(0))),
        let(split(_token_shape(token), ""), build_decoys),
    )


def _token_shape(token: Column) -> Column:
    """Build the template for a token's decoys. If the token consists of words, numbers and separators, its letters
    become ``A`` or ``a`` according to case and all other characters are preserved.

    In any other token, the mix of cases and digits may be what identifies a key. Only separators are preserved, plus
    the digits if they form a single run. The rest becomes ``?``, to be filled from concatenated words.
    """
    parts = regexp_extract_all(token, lit(TOKEN_PART_PATTERN), 0)
    is_word_like = forall(
        parts, lambda part: part.rlike(r"\A(?:[A-Z]?+[a-z]++|[A-Z]++|[^A-Za-z]++)\z")
    )
    case_template = regexp_replace(regexp_replace(token, "[A-Z]", "A"), "[a-z]", "a")
    mask_pattern = when(
        regexp_count(token, lit("[0-9]+")) > 1, "[A-Za-z0-9]"
    ).otherwise("[A-Za-z]")
    return when(is_word_like, case_template).otherwise(
        regexp_replace(token, mask_pattern, lit("?"))
    )


def _map_letters_to_alphabet(alphabet: str) -> str:
    """Map each ASCII letter to itself if it is in ``alphabet``, otherwise to one of the alphabet's letters cyclically."""
    letters = [symbol for symbol in alphabet if symbol.isalpha()]
    return "".join(
        letter if letter in letters else letters[i % 26 % len(letters)]
        for i, letter in enumerate(ascii_letters)
    )
