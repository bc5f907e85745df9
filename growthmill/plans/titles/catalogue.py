"""Catalogue aggregations. Whitespace is stripped first, so raw and cleaned titles produce the same results."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log1p,
    size,
    when,
)

from growthmill.functions import text
from growthmill.functions.numbers import null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordered import running_sum, with_running_aggregates
from growthmill.operators.ranking import RANK_COLUMN, top_k, top_k_per_group
from growthmill.operators.reshaping import (
    count_rows,
    crosstab,
    union_by_name,
    value_counts,
)
from growthmill.operators.sketches import find_frequent_items
from growthmill.operators.skew import repartition_small_input
from growthmill.plans.titles.cleaning import DURATION_MARKER, UNKNOWN
from growthmill.workspace import materialize, materialize_and_measure

MOVIE, SHOW = "Movie", "TV Show"
TITLE_COUNT = "title_count"

# Audience rating codes mapped to their descriptions.
RATING_EXPLANATIONS = {
    "TV-MA": "Mature Audience Only",
    "TV-14": "Parents Strongly Cautioned",
    "TV-PG": "Parental Guidance Suggested",
    "PG": "Parental Guidance Suggested",
    "R": "Restricted",
    "PG-13": "Parents Strongly Cautioned (13+)",
    "TV-Y7": "Directed to Older Children",
    "TV-Y": "All Children",
    "TV-G": "General Audience",
    "NR": "Not Rated",
    "G": "General Audience (All Ages)",
    "TV-Y7-FV": "Older Children (Fantasy Violence)",
    "NC-17": "Adults Only",
    "UR": "Unrated",
}

# English stop words excluded from word counts by default.
STOP_WORDS = tuple(
    "a after an and as at by for from her his in into is of on s the their this to when who with".split()
)

# Critical value of the log-likelihood ratio at the 0.001 significance level.
MIN_KEYNESS = 10.83


def _strip_column(column: str) -> Column:
    return text.strip_to_null(col(column)).alias(column)


def _split_genres() -> Column:
    return text.split_list(_strip_column("listed_in"), ", ")


def _order_by_title_count(tiebreaker: str) -> list[Column]:
    return [desc(TITLE_COUNT), asc(tiebreaker)]


def _filter_movies_and_shows(titles: DataFrame) -> DataFrame:
    return titles.withColumn("title_type", _strip_column("title_type")).filter(
        col("title_type").isin(MOVIE, SHOW)
    )


def _explode_names(titles: DataFrame, column: str) -> DataFrame:
    """Explode comma-separated names into rows, keeping duplicates and empty names but dropping ``UNKNOWN``."""
    exploded = titles.withColumn(
        column, explode(text.split_list(_strip_column(column), ","))
    )
    return exploded.withColumn(column, text.strip(col(column))).filter(
        col(column) != UNKNOWN
    )


def type_counts(titles: DataFrame) -> DataFrame:
    """Count titles by type."""
    return value_counts(
        titles.select(_strip_column("title_type")), "title_type", TITLE_COUNT
    )


def top_genres(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by title count."""
    counts = count_rows(
        titles.select(explode(_split_genres()).alias("genre")), ["genre"], TITLE_COUNT
    )
    return top_k(counts, _order_by_title_count("genre"), k)


def top_genres_by_type(titles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` genres by title count, separately for movies and TV shows."""
    title_genres = _filter_movies_and_shows(titles).withColumn(
        "genre", explode(_split_genres())
    )
    counts = count_rows(title_genres, ["title_type", "genre"], TITLE_COUNT)
    return top_k_per_group(counts, ["title_type"], _order_by_title_count("genre"), k)


def top_countries(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` production countries by title count."""
    counts = count_rows(_explode_names(titles, "country"), ["country"], TITLE_COUNT)
    return top_k(counts, _order_by_title_count("country"), k)


def top_directors_by_type(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` directors by title count, separately for movies and TV shows."""
    title_directors = _explode_names(_filter_movies_and_shows(titles), "director")
    counts = count_rows(title_directors, ["title_type", "director"], TITLE_COUNT)
    return top_k_per_group(counts, ["title_type"], _order_by_title_count("director"), k)


def rating_distribution(
    titles: DataFrame,
    k: int = 15,
    explanations: Mapping[str, str] = RATING_EXPLANATIONS,
) -> DataFrame:
    """Return the top ``k`` ratings with their descriptions, excluding ``UNKNOWN`` and misplaced durations."""
    rating = col("rating")
    valid_ratings = titles.select(_strip_column("rating")).filter(
        (rating != UNKNOWN) & ~rating.contains(DURATION_MARKER)
    )
    top_ratings = (
        value_counts(valid_ratings, "rating", TITLE_COUNT)
        .orderBy(*_order_by_title_count("rating"))
        .limit(k)
    )
    return top_ratings.withColumn(
        "explanation", text.map_code_to_label(rating, explanations, "No explanation")
    )


def releases_per_year(titles: DataFrame, count_threshold: int = 10) -> DataFrame:
    """Count movies and TV shows per release year, keeping years whose combined count exceeds ``count_threshold``."""
    titles_with_year = _filter_movies_and_shows(titles).filter(
        col("release_year").isNotNull()
    )
    counts = crosstab(
        titles_with_year,
        ["release_year"],
        "title_type",
        {MOVIE: "movie", SHOW: "tv_show"},
    )
    return counts.filter(col("movie") + col("tv_show") > count_threshold).orderBy(
        "release_year"
    )


def build_overview(
    types: DataFrame, genres: DataFrame, genres_by_type: DataFrame
) -> DataFrame:
    """Union the type counts and top genres into one table with four sections, ranking rows within each section."""
    by_type_section = when(col("title_type") == MOVIE, "movie_genre").otherwise(
        "show_genre"
    )
    sections = [
        types.select(lit("type"), "title_type", TITLE_COUNT),
        genres.select(lit("genre"), "genre", TITLE_COUNT),
        genres_by_type.select(by_type_section, "genre", TITLE_COUNT),
    ]
    entries = union_by_name(
        section.toDF("section", "label", TITLE_COUNT) for section in sections
    )
    # The type section includes every distinct title type, so its size is unbounded.
    ranked = with_running_aggregates(
        entries,
        ["section"],
        [-col(TITLE_COUNT), "label"],
        {RANK_COLUMN: running_sum(lit(1))},
    )
    return ranked.withColumn(RANK_COLUMN, col(RANK_COLUMN).cast("int"))


def _explode_words(titles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    tokens = repartition_small_input(titles).withColumn(
        "word", explode(text.split_words(col("description")))
    )
    return tokens.filter(text.is_word(col("word"), stop_words))


def genre_word_frequencies(
    titles: DataFrame, genres: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count word occurrences in descriptions for each genre in ``genres``, the output of ``top_genres``.

    Each description is tokenized once and counted once for each selected genre that its title belongs to.
    """
    # The top genres are small enough to collect. Inlining them as a literal filters titles before tokenization.
    selected_genres = lit(
        [row["genre"] for row in genres.select("genre").collect()]
    ).cast("array<string>")
    descriptions = titles.select(
        "description", array_intersect(_split_genres(), selected_genres).alias("genres")
    )
    words = _explode_words(descriptions.filter(size("genres") > 0), stop_words)
    return count_rows(
        words.withColumn("genre", explode("genres")), ["genre", "word"], "frequency"
    )


def genre_keywords(
    titles: DataFrame,
    stop_words: Collection[str] | None = None,
    min_keyness: float = MIN_KEYNESS,
) -> DataFrame:
    """Find words that are significantly more frequent in a genre's descriptions than in those of all other titles.

    ``keyness`` is Dunning's log-likelihood ratio. Stop words (a full English list by default) are flagged in
    ``is_stop_word`` but are not excluded from the counts or the result.
    """
    genre = col("genre")
    frequency = col("frequency")
    # Append a null genre to every title so that the same aggregation also computes each word's overall total.
    genres = array_append(
        coalesce(array_remove(array_distinct(_split_genres()), ""), array()), None
    )
    words = _explode_words(titles.select("description", genres.alias("genres")), ())
    counts, metrics = materialize_and_measure(
        count_rows(
            words.withColumn("genre", explode("genres")), ["genre", "word"], "frequency"
        ),
        everything=null_to_zero(F.sum(when(genre.isNull(), frequency))),
    )
    genre_word_counts = counts.filter(genre.isNotNull())
    genre_totals = materialize(
        genre_word_counts.groupBy("genre").agg(F.sum(frequency).alias("in_genre"))
    )
    word_totals = counts.filter(genre.isNull()).select(
        "word", frequency.alias("of_word")
    )
    counts_with_totals = lookup_join(
        lookup_join(genre_word_counts, word_totals, ["word"]),
        genre_totals,
        ["genre"],
        sample_from=genre_word_counts,
    )

    total = lit(metrics["everything"]).cast("bigint")
    genre_total = col("in_genre")
    word_total = col("of_word")
    # (observed - expected) * total. The magnitude is the same for all four cells of the 2x2 contingency table.
    scaled_residual = (
        frequency.cast("decimal(18,0)") * total
        - genre_total.cast("decimal(18,0)") * word_total
    )

    def log_likelihood_term(
        observed: Column, sign: int, row_total: Column, column_total: Column
    ) -> Column:
        return when(
            observed > 0,
            observed
            * log1p(sign * scaled_residual / (row_total.cast("double") * column_total)),
        ).otherwise(0.0)

    keyness = 2 * (
        log_likelihood_term(frequency, 1, genre_total, word_total)
        + log_likelihood_term(
            word_total - frequency, -1, total - genre_total, word_total
        )
        + log_likelihood_term(
            genre_total - frequency, -1, genre_total, total - word_total
        )
        + log_likelihood_term(
            total - genre_total - word_total + frequency,
            1,
            total - genre_total,
            total - word_total,
        )
    )
    is_stop_word = ~text.is_word(
        col("word"), text.english_stop_words() if stop_words is None else stop_words
    )
    return counts_with_totals.filter(
        (scaled_residual > 0) & (keyness >= min_keyness)
    ).select(
        genre,
        "word",
        frequency,
        (word_total - frequency).alias("other_frequency"),
        keyness.alias("keyness"),
        is_stop_word.alias("is_stop_word"),
    )


def dominant_words(
    titles: DataFrame,
    stop_words: Collection[str] = STOP_WORDS,
    min_support: float = 0.002,
    max_error: float = 0.00035,
) -> DataFrame:
    """Find description words with relative frequency of at least ``min_support``, accurate to ``max_error``."""
    words = find_frequent_items(
        _explode_words(titles.select("description"), stop_words),
        "word",
        min_support,
        max_error,
    )
    return words.withColumnRenamed("total", "total_words")
