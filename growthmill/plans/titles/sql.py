"""Reference DuckDB SQL queries for the catalogue results, written for clarity rather than scale."""

from growthmill.plans.sql_fragments import strip_whitespace
from growthmill.plans.titles.catalogue import RATING_EXPLANATIONS, STOP_WORDS

FILLED_DATES = """
SELECT titles.row_id, dated.date_added, dated.row_id AS source_row_id
FROM titles ASOF LEFT JOIN (SELECT * FROM titles WHERE date_added <> '') AS dated ON titles.row_id >= dated.row_id
"""


def _fill_and_strip(column: str, default: str = "NULL") -> str:
    return (
        strip_whitespace(f"coalesce(nullif({column}, ''), {default})") + f" AS {column}"
    )


_REPAIRED = rf"""
WITH filled AS (
    SELECT row_id, {_fill_and_strip("show_id")}, {_fill_and_strip("title_type")}, {_fill_and_strip("title")},
           {_fill_and_strip("director", "'Unknown'")}, {_fill_and_strip("cast_list", "'Unknown'")}, {_fill_and_strip("country", "'Unknown'")},
           {strip_whitespace("dates.date_added")} AS date_added, release_year, {_fill_and_strip("rating", "'Unknown'")},
           {_fill_and_strip("duration", "'0 min'")}, {_fill_and_strip("listed_in")}, {_fill_and_strip("description")}
    FROM titles JOIN ({FILLED_DATES}) AS dates USING (row_id)
), moved AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_added, '[A-Za-z]+ \d\d?, \d\d\d\d') THEN try_strptime(date_added, '%B %d, %Y')
             WHEN regexp_full_match(date_added, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(date_added, '%Y-%m-%d')
        END::DATE AS date_added,
        if(rating LIKE '%min%', 'Unknown', rating) AS rating, if(rating LIKE '%min%', rating, duration) AS duration
    ), filled.rating LIKE '%min%' AS misplaced
    FROM filled
), repaired AS (
    SELECT *, year(date_added)::INT AS year_added, month(date_added)::INT AS month_added,
           try_cast(regexp_extract(duration, '([0-9]+) min', 1) AS DOUBLE) AS duration_minutes,
           try_cast(regexp_extract(duration, '([0-9]+) Season', 1) AS DOUBLE) AS duration_seasons
    FROM moved
)"""

CLEAN_TITLES = f"""{_REPAIRED}
SELECT * EXCLUDE (misplaced) REPLACE (coalesce((
    SELECT edits.duration_minutes FROM title_corrections AS edits
    WHERE edits.show_id = repaired.show_id AND edits.duration_minutes IS NOT NULL ORDER BY correction_id DESC LIMIT 1
), duration_minutes) AS duration_minutes)
FROM repaired
"""

TITLE_ANOMALIES = f"""{_REPAIRED}
SELECT row_id, 'future_year' AS problem, year_added::DOUBLE AS observed FROM repaired WHERE year_added > 2025
UNION ALL SELECT row_id, 'old_year', year_added FROM repaired WHERE year_added < 1900
UNION ALL SELECT row_id, 'too_long', duration_minutes FROM repaired WHERE duration_minutes > 250
UNION ALL SELECT row_id, 'too_short', duration_minutes FROM repaired WHERE duration_minutes < 1
UNION ALL SELECT row_id, 'misplaced_duration', duration_minutes FROM repaired WHERE misplaced
"""

_TEXT_COLUMNS = "show_id title_type title director cast_list country date_added rating duration listed_in description"

TITLES_AFTER_CSV = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS.split())}) FROM titles
"""

_TIDY = f"""
WITH tidy AS (
    SELECT * REPLACE ({", ".join(f"nullif({strip_whitespace(name)}, '') AS {name}" for name in _TEXT_COLUMNS.split())})
    FROM titles
), genres AS (
    SELECT *, unnest(string_split(listed_in, ', ')) AS genre FROM tidy
)"""

_FILM_OR_SERIES = "title_type IN ('Movie', 'TV Show')"


def _build_top_k_query(source: str, column: str, k: int, per_type: bool = False) -> str:
    group_keys, partition_clause = (
        (f"title_type, {column}", "PARTITION BY title_type")
        if per_type
        else (column, "")
    )
    return f"""
SELECT {group_keys}, count(*) AS title_count, row_number() OVER ({partition_clause} ORDER BY count(*) DESC, {column})::INT AS place
FROM {source} WHERE {_FILM_OR_SERIES if per_type else "true"} GROUP BY {group_keys} QUALIFY place <= {k}
"""


def _build_names_subquery(column: str) -> str:
    return f"""(
    SELECT title_type, {strip_whitespace("piece")} AS {column}
    FROM (SELECT title_type, unnest(string_split({column}, ',')) AS piece FROM tidy) WHERE {column} <> 'Unknown'
)"""


_TYPES = "SELECT title_type, count(*) AS title_count FROM tidy WHERE title_type IS NOT NULL GROUP BY ALL"

TYPE_COUNTS = f"{_TIDY} {_TYPES}"

TOP_GENRES = _TIDY + _build_top_k_query("genres", "genre", 10)

TOP_GENRES_BY_TYPE = _TIDY + _build_top_k_query("genres", "genre", 5, per_type=True)

TOP_COUNTRIES = _TIDY + _build_top_k_query(
    _build_names_subquery("country"), "country", 10
)

TOP_DIRECTORS_BY_TYPE = _TIDY + _build_top_k_query(
    _build_names_subquery("director"), "director", 10, per_type=True
)

CATALOGUE_OVERVIEW = f"""{_TIDY}
SELECT 'type' AS section, title_type AS label, title_count,
       row_number() OVER (ORDER BY title_count DESC, title_type)::INT AS place
FROM ({_TYPES})
UNION ALL SELECT 'genre', * FROM ({_build_top_k_query("genres", "genre", 10)})
UNION ALL SELECT if(title_type = 'Movie', 'movie_genre', 'show_genre'), * EXCLUDE (title_type)
FROM ({_build_top_k_query("genres", "genre", 5, per_type=True)})
"""

RATING_DISTRIBUTION = f"""{_TIDY}
SELECT rating, count(*) AS title_count, coalesce((MAP {RATING_EXPLANATIONS})[rating], 'No explanation') AS explanation
FROM tidy WHERE rating <> 'Unknown' AND rating NOT LIKE '%min%'
GROUP BY rating ORDER BY title_count DESC, rating LIMIT 15
"""

RELEASES_PER_YEAR = f"""{_TIDY}
SELECT release_year, count(*) FILTER (title_type = 'Movie') AS movie,
       count(*) FILTER (title_type = 'TV Show') AS tv_show
FROM tidy WHERE release_year IS NOT NULL GROUP BY release_year HAVING movie + tv_show > 10
"""

_WORDS = r"unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'))"

GENRE_WORD_FREQUENCIES = f"""{_TIDY}
SELECT genre, word, count(*) AS frequency
FROM (
    SELECT genre, {_WORDS} AS word FROM (SELECT DISTINCT row_id, genre, description FROM genres)
    WHERE genre IN (SELECT genre FROM ({_build_top_k_query("genres", "genre", 10)}))
)
WHERE word NOT IN {STOP_WORDS} GROUP BY ALL
"""

WORD_FREQUENCIES = f"""
SELECT word, count(*) AS frequency FROM (SELECT {_WORDS} AS word FROM titles)
WHERE word NOT IN {STOP_WORDS} GROUP BY ALL
"""

# Omits the stop word flag because the full stop word list comes from Spark.
GENRE_KEYNESS = f"""{_TIDY}, words AS (
    SELECT row_id, {_WORDS} AS word FROM titles
), cells AS (
    SELECT genre, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY genre) - a AS b, any_value(of_word) - a AS c,
           (SELECT count(*) FROM words) AS n
    FROM words JOIN (SELECT DISTINCT row_id, genre FROM genres WHERE genre <> '') USING (row_id)
    JOIN (SELECT word, count(*) AS of_word FROM words GROUP BY word) USING (word)
    GROUP BY genre, word
)
SELECT genre, word, a AS frequency, c AS other_frequency, 2 * list_sum([
    cell[1] * ln(cell[1] * n / (cell[2] * cell[3]))
    FOR cell IN [[a, a + b, a + c], [b, a + b, b + d], [c, c + d, a + c], [d, c + d, b + d]] IF cell[1] > 0
]) AS keyness
FROM (SELECT *, n - a - b - c AS d FROM cells) WHERE a * d > b * c AND keyness >= 10.83
"""
