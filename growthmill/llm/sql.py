"""DuckDB reference queries for the corpus operators expressible in SQL. Ids must be unique and non-null.

The queries compare raw text instead of hashes, sketches or automaton states, so they only suit small tables.
"""

from __future__ import annotations

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

SIMILARITY_COMPONENTS_SQL = rf"""
WITH RECURSIVE words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
  FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
shingles AS (
  SELECT DISTINCT doc_id,
    string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
  FROM words QUALIFY place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
  SELECT one.doc_id, other.doc_id AS other_id, one.size, 2 * count(*) = one.size + other.size AS is_equal
  FROM sized one JOIN sized other USING (shingle) GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reach AS (
  SELECT doc_id, doc_id AS root FROM documents
  UNION SELECT other_id, root FROM reach JOIN links USING (doc_id)),
classes AS (SELECT doc_id, size, min(other_id) AS first_id FROM links WHERE is_equal GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(root) AS component_id, coalesce(first_id, doc_id) AS representative
FROM reach LEFT JOIN classes USING (doc_id) GROUP BY ALL"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> '')),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
windows AS (
  SELECT doc_id, number, list(content) OVER three AS contents, max(number) OVER three AS last_number
  FROM trimmed WHERE content <> ''
  WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
  FROM windows WHERE len(contents) = 3 QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number FROM later),
ranges AS (
  SELECT doc_id, min(number) AS first_number, max(number) + 1 AS end_number
  FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
  GROUP BY doc_id, run),
losses AS (
  SELECT doc_id, sum(end_number - first_number) AS lost,
    string_agg(first_number || ':' || end_number, ',' ORDER BY first_number) AS removed
  FROM ranges GROUP BY doc_id),
remains AS (
  SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS kept
  FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
  (coalesce(kept, 0) + coalesce(lost, 0))::BIGINT AS n_lines, coalesce(lost, 0)::BIGINT AS n_removed_lines,
  coalesce(removed, '') AS removed
FROM documents LEFT JOIN remains USING (doc_id) LEFT JOIN losses USING (doc_id)"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
    nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
  FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes,
  array_to_string(
    [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || five)::INT, 1)
      FOR five IN regexp_extract_all(bits, '.{5}')], '') AS payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH items AS (
  SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER_TEXT}, '[^{_PUNCTUATION}]+') AS words FROM benchmark),
windows AS (
  SELECT item, words[place:place + 9] AS run
  FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)),
texts AS (
  SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[{_PUNCTUATION}]*[^{_PUNCTUATION}]+') AS steps FROM documents),
words AS (
  SELECT doc_id, place, regexp_extract(step, '[^{_PUNCTUATION}]+') AS word,
    sum(length(step)) OVER (PARTITION BY doc_id ORDER BY place) AS end_char
  FROM (SELECT doc_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS place FROM texts)),
ahead AS (
  SELECT doc_id, place, end_char - length(word) AS start_char,
    list(word) OVER ten AS next_words, list(end_char) OVER ten AS end_chars
  FROM words WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
hits AS (
  SELECT doc_id, item, place, place + len(run) AS end_place, start_char, end_chars[len(run)] AS end_char
  FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM ahead)
  JOIN windows ON next_words[1:width] = run),
openings AS (
  SELECT *, place >= coalesce(max(end_place) OVER earlier, 0) AS opens
  FROM (SELECT DISTINCT * EXCLUDE (item) FROM hits)
  WINDOW earlier AS (PARTITION BY doc_id ORDER BY place, end_place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
passages AS (
  SELECT doc_id, max(end_place) - min(place) AS size, min(start_char) AS start_char, max(end_char) AS end_char
  FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY place, end_place) AS passage FROM openings)
  GROUP BY doc_id, passage),
taken AS (
  SELECT doc_id, sum(size) AS size, string_agg(start_char || ':' || end_char, ',' ORDER BY start_char) AS spans
  FROM passages GROUP BY doc_id),
sources AS (
  SELECT doc_id, count(DISTINCT item) AS found, string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM hits GROUP BY doc_id)
SELECT doc_id, len(steps) AS n_words, coalesce(size, 0)::BIGINT AS n_hit, coalesce(found, 0) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256, size IS NOT NULL AS contaminated, coalesce(spans, '') AS spans
FROM texts LEFT JOIN taken USING (doc_id) LEFT JOIN sources USING (doc_id)"""
