"""DuckDB reference SQL for the rental listing queries, written for readability rather than scale."""

from growthmill.plans.quality.sql import COLUMN_PROFILE

PARSED_LISTINGS_CTE = r"""
WITH timed AS (
    SELECT *, if(isnan(price), NULL, price) AS known_price, if(
        regexp_full_match(last_modified, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND last_modified NOT LIKE '0000%',
        try_cast(last_modified AS TIMESTAMP), NULL
    ) AS time
    FROM listings
)"""

CLEAN_LISTINGS = f"""{PARSED_LISTINGS_CTE}
SELECT room_id, lower(nullif(room_type, '')) AS room_type, lower(nullif(city, '')) AS city,
       lower(nullif(neighborhood, '')) AS neighborhood,
       coalesce(array_to_string(
           regexp_extract_all(lower(coalesce(nullif(listing_name, ''), 'Unknown name')), '[a-z0-9]+'), ' '
       ), '') AS listing_name,
       known_price AS price, time AS last_modified, year(time)::INT AS year_modified,
       month(time)::INT AS month_modified, (
           SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM ({COLUMN_PROFILE})
           WHERE table_name = 'listings' AND filled_values = 0
       ) AS dropped_columns
FROM timed WHERE time IS NOT NULL OR coalesce(timed.last_modified, '') = ''
"""

LISTING_ANOMALIES = f"""{PARSED_LISTINGS_CTE}
SELECT room_id, problem, price, bedrooms, reviews, overall_satisfaction, accommodates, last_modified
FROM (
    SELECT *, 'negative' AS problem FROM timed
    WHERE price < 0 OR bedrooms < 0 OR reviews < 0 OR overall_satisfaction < 0 OR accommodates < 0
    UNION ALL SELECT *, 'unreadable_time' FROM timed WHERE time IS NULL AND last_modified <> ''
    UNION ALL SELECT *, 'future_time' FROM timed WHERE time > TIMESTAMP '2025-02-20'
)
"""

CURRENT_ROOMS = f"""{PARSED_LISTINGS_CTE}
SELECT room_id, time AS last_modified, min(time) OVER (PARTITION BY room_id) AS first_seen, known_price AS price,
       reviews
FROM timed WHERE time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY room_id ORDER BY time DESC, known_price DESC NULLS LAST, reviews DESC NULLS LAST
) = 1
"""

PRICE_HISTOGRAM = """
WITH prices AS (
    SELECT price, if(min(price) OVER () = max(price) OVER (), 0.5, 0) AS margin,
           min(price) OVER () - margin AS lo, max(price) OVER () + margin AS hi
    FROM listings WHERE isfinite(price)
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_lo, lo + bin * (hi - lo) / 50 AS bin_hi, (
    SELECT count(*) FROM prices WHERE least(floor(50 * (price - lo) / (hi - lo)) + 1, 50) = bin
) AS listing_count
FROM (SELECT lo, hi, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM prices))
"""

PRICE_PERCENTILES = """
SELECT city, room_type, count(x) AS price_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM (SELECT city, room_type, if(isfinite(price), price, NULL) AS x FROM listings) GROUP BY ALL
"""
