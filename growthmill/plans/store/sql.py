"""DuckDB SQL versions of the store's reports, written for readability rather than scale."""

CATALOGUE_LISTING = """
SELECT s_suppkey AS album_id, p_partkey AS track_id, n_name AS artist, s_name AS album_name, p_name AS track_name
FROM supplier
LEFT JOIN nation ON s_nationkey = n_nationkey
LEFT JOIN (SELECT DISTINCT l_suppkey, p_partkey, p_name FROM lineitem JOIN part ON l_partkey = p_partkey)
  ON s_suppkey = l_suppkey
"""

GENRE_BUYERS = """
SELECT c_custkey AS customer_id, c_name AS customer_name, count(*) AS tracks_count
FROM lineitem JOIN part ON l_partkey = p_partkey JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
WHERE p_type = 'PROMO' GROUP BY ALL
"""

INVOICES_PER_CUSTOMER = """
SELECT c_custkey AS customer_id, c_name AS customer_name, count(*) AS invoices_count
FROM customer JOIN orders ON c_custkey = o_custkey GROUP BY ALL
"""

TOP_CUSTOMER_COUNTRIES = """
SELECT n_name AS country, count(*) AS customers_count,
       row_number() OVER (ORDER BY count(*) DESC, n_name NULLS LAST)::INT AS place
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name QUALIFY place <= 5
"""

LARGE_GENRES = """
SELECT p_type AS genre, count(*) AS tracks_count FROM part WHERE p_type IS NOT NULL GROUP BY ALL HAVING count(*) > 100
"""

REVENUE_BY_GENRE = """
SELECT genre, sum(amount) FILTER (NOT isnan(amount)) AS sales_revenue
FROM (
    SELECT p_type AS genre, p_retailprice * l_quantity AS amount
    FROM lineitem JOIN part ON l_partkey = p_partkey JOIN orders ON l_orderkey = o_orderkey
)
WHERE genre IS NOT NULL GROUP BY ALL
"""
