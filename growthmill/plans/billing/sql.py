"""DuckDB SQL equivalents of the billing queries, written for clarity rather than scale."""

_BASE_CTES = """
WITH RECURSIVE changes AS (
    SELECT job_id, date_time, max(click_price) AS click_price FROM price_log GROUP BY ALL
), every_click AS (
    SELECT job_clicks.*, category_id, coalesce(changes.click_price, jobs.click_price) AS applied_click_price,
           if(changes.click_price IS NULL, 'job', 'log') AS price_source, changes.date_time AS logged_at,
           jobs.id IS NOT NULL AS known
    FROM job_clicks
    ASOF LEFT JOIN changes ON job_clicks.job_id = changes.job_id AND job_clicks.date_time >= changes.date_time
    LEFT JOIN jobs ON job_clicks.job_id = jobs.id
), ledger AS (
    SELECT * EXCLUDE (known) FROM every_click WHERE known
), rooted AS (
    SELECT id AS category_id, id AS root_category_id, child_category_name AS root_category_name, [id] AS path
    FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT id, root_category_id, root_category_name, list_append(path, id)
    FROM rooted JOIN categories ON parent_category_id = category_id
)"""

_REVENUE = "sum(applied_click_price)::DECIMAL(22,2)"

PRICED_CLICKS = f"{_BASE_CTES} SELECT * FROM ledger"

CLICK_REVENUE = f"{_BASE_CTES} SELECT count(*) AS click_count, {_REVENUE} AS total_revenue FROM ledger"

CLICK_REVENUE_ONCE_PER_INSTANT = f"""{_BASE_CTES}
SELECT count(*) AS click_count, {_REVENUE} AS total_revenue FROM (SELECT DISTINCT * FROM ledger)
"""

DAILY_JOB_REVENUE = f"""{_BASE_CTES}
SELECT job_id, date_time::DATE AS click_date, count(*) AS click_count, coalesce({_REVENUE}, 0) AS revenue
FROM ledger GROUP BY ALL
"""

REVENUE_BY_ROOT_CATEGORY = f"""{_BASE_CTES}
SELECT root_category_id, root_category_name, {_REVENUE} AS total_revenue
FROM ledger JOIN rooted USING (category_id) GROUP BY ALL
"""

CATEGORY_ROOTS = (
    f"{_BASE_CTES} SELECT * EXCLUDE (path), (len(path) - 1)::INT AS depth FROM rooted"
)

SUBTREE_REVENUE = f"""{_BASE_CTES}, own AS (
    SELECT category_id, path, coalesce({_REVENUE}, 0) AS revenue FROM rooted LEFT JOIN ledger USING (category_id)
    GROUP BY ALL
)
SELECT ancestor AS category_id, sum(revenue) FILTER (ancestor = descendant)::DECIMAL(22,2) AS own_revenue,
       sum(revenue)::DECIMAL(22,2) AS subtree_revenue
FROM (SELECT unnest(path) AS ancestor, category_id AS descendant, revenue FROM own)
GROUP BY ancestor
"""

BILLING_RECONCILIATION = f"""{_BASE_CTES}
SELECT date_time::DATE AS click_date,
       CASE WHEN NOT known THEN 'unknown_job' WHEN applied_click_price IS NULL THEN 'no_price'
            WHEN path IS NULL THEN 'no_root' ELSE 'rolled_up' END AS status,
       count(*) AS click_count, coalesce(sum(applied_click_price) FILTER (known), 0)::DECIMAL(22,2) AS revenue
FROM every_click LEFT JOIN rooted USING (category_id) GROUP BY ALL
"""

ROOTLESS_CATEGORIES = """
WITH RECURSIVE above AS (
    SELECT id AS category_id, parent_category_id AS ancestor FROM categories
    UNION
    SELECT category_id, parent_category_id FROM above JOIN categories ON ancestor = id
)
SELECT category_id, 'missing_parent' AS problem, ancestor AS cause_id
FROM above WHERE ancestor NOT IN (SELECT id FROM categories)
UNION ALL
SELECT category_id, if(bool_or(ancestor = category_id), 'in_loop', 'under_loop'), min(ancestor)
FROM above WHERE ancestor IN (SELECT category_id FROM above WHERE ancestor = category_id)
GROUP BY category_id
"""

PRICE_HISTORY = f"""{_BASE_CTES}
SELECT job_id, date_time AS valid_from, lead(date_time) OVER (PARTITION BY job_id ORDER BY date_time) AS valid_to,
       click_price, coalesce(clicks, 0) AS click_count
FROM changes
LEFT JOIN (SELECT job_id, logged_at AS date_time, count(*) AS clicks FROM every_click GROUP BY ALL)
USING (job_id, date_time)
"""

JOBS_AFTER_PRICE_MERGE = f"""{_BASE_CTES}, offers AS (
    SELECT job_id AS id, click_price AS offer FROM changes
    QUALIFY date_time = max(date_time) OVER (PARTITION BY job_id) AND click_price IS NOT NULL
)
SELECT id, coalesce(offer, click_price) AS click_price, category_id,
       CASE WHEN jobs.id IS NULL THEN 'inserted'
            WHEN offer IS NOT NULL AND offer IS DISTINCT FROM click_price THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM jobs FULL JOIN offers USING (id)
"""
