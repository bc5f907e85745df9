"""DuckDB reference queries for the acquisition results, written for clarity rather than scale."""

from growthmill.plans.sql_fragments import rounded_percent, rounded_ratio

_STEPS = """
WITH clean AS (
    SELECT DISTINCT * FROM installs QUALIFY count(DISTINCT user_id) OVER (PARTITION BY install_id) <= 1
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY installed_date, install_id, traffic_source NULLS LAST, os NULLS LAST
    ) AS nth, count(*) OVER (PARTITION BY user_id) - 1 AS reinstalls
    FROM clean
), firsts AS (
    SELECT * EXCLUDE (nth) FROM numbered WHERE nth = 1
), unique_cards AS (
    SELECT DISTINCT * FROM cards
), credited AS (
    SELECT firsts.*, count(activated_card_date) AS cards_7d,
           (coalesce(sum(credit_limit_amount), 0) * 0.01)::DECIMAL(24,4) AS revenue
    FROM firsts LEFT JOIN unique_cards
      ON firsts.user_id = unique_cards.user_id AND activated_card_date - installed_date BETWEEN 0 AND 7
    GROUP BY ALL
)"""


def _build_reinstall_query(group_cols: str) -> str:
    return f"""{_STEPS}
SELECT *, {rounded_percent("reinstall_count", "total_installs")} AS reinstall_rate_percent
FROM (SELECT {group_cols}, count(*) AS total_installs, count(*) FILTER (nth > 1) AS reinstall_count FROM numbered GROUP BY ALL)
"""


def _build_conversion_query(
    group_cols: str, days: int = 7, keep: str = "true", total: str = "total_installs"
) -> str:
    return f"""{_STEPS}
SELECT *, {rounded_percent(f"activated_within_{days}d", total)} AS conversion_rate_percent
FROM (
    SELECT {group_cols} count(*) AS {total}, count(activated_card_date) AS activated_within_{days}d
    FROM firsts LEFT JOIN cards ON firsts.user_id = cards.user_id AND activated_card_date - installed_date <= {days}
    WHERE {keep}
    GROUP BY ALL
)
"""


CLEAN_INSTALLS = f"{_STEPS} SELECT * FROM clean"

CLEAN_CARDS = f"{_STEPS} SELECT * FROM unique_cards"

FIRST_INSTALLS = f"{_STEPS} SELECT user_id, install_id, installed_date, traffic_source, os FROM firsts"

FIRST_TOUCH_ATTRIBUTION = f"{_STEPS} SELECT user_id, * EXCLUDE (user_id) FROM credited"

REINSTALL_RATE_DAILY = _build_reinstall_query("installed_date, traffic_source")

REINSTALL_RATE_BY_SOURCE = _build_reinstall_query("traffic_source")

CONVERSION_DAILY = _build_conversion_query("installed_date,")

CONVERSION_DAILY_BY_OS = _build_conversion_query(
    "installed_date, os,", keep="os IS NOT NULL"
)

CONVERSION_BY_OS = _build_conversion_query("os,", keep="os IS NOT NULL")

CONVERSION_OVERALL = _build_conversion_query("", days=3, total="total_first_installs")

ACTIVATION_DELAYS = f"""{_STEPS}, waits AS (
    SELECT user_id, traffic_source, min(activated_card_date - installed_date)::INT AS days_to_activation
    FROM firsts JOIN cards USING (user_id) WHERE activated_card_date IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY traffic_source ORDER BY days_to_activation) AS so_far,
           count(*) OVER (PARTITION BY traffic_source) AS everyone
    FROM waits
)
SELECT traffic_source, days_to_activation, count(*) AS users, {rounded_percent("so_far", "everyone")} AS cumulative_pct
FROM ranked GROUP BY ALL
"""

CAC_BY_COHORT = f"""{_STEPS}
SELECT *, {rounded_ratio("total_cost", "activated_users", 2, "DECIMAL(22,2)")} AS cac
FROM (
    SELECT cost_date AS cohort_date, sum(cost_amount)::DECIMAL(22,2) AS total_cost, (
        SELECT count(*) FROM firsts JOIN unique_cards USING (user_id)
        WHERE installed_date = cost_date AND activated_card_date - installed_date <= 7
    ) AS activated_users
    FROM costs GROUP BY cost_date
)
"""

RECENT_ACTIVATIONS = f"""{_STEPS}
SELECT count(*) FILTER (DATE '2025-02-20' - activated_card_date BETWEEN 0 AND 10) AS activated_cards_last_10_days
FROM unique_cards
"""

APPROVAL_RATES = f"""{_STEPS}
SELECT total AS total_users,
       granted AS approved_users, {rounded_percent("granted", "total")} AS approval_rate_percent,
       generous AS approved_above_60_users, {rounded_percent("generous", "total")} AS approval_rate_above_60_percent
FROM (
    SELECT count(*) AS total, sum(if(credit_limit_amount > 0, 1, 0))::BIGINT AS granted,
           sum(if(credit_limit_amount > 60, 1, 0))::BIGINT AS generous
    FROM unique_cards
)
"""

ROI_BY_SOURCE = f"""{_STEPS}, entries AS (
    SELECT traffic_source, 'spend' AS side, coalesce(cost_amount, 0) AS cost, 0 AS revenue FROM costs
    UNION ALL
    SELECT traffic_source, 'income', 0, revenue FROM credited WHERE cards_7d > 0
), sums AS (
    SELECT traffic_source, sum(cost) AS cost, sum(revenue) AS revenue
    FROM entries GROUP BY traffic_source, if(traffic_source IS NULL, side, '')
    UNION ALL
    SELECT 'total', sum(cost), sum(revenue) FROM entries
)
SELECT traffic_source, cost::DECIMAL(22,2) AS total_cost, revenue::DECIMAL(24,4) AS total_revenue,
       {rounded_ratio("revenue - cost", "cost", 2, "DECIMAL(22,2)")} AS roi
FROM sums
"""

DAILY_SCORECARD = f"""{_STEPS}, spend AS (
    SELECT cost_date AS day, traffic_source AS source, sum(cost_amount) AS cost FROM costs GROUP BY ALL
), gains AS (
    SELECT installed_date AS day, traffic_source AS source, count(*) AS users, sum(cards_7d) AS cards,
           sum(revenue) AS revenue
    FROM credited GROUP BY ALL
)
SELECT coalesce(spend.day, gains.day) AS cohort_date, coalesce(spend.source, gains.source) AS traffic_source,
       coalesce(cost, 0)::DECIMAL(22,2) AS total_cost, coalesce(users, 0) AS first_installs,
       coalesce(cards, 0)::BIGINT AS cards_7d, coalesce(revenue, 0)::DECIMAL(24,4) AS total_revenue,
       {rounded_ratio("coalesce(cost, 0)", "cards", 2, "DECIMAL(22,2)")} AS cac
FROM spend FULL JOIN gains ON spend.day = gains.day AND spend.source IS NOT DISTINCT FROM gains.source
"""

INSTALL_ID_CLAIMS = """
SELECT install_id, user_id, count(*) AS row_count FROM installs WHERE user_id IS NOT NULL
GROUP BY install_id, user_id QUALIFY count(*) OVER (PARTITION BY install_id) > 1
"""

INSTALL_ID_CONFLICTS = """
SELECT install_id, len(list_distinct(users)) AS user_count, array_to_string(list_sort(users), ', ') AS user_ids
FROM (SELECT install_id, list(user_id) AS users FROM installs WHERE user_id IS NOT NULL GROUP BY ALL)
WHERE user_count > 1
"""

MISSING_DATES = f"""{_STEPS}, seen AS (
    SELECT 'installs' AS table_name, installed_date AS day FROM clean
    UNION SELECT 'cards', activated_card_date FROM cards
    UNION SELECT 'costs', cost_date FROM costs
)
SELECT table_name, unnest(range(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_date FROM seen GROUP BY table_name
EXCEPT SELECT * FROM seen
"""
