"""DuckDB SQL equivalents of the subscription queries, written for readability rather than scale."""

from growthmill.plans.sql_fragments import rounded_percent, rounded_ratio

_BASE_CTES = """
WITH flagged AS (
    SELECT *, event_timestamp AS time, event_name = 'purchase' AS bought, event_name IN ('trial', 'purchase') AS opens,
           if(event_name IN ('purchase', 'refund'), revenue_usd, NULL) AS net
    FROM subscription_events
), funnel AS (
    SELECT uuid, product_id, transaction_id, first(transaction_id) OVER so_far AS original_transaction_id,
           revenue_usd, if(bought, count(*) FILTER (bought) OVER so_far, NULL) AS renewal_number
    FROM flagged
    WINDOW so_far AS (
        PARTITION BY uuid, product_id ORDER BY time, transaction_id, revenue_usd NULLS LAST ROWS UNBOUNDED PRECEDING
    )
), states AS (
    SELECT uuid, product_id, first(transaction_id ORDER BY time, transaction_id) AS original_transaction_id,
           count(*) FILTER (bought) AS purchases, sum(net)::DECIMAL(22,2) AS net_revenue_usd,
           max(if(opens, time, NULL)) + to_days(max(if(opens, period_days, NULL))) AS expiration_time,
           max(if(event_name = 'cancellation', time, NULL)) AS cancellation_time
    FROM flagged GROUP BY ALL
)"""

PAYMENT_FUNNEL = f"{_BASE_CTES} SELECT * FROM funnel"

SUBSCRIPTION_STATES = f"{_BASE_CTES} SELECT * FROM states"

SUBSCRIPTION_BOUNDS = f"{_BASE_CTES} SELECT uuid, product_id, expiration_time, cancellation_time FROM states"

ACTIVE_SUBSCRIPTIONS = f"""{_BASE_CTES}
SELECT uuid, product_id AS current_product_id, expiration_time, cancellation_time
FROM states WHERE uuid IS NOT NULL AND expiration_time > TIMESTAMP '2025-02-20'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY expiration_time DESC, product_id NULLS LAST) = 1
"""

USER_SUMMARY = f"""{_BASE_CTES}, chosen AS (
    SELECT uuid, product_id AS current_product_id, expiration_time, cancellation_time FROM states
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY expiration_time DESC NULLS FIRST, product_id NULLS LAST) = 1
)
SELECT uuid, current_product_id, min(if(event_name = 'trial', time, NULL)) AS trial_started_time,
       min(if(bought, time, NULL)) AS first_purchase_time, max(if(bought, time, NULL)) AS last_purchase_time,
       count(*) FILTER (bought) AS total_purchases, sum(net)::DECIMAL(22,2) AS total_revenue_usd,
       expiration_time, cancellation_time, max(if(event_name = 'refund', time, NULL)) AS refund_time
FROM flagged LEFT JOIN chosen USING (uuid) GROUP BY ALL
"""

TRIAL_CONVERSION = f"""
SELECT *, {rounded_percent("paid", "trials")} AS conversion_pct
FROM (
    SELECT trial.product_id, count(DISTINCT trial.uuid) AS trials, count(DISTINCT later.uuid) AS paid
    FROM subscription_events AS trial LEFT JOIN subscription_events AS later
      ON later.uuid = trial.uuid AND later.product_id = trial.product_id AND later.event_name = 'purchase'
     AND later.event_timestamp >= trial.event_timestamp
    WHERE trial.event_name = 'trial' AND trial.uuid IS NOT NULL AND trial.product_id IS NOT NULL
    GROUP BY ALL
)
"""

RENEWAL_RETENTION = f"""{_BASE_CTES}, steps AS (
    SELECT product_id, renewal_number, count(*) AS subscriptions,
           coalesce(sum(revenue_usd), 0)::DECIMAL(22,2) AS revenue_usd,
           lag(count(*)) OVER (PARTITION BY product_id ORDER BY renewal_number) AS previous
    FROM funnel WHERE renewal_number IS NOT NULL AND uuid IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id, renewal_number
)
SELECT * EXCLUDE (previous), {rounded_percent("subscriptions", "previous")} AS retained_pct FROM steps
"""

MONTHLY_LOAD_SUMMARY = """
WITH events AS (
    SELECT * EXCLUDE (received_at), count(*) AS copies, coalesce(
        uuid <> '' AND product_id <> '' AND event_name IN ('trial', 'purchase', 'cancellation', 'refund'), false
    ) AS good
    FROM subscription_events GROUP BY ALL
)
SELECT date_trunc('month', event_timestamp)::DATE AS event_month, count(*) FILTER (good) AS loaded_rows,
       sum(if(good, copies - 1, 0))::BIGINT AS duplicate_rows, sum(if(good, 0, copies))::BIGINT AS quarantined_rows,
       coalesce(sum(revenue_usd) FILTER (good), 0)::DECIMAL(22,2) AS revenue_usd
FROM events GROUP BY ALL
"""

REFUND_RECONCILIATION = """
WITH events AS (
    SELECT DISTINCT * EXCLUDE (received_at), event_name = 'refund' AS back
    FROM subscription_events WHERE event_name IN ('purchase', 'refund')
)
SELECT transaction_id, count(*) FILTER (NOT back) AS purchases, count(*) FILTER (back) AS refunds,
       min(event_timestamp) FILTER (NOT back) AS purchased_at, min(event_timestamp) FILTER (back) AS refunded_at,
       coalesce(sum(revenue_usd) FILTER (NOT back), 0)::DECIMAL(22,2) AS paid_usd,
       coalesce(sum(revenue_usd) FILTER (back), 0)::DECIMAL(22,2) AS refunded_usd,
       (paid_usd + refunded_usd)::DECIMAL(22,2) AS net_usd,
       CASE WHEN purchases = 0 THEN 'no_purchase' WHEN refunded_at < purchased_at THEN 'before_purchase'
            WHEN count(revenue_usd) < count(*) THEN 'unknown_amount' WHEN net_usd < 0 THEN 'excess'
            WHEN net_usd = 0 THEN 'full' ELSE 'partial' END AS status
FROM events GROUP BY transaction_id HAVING refunds > 0
"""

LOSSES_BY_ALLOWED_LATENESS = """
WITH instants AS (
    SELECT received_at, max(max(event_timestamp)) OVER (
        ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM subscription_events GROUP BY received_at
), timed AS (
    SELECT *, greatest(epoch_us(newest) - epoch_us(event_timestamp), 0) AS micros
    FROM subscription_events JOIN instants USING (received_at)
)
SELECT received_at::DATE AS received_date, days AS allowance_days, count(*) AS received_rows,
       count(*) FILTER (micros > days * 86400000000) AS late_rows,
       coalesce(sum(revenue_usd) FILTER (micros > days * 86400000000), 0)::DECIMAL(22,2) AS late_revenue_usd,
       max(micros) // 1000000 AS max_lateness_seconds
FROM timed, unnest([0, 1, 7, 30, 90]) AS allowances(days) GROUP BY ALL
"""


def _sum_mrr_if(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(22,2)"


MONTHLY_MRR_MOVEMENTS = f"""
WITH purchases AS (
    SELECT *, {rounded_ratio("revenue_usd * 30", "period_days::BIGINT", 2, "DECIMAL(22,2)")} AS rate
    FROM subscription_events WHERE event_name = 'purchase' AND uuid IS NOT NULL AND revenue_usd > 0 AND period_days > 0
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(event_timestamp)), DATE '2025-02-01', INTERVAL 1 MONTH)) AS m
    FROM purchases
), rates AS (
    SELECT uuid, m, first(rate ORDER BY event_timestamp DESC, rate DESC) AS rate
    FROM purchases JOIN months ON m >= event_timestamp AND epoch(m) - epoch(event_timestamp) < period_days * 86400.0
    GROUP BY uuid, product_id, m
), levels AS (
    SELECT uuid, m, coalesce(sum(rate), 0) AS was
    FROM (SELECT DISTINCT uuid FROM purchases) CROSS JOIN months LEFT JOIN rates USING (uuid, m) GROUP BY ALL
), changes AS (
    SELECT *, lead(was) OVER own AS now, max(was) OVER own > 0 AS known
    FROM levels WINDOW own AS (PARTITION BY uuid ORDER BY m)
)
SELECT m::DATE AS report_month, {_sum_mrr_if("was")} AS opening_mrr, {_sum_mrr_if("now", "NOT known")} AS new_mrr,
       {_sum_mrr_if("now", "was = 0 AND known")} AS reactivated_mrr,
       {_sum_mrr_if("now - was", "now > was AND was > 0")} AS expansion_mrr,
       {_sum_mrr_if("was - now", "now < was AND now > 0")} AS contraction_mrr,
       {_sum_mrr_if("was", "now = 0")} AS churned_mrr, {_sum_mrr_if("now")} AS closing_mrr,
       count(*) FILTER (now > 0) AS subscribers, count(*) FILTER (now = 0 AND was > 0) AS churned_users
FROM changes WHERE now IS NOT NULL GROUP BY m
"""
