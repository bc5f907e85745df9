"""DuckDB reference SQL for the LTV queries, written for readability rather than scale."""


def _build_base_ctes(event_filter: str = "true") -> str:
    return f"""
WITH assigned AS (
    SELECT *, date_trunc('month', first_purchase_ts)::DATE AS cohort_month,
           date_diff('month', first_purchase_ts, event_timestamp)::INT AS period_index
    FROM (
        SELECT uuid, transaction_id, event_timestamp, event_name, revenue_usd,
               min(event_timestamp) FILTER (event_name = 'purchase') OVER (PARTITION BY uuid) AS first_purchase_ts
        FROM subscription_events WHERE uuid IS NOT NULL AND {event_filter}
    )
    WHERE event_timestamp >= first_purchase_ts AND period_index <= 5
), ltv AS (
    SELECT cohort_month, period_index, coalesce(sum(revenue_usd), 0)::DECIMAL(22,2) AS period_revenue,
           sum(period_revenue) OVER (PARTITION BY cohort_month ORDER BY period_index)::DECIMAL(22,2) AS ltv_actual
    FROM assigned GROUP BY cohort_month, period_index
), lines AS (
    SELECT cohort_month, regr_slope(ltv_actual, period_index) AS slope,
           regr_intercept(ltv_actual, period_index) AS intercept, max(period_index) AS last_period
    FROM ltv GROUP BY ALL HAVING count(*) >= 2
), forecast AS (
    SELECT cohort_month, period_index, intercept + slope * period_index AS ltv_pred_linear
    FROM (SELECT *, (last_period + unnest(range(1, 7)))::INT AS period_index FROM lines)
), grid AS (
    SELECT cohort_month, period_index, coalesce(if(period_index <= 5, ltv_actual::DOUBLE, ltv_pred_linear), 0) AS shown
    FROM (SELECT cohort_month, unnest(range(12))::INT AS period_index FROM ltv WHERE ltv.period_index = 0)
    LEFT JOIN ltv USING (cohort_month, period_index) LEFT JOIN forecast USING (cohort_month, period_index)
)"""


_BASE_CTES = _build_base_ctes()

COHORT_EVENTS = f"{_BASE_CTES} SELECT * FROM assigned"

COHORT_LTV = f"""{_BASE_CTES}
SELECT *, ltv_actual / buyers AS ltv_per_buyer
FROM ltv JOIN (SELECT cohort_month, count(DISTINCT uuid) AS buyers FROM assigned GROUP BY ALL) USING (cohort_month)
"""

LINEAR_FORECAST = f"{_BASE_CTES} SELECT * FROM forecast"

ACTUAL_AND_FORECAST = f"""{_build_base_ctes("uuid <> ''")}
SELECT cohort_month, period_index, ltv_actual FROM ltv UNION ALL BY NAME SELECT * FROM forecast
"""

LTV_MATRIX = f"""{_BASE_CTES}
SELECT cohort_month, {", ".join(f"max(shown) FILTER (period_index = {p}) AS p{p}" for p in range(12))}
FROM grid GROUP BY ALL
"""

PERCENT_OF_FIRST_MONTH = f"""{_BASE_CTES}
SELECT * EXCLUDE (whole), if(whole = 0, '', whole || '%') AS label
FROM (
    SELECT strftime(cohort_month, '%Y-%m') AS cohort, period_index, if(period_index <= 5, 'actual', 'forecast') AS kind,
           100 * shown / nullif(first(shown) OVER (PARTITION BY cohort_month ORDER BY period_index), 0) AS pct,
           round_even(round(pct, 6), 0)::BIGINT AS whole
    FROM grid
)
"""

FIT_QUALITY = f"""{_BASE_CTES}
SELECT cohort_month, points, round(slope, 4) AS slope, round(intercept, 4) AS intercept,
       round(if(spread = 0, 1, 1 - error / spread), 4) AS r2, round(sqrt(error), 4) AS rmse
FROM (
    SELECT cohort_month, slope, intercept, count(*)::INT AS points, var_pop(ltv_actual) AS spread,
           avg(pow(ltv_actual - intercept - slope * period_index, 2)) AS error
    FROM ltv JOIN lines USING (cohort_month) GROUP BY ALL
)
"""

HOLDOUT_VALIDATION = f"""{_BASE_CTES}, trained AS (
    SELECT cohort_month, count(*)::INT AS train_points,
           regr_intercept(ltv_actual, period_index) + 5 * regr_slope(ltv_actual, period_index) AS ltv_predicted
    FROM ltv WHERE period_index < 5 GROUP BY ALL HAVING count(*) >= 2
)
SELECT cohort_month, train_points, ltv_actual, ltv_predicted,
       100 * ltv_predicted / nullif(ltv_actual, 0) AS predicted_pct
FROM trained JOIN ltv USING (cohort_month) WHERE period_index = 5
"""

# The quadratic fit is the linear fit plus a second regression on the residuals of period**2 regressed on period.
CURVE_FORECAST = f"""{_BASE_CTES}, fits AS (
    SELECT cohort_month, count(*) AS points,
           regr_intercept(ltv_actual, ln(1 + period_index)) AS log_a,
           regr_slope(ltv_actual, ln(1 + period_index)) AS log_b,
           regr_intercept(period_index ** 2, period_index) AS square_a,
           regr_slope(period_index ** 2, period_index) AS square_b
    FROM ltv GROUP BY ALL
), bends AS (
    SELECT cohort_month, regr_slope(ltv_actual, period_index ** 2 - square_a - square_b * period_index) AS bend
    FROM ltv JOIN fits USING (cohort_month) WHERE points >= 3 GROUP BY ALL
)
SELECT cohort_month, 'log' AS model, period_index, log_a + log_b * ln(1 + period_index) AS ltv_predicted
FROM forecast JOIN fits USING (cohort_month)
UNION ALL
SELECT cohort_month, 'quadratic', period_index,
       ltv_pred_linear + bend * (period_index ** 2 - square_a - square_b * period_index)
FROM forecast JOIN fits USING (cohort_month) JOIN bends USING (cohort_month)
"""

POOLED_FORECAST = f"""{_BASE_CTES}, growths AS (
    SELECT later.period_index, avg(later.ltv_actual / earlier.ltv_actual) AS growth
    FROM ltv AS earlier JOIN ltv AS later USING (cohort_month)
    WHERE later.period_index = earlier.period_index + 1 AND earlier.ltv_actual > 0 GROUP BY ALL
), open_periods AS (
    SELECT cohort_month, arg_max(ltv_actual, ltv.period_index) AS reached,
           unnest(range(max(ltv.period_index) + 1, 6))::INT AS period_index
    FROM ltv GROUP BY cohort_month
)
SELECT cohort_month, period_index, growth,
       if(count(growth) OVER so_far = count(*) OVER so_far, reached * product(growth) OVER so_far, NULL)
           AS ltv_predicted
FROM open_periods LEFT JOIN growths USING (period_index)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY period_index)
"""

LTV_BEFORE_AND_AFTER_REFRESH = f"""
SELECT cohort_month, period_index, earlier.ltv_actual AS ltv_before, later.ltv_actual AS ltv_after
FROM ({_build_base_ctes("received_at < TIMESTAMP '2025-01-01'")} SELECT * FROM ltv) AS earlier
FULL JOIN ({_BASE_CTES} SELECT * FROM ltv) AS later USING (cohort_month, period_index)
"""
