"""DuckDB reference queries giving the expected results of streaming jobs that have no batch equivalent."""

HOURLY_DISTINCT_CLICKS = """
SELECT date_trunc('hour', date_time) AS click_hour, count(*) AS click_count, count(DISTINCT job_id) AS job_count
FROM (SELECT DISTINCT * FROM job_clicks WHERE job_id IS NOT NULL) GROUP BY ALL
"""

INSTALL_ACTIVATIONS = """
SELECT DISTINCT user_id, install_id, installed_date, activated_card_date, credit_limit_amount,
       (activated_card_date - installed_date)::INT AS days_to_activation
FROM installs JOIN cards USING (user_id) WHERE days_to_activation BETWEEN 0 AND 7
"""

CONVERSION_WITH_ERROR = """
SELECT test_group, count(*) AS users, count(*) FILTER (converted) AS converted_users, avg(converted::INT) AS rate,
       sqrt(var_pop(converted::INT) / count(*)) AS std_error
FROM ab_users WHERE test_group IN ('ad', 'psa') AND converted IS NOT NULL GROUP BY ALL
"""
