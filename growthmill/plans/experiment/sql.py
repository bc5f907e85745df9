"""DuckDB SQL equivalents of the experiment queries that do not use random resampling."""

_TRIAL_CTE = "WITH trial AS (SELECT * FROM ab_users WHERE test_group IN ('ad', 'psa') AND converted IS NOT NULL)"

_ARM_COMPARISON_COLUMNS = """
count(*) FILTER (test_group = 'ad') AS ad_users, count(*) FILTER (test_group = 'psa') AS psa_users,
count(*) FILTER (test_group = 'ad' AND converted) AS ad_converted,
count(*) FILTER (test_group = 'psa' AND converted) AS psa_converted,
avg(converted::INT) FILTER (test_group = 'ad') AS ad_rate, avg(converted::INT) FILTER (test_group = 'psa') AS psa_rate,
ad_rate - psa_rate AS observed_diff, 100 * observed_diff / nullif(psa_rate, 0) AS lift_pct
"""

CONVERSION_SUMMARY = """
SELECT test_group, count(*) AS total_users, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(*) FILTER (converted) AS converted_users, 100 * avg(converted::INT) AS conversion_rate_pct
FROM ab_users WHERE test_group IS NOT NULL GROUP BY test_group
"""

EXPOSURE_RESPONSE = f"""{_TRIAL_CTE}
SELECT *, sum(users) OVER (PARTITION BY test_group ORDER BY ads_from) / sum(users) OVER (PARTITION BY test_group)
          AS cumulative_share
FROM (
    SELECT test_group, if(total_ads = 0, 0, 2 ** floor(log2(greatest(total_ads, 1))))::BIGINT AS ads_from,
           count(*) AS users, count(*) FILTER (converted) AS converted_users, avg(converted::INT) AS rate
    FROM trial WHERE total_ads >= 0 GROUP BY ALL
)
"""

OVERALL_LIFT = f"{_TRIAL_CTE} SELECT {_ARM_COMPARISON_COLUMNS} FROM trial"

SEGMENT_LIFT = f"""{_TRIAL_CTE}, segmented AS (
    SELECT 'all' AS segment_kind, 'all' AS segment, * FROM trial
    UNION ALL SELECT 'day', most_ads_day, * FROM trial
    UNION ALL SELECT 'hour', most_ads_hour::VARCHAR, * FROM trial
)
SELECT * EXCLUDE (ad_converted, psa_converted, observed_diff)
FROM (SELECT segment_kind, segment, {_ARM_COMPARISON_COLUMNS} FROM segmented WHERE segment IS NOT NULL GROUP BY 1, 2)
"""
