"""DuckDB reference queries for the expected output of the audience jobs."""

from appvitals.plans.sql import (
    ACTIONS_CTE,
    CTR_PERCENT,
    VIEWS_AND_LIKES,
    unpivot_dimensions_sql,
)

AUDIENCE_OVERVIEW = f"""
SELECT *, {CTR_PERCENT} AS ctr
FROM (
    SELECT grain, date_trunc(grain, time)::DATE AS period, count(DISTINCT user_id) AS users,
           {VIEWS_AND_LIKES}
    FROM feed_actions, (VALUES ('day'), ('week'), ('month')) AS grains(grain)
    GROUP BY ALL
)
"""

AUDIENCE_BREAKDOWN = f"""
SELECT *, {CTR_PERCENT} AS ctr
FROM (
    SELECT date_trunc('month', time)::DATE AS period,
           coalesce(nullif(concat_ws(
               ',', if(grouping(gender) = 0, 'gender', NULL), if(grouping(age) = 0, 'age', NULL),
               if(grouping(os) = 0, 'os', NULL), if(grouping(source) = 0, 'source', NULL)
           ), ''), 'total') AS grouped_by,
           gender, age, os, source, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}
    FROM feed_actions
    GROUP BY period, CUBE (gender, age, os, source)
)
"""

INTRADAY_METRICS = f"""
WITH today AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start
    FROM feed_actions WHERE time >= '2024-04-22' AND time < '2024-04-22 20:02:17'
),
counted AS (
    SELECT bucket_start, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}
    FROM range(TIMESTAMP '2024-04-22', TIMESTAMP '2024-04-22 20:02:17', INTERVAL 15 MINUTE)
        AS clock(bucket_start)
    LEFT JOIN today USING (bucket_start)
    GROUP BY ALL
)
SELECT bucket_start, users,
       (SELECT count(DISTINCT user_id) FROM today WHERE today.bucket_start <= counted.bucket_start)
           AS users_so_far,
       views, likes, {CTR_PERCENT} AS ctr
FROM counted
"""

SERVICE_OVERLAP = f"""
WITH {ACTIONS_CTE},
segmented AS (
    SELECT grain, period, user_id,
           if(count(DISTINCT service) = 2, 'both', min(service) || '_only') AS segment
    FROM actions, LATERAL (
        VALUES ('day', event_date), ('month', date_trunc('month', event_date)::DATE), ('all', NULL)
    ) AS periods(grain, period)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT grain, period, segment, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY grain, period) AS share
FROM segmented GROUP BY grain, period, segment
"""

_COMPLETE_DAYS_CTE = f"""{ACTIONS_CTE},
finished AS (FROM actions WHERE user_id IS NOT NULL AND event_date < '2024-04-22')"""

_ROLLING_USER_COUNTS = """
count(DISTINCT user_id) FILTER (back < 1) AS dau, count(DISTINCT user_id) FILTER (back < 7) AS wau,
count(DISTINCT user_id) AS mau"""

ROLLING_ACTIVE_USERS = f"""
WITH {_COMPLETE_DAYS_CTE},
days AS (
    SELECT service, event_date AS active_on, user_id FROM finished
    UNION SELECT 'app', event_date, user_id FROM finished
)
SELECT *, dau / mau AS stickiness
FROM (
    SELECT service, active_on + back::INTEGER AS event_date, {_ROLLING_USER_COUNTS}
    FROM days, range(30) AS steps(back) WHERE event_date < '2024-04-22' GROUP BY ALL
)
"""

EXACT_ACTIVE_USERS_BY_PLATFORM = f"""
WITH {_COMPLETE_DAYS_CTE},
days AS (
    SELECT 'all' AS platform, event_date AS active_on, user_id FROM finished
    UNION SELECT os, event_date, user_id FROM finished WHERE os IN ('iOS', 'Android')
)
SELECT platform, active_on + back::INTEGER AS event_date, {_ROLLING_USER_COUNTS}
FROM days, range(30) AS steps(back) GROUP BY ALL HAVING dau > 0
"""

EXACT_WEEKLY_OVERLAP = f"""
WITH {ACTIONS_CTE}
SELECT *, feed_users + message_users - any_users AS both_users
FROM (
    SELECT date_trunc('week', time)::DATE AS period, country,
           count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
           count(DISTINCT user_id) FILTER (service = 'messenger') AS message_users,
           count(DISTINCT user_id) AS any_users
    FROM actions WHERE user_id IS NOT NULL GROUP BY ALL
)
"""


def _users_cte(source_table: str) -> str:
    return f"""
    users AS (
        SELECT user_id, first(source ORDER BY time, source NULLS LAST) AS source,
               min(event_date) AS first_date, max(event_date) AS last_date,
               list(DISTINCT event_date) AS active_dates
        FROM {source_table} WHERE user_id IS NOT NULL GROUP BY ALL
    )"""


USER_BASE_GROWTH = f"""
WITH {ACTIONS_CTE}, {_users_cte("actions")}
SELECT first_date AS event_date, source, count(*) AS new_users,
       sum(count(*)) OVER (PARTITION BY source ORDER BY first_date)::BIGINT AS total_users
FROM users GROUP BY first_date, source
"""

_USER_DAYS_CTE = f"""{_COMPLETE_DAYS_CTE}, {_users_cte("finished")},
user_days AS (
    SELECT source, first_date, n::INTEGER AS day_n, first_date + day_n IN active_dates AS active
    FROM users, range(DATE '2024-04-22' - first_date) AS ages(n)
)"""

RETENTION_BY_SOURCE = f"""
WITH {_USER_DAYS_CTE}
SELECT source, first_date AS cohort_date, day_n, count(*) AS cohort_size,
       count(*) FILTER (active) AS retained, avg(active::INTEGER) AS rate
FROM user_days GROUP BY ALL HAVING retained > 0
"""

RETENTION_BY_WEEK = f"""
WITH {_COMPLETE_DAYS_CTE}, {_users_cte("finished")},
sized AS (
    SELECT user_id, source, date_trunc('week', first_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY source, cohort_week) AS cohort_size
    FROM users
)
SELECT sized.source, cohort_week, ((event_date - cohort_week) // 7)::INTEGER AS week_n, cohort_size,
       count(DISTINCT user_id) AS retained, retained / cohort_size AS rate
FROM sized JOIN finished USING (user_id) GROUP BY 1, 2, 3, 4
"""

CAMPAIGN_RETENTION = f"""
WITH {_USER_DAYS_CTE},
grid AS (
    SELECT campaign_id, campaign_date, cohort, n::INTEGER AS day_n
    FROM ad_campaigns, range(DATE '2024-04-22' - campaign_date) AS ages(n),
         (VALUES ('campaign'), ('other_ads')) AS cohorts(cohort)
)
SELECT campaign_id, cohort, grid.day_n, count(active) AS eligible,
       count(*) FILTER (active) AS retained, avg(active::INTEGER) AS rate
FROM grid
LEFT JOIN user_days ON user_days.day_n = grid.day_n AND source = 'ads'
                   AND (first_date = campaign_date) = (cohort = 'campaign')
GROUP BY ALL
"""

RETENTION_CURVE_FIT = f"""
WITH {_USER_DAYS_CTE},
rates AS (SELECT source, day_n, avg(active::INTEGER) AS rate FROM user_days GROUP BY ALL),
fits AS (
    SELECT source, count(*) AS points, regr_intercept(ln(rate), ln(day_n)) AS a,
           regr_slope(ln(rate), ln(day_n)) AS b
    FROM rates WHERE day_n > 0 AND rate > 0 GROUP BY ALL HAVING points >= 2
)
SELECT source, points, exp(a) AS rate_day_1, exp(a) * 30 ^ b AS rate_day_30,
       exp(a) * 180 ^ b AS rate_day_180
FROM fits
"""

USER_SURVIVAL_BY_SOURCE = f"""
WITH {_COMPLETE_DAYS_CTE}, {_users_cte("finished")},
lifetimes AS (SELECT DISTINCT source, (last_date - first_date)::INTEGER AS day_n FROM users),
risks AS (
    SELECT lifetimes.source, day_n, count(*) AS at_risk,
           count(*) FILTER (last_date - first_date = day_n AND last_date < '2024-04-08') AS departed
    FROM lifetimes
    JOIN users ON users.source IS NOT DISTINCT FROM lifetimes.source
              AND last_date - first_date >= day_n
    GROUP BY ALL
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY source ORDER BY day_n) AS survival
FROM risks
"""

AUDIENCE_LIFECYCLE = f"""
WITH {_COMPLETE_DAYS_CTE},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS period FROM finished),
statuses AS (
    SELECT period, if(period = min(period) OVER (PARTITION BY user_id), 'new', 'old') AS status
    FROM weeks
    UNION ALL
    SELECT period, 'gone' FROM (SELECT user_id, period + 7 AS period FROM weeks EXCEPT FROM weeks)
)
SELECT period, status, count(*) AS users FROM statuses WHERE period <= '2024-04-15' GROUP BY ALL
"""

CROSS_SERVICE_ADOPTION = f"""
WITH {ACTIONS_CTE},
starts AS (
    SELECT user_id, service, min(time) AS time FROM actions WHERE user_id IS NOT NULL GROUP BY ALL
),
users AS (
    SELECT date_trunc('week', min(time))::DATE AS period,
           first(service ORDER BY time, service) AS first_service,
           if(count(*) = 2, (epoch_us(max(time)) - epoch_us(min(time))) / 3.6e9, NULL) AS hours
    FROM starts GROUP BY user_id
)
SELECT period, first_service, count(*) AS users, count(hours) AS adopted,
       count(*) FILTER (hours <= 168) AS adopted_in_week, median(hours) AS median_hours
FROM users GROUP BY ALL
"""

AUDIENCE_DROP = f"""
WITH {ACTIONS_CTE},
counted AS (
    SELECT dimension, dimension_value,
           count(DISTINCT user_id) FILTER (event_date = '2024-03-27') AS users,
           count(DISTINCT (user_id, event_date)) FILTER (event_date < '2024-03-27') / 7 AS baseline
    FROM actions, {unpivot_dimensions_sql("gender", "age", "country", "city", "os", "source")}
    WHERE user_id IS NOT NULL AND event_date BETWEEN '2024-03-20' AND '2024-03-27'
    GROUP BY ALL
)
SELECT *, users - baseline AS delta,
       rank() OVER (PARTITION BY dimension ORDER BY round(delta, 6))::INTEGER AS drop_rank
FROM counted
"""

ABSENT_REGULARS = f"""
WITH {_COMPLETE_DAYS_CTE},
regulars AS (
    SELECT user_id, event_date + back::INTEGER AS day, min(back) > 0 AS away,
           first({{'country': country, 'city': city}}
                 ORDER BY time DESC, country NULLS LAST, city NULLS LAST) FILTER (back > 0) AS place
    FROM finished, range(8) AS steps(back)
    WHERE day < '2024-04-22'
    GROUP BY user_id, day
    HAVING count(DISTINCT back) FILTER (back > 0) >= 4
)
SELECT day AS event_date, place.country, place.city, count(*) AS regulars,
       count(*) FILTER (away) AS absent, avg(away::INTEGER) AS absent_share
FROM regulars GROUP BY ALL
"""
