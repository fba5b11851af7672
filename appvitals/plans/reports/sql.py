"""DuckDB reference queries for the report jobs."""

from appvitals.plans.sql import (
    ACTIONS_CTE,
    CTR_PERCENT,
    ROUNDED_CTR_PERCENT,
    VIEWS_AND_LIKES,
    unpivot_dimensions_sql,
)

_FEED_DIGESTS_CTE = f"""
counts AS (
    SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau, {VIEWS_AND_LIKES}
    FROM feed_actions WHERE time < '2024-04-22' GROUP BY ALL
),
digests AS (
    SELECT *, {ROUNDED_CTR_PERCENT} AS ctr,
           concat_ws(chr(10), 'Metrics for ' || event_date || ':', printf('DAU: %,d', dau),
                     printf('Views: %,d', views), printf('Likes: %,d', likes),
                     'CTR: ' || coalesce(printf('%.2f%%', ctr), 'n/a')) AS text
    FROM counts
)"""

FEED_DAILY_REPORT = f"""
WITH {_FEED_DIGESTS_CTE}
SELECT * EXCLUDE (text), CASE WHEN event_date = '2024-04-21' THEN text END AS report_text
FROM digests WHERE event_date >= '2024-04-15'
"""

FEED_REPORT_BACKFILL = f"""
WITH {_FEED_DIGESTS_CTE}
SELECT 'feed_report' AS kind, event_date::VARCHAR AS period, text FROM digests
"""

FEED_CHART_SERIES = f"""
WITH {_FEED_DIGESTS_CTE}
SELECT event_date, series, lpad(strftime(event_date, '%-d %b'), 6, ' ') AS label, y
FROM digests, LATERAL (
    VALUES ('dau', dau / 1000), ('views', views / 1000), ('likes', likes / 1000), ('ctr', ctr)
) AS points(series, y)
WHERE event_date >= '2024-04-15'
"""

FEED_DAILY_METRICS = f"""
SELECT *, views + likes AS events, {CTR_PERCENT} AS ctr,
       likes / users_feed AS lpu, views / users_feed AS vpu
FROM (
    SELECT time::DATE AS event_date, count(DISTINCT user_id) AS users_feed, {VIEWS_AND_LIKES}
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL
)
"""

MESSENGER_DAILY_METRICS = """
SELECT time::DATE AS event_date, count(DISTINCT user_id) AS users_msg, count(*) AS messages,
       count(*) / count(DISTINCT user_id) AS mpu
FROM message_actions WHERE user_id IS NOT NULL GROUP BY ALL
"""

APP_DAU_BY_OS = f"""
WITH {ACTIONS_CTE}
SELECT event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
       count(DISTINCT user_id) FILTER (os = 'Android') AS users_android
FROM actions WHERE user_id IS NOT NULL GROUP BY ALL
"""

_COUNT_NEW_USERS = """
count(DISTINCT user_id) AS users_new,
count(DISTINCT user_id) FILTER (source = 'ads') AS users_ads,
count(DISTINCT user_id) FILTER (source = 'organic') AS users_organic"""

NEW_USERS_BY_SOURCE = f"""
WITH {ACTIONS_CTE},
started AS (
    SELECT user_id, source, min(event_date) OVER (PARTITION BY service, user_id) AS first_date
    FROM actions WHERE user_id IS NOT NULL AND event_date BETWEEN '2024-01-23' AND '2024-04-21'
)
SELECT first_date AS event_date, {_COUNT_NEW_USERS}
FROM started WHERE first_date >= '2024-04-14' GROUP BY ALL
"""

NEW_USERS_AS_REPORTED = f"""
WITH {ACTIONS_CTE},
days AS (
    SELECT DISTINCT service, user_id, event_date, source FROM actions WHERE user_id IS NOT NULL
),
started AS (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM days)
SELECT event_date, {_COUNT_NEW_USERS},
       count(DISTINCT user_id) FILTER (first_date < event_date) AS users_seen_before
FROM started s
WHERE NOT EXISTS (
    FROM days d WHERE d.service = s.service AND d.user_id = s.user_id
                  AND d.event_date BETWEEN s.event_date - 89 AND s.event_date - 1
)
GROUP BY ALL
"""

_CHANGES = """
SELECT v.*,
       (v.metric_value - d.metric_value) / nullif(d.metric_value, 0) AS dod,
       (v.metric_value - w.metric_value) / nullif(w.metric_value, 0) AS wow
FROM figures v
LEFT JOIN figures d ON d.metric = v.metric AND d.event_date = v.event_date - 1
LEFT JOIN figures w ON w.metric = v.metric AND w.event_date = v.event_date - 7
"""


def _unpivot_metrics_sql(daily_query: str) -> str:
    return f"""
    FROM (SELECT event_date, COLUMNS(* EXCLUDE (event_date))::DOUBLE FROM ({daily_query}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (event_date))))"""


APP_KPI_CHANGES = f"""
WITH figures AS (
    {_unpivot_metrics_sql(FEED_DAILY_METRICS)} WHERE metric NOT IN ('events', 'vpu')
    UNION ALL {_unpivot_metrics_sql(MESSENGER_DAILY_METRICS)}
    UNION ALL {_unpivot_metrics_sql(APP_DAU_BY_OS)}
)
{_CHANGES}
"""

_REPORT_PANEL = f"""
SELECT * EXCLUDE (vpu) REPLACE (coalesce(events, 0) + coalesce(messages, 0) AS events)
FROM (SELECT DATE '2024-04-14' + n::INTEGER AS event_date FROM range(8) AS days(n))
LEFT JOIN ({FEED_DAILY_METRICS}) USING (event_date)
LEFT JOIN ({MESSENGER_DAILY_METRICS}) USING (event_date)
LEFT JOIN ({APP_DAU_BY_OS}) USING (event_date)
LEFT JOIN ({NEW_USERS_BY_SOURCE}) USING (event_date)
"""

APP_DAILY_REPORT = f"""
WITH figures AS (
    SELECT event_date, metric,
           if(metric IN ('ctr', 'lpu', 'mpu'), metric_value, coalesce(metric_value, 0))
               AS metric_value
    {_unpivot_metrics_sql(_REPORT_PANEL)}
)
SELECT metric, metric_value,
       if(metric = 'events', NULL, dod) AS dod, if(metric = 'events', NULL, wow) AS wow
FROM ({_CHANGES}) WHERE event_date = '2024-04-21'
"""

APP_CHART_SERIES = f"""
SELECT event_date, series, figure, y
FROM ({_REPORT_PANEL}), LATERAL (
    VALUES ('all_events', 'app', events / 1000), ('users', 'app', users),
           ('users_ios', 'app', users_ios), ('users_android', 'app', users_android),
           ('users_new', 'app', users_new), ('users_ads', 'app', users_ads),
           ('users_organic', 'app', users_organic), ('users_feed', 'feed', users_feed / 1000),
           ('views', 'feed', views / 1000), ('likes', 'feed', likes / 1000), ('ctr', 'feed', ctr),
           ('users_msg', 'messenger', users_msg), ('messages', 'messenger', messages),
           ('mpu', 'messenger', mpu)
) AS points(series, figure, y)
WHERE users_feed IS NOT NULL AND users_msg IS NOT NULL AND users_new IS NOT NULL
"""

CTR_CHANGE_BY_SLICE = f"""
WITH counted AS (
    SELECT time::DATE + back AS event_date, dimension, dimension_value,
           count(*) FILTER (action = 'view' AND back = 0) AS views,
           count(*) FILTER (action = 'like' AND back = 0) AS likes,
           count(*) FILTER (action = 'view' AND back = 7) AS old_views,
           count(*) FILTER (action = 'like' AND back = 7) AS old_likes
    FROM feed_actions, {unpivot_dimensions_sql("gender", "country", "os", "source")},
         (VALUES (0), (7)) AS weeks(back)
    WHERE action IN ('view', 'like') GROUP BY ALL
),
shares AS (
    SELECT *, sum(views) OVER day AS all_views, old_views / sum(old_views) OVER day AS old_share,
           sum(old_likes) OVER day / nullif(sum(old_views) OVER day, 0) AS overall,
           if(old_views > 0, old_likes / old_views, overall) AS old_ctr
    FROM counted WINDOW day AS (PARTITION BY event_date, dimension)
)
SELECT event_date, dimension, dimension_value, views / all_views AS view_share,
       100 * (view_share - old_share) * (old_ctr - overall) AS mix_effect,
       100 * (likes - views * old_ctr) / all_views AS rate_effect
FROM shares WHERE all_views > 0 AND overall IS NOT NULL
"""
