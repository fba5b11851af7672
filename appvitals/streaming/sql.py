"""DuckDB reference queries for the contents of the streaming tables once all rows have arrived."""

from appvitals.plans.alerts.sql import ANOMALY_BACKTEST, buckets, iqr_fences
from appvitals.plans.experiments.sql import MEMBER_ROWS_CTE
from appvitals.plans.ingest.sql import PARSED_LINES_CTE
from appvitals.plans.sql import ACTIONS_CTE, ROUNDED_CTR_PERCENT, VIEWS_AND_LIKES

_SERVICE_METRICS = f"""
SELECT service, split, category, bucket_start, users,
       if(service = 'feed', views, NULL) AS views, if(service = 'feed', likes, NULL) AS likes,
       {ROUNDED_CTR_PERCENT} AS ctr, if(service = 'feed', NULL, messages) AS messages"""

CLOSED_BUCKET_METRICS = f"""
WITH {buckets()}
{_SERVICE_METRICS} FROM buckets WHERE bucket_start <= '2024-04-22 20:15:00'
"""

PUNCTUAL_BUCKET_METRICS = f"""
WITH {buckets()},
punctual AS (
    SELECT service, split, category, bucket_start, count(DISTINCT user_id) AS users,
           {VIEWS_AND_LIKES}, count(*) AS messages
    FROM sliced WHERE time BETWEEN loaded_at - INTERVAL 15 MINUTE AND loaded_at GROUP BY ALL
)
{_SERVICE_METRICS} FROM punctual WHERE bucket_start <= '2024-04-22 20:00:00'
"""

STANDING_ALERTS = f"""
SELECT metric, split, category, bucket_start, current_x
FROM ({ANOMALY_BACKTEST}) WHERE bucket_start <= '2024-04-22 20:15:00'
"""

ALERTS_AS_SEEN_AT_EACH_TICK = f"""
WITH {buckets()},
seen AS (
    SELECT service, split, category, back,
           bucket_start + (back + 1) * INTERVAL 15 MINUTE AS run_at,
           count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}, count(*) AS messages
    FROM sliced, range(5) AS lags(back)
    WHERE loaded_at <= bucket_start + (back + 1) * INTERVAL 15 MINUTE GROUP BY ALL
),
filled AS (
    SELECT service, split, category, back, run_at,
           coalesce(COLUMNS(['users', 'views', 'likes', 'messages']), 0)
    FROM (SELECT DISTINCT service, split, category, run_at, unnest(range(5)) AS back FROM seen)
    LEFT JOIN seen USING (service, split, category, run_at, back)
),
judged AS (
    SELECT run_at, metric, split, category, max(x) FILTER (back = 0) AS current_x,
           list(x) FILTER (back > 0) AS history
    FROM filled, LATERAL (
        VALUES ('feed', 'feed_users', users::DOUBLE), ('feed', 'views', views),
               ('feed', 'likes', likes), ('feed', 'ctr', {ROUNDED_CTR_PERCENT}),
               ('messenger', 'message_users', users), ('messenger', 'messages', messages)
    ) AS metrics(owner, metric, x)
    WHERE owner = service AND run_at <= '2024-04-22 22:00:00' GROUP BY ALL HAVING count(x) = 5
)
SELECT run_at, metric, split, category, current_x FROM (SELECT *, {iqr_fences("history")} FROM judged)
WHERE current_x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
"""

DAILY_AUDIENCE = f"""
WITH {ACTIONS_CTE},
user_days AS (
    SELECT event_date, list(DISTINCT service) AS services,
           event_date = min(event_date) OVER (PARTITION BY user_id) AS is_new
    FROM actions WHERE user_id IS NOT NULL GROUP BY event_date, user_id
)
SELECT event_date, count(*) AS users, count(*) FILTER (services = ['feed']) AS feed_only,
       count(*) FILTER (services = ['messenger']) AS messenger_only,
       count(*) FILTER (len(services) = 2) AS both_services, count(*) FILTER (is_new) AS new_users
FROM user_days GROUP BY ALL
"""

EXPERIMENT_DAYS = f"""
WITH {MEMBER_ROWS_CTE}
SELECT experiment_id, exp_group, event_date,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers, {VIEWS_AND_LIKES},
       likes / nullif(views, 0) AS ctr
FROM member_rows GROUP BY experiment_id, exp_group, event_date
"""

DISTINCT_FEED_EVENTS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed_actions"

EXPORT_LINE_COUNTS = f"""
WITH {PARSED_LINES_CTE}
SELECT exported_at::DATE AS export_date, if(reason IS NULL, service, 'quarantine') AS destination,
       count(*) AS line_count
FROM parsed GROUP BY ALL
"""
