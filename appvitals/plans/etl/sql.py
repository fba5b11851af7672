"""DuckDB reference queries for the expected output of the ETL jobs."""

from appvitals.plans.sql import ACTIONS_CTE, VIEWS_AND_LIKES, unpivot_dimensions_sql

_SLICES = unpivot_dimensions_sql("gender", "age", "os")
_CONTACT = "(user_id, receiver_id, gender, age, os)"

METRIC_CUBE_HISTORY = f"""
WITH {ACTIONS_CTE}
SELECT event_date, dimension, dimension_value, {VIEWS_AND_LIKES},
       count(*) FILTER (service = 'messenger') AS messages_received,
       count(*) FILTER (service = 'messenger') AS messages_sent,
       count(DISTINCT {_CONTACT})
           FILTER (service = 'messenger' AND user_id IS NOT NULL) AS users_received,
       count(DISTINCT {_CONTACT}) FILTER (receiver_id IS NOT NULL) AS users_sent
FROM actions, {_SLICES}
GROUP BY ALL
"""

DAILY_METRIC_CUBE = (
    f"SELECT * FROM ({METRIC_CUBE_HISTORY}) WHERE event_date = '2024-04-21'"
)

METRIC_CUBE_CATCH_UP = f"""
WITH stored AS (
    SELECT * EXCLUDE (loaded_at) FROM metric_archive
    UNION ALL
    SELECT * FROM ({METRIC_CUBE_HISTORY})
    WHERE event_date < '2024-04-22' AND event_date NOT IN (SELECT event_date FROM metric_archive)
)
SELECT event_date, dimension, count(*) AS stored_rows, sum(views)::BIGINT AS views,
       sum(likes)::BIGINT AS likes, sum(messages_sent)::BIGINT AS messages_sent
FROM stored
GROUP BY ALL
"""

METRIC_CUBE_LATE_RESTATEMENT = f"""
WITH {ACTIONS_CTE},
marked AS (SELECT *, loaded_at > event_date + INTERVAL '35 hours 30 minutes' AS late FROM actions)
SELECT event_date, dimension, dimension_value,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (action = 'view' AND NOT late) AS old_views,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like' AND NOT late) AS old_likes,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'messenger' AND NOT late) AS old_messages_sent,
       count(*) FILTER (service = 'messenger') AS messages_sent,
       count(DISTINCT {_CONTACT}) FILTER (receiver_id IS NOT NULL AND NOT late) AS old_users_sent,
       count(DISTINCT {_CONTACT}) FILTER (receiver_id IS NOT NULL) AS users_sent
FROM marked, {_SLICES}
GROUP BY ALL
HAVING late_rows > 0
"""

METRIC_ARCHIVE_REPAIR = """
WITH kept AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM metric_archive
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY event_date)
),
sums AS (
    SELECT event_date, dimension,
           [sum(views), sum(likes), sum(messages_received), sum(messages_sent),
            sum(users_received), sum(users_sent)] AS counters
    FROM kept WHERE dimension IN ('gender', 'age', 'os') GROUP BY ALL
)
SELECT *, event_date IN (
    SELECT event_date FROM sums GROUP BY ALL HAVING count(*) = 3 AND count(DISTINCT counters) = 1
) AS balanced
FROM kept
"""

METRIC_CUBE_BY_RECEIVER = f"""
WITH versions AS (
    SELECT * FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
),
attributed AS (
    SELECT m.time::DATE AS event_date, m.user_id, m.reciever_id AS receiver_id,
           v.gender, v.age, v.os
    FROM message_actions m
    ASOF LEFT JOIN versions v ON v.user_id = m.reciever_id AND v.updated_at <= m.time
    WHERE m.reciever_id IS NOT NULL
)
SELECT event_date, dimension, dimension_value, count(*) AS messages_received,
       count(DISTINCT {_CONTACT}) FILTER (user_id IS NOT NULL) AS users_received
FROM attributed, {_SLICES}
GROUP BY ALL
"""

USER_ACTIVITY_DAILY = f"""
WITH sides AS (
    SELECT time, user_id, gender, age, os, action, 'feed' AS side, NULL::BIGINT AS partner
    FROM feed_actions
    UNION ALL
    SELECT time, user_id, gender, age, os, NULL, 'sent', reciever_id FROM message_actions
    UNION ALL
    SELECT time, reciever_id, gender, age, os, NULL, 'received', user_id FROM message_actions
)
SELECT time::DATE AS event_date, user_id, gender, age, os, {VIEWS_AND_LIKES},
       count(*) FILTER (side = 'received') AS messages_received,
       count(*) FILTER (side = 'sent') AS messages_sent,
       count(DISTINCT partner) FILTER (side = 'received') AS users_received,
       count(DISTINCT partner) FILTER (side = 'sent') AS users_sent
FROM sides
GROUP BY ALL
"""

USER_MESSAGES_DAILY = """
WITH sent AS (
    SELECT time::DATE AS event_date, user_id, count(*) AS messages,
           list_distinct(list(reciever_id)) AS partners
    FROM message_actions WHERE user_id IS NOT NULL GROUP BY ALL
),
received AS (
    SELECT time::DATE AS event_date, reciever_id AS user_id, count(*) AS messages,
           list_distinct(list(m.user_id)) AS partners
    FROM message_actions m WHERE reciever_id IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, user_id,
       coalesce(sent.messages, 0) AS messages_sent,
       coalesce(received.messages, 0) AS messages_received,
       coalesce(len(sent.partners), 0) AS users_sent,
       coalesce(len(received.partners), 0) AS users_received,
       coalesce(
           len([p FOR p IN list_intersect(sent.partners, received.partners) IF p <> user_id]), 0
       ) AS users_mutual
FROM sent FULL JOIN received USING (event_date, user_id)
"""

UNIFIED_ACTION_LOG = (
    f"WITH {ACTIONS_CTE} SELECT * EXCLUDE (country, city, loaded_at) FROM actions"
)

USER_FIRST_SEEN = f"""
WITH {ACTIONS_CTE}
SELECT service, user_id, min(time) AS first_time, max(time) AS last_time,
       first(source ORDER BY time, source NULLS LAST) AS first_source, count(*) AS actions
FROM actions
WHERE user_id IS NOT NULL
GROUP BY ALL
"""

CURRENT_PROFILES = """
SELECT user_id, change_id, updated_at, gender, age, country, city, os, source
FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, change_id DESC) = 1
"""
