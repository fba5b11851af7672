"""DuckDB reference queries for the ingest jobs."""

from appvitals.plans.sql import ACTIONS_CTE


def _is_integer(field: str, data_type: str) -> str:
    return rf"""({field} = '\N' OR (regexp_full_match({field}, '-?[0-9]+')
                 AND TRY_CAST({field} AS {data_type}) IS NOT NULL))"""


PARSED_LINES_CTE = rf"""
parsed AS (
    SELECT line_id, service, exported_at, raw_line, string_split(raw_line, chr(9)) AS f,
           try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS time,
           TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS action,
           TRY_CAST(f[3] AS BIGINT) AS receiver_id,
           TRY_CAST(f[4] AS INTEGER) AS gender, TRY_CAST(f[5] AS INTEGER) AS age,
           nullif(f[6], '\N') AS os, nullif(f[7], '\N') AS source,
           CASE WHEN service NOT IN ('feed', 'messenger') THEN 'service'
                WHEN coalesce(raw_line, '') = '' THEN 'empty'
                WHEN len(f) <> 7 THEN 'field_count'
                WHEN strftime(time, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[1] OR year(time) < 1
                    THEN 'time'
                WHEN NOT ({_is_integer("f[2]", "BIGINT")}
                          AND (service = 'feed' OR {_is_integer("f[3]", "BIGINT")})
                          AND {_is_integer("f[4]", "INTEGER")}
                          AND {_is_integer("f[5]", "INTEGER")}) THEN 'number'
                WHEN service = 'feed' AND f[3] NOT IN ('view', 'like') THEN 'action'
           END AS reason
    FROM export_lines
)"""

VALID_FEED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, time, user_id, action, gender, age, os, source
FROM parsed WHERE service = 'feed' AND reason IS NULL
"""

VALID_MESSAGE_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, time, user_id, receiver_id, gender, age, os, source
FROM parsed WHERE service = 'messenger' AND reason IS NULL
"""

EXPORT_REJECT_REASONS = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, service, reason, raw_line FROM parsed WHERE reason IS NOT NULL
"""

EXPORT_MERGE_INTO_FEED = f"""
WITH lines AS (SELECT * EXCLUDE (line_id) FROM ({VALID_FEED_LINES})),
logged AS (SELECT time, user_id, action, gender, age, os, source FROM feed_actions),
tagged AS (
    SELECT time, 'logged' AS tag FROM logged
    UNION ALL SELECT time, 'line' FROM lines
    UNION ALL SELECT time, 'new' FROM (FROM lines EXCEPT FROM logged)
)
SELECT time::DATE AS event_date,
       count(*) FILTER (tag = 'logged') AS rows_before,
       count(*) FILTER (tag = 'new') AS inserted,
       count(*) FILTER (tag = 'line') - count(*) FILTER (tag = 'new') AS skipped,
       count(*) FILTER (tag <> 'line') AS rows_after
FROM tagged
GROUP BY ALL
"""

LOG_QUALITY_REPORT = f"""
WITH {ACTIONS_CTE}
SELECT service, event_date, count(*) AS total_rows,
       count(*) - count(DISTINCT (time, user_id, action, post_id, receiver_id,
                                  gender, age, country, city, os, source)) AS repeated_rows,
       count(*) FILTER (loaded_at > time + INTERVAL 15 MINUTE) AS late_rows,
       count(*) FILTER (loaded_at < time) AS early_rows,
       count(*) - count(user_id) AS no_user_rows,
       count(*) - count(*) FILTER (os IN ('iOS', 'Android')) AS bad_os_rows,
       count(*) - count(*) FILTER (source IN ('ads', 'organic')) AS bad_source_rows,
       count(*) - count(*) FILTER (action IN ('view', 'like')) - count(receiver_id)
           AS bad_event_rows
FROM actions
GROUP BY ALL
"""

STORED_LOG_DAYS = f"""
WITH {ACTIONS_CTE}
SELECT service, event_date, count(*) AS stored_rows,
       count(*) FILTER (loaded_at::DATE > event_date) AS late_rows,
       count(DISTINCT (time, user_id, action, post_id, receiver_id,
                       gender, age, country, city, os, source)) AS distinct_events
FROM actions
GROUP BY ALL
"""
