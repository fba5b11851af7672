"""DuckDB reference queries for the expected output of the alert jobs."""

from appvitals.plans.sql import (
    ACTIONS_CTE,
    ROUNDED_CTR_PERCENT,
    VIEWS_AND_LIKES,
    unpivot_dimensions_sql,
)

_QUARTER_HOUR = "INTERVAL 15 MINUTE"
_SERIES = "service, split, category"


def buckets(origin: str = "2024-01-01 00:00:00") -> str:
    """Build the CTEs `sliced` (actions unpivoted by category) and `buckets` (their totals)."""
    return f"""{ACTIONS_CTE},
    sliced AS (
        SELECT *, time_bucket({_QUARTER_HOUR}, time, TIMESTAMP '{origin}') AS bucket_start
        FROM actions, {unpivot_dimensions_sql("source", "os", alias="split, category")}
        WHERE category IS NOT NULL
    ),
    buckets AS (
        SELECT {_SERIES}, bucket_start, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES},
               count(*) FILTER (service = 'messenger') AS messages
        FROM sliced GROUP BY ALL
    )"""


def iqr_fences(history: str, factor: str = "1.5", prefix: str = "") -> str:
    """Build the `lower_fence` and `upper_fence` expressions for a list of historical values."""
    q25, q75 = (
        f"list_aggregate({history}, 'quantile_cont', {q})" for q in (0.25, 0.75)
    )
    return f"""{q25} - {factor} * ({q75} - {q25}) AS {prefix}lower_fence,
               {q75} + {factor} * ({q75} - {q25}) AS {prefix}upper_fence"""


# Zero-fill missing buckets from 14 days before a series' first row to 14 days after its last.
_DENSE_CTE = f"""
dense AS (
    SELECT {_SERIES}, bucket_start, coalesce(COLUMNS(['users', 'views', 'likes', 'messages']), 0)
    FROM (
        SELECT {_SERIES}, unnest(generate_series(
            min(bucket_start) - INTERVAL 14 DAY, max(bucket_start) + INTERVAL 14 DAY, {_QUARTER_HOUR}
        )) AS bucket_start
        FROM buckets GROUP BY {_SERIES}
    )
    LEFT JOIN buckets USING ({_SERIES}, bucket_start)
)"""

_FROM_ACTIVE_DAYS = f"""
FROM dense d WHERE EXISTS (
    FROM buckets b WHERE (b.service, b.split, b.category, b.bucket_start::DATE)
                       = (d.service, d.split, d.category, d.bucket_start::DATE)
)"""

FEED_BUCKET_METRICS = f"""
WITH {buckets()}, {_DENSE_CTE}
SELECT split, category, bucket_start, users, views, likes, {ROUNDED_CTR_PERCENT} AS ctr
{_FROM_ACTIVE_DAYS} AND service = 'feed'
"""

MESSAGE_BUCKET_METRICS = f"""
WITH {buckets()}, {_DENSE_CTE}
SELECT split, category, bucket_start, users, messages {_FROM_ACTIVE_DAYS} AND service = 'messenger'
"""

_ALERT_CTES = f"""
{_DENSE_CTE},
judged AS (
    SELECT metric, split, category, bucket_start,
           list(current_x) OVER (
               PARTITION BY metric, split, category ORDER BY bucket_start
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS history,
           current_x
    FROM dense, LATERAL (
        VALUES ('feed', 'feed_users', users::DOUBLE), ('feed', 'views', views),
               ('feed', 'likes', likes), ('feed', 'ctr', {ROUNDED_CTR_PERCENT}),
               ('messenger', 'message_users', users), ('messenger', 'messages', messages)
    ) AS metrics(owner, metric, current_x)
    WHERE owner = service
),
alerts AS (
    SELECT *, {iqr_fences("history")} FROM judged
    WHERE list_count(history) = 4
      AND current_x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
)"""

ANOMALY_BACKTEST = f"""
WITH {buckets()}, {_ALERT_CTES}
SELECT * REPLACE (round(lower_fence, 6) AS lower_fence, round(upper_fence, 6) AS upper_fence)
FROM alerts
"""

ANOMALY_ALERT_RUN = f"""
WITH {buckets(origin="2024-04-22 20:02:17")}, {_ALERT_CTES}
SELECT metric, split, category, history, current_x,
       concat_ws(
           chr(10), 'Alert!',
           format('Metric "{{}}" for {{}} = {{}}, bucket from {{}} UTC',
                  metric, split, category, bucket_start),
           'The current value ' || current_x::DECIMAL(18, 2)
               || ' lies outside the expected range from ' || round(lower_fence::DECIMAL(18, 6), 2)
               || ' to ' || round(upper_fence::DECIMAL(18, 6), 2)
       ) AS alert_text
FROM alerts WHERE bucket_start = '2024-04-22 19:47:17'
"""

ALERT_EPISODES = f"""
WITH {buckets()}, {_DENSE_CTE},
judged AS (
    SELECT *, list(users) OVER (
        PARTITION BY {_SERIES} ORDER BY bucket_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM dense
),
directed AS (
    SELECT *, {iqr_fences("history")},
           CASE WHEN users < lower_fence THEN 'down' WHEN users > upper_fence THEN 'up' END
               AS direction
    FROM judged
),
turns AS (
    SELECT *, direction IS DISTINCT FROM
              lag(direction) OVER (PARTITION BY {_SERIES} ORDER BY bucket_start) AS turned
    FROM directed
),
runs AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY {_SERIES} ORDER BY bucket_start) AS run
    FROM turns
)
SELECT {_SERIES}, min(bucket_start) AS started_at, max(bucket_start) + {_QUARTER_HOUR} AS ended_at,
       direction, count(*) AS buckets,
       max(if(direction = 'up', users - upper_fence, lower_fence - users)) AS max_excess
FROM runs WHERE direction IS NOT NULL
GROUP BY {_SERIES}, direction, run
"""

ALERT_RULE_SWEEP = f"""
WITH {buckets()}, {_DENSE_CTE},
judged AS (
    SELECT *, list(users) OVER (
        PARTITION BY {_SERIES}, history_length ORDER BY bucket_start
        ROWS BETWEEN history_length PRECEDING AND 1 PRECEDING
    ) AS history
    FROM dense, (VALUES (4), (8), (16)) AS lengths(history_length)
),
fenced AS (
    SELECT *, {iqr_fences("history", "factor")}
    FROM judged, (VALUES (1.5::DOUBLE), (3.0)) AS factors(factor)
)
SELECT {_SERIES}, history_length, factor,
       count(*) FILTER (users > 0 OR list_max(history) > 0) AS tested,
       count(*) FILTER (users < lower_fence) AS alerts_down,
       count(*) FILTER (users > upper_fence) AS alerts_up
FROM fenced GROUP BY ALL
"""

SEASONAL_ANOMALIES = f"""
WITH {buckets()}, {_DENSE_CTE},
judged AS (
    SELECT *, list(users) OVER (
        PARTITION BY {_SERIES}, bucket_start::TIME ORDER BY bucket_start
        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM dense
)
SELECT {_SERIES}, bucket_start, users, list_aggregate(history, 'quantile_cont', 0.5) AS usual,
       {iqr_fences("history")}
FROM judged
WHERE bucket_start <= '2024-04-22 20:15:00' AND usual > 0
  AND users NOT BETWEEN lower_fence AND upper_fence
"""


def _lookback_counts_sql(condition: str) -> str:
    counts = (f"count(*) FILTER (back = {lag} AND {condition})" for lag in range(5))
    return f"[{', '.join(counts)}]"


ALERTS_CHANGED_BY_LATE_ROWS = f"""
WITH {buckets()},
seen AS (
    SELECT {_SERIES}, bucket_start + back * {_QUARTER_HOUR} AS bucket_start, back, loaded_at
    FROM sliced, range(5) AS steps(back)
),
counted AS (
    SELECT {_SERIES}, bucket_start, {_lookback_counts_sql("true")} AS complete,
           {_lookback_counts_sql(f"loaded_at <= bucket_start + {_QUARTER_HOUR}")} AS live
    FROM seen GROUP BY {_SERIES}, bucket_start
),
judged AS (
    SELECT *, {iqr_fences("live[2:]", prefix="live_")}, {iqr_fences("complete[2:]")},
           live[1] NOT BETWEEN live_lower_fence AND live_upper_fence AS alerts_live,
           complete[1] NOT BETWEEN lower_fence AND upper_fence AS alerts_finally
    FROM counted
)
SELECT {_SERIES}, bucket_start, if(alerts_live, 'false_alert', 'missed') AS outcome,
       live[1] AS live_value, complete[1] AS final_value
FROM judged WHERE alerts_live <> alerts_finally
"""

OUTAGE_GAPS = f"""
WITH {ACTIONS_CTE},
times AS (
    SELECT service, 'all' AS platform, time FROM actions
    UNION
    SELECT service, os, time FROM actions WHERE os IN ('iOS', 'Android')
),
neighbours AS (
    SELECT service, platform, time AS silent_from,
           lead(time, 1, TIMESTAMP '2024-04-22 20:02:17')
               OVER (PARTITION BY service, platform ORDER BY time) AS silent_to
    FROM times WHERE time < '2024-04-22 20:02:17'
)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       silent_to = '2024-04-22 20:02:17' AS ongoing
FROM neighbours WHERE silent_seconds >= 1800
"""

CITY_DAILY_ANOMALIES = f"""
WITH {ACTIONS_CTE},
days AS (
    SELECT country, city, event_date, count(DISTINCT user_id) AS users
    FROM actions WHERE user_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT country, city,
           unnest(range(min(event_date) - 4, DATE '2024-04-22', INTERVAL 1 DAY))::DATE
               AS event_date,
           0 AS users
    FROM days GROUP BY country, city
),
dense AS (
    SELECT country, city, event_date, max(users) AS users
    FROM (FROM days UNION ALL FROM calendar) WHERE event_date < '2024-04-22' GROUP BY ALL
),
judged AS (
    SELECT *, list(users) OVER (
        PARTITION BY country, city ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM dense
)
SELECT * EXCLUDE (history), {iqr_fences("history")}
FROM judged WHERE users NOT BETWEEN lower_fence AND upper_fence
"""

USER_ACTIVITY_OUTLIERS = """
WITH viewers AS (
    SELECT time::DATE AS event_date, user_id, count(*) AS views
    FROM feed_actions WHERE user_id IS NOT NULL AND action = 'view' GROUP BY ALL
)
SELECT *,
       2.5 * quantile_cont(views, 0.75) OVER day - 1.5 * quantile_cont(views, 0.25) OVER day
           AS upper_fence,
       views / sum(views) OVER day AS view_share
FROM viewers
WINDOW day AS (PARTITION BY event_date)
QUALIFY views > upper_fence
"""
