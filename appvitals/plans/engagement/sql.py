"""DuckDB reference queries for the expected output of the engagement jobs."""

from appvitals.plans.sql import ACTIONS_CTE, CTR_PERCENT, VIEWS_AND_LIKES

TOP_POSTS = f"""
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY views DESC, post_id)::INTEGER AS post_rank,
       post_id, views, likes, reach, {CTR_PERCENT} AS ctr
FROM (
    SELECT date_trunc('week', time)::DATE AS period, post_id, {VIEWS_AND_LIKES},
           count(DISTINCT user_id) FILTER (action = 'view') AS reach
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL HAVING views > 0
)
QUALIFY post_rank <= 100
"""

LIKES_MATCHED_TO_VIEWS = """
WITH waits AS (
    SELECT time::DATE AS event_date, (epoch_us(time) - epoch_us((
        SELECT max(v.time) FROM feed_actions v
        WHERE v.action = 'view' AND v.user_id = l.user_id AND v.post_id = l.post_id
          AND v.time <= l.time
    ))) / 1e6 AS wait
    FROM feed_actions l WHERE action = 'like'
)
SELECT event_date, count(*) AS likes, count(wait) AS matched, count(*) - count(wait) AS unmatched,
       median(wait) AS median_wait
FROM waits GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH {ACTIONS_CTE},
pauses AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE
        AS paused
    FROM actions WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY time) AS visit
    FROM pauses
)
SELECT user_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS actions,
       {VIEWS_AND_LIKES}, count(*) FILTER (service = 'messenger') AS messages
FROM numbered GROUP BY user_id, visit
"""

ENGAGEMENT_QUARTILES = f"""
WITH readers AS (
    SELECT time::DATE AS event_date, user_id, {VIEWS_AND_LIKES}
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL
),
amounts AS (
    SELECT event_date, 'views' AS metric, views AS amount FROM readers
    UNION ALL SELECT event_date, 'likes', likes FROM readers
    UNION ALL
    SELECT time::DATE, 'messages', count(*) FROM message_actions
    WHERE user_id IS NOT NULL GROUP BY time::DATE, user_id
)
SELECT event_date, metric, count(*) AS users, quantile_cont(amount, 0.25) AS q25,
       quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75,
       max(amount) AS max_value
FROM amounts GROUP BY ALL
"""

MESSENGER_REPLY_RATE = """
WITH waits AS (
    SELECT time::DATE AS event_date, (epoch_us((
        SELECT min(r.time) FROM message_actions r
        WHERE r.user_id = m.reciever_id AND r.reciever_id = m.user_id
          AND r.time > m.time AND r.time <= m.time + INTERVAL 24 HOUR
    )) - epoch_us(time)) / 1e6 AS wait
    FROM message_actions m WHERE user_id <> reciever_id
)
SELECT event_date, count(*) AS messages, count(wait) AS answered,
       count(wait) / count(*) AS reply_rate, median(wait) AS median_wait
FROM waits GROUP BY ALL
"""

MESSENGER_CIRCLES = """
WITH RECURSIVE links AS (
    SELECT user_id AS a, reciever_id AS b FROM message_actions
    UNION SELECT reciever_id, user_id FROM message_actions
),
labels(user_id, circle_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT known.user_id, min(changed.circle_id)
    FROM labels changed
    JOIN links ON a = changed.user_id
    JOIN recurring.labels known ON known.user_id = b AND changed.circle_id < known.circle_id
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size FROM labels
"""

MESSENGER_INFLUENCE = """
WITH RECURSIVE links AS (
    SELECT user_id, reciever_id, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM message_actions WHERE user_id <> reciever_id
),
users AS (
    SELECT user_id, count(*) OVER () AS n
    FROM (SELECT user_id FROM links UNION SELECT reciever_id FROM links)
),
scores(step, user_id, score) AS (
    SELECT 0, user_id, 1 / n FROM users
    UNION ALL (
        WITH passed AS (
            SELECT reciever_id, sum(score * coalesce(share, 1)) AS amount
            FROM scores LEFT JOIN links USING (user_id) GROUP BY ALL
        )
        SELECT step + 1, user_id, 0.15 / n + 0.85 * (
            coalesce(amount, 0)
            + (SELECT coalesce(sum(amount), 0) FROM passed WHERE reciever_id IS NULL) / n
        )
        FROM scores JOIN users USING (user_id) LEFT JOIN passed ON reciever_id = user_id
        WHERE step < 20
    )
)
SELECT user_id, score FROM scores WHERE step = 20
"""
