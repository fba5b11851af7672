"""CTEs and SQL fragments shared by the reference queries (DuckDB dialect)."""

ACTIONS_CTE = """
actions AS (
    SELECT 'feed' AS service, time::DATE AS event_date, time, user_id, action, post_id,
           NULL::BIGINT AS receiver_id, gender, age, country, city, os, source, loaded_at
    FROM feed_actions
    UNION ALL
    SELECT 'messenger', time::DATE, time, user_id, 'message', NULL,
           reciever_id, gender, age, country, city, os, source, loaded_at
    FROM message_actions
)"""

VIEWS_AND_LIKES = """
count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes"""

CTR_PERCENT = "likes / nullif(views, 0) * 100"

ROUNDED_CTR_PERCENT = f"round_even({CTR_PERCENT} * 100, 0) / 100"


def unpivot_dimensions_sql(
    *columns: str, alias: str = "dimension, dimension_value"
) -> str:
    """Return a lateral subquery that unpivots `columns` into (name, string value) rows."""
    rows = ", ".join(f"('{column}', {column}::VARCHAR)" for column in columns)
    return f"LATERAL (VALUES {rows}) AS slices({alias})"
