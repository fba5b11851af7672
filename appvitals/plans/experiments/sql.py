"""DuckDB reference queries for the expected output of the experiment jobs."""

from appvitals.plans.sql import ACTIONS_CTE, VIEWS_AND_LIKES, unpivot_dimensions_sql

MEMBER_ROWS_CTE = """
members AS (
    SELECT experiment_id, user_id, kind, start_date, end_date, min(exp_group) AS exp_group
    FROM experiment_assignments a JOIN experiments USING (experiment_id)
    GROUP BY ALL HAVING count(DISTINCT a.exp_group) = 1 AND min(a.exp_group) IN (0, 1)
),
member_history AS (
    SELECT *, time::DATE AS event_date FROM members JOIN feed_actions USING (user_id)
    WHERE action IN ('view', 'like')
),
member_rows AS (FROM member_history WHERE event_date BETWEEN start_date AND end_date)"""

_VIEWERS_CTE = f"""{MEMBER_ROWS_CTE},
counted AS (
    SELECT experiment_id, exp_group, user_id, {VIEWS_AND_LIKES}
    FROM member_rows GROUP BY ALL HAVING views > 0
),
viewers AS (
    SELECT *, likes / views AS ctr,
           sum(likes) FILTER (exp_group = 0) OVER e / sum(views) FILTER (exp_group = 0) OVER e AS k,
           if(abs(likes - k * views) <= 1e-9, 0, likes - k * views) AS linearized
    FROM counted WINDOW e AS (PARTITION BY experiment_id)
)"""


def _two_sided_p_value_sql(statistic: str, pdf_template: str) -> str:
    """Build SQL for a two-sided p-value, integrating the tail by double-exponential quadrature."""
    nodes = "[{'gap': exp(sinh(i / 32)), 'width': cosh(i / 32) / 32} FOR i IN range(-140, 141)]"
    density = pdf_template.replace("@x", f"(abs({statistic}) + node.gap)")
    tail_area = f"list_sum([{density} * node.gap * node.width FOR node IN {nodes}])"
    return f"CASE WHEN {statistic} IS NOT NULL THEN greatest(2 * {tail_area}, 1e-9) END"


_NORMAL_PDF = "exp(-@x * @x / 2) / sqrt(2 * pi())"
_STUDENT_T_PDF = """exp(lgamma((df + 1) / 2) - lgamma(df / 2) - (df + 1) / 2 * ln(1 + @x * @x / df))
              / sqrt(df * pi())"""


def _welch_test_sql(relation: str, value: str, by: str = "experiment_id") -> str:
    return f"""
    SELECT *, {_two_sided_p_value_sql("t", _STUDENT_T_PDF)} AS p
    FROM (
        SELECT {by}, n_control, n_test, mean_control, mean_test, mean_test - mean_control AS diff,
               CASE WHEN a + b > 1e-24 THEN diff / sqrt(a + b) END AS t,
               CASE WHEN a + b > 1e-24
                    THEN (a + b) ^ 2 / (a * a / (n_control - 1) + b * b / (n_test - 1)) END AS df
        FROM (
            SELECT {by},
                   count({value}) FILTER (exp_group = 0) AS n_control,
                   count({value}) FILTER (exp_group = 1) AS n_test,
                   avg({value}) FILTER (exp_group = 0) AS mean_control,
                   avg({value}) FILTER (exp_group = 1) AS mean_test,
                   var_samp({value}) FILTER (exp_group = 0) / n_control AS a,
                   var_samp({value}) FILTER (exp_group = 1) / n_test AS b
            FROM {relation} GROUP BY {by}
        )
    )"""


_EXPERIMENT_VIEWERS_JOIN = "experiments LEFT JOIN viewers USING (experiment_id)"

AB_TEST_CTR = f"WITH {_VIEWERS_CTE} {_welch_test_sql(_EXPERIMENT_VIEWERS_JOIN, 'ctr')}"

AB_TEST_LINEARIZED = f"""
WITH {_VIEWERS_CTE}
SELECT experiment_id, n_control, n_test, k, diff, t, df, p
FROM ({_welch_test_sql(_EXPERIMENT_VIEWERS_JOIN, "coalesce(linearized, ctr)", by="experiment_id, k")})
"""

EXPERIMENT_READOUT = f"""
WITH {_VIEWERS_CTE},
treated AS (
    SELECT experiment_id, sum(likes) / sum(views) AS ctr_test
    FROM viewers WHERE exp_group = 1 GROUP BY ALL
)
SELECT experiment_id, plain.n_control, plain.n_test, k AS ctr_control, ctr_test,
       plain.p AS p_ctr, linear.p AS p_linearized,
       CASE WHEN linear.p IS NULL THEN 'no data' WHEN linear.p >= 0.05 THEN 'no difference'
            WHEN kind = 'aa' THEN 'split broken' WHEN ctr_test > k THEN 'better' ELSE 'worse'
       END AS verdict
FROM experiments
JOIN ({AB_TEST_CTR}) plain USING (experiment_id)
JOIN ({AB_TEST_LINEARIZED}) linear USING (experiment_id)
LEFT JOIN treated USING (experiment_id)
"""

EXPERIMENT_USER_METRICS = f"""
WITH {_VIEWERS_CTE},
everyone AS (
    SELECT experiment_id, user_id, exp_group, {VIEWS_AND_LIKES}
    FROM members LEFT JOIN member_rows USING (experiment_id, user_id, exp_group) GROUP BY ALL
)
SELECT everyone.*, ctr, linearized FROM everyone LEFT JOIN viewers USING (experiment_id, user_id)
"""

EXPERIMENT_ASSIGN_USERS = """
SELECT DISTINCT experiment_id, user_id,
       (('0x' || md5(experiment_id || ':' || user_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
       (bucket >= 50)::INTEGER AS exp_group
FROM experiments JOIN feed_actions ON time::DATE <= end_date
WHERE user_id IS NOT NULL
"""

EXPERIMENT_SPLIT_CHECK = f"""
WITH users AS (
    SELECT experiment_id, user_id, list_distinct(list(exp_group)) AS held
    FROM experiment_assignments GROUP BY ALL
),
sizes AS (
    SELECT experiment_id, kind IS NOT NULL AS known,
           count(*) FILTER (held = [0]) AS n_control, count(*) FILTER (held = [1]) AS n_test,
           count(*) FILTER (len(held) = 1 AND held[1] NOT IN (0, 1)) AS n_other,
           count(*) FILTER (len(held) > 1) AS n_conflict,
           count(*) FILTER (len(held) = 0) AS n_missing,
           (n_test - n_control) ^ 2 / nullif(n_test + n_control, 0) AS chi2
    FROM users FULL JOIN experiments USING (experiment_id) GROUP BY 1, 2
)
SELECT *, {_two_sided_p_value_sql("sqrt(chi2)", _NORMAL_PDF)} AS p FROM sizes
"""

AA_TEST = f"""
WITH {_VIEWERS_CTE},
samples AS (
    SELECT e.experiment_id, replicate::INTEGER AS replicate, exp_group, ctr
    FROM (FROM experiments, range(1, 201) AS draws(replicate) WHERE kind = 'aa') e
    LEFT JOIN viewers v ON v.experiment_id = e.experiment_id
        AND md5(concat_ws(':', e.experiment_id, replicate, user_id))[1] IN ('0', '1', '2', '3')
)
SELECT experiment_id, replicate, n_control, n_test, t, df, p,
       avg((p < 0.05)::INTEGER) OVER (PARTITION BY experiment_id) AS rejected_share
FROM ({_welch_test_sql("samples", "ctr", by="experiment_id, replicate")})
"""

AB_TEST_RANK_SUM = f"""
WITH {_VIEWERS_CTE},
wins AS (
    SELECT experiment_id, sum((sign(t.ctr - c.ctr) + 1) / 2) AS won
    FROM viewers t JOIN viewers c USING (experiment_id)
    WHERE t.exp_group = 1 AND c.exp_group = 0 GROUP BY ALL
),
ties AS (
    SELECT experiment_id, sum(c ^ 3 - c) AS tied, count(*) > 1 AS varied
    FROM (SELECT experiment_id, count(*) AS c FROM viewers GROUP BY experiment_id, ctr) GROUP BY ALL
),
sizes AS (
    SELECT experiment_id, count(*) FILTER (exp_group = 0) AS n_control,
           count(*) FILTER (exp_group = 1) AS n_test, n_control * n_test AS m, count(ctr) AS n
    FROM {_EXPERIMENT_VIEWERS_JOIN} GROUP BY experiment_id
),
scores AS (
    SELECT experiment_id, n_control, n_test, coalesce(won, 0) AS u,
           CASE WHEN varied THEN (won - m / 2) / sqrt(m / 12 * (n + 1 - tied / (n * (n - 1))))
           END AS z
    FROM sizes LEFT JOIN wins USING (experiment_id) LEFT JOIN ties USING (experiment_id)
)
SELECT *, {_two_sided_p_value_sql("z", _NORMAL_PDF)} AS p FROM scores
"""

AB_TEST_BUCKETED = f"""
WITH {_VIEWERS_CTE},
pooled AS (
    SELECT experiment_id, exp_group, ('0x' || md5(user_id::VARCHAR)[:8])::BIGINT % 50 AS bucket,
           sum(likes) / sum(views) AS ctr
    FROM {_EXPERIMENT_VIEWERS_JOIN} GROUP BY ALL
)
SELECT experiment_id, n_control AS buckets_control, n_test AS buckets_test,
       mean_control, mean_test, t, df, p
FROM ({_welch_test_sql("pooled", "ctr")})
"""

AB_TEST_PRE_PERIOD_ADJUSTED = f"""
WITH {_VIEWERS_CTE},
earlier AS (
    SELECT experiment_id, user_id, {VIEWS_AND_LIKES} FROM member_history
    WHERE event_date BETWEEN start_date - 14 AND start_date - 1 GROUP BY ALL HAVING views > 0
),
paired AS (
    SELECT experiment_id, exp_group, ctr AS y, earlier.likes / earlier.views AS known,
           coalesce(known, avg(known) OVER (PARTITION BY experiment_id), 0) AS x
    FROM {_EXPERIMENT_VIEWERS_JOIN} LEFT JOIN earlier USING (experiment_id, user_id)
),
slopes AS (
    SELECT experiment_id,
           if(count(DISTINCT known) > 1, covar_samp(x, y) / var_samp(x), 0) AS theta
    FROM paired GROUP BY ALL
)
SELECT experiment_id, theta, diff, t, df, p
FROM ({_welch_test_sql("paired JOIN slopes USING (experiment_id)", "y - theta * x", "experiment_id, theta")})
"""

AB_TEST_BY_DAY = f"""
WITH {MEMBER_ROWS_CTE},
days AS (
    SELECT experiment_id, start_date + n::INTEGER AS event_date
    FROM experiments, range(least(end_date, DATE '2024-04-21') - start_date + 1) AS steps(n)
),
so_far AS (
    SELECT days.*, exp_group, user_id, {VIEWS_AND_LIKES}
    FROM days LEFT JOIN member_rows r
        ON r.experiment_id = days.experiment_id AND r.event_date <= days.event_date
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_control, mean_test)
FROM ({_welch_test_sql("so_far", "likes / nullif(views, 0)", by="experiment_id, event_date")})
"""

AB_TEST_SEQUENTIAL = f"""
WITH ratios AS (
    SELECT *, (diff / nullif(t, 0)) ^ 2 AS v, v + 0.02 ^ 2 AS w,
           sqrt(w / v) * exp(diff * diff * (1 / w - 1 / v) / 2) AS against_effect
    FROM ({AB_TEST_BY_DAY})
)
SELECT experiment_id, event_date, diff, p,
       greatest(least(min(against_effect) OVER so_far, 1), 1e-9) AS p_sequential
FROM ratios WINDOW so_far AS (PARTITION BY experiment_id ORDER BY event_date)
"""


def _benjamini_hochberg_sql(results_query: str, columns: str) -> str:
    return f"""
    tests AS (
        SELECT *, p * count(p) OVER (PARTITION BY experiment_id)
                  / row_number() OVER (PARTITION BY experiment_id ORDER BY p NULLS LAST) AS scaled
        FROM ({results_query})
    )
    SELECT experiment_id, {columns}, diff, p,
           (SELECT min(scaled) FROM tests o
            WHERE o.experiment_id = tests.experiment_id AND o.p >= tests.p) AS p_adjusted
    FROM tests"""


_SEGMENT_TESTS = _welch_test_sql(
    "users", "likes / views", by="experiment_id, dimension, dimension_value"
)

AB_TEST_BY_SEGMENT = f"""
WITH {MEMBER_ROWS_CTE},
users AS (
    SELECT experiment_id, dimension, dimension_value, exp_group, user_id, {VIEWS_AND_LIKES}
    FROM member_rows, {unpivot_dimensions_sql("gender", "os", "source")}
    WHERE dimension_value IS NOT NULL GROUP BY ALL HAVING views > 0
),
{_benjamini_hochberg_sql(_SEGMENT_TESTS, "dimension, dimension_value, n_control, n_test")}
"""

_GUARDRAIL_TESTS = _welch_test_sql("amounts", "amount", by="experiment_id, metric")

EXPERIMENT_GUARDRAILS = f"""
WITH {MEMBER_ROWS_CTE}, {ACTIONS_CTE},
users AS (
    SELECT experiment_id, exp_group, m.user_id, {VIEWS_AND_LIKES},
           count(*) FILTER (service = 'messenger') AS messages,
           count(DISTINCT event_date) AS active_days
    FROM members m
    LEFT JOIN actions a ON a.user_id = m.user_id AND event_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
amounts AS (UNPIVOT users ON views, likes, messages, active_days INTO NAME metric VALUE amount),
{_benjamini_hochberg_sql(_GUARDRAIL_TESTS, "metric, n_control, n_test, mean_control, mean_test")}
"""

AB_TEST_DELTA_METHOD = f"""
WITH {_VIEWERS_CTE},
ratios AS (
    SELECT experiment_id, exp_group, sum(likes) / sum(views) AS r,
           (var_samp(likes) - 2 * r * covar_samp(likes, views) + r * r * var_samp(views))
               / count(*) / avg(views) ^ 2 AS v
    FROM viewers GROUP BY experiment_id, exp_group
),
intervals AS (
    SELECT experiment_id, t.r - c.r AS diff, sqrt(abs(t.v + c.v)) AS error
    FROM ratios t JOIN ratios c USING (experiment_id) WHERE t.exp_group > c.exp_group
)
SELECT *, {_two_sided_p_value_sql("z", _NORMAL_PDF)} AS p
FROM (
    SELECT experiment_id, diff, diff - 1.959964 * error AS ci_low,
           diff + 1.959964 * error AS ci_high, diff / nullif(error, 0) AS z
    FROM experiments LEFT JOIN intervals USING (experiment_id)
)
"""

EXPERIMENT_CTR_HISTOGRAM = f"""
WITH {_VIEWERS_CTE}
SELECT experiment_id, exp_group, n::INTEGER AS bin,
       count(*) FILTER (least(50 * likes // views, 50) = n) AS users, users / count(*) AS share
FROM viewers, range(51) AS bins(n)
GROUP BY experiment_id, exp_group, n
"""

EXPERIMENT_CTR_MIXTURE = f"""
WITH RECURSIVE {_VIEWERS_CTE},
fits(step, experiment_id, exp_group, users, high_share, low_ctr, high_ctr) AS (
    SELECT 0, experiment_id, exp_group, count(*), 0.5::DOUBLE, 0.1::DOUBLE, 0.3::DOUBLE
    FROM viewers GROUP BY experiment_id, exp_group
    UNION ALL
    SELECT step + 1, experiment_id, exp_group, count(*), (sum(r) + 1) / (count(*) + 2),
           (sum((1 - r) * hits) + 1) / (sum((1 - r) * views) + 2),
           (sum(r * hits) + 1) / (sum(r * views) + 2)
    FROM (
        SELECT *, least(likes, views) AS hits,
               ln(high_share) + hits * ln(high_ctr) + (views - hits) * ln(1 - high_ctr) AS high,
               ln(1 - high_share) + hits * ln(low_ctr) + (views - hits) * ln(1 - low_ctr) AS low,
               (1 + tanh((high - low) / 2)) / 2 AS r
        FROM fits JOIN viewers USING (experiment_id, exp_group) WHERE step < 20
    )
    GROUP BY step, experiment_id, exp_group
)
SELECT * EXCLUDE (step) FROM fits WHERE step = 20
"""

EXPERIMENT_SENSITIVITY = f"""
WITH durations(duration_days) AS (VALUES (7), (14), (28)),
counted AS (
    SELECT duration_days, user_id, {VIEWS_AND_LIKES}
    FROM durations JOIN feed_actions
        ON time::DATE BETWEEN DATE '2024-04-22' - duration_days AND '2024-04-21'
    WHERE user_id IS NOT NULL GROUP BY ALL HAVING views > 0
),
rated AS (
    SELECT *, sum(likes) OVER d / sum(views) OVER d AS rate
    FROM counted WINDOW d AS (PARTITION BY duration_days)
)
SELECT duration_days, count(user_id) AS users, avg(likes / views) AS mean_ctr, max(rate) AS k,
       2.8 * sqrt(4 / users) * stddev_samp(likes / views) / nullif(mean_ctr, 0) AS lift_ctr,
       2.8 * sqrt(4 / users) * stddev_samp(likes - rate * views) / nullif(avg(likes), 0)
           AS lift_linearized
FROM durations LEFT JOIN rated USING (duration_days) GROUP BY duration_days
"""
