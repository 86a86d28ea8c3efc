"""DuckDB SQL equivalents of the queries in ``fourfold.plans.variance``."""

from fourfold.plans.feeds_sql import READ_OBSERVATION_FILES
from fourfold.plans.sensors_sql import FEATURE_CTES


def _deviations_sql(source_sql: str, by: str) -> str:
    """Build SQL for each row's residual (value - group mean) and effect (group mean - grand mean)."""
    return f"""
    SELECT *, least + avg(shifted) OVER study AS grand_mean,
           shifted - avg(shifted) OVER own AS residual,
           avg(shifted) OVER own - avg(shifted) OVER study AS effect,
           min(value) OVER own < max(value) OVER own AS varies
    FROM (SELECT *, min(value) OVER (PARTITION BY {by}) AS least,
                 value - min(value) OVER (PARTITION BY {by}) AS shifted
          FROM ({source_sql}) WHERE grp IS NOT NULL AND isfinite(value))
    WINDOW study AS (PARTITION BY {by}), own AS (PARTITION BY {by}, grp)
    """


def _anova_sql(source_sql: str, by: str = "") -> str:
    return f"""
    SELECT {by and by + ","} count(DISTINCT grp) AS k, count(*) AS n,
           coalesce(sum(residual * residual), 0) AS ss_within,
           coalesce(sum(effect * effect), 0) AS ss_between,
           CASE WHEN k > 1 AND bool_or(varies)
                THEN (ss_between / (k - 1)) / (ss_within / (n - k)) END AS f_stat
    FROM ({_deviations_sql(source_sql, by or "true")})
    GROUP BY {by or "()"}
    """


_STUDY_OBSERVATIONS = "SELECT * FROM observations WHERE study_id IS NOT NULL"

ANOVA_FROM_FILES = f"""
SELECT *, (SELECT count(*) FROM observation_lines) - n AS bad_lines
FROM ({_anova_sql(READ_OBSERVATION_FILES)})
"""

STREAM_ANOVA_FILES = ANOVA_FROM_FILES

ANOVA_EVENTS = _anova_sql("SELECT event_type AS grp, value FROM events")

GROUP_MOMENTS = """
SELECT event_type, count(*) AS n, sum(value) AS total, sum(value * value) AS total_sq
FROM events WHERE event_type IS NOT NULL AND isfinite(value) GROUP BY event_type
"""

GROUP_STATS = f"""
SELECT study_id, grp, count(*) AS n, sum(value) AS total, sum(value * value) AS total_sq,
       avg(value) AS mean, avg(residual * residual) AS variance
FROM ({_deviations_sql(_STUDY_OBSERVATIONS, "study_id")}) GROUP BY study_id, grp
"""

VARIANCE_DECOMPOSITION = f"""
SELECT study_id, grp, count(*) AS n, min(grand_mean) AS grand_mean, min(effect) AS effect,
       sum(residual * residual) AS ss_within, sum(effect * effect) AS ss_between
FROM ({_deviations_sql(_STUDY_OBSERVATIONS, "study_id")}) GROUP BY study_id, grp
"""

ANOVA_BY_STUDY = _anova_sql(_STUDY_OBSERVATIONS, "study_id")

STREAM_DAILY_ANOVA = _anova_sql(
    f"SELECT *, measured_at::DATE AS obs_date FROM ({_STUDY_OBSERVATIONS}) WHERE measured_at IS NOT NULL",
    "study_id, obs_date",
)

_LABELLED_FEATURE_VALUES = (
    "activity, feature, value FROM feature_values WHERE label IS NOT NULL"
)

ANOVA_FEATURES_BY_ACTIVITY = f"""
WITH {FEATURE_CTES}
SELECT feature, coalesce(k, 0) AS k, coalesce(n, 0) AS n, coalesce(ss_within, 0) AS ss_within,
       coalesce(ss_between, 0) AS ss_between, f_stat,
       (row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature_no))::INTEGER AS f_rank
FROM features LEFT JOIN ({_anova_sql(f"SELECT activity AS grp, {_LABELLED_FEATURE_VALUES}", "feature")}) USING (feature)
"""

ANOVA_SUBJECT_EFFECTS = f"""
WITH {FEATURE_CTES} {_anova_sql(f"SELECT subject AS grp, {_LABELLED_FEATURE_VALUES}", "activity, feature")}
"""

_SCORES = (
    "score AS value FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL"
)

ANOVA_RATING_EFFECTS = f"""
SELECT 'user' AS factor, * FROM ({_anova_sql(f"SELECT user_id AS grp, {_SCORES}")})
UNION ALL
SELECT 'item', * FROM ({_anova_sql(f"SELECT item_id AS grp, {_SCORES}")})
"""
