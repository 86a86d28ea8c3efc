"""DuckDB SQL equivalents of the queries in ``fourfold.plans.sensors``."""

from fourfold.sources.sensor_layout import ACTIVITIES, FEATURES

# Shared CTEs that unpivot each reading's features and build the imputed examples.
FEATURE_CTES = f"""
features AS (SELECT unnest({list(FEATURES)}) AS feature, unnest(range(31))::INTEGER AS feature_no),
feature_values AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM (SELECT reading_id, subject, activity,
                 (list_position({list(ACTIVITIES)}, activity) - 1)::INTEGER AS label,
                 unnest(range(31))::INTEGER AS feature_no, unnest([{", ".join(FEATURES)}]) AS value
          FROM sensor_readings)
    JOIN features USING (feature_no)),
means AS (
    SELECT feature, feature_no, count(value) AS n_observed, avg(value) AS mean
    FROM features LEFT JOIN feature_values USING (feature, feature_no)
    GROUP BY feature, feature_no),
example_values AS (
    SELECT feature_values.*, coalesce(value, mean, 0) AS filled
    FROM feature_values JOIN means USING (feature_no)
    WHERE subject IS NOT NULL AND label IS NOT NULL),
examples AS (SELECT DISTINCT reading_id, subject, activity, label FROM example_values),
folds AS (SELECT DISTINCT subject AS held_out FROM examples)
"""

SELECT_CHANNELS = f"""
SELECT reading_id, subject, activity, {", ".join(FEATURES)} FROM sensor_readings
"""

FEATURE_MEANS = f"WITH {FEATURE_CTES} SELECT * FROM means"

MISSING_COUNTS = f"""
WITH {FEATURE_CTES}
SELECT subject, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       (sum(count(*) - count(value)) OVER ())::BIGINT AS total_missing
FROM feature_values GROUP BY subject, feature
"""

ACTIVITY_LABEL_COUNTS = f"""
WITH {FEATURE_CTES}
SELECT subject, activity, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM examples GROUP BY subject, activity, label
"""

ACTIVITY_EXAMPLES = f"""
WITH {FEATURE_CTES}
SELECT reading_id, subject, label, list(filled ORDER BY feature_no) AS features
FROM example_values GROUP BY reading_id, subject, label
"""

ACTIVITY_EXAMPLES_ABSOLUTE = f"""
WITH {FEATURE_CTES}
SELECT reading_id, subject, label, list(abs(filled) ORDER BY feature_no) AS features
FROM example_values GROUP BY reading_id, subject, label
"""

SUBJECT_FOLDS = f"""
WITH {FEATURE_CTES}
SELECT subject AS held_out, reading_id, subject, label, 'test' AS side FROM examples
UNION ALL
SELECT held_out, reading_id, subject, label, 'train' FROM examples JOIN folds ON subject <> held_out
"""

FOLD_FEATURE_MEANS = f"""
WITH {FEATURE_CTES},
own AS (
    SELECT subject, feature, count(value) AS n, sum(value) AS total
    FROM example_values GROUP BY subject, feature)
SELECT own.subject AS held_out, own.feature, coalesce(sum(other.n), 0)::BIGINT AS n_observed,
       sum(other.total) / sum(other.n) AS mean
FROM own LEFT JOIN own AS other ON other.feature = own.feature AND other.subject <> own.subject
GROUP BY own.subject, own.feature
"""


def _bayes_models_sql(training_source: str) -> str:
    """Build SQL that fits one naive Bayes model per ``held_out`` value in ``training_source``."""
    return f"""
    SELECT held_out, label, feature, n AS n_examples,
           ln((n + 1) / sum(n + 1) OVER (PARTITION BY held_out, feature)) AS log_prior,
           ln((s + 1) / sum(s + 1) OVER (PARTITION BY held_out, label)) AS log_weight
    FROM (SELECT held_out, label, feature, count(*) AS n, sum(abs(filled)) AS s
          FROM {training_source} GROUP BY held_out, label, feature)
    """


ACTIVITY_BAYES_FIT = f"""
WITH {FEATURE_CTES}
SELECT * EXCLUDE (held_out) FROM ({_bayes_models_sql("(SELECT 0 AS held_out, * FROM example_values)")})
"""

_HELD_OUT_PREDICTIONS = f"""
{FEATURE_CTES},
models AS ({_bayes_models_sql("example_values JOIN folds ON subject <> held_out")}),
scores AS (
    SELECT reading_id, subject, e.label, m.label AS candidate,
           any_value(log_prior) + sum(abs(filled) * log_weight ORDER BY feature_no) AS score
    FROM example_values AS e JOIN models AS m ON held_out = subject AND m.feature = e.feature
    GROUP BY reading_id, subject, e.label, m.label),
predictions AS (
    SELECT subject, label, first(candidate ORDER BY score DESC, candidate) AS predicted_label
    FROM scores GROUP BY reading_id, subject, label)
"""

ACTIVITY_BAYES_VALIDATION = f"""
WITH {_HELD_OUT_PREDICTIONS}
SELECT subject, (sum(n_test) OVER () - n_test)::BIGINT AS n_train, n_test, n_wrong,
       n_wrong / n_test AS test_error, avg(n_wrong / n_test) OVER () AS mean_error
FROM (SELECT subject, count(*) AS n_test, count(*) FILTER (label <> predicted_label) AS n_wrong
      FROM predictions GROUP BY subject)
"""

ACTIVITY_CONFUSION = f"""
WITH {_HELD_OUT_PREDICTIONS}
SELECT label, predicted_label, n,
       sum(wrong) OVER (PARTITION BY label) / sum(n) OVER (PARTITION BY label) AS label_error,
       sum(wrong) OVER () / sum(n) OVER () AS pooled_error
FROM (SELECT label, predicted_label, count(*) AS n,
             count(*) FILTER (label <> predicted_label) AS wrong
      FROM predictions GROUP BY label, predicted_label)
"""
