"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from foldmill.queries.evaluation_sql import SCORED_FOLDS
from foldmill.queries.inputs_sql import (
    CLEANED_READINGS,
    MEASURE_VALUES_AND_FENCES,
    unpivot_sql,
)
from foldmill.queries.models_sql import CLASSIFIED_READINGS, naive_bayes_sql
from foldmill.queries.reporting_sql import SUCCESSFUL_FOLDS
from foldmill.sources.lab import MEASURES

STREAM_CLASSIFY_INTAKE = f"""
WITH {CLASSIFIED_READINGS}
SELECT reading_id, specimen_id, measured_at, predicted_variety, confidence
FROM readings JOIN classified USING (reading_id)
"""

STREAM_INTAKE_PROFILE = f"""
WITH {MEASURE_VALUES_AND_FENCES},
readings AS (SELECT DISTINCT ON (reading_id) * FROM intake_readings)
SELECT measured_at::DATE AS measured_day, station, measure, count(*) AS n_readings,
       count(*) - count(value) AS n_missing, avg(value) AS mean,
       count(*) FILTER (iqr > 0 AND value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM ({unpivot_sql("readings", "measured_at, station", MEASURES)}) LEFT JOIN fences USING (measure) GROUP BY ALL
"""

STREAM_NAIVE_BAYES_UPDATE = f"""
WITH {CLEANED_READINGS},
training AS (FROM cleaned UNION ALL FROM cleaned_readings WHERE variety IS NOT NULL)
{naive_bayes_sql("training")}
"""

STREAM_FOLD_METRICS = f"""
WITH {SCORED_FOLDS}
SELECT folds.*, max(logged_at) AS last_logged_at
FROM folds JOIN counted USING (study_id, representation, classifier, fold) GROUP BY ALL
"""

STREAM_RESULTS_UPSERT = f"""
WITH {SUCCESSFUL_FOLDS}
SELECT run_id, representation, classifier, count(*)::INT AS num_folds, avg(weighted_f1) AS f1_mean,
       avg(accuracy) AS accuracy_mean, first(fold ORDER BY weighted_f1 DESC, fold) AS best_fold
FROM counted GROUP BY ALL
"""
