"""DuckDB SQL equivalents of the preparation jobs."""

from foldmill.queries.inputs_sql import (
    CLASS_CODES,
    CLEANED_READINGS,
    CLEANED_SPECIMENS,
    CLIPPED_VALUE,
    MEASURE_VALUES_AND_FENCES,
    pivot_sql,
)
from foldmill.sources.lab import MEASURES, SHAPE_MEASURES

IMPUTE_MEDIAN = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT specimen_id, {pivot_sql("coalesce(value, median)", MEASURES)},
       (count(median) FILTER (value IS NULL))::INT AS n_filled
FROM measure_values JOIN fences USING (measure) GROUP BY specimen_id
"""

DROP_OR_IMPUTE = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT measure, n_rows - n AS n_missing, 100.0 * n_missing / n_rows AS percent_missing,
       CASE WHEN 10 * n_missing > 3 * n_rows THEN 'drop' WHEN n_missing = 0 THEN 'keep' ELSE 'impute' END AS action,
       IF(action = 'impute', median, NULL) AS fill_value
FROM (SELECT *, (SELECT count(*) FROM specimens) AS n_rows FROM fences)
"""

IQR_CLIP = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT specimen_id, {pivot_sql("clipped", MEASURES)}, (count(*) FILTER (clipped != value))::INT AS n_clipped
FROM (SELECT *, {CLIPPED_VALUE} AS clipped FROM measure_values JOIN fences USING (measure)) GROUP BY specimen_id
"""

STANDARD_SCALE = f"""
WITH {MEASURE_VALUES_AND_FENCES},
scales AS (
    SELECT measure, avg(value) AS mean, IF(min(value) < max(value), stddev_pop(value), 1) AS deviation
    FROM measure_values GROUP BY measure
)
SELECT specimen_id, {pivot_sql("(value - mean) / deviation", MEASURES)}
FROM measure_values JOIN scales USING (measure) GROUP BY specimen_id
"""

LABEL_ENCODE = f"WITH {CLASS_CODES} SELECT specimen_id, variety, label FROM specimens LEFT JOIN codes USING (variety)"

ONE_HOT_ENCODE = """
WITH levelled AS (
    SELECT *,
           (SELECT list_sort(list_distinct(list(station)))[2:] FROM specimens) AS stations,
           (SELECT list_sort(list_distinct(list(coat)))[2:] FROM specimens) AS coats
    FROM specimens
)
SELECT specimen_id,
       [IF(station = level, 1, 0) FOR level IN stations] || [IF(coat = level, 1, 0) FOR level IN coats] AS indicators,
       ['station_' || level FOR level IN stations IF station = level]
           || ['coat_' || level FOR level IN coats IF coat = level] AS active_indicators
FROM levelled
"""

SPLIT_FEATURES_LABEL = f"""
WITH {CLASS_CODES},
vectors AS (SELECT *, [{", ".join(SHAPE_MEASURES)}]::DOUBLE[] AS vector FROM specimens)
SELECT specimen_id,
       CASE WHEN variety IS NULL THEN 'no_label'
            WHEN len([x FOR x IN vector IF isfinite(x)]) < len(vector) THEN 'missing_feature'
            ELSE 'ok' END AS status,
       label, IF(status = 'ok', vector, NULL) AS features
FROM vectors LEFT JOIN codes USING (variety)
"""

CLEAN_FEATURES = f"""
WITH {CLEANED_SPECIMENS}
SELECT specimen_id, {pivot_sql("z", SHAPE_MEASURES)}, label FROM cleaned JOIN codes USING (variety) GROUP BY ALL
"""

CLEAN_INTAKE = f"""
WITH {CLEANED_READINGS}
SELECT reading_id, {pivot_sql("z", SHAPE_MEASURES)}, label
FROM cleaned_readings LEFT JOIN codes USING (variety) GROUP BY ALL
"""
