"""DuckDB SQL equivalents of the profiling jobs."""

from foldmill.queries.inputs_sql import (
    CLASS_CODES,
    MEASURE_VALUES_AND_FENCES,
    iqr_fences_sql,
    unpivot_sql,
)
from foldmill.sources.lab import MEASURES, SHAPE_MEASURES

_OTHER_COLUMNS = (
    "specimen_id",
    "lot_id",
    "measured_at",
    "station",
    "coat",
    "variety",
    "note",
)
_OTHER_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', count(*), count({name}) FROM specimens"
    for name in _OTHER_COLUMNS
)
_NON_MISSING_COUNTS = f"""
{MEASURE_VALUES_AND_FENCES},
present AS (
    SELECT measure AS column_name, count(*) AS n_rows, count(value) AS n_present FROM measure_values GROUP BY measure
    UNION ALL {_OTHER_COUNTS}
)"""

TABLE_PROFILE = f"""
WITH {_NON_MISSING_COUNTS},
described AS (
    SELECT column_name, ordinal_position::INT AS position,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'specimens'
)
SELECT column_name, position, data_type,
       CASE data_type WHEN 'string' THEN 'text' WHEN 'timestamp_ntz' THEN 'other' ELSE 'numeric' END AS kind,
       n_rows, (count(*) OVER ())::INT AS n_columns, n_present
FROM described JOIN present USING (column_name)
"""

PREVIEW_ROWS = "SELECT * FROM specimens ORDER BY specimen_id LIMIT 5"

SELECT_BY_TYPE = f"SELECT specimen_id, {', '.join(MEASURES)} FROM specimens"

MISSING_VALUE_REPORT = f"""
WITH {_NON_MISSING_COUNTS}
SELECT column_name, n_rows - n_present AS n_missing, 100.0 * n_missing / n_rows AS percent_missing,
       n_missing > 0 AS any_missing
FROM present WHERE column_name NOT IN ('specimen_id', 'lot_id', 'measured_at', 'note')
"""

COLUMN_MOMENTS = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM measure_values GROUP BY measure
"""

CLASS_INVENTORY = f"""
WITH {CLASS_CODES}
SELECT variety, label AS position, n_rows, n_rows / sum(n_rows) OVER () AS share, (count(*) OVER ())::INT AS n_classes
FROM codes
"""

CLASS_HISTOGRAM = f"""
WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY measure) AS lo, max(value) OVER (PARTITION BY measure) AS hi
    FROM ({unpivot_sql("specimens", "variety", SHAPE_MEASURES)})
    WHERE variety IS NOT NULL AND value IS NOT NULL
),
binned AS (SELECT *, IF(lo = hi, 1, least(1 + floor((value - lo) / (hi - lo) * 50), 50))::INT AS bin FROM ranged)
SELECT measure, variety, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high,
       count(*) AS n_rows
FROM binned GROUP BY ALL
"""

IQR_BOUNDS = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT measure, n, q1, q3, iqr, lower_fence, upper_fence,
       count(*) FILTER (iqr > 0 AND value < lower_fence) AS n_below,
       count(*) FILTER (iqr > 0 AND value > upper_fence) AS n_above
FROM measure_values JOIN fences USING (measure) GROUP BY ALL
"""

OUTLIER_ROWS = f"""
WITH {MEASURE_VALUES_AND_FENCES}
SELECT specimen_id, measure, value AS observed, IF(value < lower_fence, 'low', 'high') AS side,
       IF(value < lower_fence, lower_fence, upper_fence) AS fence
FROM measure_values JOIN fences USING (measure)
WHERE iqr > 0 AND value NOT BETWEEN lower_fence AND upper_fence
"""

LOT_OUTLIER_REPORT = f"""
WITH lot_values AS (FROM ({unpivot_sql("specimens", "lot_id", SHAPE_MEASURES)}) WHERE value IS NOT NULL),
lot_fences AS ({iqr_fences_sql("lot_values", "lot_id, measure")})
SELECT f.lot_id, f.measure, n, q1, median, q3,
       count(*) FILTER (iqr > 0 AND value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM lot_fences f JOIN lot_values v ON f.lot_id IS NOT DISTINCT FROM v.lot_id AND f.measure = v.measure
GROUP BY ALL
"""
