"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from foldmill.sources.lab import MEASURES, SHAPE_MEASURES


def unpivot_sql(table: str, id_columns: str, measures: Sequence[str]) -> str:
    """Build SQL that unpivots `measures` to long format, with a null `value` for missing or non-finite values."""
    return "\nUNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS measure, "
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS value FROM {table}"
        for name in measures
    )


def pivot_sql(value_expr: str, measures: Sequence[str]) -> str:
    """Build aggregate expressions that pivot long-format rows to one column per measure."""
    return ", ".join(
        f"max({value_expr}) FILTER (measure = '{name}') AS {name}" for name in measures
    )


def iqr_fences_sql(table: str, group_keys: str = "measure") -> str:
    return f"""
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT {group_keys}, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM {table} GROUP BY ALL
    )"""


CLIPPED_VALUE = """
    CASE WHEN iqr > 0 AND value < lower_fence THEN lower_fence
         WHEN iqr > 0 AND value > upper_fence THEN upper_fence
         ELSE value END"""

MEASURE_VALUES_AND_FENCES = f"""
measure_values AS ({unpivot_sql("specimens", "specimen_id", MEASURES)}),
fences AS ({iqr_fences_sql("measure_values")})"""

CLASS_CODES = """
codes AS (
    SELECT variety, (row_number() OVER (ORDER BY variety) - 1)::INT AS label, count(*) AS n_rows
    FROM specimens WHERE variety IS NOT NULL GROUP BY variety
)"""

CLEANED_SPECIMENS = f"""
{CLASS_CODES},
raw AS (FROM ({unpivot_sql("specimens", "specimen_id, variety", SHAPE_MEASURES)}) WHERE variety IS NOT NULL),
fills AS (SELECT measure, coalesce(median(value), 0) AS fill FROM raw GROUP BY measure),
filled AS (SELECT * REPLACE (coalesce(value, fill) AS value) FROM raw JOIN fills USING (measure)),
filled_fences AS ({iqr_fences_sql("filled")}),
scales AS (
    SELECT measure, favg(clipped) AS centre, IF(min(clipped) < max(clipped), stddev_pop(clipped), 1) AS deviation
    FROM (SELECT measure, {CLIPPED_VALUE} AS clipped FROM filled JOIN filled_fences USING (measure))
    GROUP BY measure
),
cleaned AS (
    SELECT specimen_id, variety, measure, ({CLIPPED_VALUE} - centre) / deviation AS z
    FROM filled JOIN filled_fences USING (measure) JOIN scales USING (measure)
)"""

CLEANED_READINGS = f"""
{CLEANED_SPECIMENS},
readings AS (SELECT DISTINCT ON (reading_id) * FROM intake_readings),
filled_readings AS (
    SELECT * REPLACE (coalesce(value, fill) AS value)
    FROM ({unpivot_sql("readings", "reading_id, variety", SHAPE_MEASURES)}) JOIN fills USING (measure)
),
cleaned_readings AS (
    SELECT reading_id, variety, measure, ({CLIPPED_VALUE} - centre) / deviation AS z
    FROM filled_readings JOIN filled_fences USING (measure) JOIN scales USING (measure)
)"""
