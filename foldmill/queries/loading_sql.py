"""DuckDB SQL equivalent of the training table merge."""

MERGE_CONFIRMED_READINGS = """
WITH latest AS (
    SELECT DISTINCT ON (specimen_id) * EXCLUDE (reading_id, uploaded_at)
    FROM intake_readings WHERE variety IS NOT NULL
    ORDER BY specimen_id, measured_at DESC, reading_id DESC
),
applied AS (
    SELECT r.*, s.note, IF(s.specimen_id IS NULL, 'inserted', 'updated') AS action
    FROM latest r LEFT JOIN specimens s ON r.specimen_id = s.specimen_id
    WHERE s.measured_at IS NULL OR s.measured_at < r.measured_at
)
SELECT *, 'kept' AS action FROM specimens ANTI JOIN applied USING (specimen_id)
UNION ALL BY NAME
SELECT * FROM applied
"""
