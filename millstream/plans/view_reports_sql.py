"""Expected-result SQL (DuckDB dialect) stating what each serving-view report returns.

``CURRENT_VIEWS_SQL`` rebuilds the views from their write log: per key the
greatest ``updated_at``, then ``total_count``, then ``total_sum`` wins, nulls
lowest; the reports build on it as ``views``.
"""

CURRENT_VIEWS_SQL = """
WITH views AS (
  SELECT DISTINCT ON (view_name, equipment_id, record_date, sensor_type)
         view_name, equipment_id, record_date, sensor_type, total_count, total_sum,
         timezone('UTC', updated_at) AS updated_at, timezone('UTC', window_start) AS window_start,
         timezone('UTC', window_end) AS window_end
  FROM view_updates
  ORDER BY view_name, equipment_id, record_date, sensor_type, updated_at DESC, total_count DESC NULLS LAST,
           total_sum DESC NULLS LAST, window_start DESC NULLS LAST, window_end DESC NULLS LAST),
averaged AS (
  SELECT *,
         CASE WHEN total_count <> 0 AND total_sum IS NOT NULL THEN
           sign(total_sum) * CAST((200 * abs(CAST(total_sum AS HUGEINT)) + total_count) // (2 * total_count) AS DOUBLE)
           / 100 END AS average
  FROM views)
"""

VIEW_UPSERT_SQL = CURRENT_VIEWS_SQL + """
SELECT view_name, equipment_id, record_date, sensor_type, total_count, total_sum, updated_at, window_start, window_end
FROM views
"""

VIEW_BY_DATE_SQL = CURRENT_VIEWS_SQL + """
SELECT view_name, equipment_id, record_date, sensor_type, total_count, total_sum, updated_at, window_start, window_end
FROM views WHERE view_name IN ('total_equipment', 'window_equipment') AND record_date = DATE '2025-03-23'
"""

SENSOR_AVERAGE_SQL = CURRENT_VIEWS_SQL + """
SELECT view_name, equipment_id, record_date, sensor_type, total_count, total_sum, average
FROM averaged WHERE view_name IN ('total_equipment', 'window_equipment')
"""

_DAY_GRID = """
, day AS (
  SELECT * FROM averaged WHERE view_name = 'total_equipment' AND record_date = DATE '2025-03-23'),
grid AS (
  SELECT equipment_id,
         coalesce(max(average) FILTER (WHERE sensor_type = 'Temperature'), 0) AS "Temperature",
         coalesce(max(average) FILTER (WHERE sensor_type = 'Current'), 0) AS "Current",
         coalesce(max(average) FILTER (WHERE sensor_type = 'Voltage'), 0) AS "Voltage",
         coalesce(max(average) FILTER (WHERE sensor_type = 'Vibration'), 0) AS "Vibration",
         coalesce(max(average) FILTER (WHERE sensor_type = 'Level'), 0) AS "Level"
  FROM day GROUP BY equipment_id)
"""

AVERAGE_MATRIX_SQL = CURRENT_VIEWS_SQL + _DAY_GRID + """
SELECT equipment_id, CAST("Temperature" AS DOUBLE) AS "Temperature", CAST("Current" AS DOUBLE) AS "Current",
       CAST("Voltage" AS DOUBLE) AS "Voltage", CAST("Vibration" AS DOUBLE) AS "Vibration",
       CAST("Level" AS DOUBLE) AS "Level"
FROM grid
"""

AVERAGE_MATRIX_ROSTER_SQL = CURRENT_VIEWS_SQL + _DAY_GRID + """
SELECT r.equipment_id,
       CAST(coalesce(g."Temperature", 0) AS DOUBLE) AS "Temperature", CAST(coalesce(g."Current", 0) AS DOUBLE) AS "Current",
       CAST(coalesce(g."Voltage", 0) AS DOUBLE) AS "Voltage", CAST(coalesce(g."Vibration", 0) AS DOUBLE) AS "Vibration",
       CAST(coalesce(g."Level", 0) AS DOUBLE) AS "Level"
FROM equipment_roster r LEFT JOIN grid g ON g.equipment_id = r.equipment_id
"""

LIVE_BATCH_VIEW_DIFF_SQL = CURRENT_VIEWS_SQL + """
, live AS (SELECT equipment_id, record_date, sensor_type, total_count FROM views WHERE view_name = 'total_equipment'),
batch AS (SELECT equipment_id, record_date, sensor_type, total_count FROM views WHERE view_name = 'total_equipment_batch')
SELECT coalesce(l.equipment_id, b.equipment_id) AS equipment_id, coalesce(l.record_date, b.record_date) AS record_date,
       coalesce(l.sensor_type, b.sensor_type) AS sensor_type, l.total_count AS live_count, b.total_count AS batch_count,
       l.total_count - b.total_count AS difference
FROM live l FULL OUTER JOIN batch b
  ON l.equipment_id = b.equipment_id AND l.record_date = b.record_date AND l.sensor_type = b.sensor_type
"""
