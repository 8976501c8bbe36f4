"""Expected-result SQL (DuckDB dialect) stating what the writing jobs of ``jobs`` return."""

from millstream.plans.message_reports_sql import DECODED_MESSAGES_SQL
from millstream.plans.view_reports_sql import CURRENT_VIEWS_SQL

BATCH_TOTAL_VIEW_JOB_SQL = """
SELECT equipment_id, DATE '2025-03-24' AS record_date, sensor_type, count(*) AS total_count,
       TIMESTAMP '2025-03-24 02:00:00' AS updated_at
FROM reading_archive GROUP BY equipment_id, sensor_type
"""

BATCH_DAILY_VIEW_JOB_SQL = """
SELECT equipment_id, CAST(timezone('UTC', event_time) AS DATE) AS record_date, sensor_type, count(*) AS total_count,
       TIMESTAMP '2025-03-24 02:00:00' AS updated_at
FROM reading_archive GROUP BY ALL
"""

# New readings: accepted messages at or after 1 + the greatest archived offset of their partition.
NEW_READINGS_SQL = DECODED_MESSAGES_SQL + """
, resume AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS start FROM reading_archive GROUP BY ALL),
fresh AS (
  SELECT r.* FROM readings r LEFT JOIN resume s USING (topic, kafka_partition)
  WHERE r.reject_reason IS NULL AND (s.start IS NULL OR r.kafka_offset >= s.start))
"""

INCREMENTAL_DAILY_VIEW_REFRESH_SQL = NEW_READINGS_SQL + """
, touched AS (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM fresh),
everything AS (
  SELECT equipment_id, sensor_type, CAST(timezone('UTC', event_time) AS DATE) AS d FROM reading_archive
  UNION ALL
  SELECT equipment_id, sensor_type, CAST(event_time AS DATE) AS d FROM fresh)
SELECT equipment_id, d AS record_date, sensor_type, count(*) AS total_count,
       TIMESTAMP '2025-03-24 02:00:00' AS updated_at
FROM everything WHERE d IN (SELECT d FROM touched)
GROUP BY ALL
"""

DASHBOARD_REFRESH_JOB_SQL = CURRENT_VIEWS_SQL + """
SELECT view_name, equipment_id, sensor_type, total_count, total_sum, average
FROM averaged WHERE view_name IN ('total_equipment', 'window_equipment') AND record_date = DATE '2025-03-23'
"""

ARCHIVE_REBUILD_BY_DATE_SQL = """
SELECT DISTINCT event_id, equipment_id, sensor_type, timezone('UTC', event_time) AS event_time, value, kafka_offset,
       topic, kafka_partition, day_of_week, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM reading_archive
"""

# Each step keeps the values passing every earlier |v - m| <= 3 s test; a key is done when a step keeps all of them.
ROBUST_BASELINE_SQL = """
WITH RECURSIVE r AS (
  SELECT equipment_id, sensor_type, 1 AS rounds, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s,
         [{'m': avg(value), 's': stddev_pop(value)}] AS tests, false AS done
  FROM reading_archive GROUP BY equipment_id, sensor_type
  UNION ALL
  SELECT r.equipment_id, r.sensor_type,
         CASE WHEN count(*) = r.n THEN r.rounds ELSE r.rounds + 1 END,
         count(*),
         CASE WHEN count(*) = r.n THEN r.m ELSE avg(a.value) END,
         CASE WHEN count(*) = r.n THEN r.s ELSE stddev_pop(a.value) END,
         list_append(r.tests, {'m': avg(a.value), 's': stddev_pop(a.value)}),
         count(*) = r.n
  FROM r JOIN reading_archive a ON a.equipment_id = r.equipment_id AND a.sensor_type = r.sensor_type
  WHERE NOT r.done AND list_bool_and(list_transform(r.tests, lambda t: abs(a.value - t.m) <= 3 * t.s))
  GROUP BY r.equipment_id, r.sensor_type, r.rounds, r.n, r.m, r.s, r.tests)
SELECT equipment_id, sensor_type, n AS kept_count, m AS baseline_mean, s AS baseline_stddev,
       CAST(rounds AS INTEGER) AS rounds
FROM r WHERE done
"""
