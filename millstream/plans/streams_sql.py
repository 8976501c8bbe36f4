"""Expected-result SQL (DuckDB dialect) stating what the stream jobs of ``streams`` end with."""

from millstream.plans.jobs_sql import NEW_READINGS_SQL, ROBUST_BASELINE_SQL

ARCHIVE_INGEST_STREAM_SQL = NEW_READINGS_SQL + """
SELECT event_id, equipment_id, sensor_type, event_time, value, kafka_offset, topic, kafka_partition,
       CAST(isodow(event_time) AS INTEGER) AS day_of_week
FROM fresh
"""

LIVE_TOTAL_VIEW_JOB_SQL = NEW_READINGS_SQL + """
SELECT equipment_id, DATE '2025-03-24' AS record_date, sensor_type, count(*) AS total_count,
       CAST(sum(trunc(value)) AS BIGINT) AS total_sum, TIMESTAMP '2025-03-24 00:00:00' AS updated_at
FROM fresh GROUP BY equipment_id, sensor_type
"""

LIVE_WINDOW_VIEW_JOB_SQL = NEW_READINGS_SQL + """
, w AS (
  SELECT (epoch_us(broker_time) // 5000000 - i) * 5000000 AS start_us, equipment_id, sensor_type, value
  FROM fresh, range(6) AS r(i)),
g AS (
  SELECT equipment_id, sensor_type, start_us, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
  FROM w GROUP BY ALL),
d AS (
  SELECT *, CAST(make_timestamp(start_us + 30000000) AS DATE) AS record_date FROM g)
SELECT equipment_id, record_date, sensor_type, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 30000000) AS window_end, total_count, total_sum
FROM d QUALIFY row_number() OVER (PARTITION BY equipment_id, sensor_type, record_date ORDER BY start_us DESC) = 1
"""

RUNNING_TOTALS_STREAM_SQL = """
SELECT equipment_id, sensor_type, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM reading_archive GROUP BY equipment_id, sensor_type
"""

LIVE_SCORING_JOB_SQL = NEW_READINGS_SQL + ", levels AS (" + ROBUST_BASELINE_SQL + """)
SELECT topic, kafka_partition, kafka_offset, equipment_id, sensor_type, event_time, value,
       CASE WHEN baseline_stddev > 0 THEN (value - baseline_mean) / baseline_stddev END AS score
FROM fresh LEFT JOIN levels USING (equipment_id, sensor_type)
"""

APPLICATION_RUN_AUDIT_SQL = NEW_READINGS_SQL + """
SELECT topic, kafka_partition, coalesce(any_value(s.start), min(kafka_offset)) AS start_offset,
       max(kafka_offset) + 1 AS until_offset, count(*) AS messages, count(*) FILTER (reject_reason IS NULL) AS archived,
       count(reject_reason) AS quarantined, count(*) FILTER (reject_reason IS NULL) AS scored
FROM readings r LEFT JOIN resume s USING (topic, kafka_partition)
WHERE s.start IS NULL OR kafka_offset >= s.start
GROUP BY topic, kafka_partition
"""

RETRY_FREE_ARCHIVE_SQL = NEW_READINGS_SQL + """
SELECT event_id, equipment_id, sensor_type, event_time, value, kafka_offset, topic, kafka_partition,
       CAST(isodow(event_time) AS INTEGER) AS day_of_week
FROM fresh
QUALIFY event_id IS NULL OR coalesce(broker_time - lag(broker_time) OVER (
  PARTITION BY event_id ORDER BY broker_time, topic, kafka_partition, kafka_offset) > INTERVAL 1 HOUR, true)
"""
