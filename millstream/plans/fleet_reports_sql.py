"""Expected-result SQL (DuckDB dialect) stating what the fleet reports return."""

from millstream.plans.jobs_sql import NEW_READINGS_SQL, ROBUST_BASELINE_SQL

CONFORMED_READINGS_SQL = """
WITH real AS (
  SELECT * FROM reading_archive
  QUALIFY row_number() OVER (
    PARTITION BY event_id, CASE WHEN event_id IS NULL THEN (topic, kafka_partition, kafka_offset) END
    ORDER BY topic, kafka_partition, kafka_offset) = 1),
fitted AS (
  SELECT r.topic, r.kafka_partition, r.kafka_offset, q.equipment_id, q.plant, q.kind, q.sensors
  FROM real r JOIN equipment_roster q ON lower(trim(q.equipment_id, ' ' || chr(160))) = lower(trim(r.equipment_id, ' ' || chr(160)))
  QUALIFY row_number() OVER (PARTITION BY r.topic, r.kafka_partition, r.kafka_offset
                             ORDER BY q.equipment_id <> r.equipment_id, q.equipment_id) = 1),
sensors AS (SELECT * EXCLUDE (sensors), unnest(sensors) AS sensor_type FROM fitted)
SELECT r.event_id, s.equipment_id, s.sensor_type, timezone('UTC', r.event_time) AS event_time, r.value, s.plant, s.kind,
       topic, kafka_partition, kafka_offset
FROM real r JOIN sensors s USING (topic, kafka_partition, kafka_offset)
WHERE lower(trim(s.sensor_type, ' ' || chr(160))) = lower(trim(r.sensor_type, ' ' || chr(160)))
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset
                           ORDER BY s.sensor_type <> r.sensor_type, s.sensor_type) = 1
"""

MERGED_TOTALS_VIEW_SQL = NEW_READINGS_SQL + """
, parts AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, equipment_id, sensor_type,
         timezone('UTC', event_time) AS event_time, value, 0 AS live FROM reading_archive
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, equipment_id, sensor_type, event_time, value, 1 AS live FROM fresh),
totals AS (
  SELECT equipment_id, sensor_type, count(*) AS n, CAST(sum(live) AS BIGINT) AS live_count,
         CAST(sum(CAST(trunc(value) AS HUGEINT)) AS BIGINT) AS total_sum, max(event_time) AS last_event_time
  FROM parts GROUP BY ALL)
SELECT equipment_id, sensor_type, n - live_count AS batch_count, live_count, n AS total_count, total_sum,
       sign(total_sum) * ((200 * abs(CAST(total_sum AS HUGEINT)) + n) // (2 * n)) / 100 AS average, last_event_time
FROM totals
"""

SENSOR_DRIFT_ALERTS_SQL = "WITH base AS (" + ROBUST_BASELINE_SQL + """),
hours AS (
  SELECT equipment_id, sensor_type, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS hour_start,
         avg(value) AS mean_value
  FROM reading_archive GROUP BY ALL),
marked AS (
  SELECT h.*, baseline_mean, baseline_stddev,
         baseline_stddev > 0 AND abs(mean_value - baseline_mean) > 3 * baseline_stddev AS drifted
  FROM hours h JOIN base USING (equipment_id, sensor_type)),
numbered AS (
  SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY equipment_id, sensor_type, drifted ORDER BY hour_start))
         AS run
  FROM marked),
counted AS (
  SELECT *, CASE WHEN drifted THEN row_number() OVER (PARTITION BY equipment_id, sensor_type, drifted, run
                                                      ORDER BY hour_start) ELSE 0 END AS drifted_hours
  FROM numbered)
SELECT equipment_id, sensor_type, hour_start, mean_value, baseline_mean, baseline_stddev, drifted_hours,
       drifted_hours >= 2 AS alert
FROM counted
"""

WORK_ORDER_SENSOR_CONTEXT_SQL = """
WITH readings AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, lower(trim(equipment_id, ' ' || chr(160))) AS machine,
         lower(trim(sensor_type, ' ' || chr(160))) AS sensor, timezone('UTC', event_time) AS event_time, value
  FROM reading_archive)
SELECT m.record_id, m.equipment_id, m.sensor_type, timezone('UTC', any_value(m.opened_at)) AS opened_at,
       any_value(m.failure) AS failure, count(r.value) AS reading_count, avg(r.value) AS mean_value,
       min(r.value) AS min_value, max(r.value) AS max_value, max(r.event_time) AS last_event_time,
       last(r.value ORDER BY r.event_time, r.value) AS last_value
FROM maintenance_log m LEFT JOIN readings r
  ON r.machine = lower(trim(m.equipment_id, ' ' || chr(160))) AND r.sensor = lower(trim(m.sensor_type, ' ' || chr(160)))
     AND r.event_time < timezone('UTC', m.opened_at) AND r.event_time >= timezone('UTC', m.opened_at) - INTERVAL 24 HOURS
WHERE m.sensor_type IS NOT NULL
GROUP BY m.record_id, m.equipment_id, m.sensor_type
"""

MACHINE_UPTIME_REPORT_SQL = """
WITH times AS (
  SELECT DISTINCT lower(trim(equipment_id, ' ' || chr(160))) AS machine, epoch_us(event_time) AS t FROM reading_archive),
stretches AS (
  SELECT machine, t, lead(t) OVER (PARTITION BY machine ORDER BY t) AS until FROM times),
days AS (
  SELECT DISTINCT epoch_us(event_time) // 86400000000 AS d FROM reading_archive),
running AS (
  SELECT machine, d, sum(least(until, (d + 1) * 86400000000) - greatest(t, d * 86400000000)) AS us
  FROM stretches JOIN days ON t < (d + 1) * 86400000000 AND until > d * 86400000000
  WHERE until - t <= 3600000000 GROUP BY ALL),
marks AS (
  SELECT machine, t // 86400000000 AS d, count(*) AS reading_times, count(*) FILTER (until - t > 3600000000) AS stops
  FROM stretches GROUP BY ALL)
SELECT e.equipment_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS record_date, e.plant,
       coalesce(reading_times, 0) AS reading_times, CAST(coalesce(us, 0) AS DOUBLE) / 1000000 AS running_seconds,
       coalesce(stops, 0) AS stops
FROM (SELECT *, lower(trim(equipment_id, ' ' || chr(160))) AS machine FROM equipment_roster) e CROSS JOIN days
LEFT JOIN running USING (machine, d) LEFT JOIN marks USING (machine, d)
"""

REGULAR_HOURLY_SERIES_SQL = """
WITH v AS (
  SELECT equipment_id, sensor_type, epoch_us(event_time) AS t, max(value) AS value FROM reading_archive GROUP BY ALL),
held AS (
  SELECT *, least(coalesce(lead(t) OVER (PARTITION BY equipment_id, sensor_type ORDER BY t), t + 3600000000),
                  t + 3600000000) AS until
  FROM v),
axis AS (
  SELECT DISTINCT t // 3600000000 AS h FROM v),
grid AS (
  SELECT equipment_id, sensor_type, h
  FROM (SELECT equipment_id, sensor_type, min(t) // 3600000000 AS a, max(t) // 3600000000 AS b FROM v GROUP BY ALL)
  JOIN axis ON h BETWEEN a AND b),
parts AS (
  SELECT equipment_id, sensor_type, h, value, least(until, (h + 1) * 3600000000) - greatest(t, h * 3600000000) AS us
  FROM (SELECT *, unnest([t // 3600000000, t // 3600000000 + 1]) AS h FROM held)
  WHERE until > h * 3600000000)
SELECT equipment_id, sensor_type, make_timestamp(h * 3600000000) AS hour_start,
       CAST(coalesce(sum(us), 0) AS DOUBLE) / 1000000 AS covered_seconds, sum(value * us) / sum(us) AS mean_value
FROM grid LEFT JOIN parts USING (equipment_id, sensor_type, h)
GROUP BY equipment_id, sensor_type, h
"""
