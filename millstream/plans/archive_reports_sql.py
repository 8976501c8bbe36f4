"""Expected-result SQL (DuckDB dialect) stating what each archive report returns.

Each constant reads the tables as views under their own names and is used by
the tests to check the Spark jobs in ``archive_reports``.  Times are returned
as UTC wall-clock ``TIMESTAMP`` values; values are truncated with ``trunc``
because a DuckDB cast to an integer rounds.
"""

ARCHIVE_SCAN_SQL = """
SELECT event_id, equipment_id, sensor_type, timezone('UTC', event_time) AS event_time, value
FROM reading_archive
"""

TOTAL_COUNTS_SQL = """
SELECT equipment_id, sensor_type, count(*) AS total_count
FROM reading_archive GROUP BY equipment_id, sensor_type
"""

SENSOR_TOTALS_SQL = """
SELECT equipment_id, sensor_type, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM reading_archive GROUP BY equipment_id, sensor_type
"""

SENSOR_VALUE_STATS_SQL = """
SELECT equipment_id, sensor_type, count(*) AS reading_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM reading_archive GROUP BY equipment_id, sensor_type
"""

DAILY_SENSOR_SUMMARY_SQL = """
WITH g AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS record_date, equipment_id, sensor_type,
         count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum,
         min(value) AS min_value, max(value) AS max_value
  FROM reading_archive GROUP BY ALL)
SELECT record_date, equipment_id, sensor_type, total_count, total_sum,
       sign(total_sum) * CAST((200 * abs(CAST(total_sum AS HUGEINT)) + total_count) // (2 * total_count) AS DOUBLE) / 100
         AS average,
       min_value, max_value
FROM g
"""

HOURLY_ROLLUP_SQL = """
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS hour_start, equipment_id, sensor_type,
       count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM reading_archive GROUP BY ALL
"""

WEEKDAY_COUNTS_SQL = """
SELECT day_of_week, count(*) AS reading_count,
       count(DISTINCT {'e': equipment_id, 's': sensor_type}) AS key_count,
       count(DISTINCT equipment_id) AS machine_count
FROM reading_archive GROUP BY day_of_week
"""

TOP_EQUIPMENT_BY_READINGS_SQL = """
WITH c AS (SELECT equipment_id, count(*) AS reading_count FROM reading_archive GROUP BY equipment_id)
SELECT CAST(row_number() OVER (ORDER BY reading_count DESC, equipment_id) AS INTEGER) AS rank, equipment_id, reading_count
FROM c QUALIFY rank <= 10
"""

DEDUP_SENSOR_TOTALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY topic, kafka_partition, kafka_offset) AS rn
  FROM reading_archive WHERE event_id IS NOT NULL),
kept AS (
  SELECT equipment_id, sensor_type, value FROM ranked WHERE rn = 1
  UNION ALL
  SELECT equipment_id, sensor_type, value FROM reading_archive WHERE event_id IS NULL)
SELECT equipment_id, sensor_type, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM kept GROUP BY ALL
"""

DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS record_date, equipment_id, sensor_type, count(*) AS total_count
FROM reading_archive GROUP BY ALL
"""

DAILY_COUNTS_CLOSED_DAYS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS record_date, equipment_id, sensor_type, count(*) AS total_count
  FROM reading_archive GROUP BY ALL)
SELECT * FROM d
WHERE record_date < (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) FROM reading_archive)
"""

TIME_BOUNDS_SQL = """
SELECT timezone('UTC', min(event_time)) AS min_time, timezone('UTC', max(event_time)) AS max_time,
       CAST(date_diff('day', CAST(timezone('UTC', min(event_time)) AS DATE),
                             CAST(timezone('UTC', max(event_time)) AS DATE)) AS INTEGER) AS span_days
FROM reading_archive
"""

FILTER_TIME_RANGE_SQL = """
SELECT event_id, equipment_id, sensor_type, timezone('UTC', event_time) AS event_time, value,
       kafka_offset, topic, kafka_partition, day_of_week
FROM reading_archive
WHERE event_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-03-12 00:00:00+00'
"""

ISO_DAY_OF_WEEK_SQL = """
SELECT timezone('UTC', event_time) AS event_time,
       CAST(isodow(timezone('UTC', event_time)) AS INTEGER) AS day_of_week,
       CAST(sum(CASE WHEN day_of_week IS DISTINCT FROM isodow(timezone('UTC', event_time)) THEN 1 ELSE 0 END)
            AS BIGINT) AS archived_mismatches
FROM reading_archive GROUP BY event_time
"""

SLIDING_TOTALS_SQL = """
WITH w AS (
  SELECT (epoch_us(event_time) // 5000000 - i) * 5000000 AS start_us, equipment_id, sensor_type, value
  FROM reading_archive, range(6) AS r(i))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
       equipment_id, sensor_type, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM w GROUP BY ALL
"""

CURRENT_WINDOW_SQL = """
SELECT equipment_id, DATE '2025-03-20' AS record_date, sensor_type,
       TIMESTAMP '2025-03-20 11:59:30' AS window_start, TIMESTAMP '2025-03-20 12:00:00' AS window_end,
       count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM reading_archive
WHERE event_time >= TIMESTAMPTZ '2025-03-20 11:59:30+00' AND event_time < TIMESTAMPTZ '2025-03-20 12:00:00+00'
GROUP BY equipment_id, sensor_type
"""

CURRENT_WINDOW_KEEP_STALE_SQL = """
WITH last AS (
  SELECT equipment_id, sensor_type, max(epoch_us(event_time)) AS t
  FROM reading_archive WHERE event_time < TIMESTAMPTZ '2025-03-20 12:00:00+00'
  GROUP BY ALL),
e AS (
  SELECT equipment_id, sensor_type,
         least(epoch_us(TIMESTAMPTZ '2025-03-20 12:00:00+00'), (t // 5000000 + 1) * 5000000 + 25000000) AS end_us
  FROM last)
SELECT r.equipment_id, CAST(make_timestamp(e.end_us) AS DATE) AS record_date, r.sensor_type,
       make_timestamp(e.end_us - 30000000) AS window_start, make_timestamp(e.end_us) AS window_end,
       count(*) AS total_count, CAST(sum(trunc(r.value)) AS BIGINT) AS total_sum
FROM reading_archive r JOIN e USING (equipment_id, sensor_type)
WHERE epoch_us(r.event_time) >= e.end_us - 30000000 AND epoch_us(r.event_time) < e.end_us
GROUP BY r.equipment_id, r.sensor_type, e.end_us
"""

EXPIRING_TOTALS_SQL = """
WITH o AS (
  SELECT equipment_id, sensor_type, event_time, value,
         lag(event_time) OVER (PARTITION BY equipment_id, sensor_type ORDER BY event_time) AS prev
  FROM reading_archive),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY equipment_id, sensor_type ORDER BY event_time
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o)
SELECT equipment_id, sensor_type, timezone('UTC', min(event_time)) AS run_start,
       timezone('UTC', max(event_time)) AS run_end, count(*) AS total_count,
       CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM f GROUP BY equipment_id, sensor_type, run
"""

REPORTING_GAPS_SQL = """
WITH o AS (
  SELECT equipment_id, sensor_type, event_time,
         lag(event_time) OVER (PARTITION BY equipment_id, sensor_type ORDER BY event_time) AS prev
  FROM reading_archive)
SELECT equipment_id, sensor_type, timezone('UTC', prev) AS gap_start, timezone('UTC', event_time) AS gap_end,
       (epoch_us(event_time) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM o WHERE prev IS NOT NULL AND event_time - prev > INTERVAL 1 HOUR
"""

RESUME_OFFSETS_SQL = """
SELECT topic, kafka_partition, max(kafka_offset) + 1 AS until_offset
FROM reading_archive GROUP BY topic, kafka_partition
"""

ARCHIVE_OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM reading_archive),
n AS (
  SELECT topic, kafka_partition, kafka_offset,
         lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt
  FROM d)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt AS gap_end, nxt - kafka_offset - 1 AS missing_count
FROM n WHERE nxt > kafka_offset + 1
"""

ZSCORE_OUTLIERS_SQL = """
WITH s AS (
  SELECT equipment_id, sensor_type, avg(value) AS m, stddev_samp(value) AS sd
  FROM reading_archive GROUP BY ALL)
SELECT DISTINCT r.topic, r.kafka_partition, r.kafka_offset, r.equipment_id, r.sensor_type,
       timezone('UTC', r.event_time) AS event_time, r.value, (r.value - s.m) / s.sd AS z
FROM reading_archive r JOIN s USING (equipment_id, sensor_type)
WHERE s.sd > 0 AND abs(r.value - s.m) > 4 * s.sd
"""

SILENT_SENSORS_SQL = """
WITH pairs AS (
  SELECT DISTINCT equipment_id, sensor_type
  FROM (SELECT equipment_id, unnest(sensors) AS sensor_type FROM equipment_roster)
  WHERE sensor_type IS NOT NULL),
last AS (
  SELECT equipment_id, sensor_type, max(event_time) AS last_seen
  FROM reading_archive WHERE event_time < TIMESTAMPTZ '2025-03-21 12:00:00+00' GROUP BY ALL)
SELECT p.equipment_id, p.sensor_type, timezone('UTC', l.last_seen) AS last_seen
FROM pairs p LEFT JOIN last l ON p.equipment_id = l.equipment_id AND p.sensor_type = l.sensor_type
WHERE l.last_seen IS NULL OR l.last_seen < TIMESTAMPTZ '2025-03-20 12:00:00+00'
"""

UNREGISTERED_EQUIPMENT_SQL = """
SELECT equipment_id, count(*) AS reading_count, timezone('UTC', min(event_time)) AS first_seen,
       timezone('UTC', max(event_time)) AS last_seen
FROM reading_archive
WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment_roster)
GROUP BY equipment_id
"""

EQUIPMENT_TAG_VARIANTS_SQL = """
WITH s AS (
  SELECT upper(trim(equipment_id, ' ' || chr(160) || chr(9))) AS canonical_id, equipment_id, count(*) AS reading_count
  FROM reading_archive GROUP BY ALL),
t AS (SELECT canonical_id, count(*) AS spellings FROM s GROUP BY canonical_id HAVING count(*) > 1)
SELECT s.canonical_id, s.equipment_id, s.reading_count, t.spellings FROM s JOIN t USING (canonical_id)
"""
