"""Expected-result SQL (DuckDB dialect) stating what each message-log report returns.

``DECODED_MESSAGES_SQL`` states the decoding rules once (first failing check
wins: malformed, missing_key, bad_timestamp, bad_value); the reports build on
it as a common table expression named ``decoded``.
"""

DECODED_MESSAGES_SQL = r"""
WITH raw AS (
  SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS broker_time, value AS body,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
  FROM sensor_messages),
typed AS (
  SELECT *, json_type(j) AS j_type,
         json_type(j, '$.equipmentId') AS eq_t, json_type(j, '$.sensorType') AS st_t,
         json_type(j, '$.timestamp') AS ts_t, json_type(j, '$.value') AS v_t, json_type(j, '$.eventId') AS id_t
  FROM raw),
parsed AS (
  SELECT *,
    CASE
      WHEN ts_t = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S')
      WHEN ts_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) BETWEEN -62135596800000 AND 253402300799999
           AND TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)
               = floor(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE))
        THEN make_timestamp(CAST(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) AS BIGINT) * 1000)
    END AS ts,
    CASE
      WHEN v_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE)
      WHEN v_t = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.value'),
                                                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE)
    END AS v
  FROM typed),
decoded AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, body,
    CASE
      WHEN j IS NULL OR j_type <> 'OBJECT' THEN 'malformed'
      WHEN eq_t IS DISTINCT FROM 'VARCHAR' OR st_t IS DISTINCT FROM 'VARCHAR' THEN 'missing_key'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN v IS NULL OR NOT isfinite(v) OR v < -9.223372036854775808e18 OR v >= 9.223372036854775808e18
        THEN 'bad_value'
    END AS reject_reason,
    j, id_t, ts, v
  FROM parsed),
readings AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, body, reject_reason,
         CASE WHEN reject_reason IS NULL AND id_t = 'VARCHAR' THEN json_extract_string(j, '$.eventId') END AS event_id,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.equipmentId') END AS equipment_id,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.sensorType') END AS sensor_type,
         CASE WHEN reject_reason IS NULL THEN ts END AS event_time,
         CASE WHEN reject_reason IS NULL THEN v END AS value
  FROM decoded)
"""

DECODE_READINGS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, kafka_partition, kafka_offset, event_id, equipment_id, sensor_type, event_time, value, reject_reason
FROM readings
"""

REJECT_QUARANTINE_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', broker_time) AS broker_time, body, reject_reason
FROM readings WHERE reject_reason IS NOT NULL
"""

ATTACH_PROVENANCE_SQL = DECODED_MESSAGES_SQL + """
SELECT event_id, equipment_id, sensor_type, event_time, value, kafka_offset, topic, kafka_partition,
       CAST(isodow(event_time) AS INTEGER) AS day_of_week
FROM readings WHERE reject_reason IS NULL
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition" AS kafka_partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS message_count
FROM sensor_messages GROUP BY ALL
"""

RESTART_START_OFFSETS_SQL = """
WITH r AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS resume FROM reading_archive GROUP BY ALL),
e AS (SELECT topic, "partition" AS kafka_partition, min("offset") AS earliest_offset FROM sensor_messages GROUP BY ALL),
p AS (
  SELECT e.topic, e.kafka_partition, e.earliest_offset,
         CASE WHEN r.resume IS NULL THEN e.earliest_offset ELSE greatest(r.resume, e.earliest_offset) END AS start_offset,
         coalesce(r.resume < e.earliest_offset, false) AS data_loss
  FROM e LEFT JOIN r USING (topic, kafka_partition))
SELECT p.topic, p.kafka_partition, p.earliest_offset, p.start_offset,
       count(*) FILTER (WHERE m."offset" < p.start_offset) AS skipped_messages,
       count(*) FILTER (WHERE m."offset" >= p.start_offset) AS pending_messages,
       p.data_loss
FROM p JOIN sensor_messages m ON m.topic = p.topic AND m."partition" = p.kafka_partition
GROUP BY p.topic, p.kafka_partition, p.earliest_offset, p.start_offset, p.data_loss
"""

ARCHIVE_LOG_RECONCILIATION_SQL = DECODED_MESSAGES_SQL + """
, r AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS resume FROM reading_archive GROUP BY ALL),
below AS (
  SELECT m.* FROM readings m JOIN r USING (topic, kafka_partition) WHERE m.kafka_offset < r.resume),
j AS (
  SELECT b.topic, b.kafka_partition, b.kafka_offset, b.reject_reason,
         count(a.kafka_offset) AS archived_rows,
         coalesce(bool_or(a.kafka_offset IS NOT NULL
                          AND a.event_id IS NOT DISTINCT FROM b.event_id
                          AND a.equipment_id IS NOT DISTINCT FROM b.equipment_id
                          AND a.sensor_type IS NOT DISTINCT FROM b.sensor_type
                          AND timezone('UTC', a.event_time) IS NOT DISTINCT FROM b.event_time
                          AND a.value IS NOT DISTINCT FROM b.value), false) AS any_equal
  FROM below b LEFT JOIN reading_archive a
    ON a.topic = b.topic AND a.kafka_partition = b.kafka_partition AND a.kafka_offset = b.kafka_offset
  GROUP BY b.topic, b.kafka_partition, b.kafka_offset, b.reject_reason)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN reject_reason IS NULL AND any_equal THEN 'match'
            WHEN archived_rows > 0 THEN 'mismatch'
            WHEN reject_reason IS NOT NULL THEN 'rejected'
            ELSE 'missing' END AS status,
       archived_rows
FROM j
"""

REJECT_REASON_SUMMARY_SQL = DECODED_MESSAGES_SQL + """
, c AS (
  SELECT topic, CAST(timezone('UTC', broker_time) AS DATE) AS broker_date, reject_reason, count(*) AS n
  FROM readings GROUP BY ALL)
SELECT topic, broker_date, reject_reason, n AS reject_count,
       n / sum(n) OVER (PARTITION BY topic, broker_date) AS share
FROM c QUALIFY reject_reason IS NOT NULL
"""

INGEST_RATE_PER_MINUTE_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, make_timestamp((epoch_us(broker_time) // 60000000) * 60000000) AS minute_start,
       count(*) AS message_count, CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       count(reject_reason) AS rejected_count
FROM readings GROUP BY ALL
"""

DUPLICATE_EVENT_IDS_SQL = DECODED_MESSAGES_SQL + """
SELECT event_id, count(*) AS copies,
       count(DISTINCT {'e': equipment_id, 's': sensor_type, 't': event_time, 'v': value}) AS distinct_readings,
       timezone('UTC', min(broker_time)) AS first_broker_time, timezone('UTC', max(broker_time)) AS last_broker_time
FROM readings WHERE reject_reason IS NULL AND event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

LATE_READINGS_SQL = DECODED_MESSAGES_SQL + """
, o AS (
  SELECT topic, kafka_partition, kafka_offset, event_time, broker_time,
         max(event_time) OVER (ORDER BY broker_time, topic, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
  FROM readings WHERE reject_reason IS NULL)
SELECT topic, kafka_partition, kafka_offset, event_time, timezone('UTC', broker_time) AS broker_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM o WHERE event_time < watermark
"""

SLIDING_TOTALS_ARRIVAL_TIME_SQL = DECODED_MESSAGES_SQL + """
, w AS (
  SELECT (epoch_us(broker_time) // 5000000 - i) * 5000000 AS start_us, equipment_id, sensor_type, value
  FROM readings, range(6) AS r(i) WHERE reject_reason IS NULL)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
       equipment_id, sensor_type, count(*) AS total_count, CAST(sum(trunc(value)) AS BIGINT) AS total_sum
FROM w GROUP BY ALL
"""

STREAM_DEDUP_EVENT_IDS_SQL = DECODED_MESSAGES_SQL + """
, acc AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_time, topic, kafka_partition, kafka_offset) AS rn
  FROM readings WHERE reject_reason IS NULL)
SELECT event_id, equipment_id, sensor_type, event_time, value, kafka_offset, topic, kafka_partition,
       CAST(isodow(event_time) AS INTEGER) AS day_of_week
FROM acc WHERE event_id IS NULL OR rn = 1
"""

MESSAGE_FIELD_INVENTORY_SQL = """
WITH bodies AS (
  SELECT topic, "timestamp" AS seen, CAST(decode(value) AS JSON) AS j
  FROM sensor_messages WHERE value IS NOT NULL AND json_valid(decode(value))),
fields AS (
  SELECT topic, seen, j, unnest(json_keys(j)) AS field_name FROM bodies WHERE json_type(j) = 'OBJECT'),
typed AS (
  SELECT *, CASE json_type(j, '$."' || field_name || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM fields)
SELECT topic, field_name, json_type, count(*) AS message_count, min(seen) AS first_seen, max(seen) AS last_seen,
       field_name IN ('eventId', 'equipmentId', 'sensorType', 'timestamp', 'value') AS archived
FROM typed GROUP BY topic, field_name, json_type
"""
