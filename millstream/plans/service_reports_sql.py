"""Expected-result SQL (DuckDB dialect) stating what the reports on component lives return."""

LIVES_SQL = """
WITH orders AS (
  SELECT equipment_id, sensor_type, opened_at, action, failure FROM service_history
  UNION ALL
  SELECT equipment_id, sensor_type, opened_at, action, failure FROM maintenance_log),
events AS (
  SELECT upper(trim(equipment_id, ' ')) AS equipment_id, sensor_type, timezone('UTC', opened_at) AS at,
         bool_or(action IN ('replace', 'repair')) AS renewal, coalesce(bool_or(failure), false) AS failure
  FROM orders
  WHERE sensor_type IS NOT NULL AND timezone('UTC', opened_at) < TIMESTAMP '2025-03-24'
  GROUP BY ALL HAVING renewal OR coalesce(bool_or(failure), false)),
lives AS (
  SELECT e.equipment_id, e.sensor_type, e.at AS started_at, n.at AS ended_at, coalesce(n.failure, false) AS failed,
         epoch_us(coalesce(n.at, TIMESTAMP '2025-03-24')) - epoch_us(e.at) AS life_us
  FROM events e ASOF LEFT JOIN events n
    ON e.equipment_id = n.equipment_id AND e.sensor_type = n.sensor_type AND e.at < n.at
  WHERE e.renewal)
"""

COMPONENT_SERVICE_INTERVALS_SQL = LIVES_SQL + """
SELECT equipment_id, sensor_type, started_at, ended_at, failed, life_us / 3600000000 AS life_hours FROM lives
"""

COMPONENT_SURVIVAL_CURVES_SQL = LIVES_SQL + """
, ages AS (SELECT sensor_type, CAST(life_us // 86400000000 AS INTEGER) AS age_days, failed FROM lives),
steps AS (
  SELECT f.sensor_type, f.age_days, (SELECT count(*) FROM ages a WHERE a.sensor_type = f.sensor_type
                                     AND a.age_days >= f.age_days) AS at_risk, count(*) AS failures
  FROM ages f WHERE f.failed GROUP BY f.sensor_type, f.age_days)
SELECT sensor_type, age_days, at_risk, failures,
       (SELECT product(1 - t.failures / t.at_risk) FROM steps t
        WHERE t.sensor_type = s.sensor_type AND t.age_days <= s.age_days) AS survival
FROM steps s
"""
