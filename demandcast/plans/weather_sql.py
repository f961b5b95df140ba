"""Reference SQL (DuckDB dialect) stating what the weather queries return."""

FLATTEN_CTE = """
flat AS (
  SELECT request_id, CAST(p - 1 AS INTEGER) AS pos, hourly.time[p] AS time,
         CAST(hourly.temperature_2m[p] AS DOUBLE) AS temperature_2m,
         CAST(hourly.precipitation[p] AS DOUBLE) AS precipitation,
         CAST(hourly.weathercode[p] AS INTEGER) AS weathercode
  FROM weather_payloads, LATERAL (SELECT unnest(range(1, len(hourly.time) + 1)) AS p)
  WHERE hourly IS NOT NULL
),
weather AS (
  SELECT strptime(time, '%Y-%m-%dT%H:%M') AS datetime, temperature_2m, precipitation FROM flat
)
"""

FLATTEN_WEATHER_PAYLOADS_SQL = "WITH " + FLATTEN_CTE + "SELECT * FROM flat"

COLLECT_WEATHER_ARCHIVE_SQL = "WITH " + FLATTEN_CTE + "SELECT time, temperature_2m, precipitation, weathercode FROM flat"

NORMALIZE_WEATHER_SQL = "WITH " + FLATTEN_CTE + "SELECT * FROM weather"

DUPLICATE_WEATHER_HOURS_SQL = "WITH " + FLATTEN_CTE + """
SELECT datetime, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (coalesce(CAST(temperature_2m AS VARCHAR), 'null') || '|' || coalesce(CAST(precipitation AS VARCHAR), 'null'))) = 1 AS same_values
FROM weather GROUP BY datetime HAVING count(*) >= 2
"""

WEATHER_GAPS_SQL = "WITH " + FLATTEN_CTE + """,
windows AS (
  SELECT CAST(m AS DATE) AS window_start, least(last_day(CAST(m AS DATE)), DATE '2025-05-31') AS window_end
  FROM range(DATE '2013-06-01', DATE '2025-05-31' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
expected AS (
  SELECT w.window_start, CAST(d AS DATE) + h * INTERVAL 1 HOUR AS datetime
  FROM windows w, range(w.window_start, w.window_end + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d), range(24) hh(h)
),
status AS (
  SELECT CAST(start_date AS DATE) AS window_start, count(hourly) AS usable FROM weather_payloads GROUP BY 1
)
SELECT CAST(e.datetime AS TIMESTAMP) AS datetime,
       CASE WHEN s.usable IS NULL THEN 'no_payload' WHEN s.usable = 0 THEN 'failed_payload' ELSE 'missing_hour' END AS reason
FROM expected e LEFT JOIN status s USING (window_start)
WHERE e.datetime NOT IN (SELECT datetime FROM weather)
"""

WEATHER_REQUEST_WINDOWS_SQL = """
WITH windows AS (
  SELECT CAST(m AS DATE) AS window_start, least(last_day(CAST(m AS DATE)), DATE '2025-05-31') AS window_end
  FROM range(DATE '2013-06-01', DATE '2025-05-31' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
stored AS (
  SELECT CAST(start_date AS DATE) AS window_start, count(*) AS responses, count(hourly) AS usable
  FROM weather_payloads GROUP BY 1
)
SELECT w.window_start, w.window_end, 40.7128 AS latitude, -74.006 AS longitude, 'America/New_York' AS timezone,
       'temperature_2m,precipitation,weathercode' AS hourly,
       CAST(coalesce(s.responses, 0) AS BIGINT) AS responses, CAST(coalesce(s.usable, 0) AS BIGINT) AS usable
FROM windows w LEFT JOIN stored s USING (window_start) ORDER BY 1
"""
