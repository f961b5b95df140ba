"""Reference SQL (DuckDB dialect) stating what the ingest queries return.

The statements read the landed tables as views named after them. Tests run
them in DuckDB and compare with the Spark jobs of :mod:`demandcast.plans.ingest`.
"""

from demandcast.schemas import NULL_TOKENS, TRIP_COLUMN_ALIASES


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


_US = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?"

HARMONIZED_TRIPS_CTE = f"""
raw_trips AS (
  SELECT source_file, starttime AS started_at, start_station_id, start_station_name,
         start_station_latitude AS start_lat, start_station_longitude AS start_lng FROM rides_legacy
  UNION ALL
  SELECT source_file, start_time, start_station_id, start_station_name,
         start_station_latitude, start_station_longitude FROM rides_titled
  UNION ALL
  SELECT source_file, started_at, start_station_id, start_station_name, start_lat, start_lng FROM rides_current
),
harmonized AS (
  SELECT source_file, {_nulled('started_at')}, {_nulled('start_station_id')}, {_nulled('start_station_name')},
         {_nulled('start_lat')}, {_nulled('start_lng')}
  FROM raw_trips
),
parsed AS (
  SELECT *, TRY_CAST(CASE
      WHEN regexp_full_match(started_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') THEN started_at
      WHEN regexp_full_match(started_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?')
        THEN replace(started_at, 'T', ' ') || CASE WHEN length(started_at) = 16 THEN ':00' ELSE '' END
      WHEN regexp_full_match(started_at, '{_US}')
        THEN regexp_extract(started_at, '{_US}', 3) || '-' || lpad(regexp_extract(started_at, '{_US}', 1), 2, '0')
             || '-' || lpad(regexp_extract(started_at, '{_US}', 2), 2, '0')
             || ' ' || lpad(regexp_extract(started_at, '{_US}', 4), 2, '0')
             || ':' || regexp_extract(started_at, '{_US}', 5)
             || ':' || coalesce(nullif(regexp_extract(started_at, '{_US}', 7), ''), '00')
    END AS TIMESTAMP) AS start_time
  FROM harmonized
),
clean AS (
  SELECT source_file, start_station_id, start_station_name, start_lat, start_lng, start_time,
         CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour,
         dayname(start_time) AS weekday, CAST(year(start_time) AS INTEGER) AS year
  FROM parsed WHERE start_time IS NOT NULL
),
station_hourly AS (
  SELECT date, hour, start_station_id, start_station_name, start_lat, start_lng, weekday, year,
         CAST(count(*) AS BIGINT) AS hourly_count
  FROM clean
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL
  GROUP BY ALL
),
whitelist AS (
  SELECT DISTINCT start_station_id FROM harmonized
  WHERE starts_with(regexp_extract(source_file, '[^/]*$'), '2025')
    AND start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
),
active_hours AS (
  SELECT s.* FROM station_hourly s
  WHERE s.start_lat <> '' AND s.start_lng <> ''
    AND s.start_station_id IN (SELECT start_station_id FROM whitelist)
),
variant_totals AS (
  SELECT start_station_id, start_station_name, start_lat, start_lng, CAST(sum(hourly_count) AS BIGINT) AS total
  FROM active_hours GROUP BY ALL
),
canonical AS (
  SELECT start_station_id, start_station_name, start_lat, start_lng, total FROM (
    SELECT *, row_number() OVER (PARTITION BY start_station_id
      ORDER BY total DESC, start_station_name, start_lat, start_lng) AS rn
    FROM variant_totals) WHERE rn = 1
)
"""


def _with(body: str) -> str:
    return "WITH " + HARMONIZED_TRIPS_CTE + body


HARMONIZE_TRIP_SCHEMAS_SQL = _with(
    "SELECT source_file, started_at, start_station_id, start_station_name, start_lat, start_lng FROM harmonized"
)

PARSE_TRIP_TIMES_SQL = _with(
    "SELECT source_file, start_station_id, start_station_name, start_lat, start_lng, start_time, date, hour, weekday, year FROM clean"
)

STATION_HOURLY_COUNTS_SQL = _with("SELECT * FROM station_hourly")

SYSTEM_HOURLY_TOTALS_SQL = _with(
    "SELECT date, hour, CAST(sum(hourly_count) AS BIGINT) AS total FROM station_hourly GROUP BY date, hour ORDER BY date, hour"
)

ACTIVE_STATIONS_SQL = _with("SELECT start_station_id FROM whitelist")

ACTIVE_STATION_HOURS_SQL = _with("SELECT * FROM active_hours")

STATION_VARIANT_TOTALS_SQL = _with("SELECT * FROM variant_totals")

CANONICAL_STATIONS_SQL = _with("SELECT * FROM canonical")

WEEKDAY_HOUR_PIVOT_SQL = _with("""
, slots AS (
  SELECT d.weekday, h.hour FROM
    (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS weekday) d,
    (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
),
ids AS (SELECT DISTINCT start_station_id FROM active_hours),
sums AS (SELECT start_station_id, weekday, hour, sum(hourly_count) AS trips FROM active_hours GROUP BY ALL)
SELECT i.start_station_id, s.weekday, s.hour, s.weekday || '_' || lpad(CAST(s.hour AS VARCHAR), 2, '0') AS slot,
       CAST(coalesce(m.trips, 0) AS BIGINT) AS trips
FROM ids i CROSS JOIN slots s
LEFT JOIN sums m ON m.start_station_id = i.start_station_id AND m.weekday = s.weekday AND m.hour = s.hour
""")

STATION_VARIANT_REPORT_SQL = _with("""
, variants AS (SELECT start_station_id, start_station_name, start_lat, start_lng, sum(hourly_count) AS trips
               FROM station_hourly GROUP BY ALL)
SELECT start_station_id, CAST(count(*) AS BIGINT) AS variants,
       CAST(count(DISTINCT start_station_name) AS BIGINT) AS names, CAST(sum(trips) AS BIGINT) AS trips
FROM variants GROUP BY start_station_id HAVING count(*) >= 2
""")

LATE_TRIP_ROWS_SQL = _with("""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE year(start_time) * 100 + month(start_time)
            < TRY_CAST(left(regexp_extract(source_file, '[^/]*$'), 6) AS INTEGER)) AS BIGINT) AS late_rows,
       min(start_time) AS earliest_start
FROM clean GROUP BY source_file
""")

_HEADER_OK = " AND ".join(
    "list_has_any(fields, [" + ", ".join(_quote(a) for a in aliases) + "])"
    for aliases in TRIP_COLUMN_ALIASES.values()
)

INGEST_AUDIT_SQL = _with(f"""
, files AS (
  SELECT path, coalesce({_HEADER_OK}, false) AS header_ok FROM (
    SELECT path, list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fields
    FROM ride_files)
),
counts AS (SELECT source_file, count(*) AS rows, count(start_time) AS parsed_rows FROM parsed GROUP BY source_file)
SELECT f.path, f.header_ok, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(c.parsed_rows, 0) AS BIGINT) AS parsed_rows,
       f.header_ok AND coalesce(c.parsed_rows, 0) > 0 AS processed
FROM files f LEFT JOIN counts c ON c.source_file = f.path
""")

INGEST_TRIP_HISTORY_SQL = SYSTEM_HOURLY_TOTALS_SQL

_PROFILE_COLUMNS = ",\n".join(
    f"  CAST(coalesce(sum(hourly_count) FILTER (WHERE weekday = '{d}' AND hour = {h}), 0) AS BIGINT) AS {d}_{h:02d}"
    for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday") for h in range(24)
)

STATION_PROFILE_SQL = _with(f"""
, wide AS (
SELECT start_station_id,
{_PROFILE_COLUMNS}
FROM active_hours GROUP BY start_station_id
)
SELECT c.start_station_id, c.start_station_name, c.start_lat, c.start_lng, c.total, w.* EXCLUDE (start_station_id)
FROM canonical c JOIN wide w USING (start_station_id) ORDER BY c.start_station_id
""")

SHARED_STATION_NAMES_SQL = _with("""
SELECT start_station_name, list_sort(list(start_station_id)) AS ids
FROM canonical GROUP BY start_station_name HAVING count(*) >= 2
""")

STATION_HOUR_COVERAGE_SQL = _with("""
, sys_hours AS (
  SELECT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS datetime,
         row_number() OVER (ORDER BY date, hour) - 1 AS pos
  FROM (SELECT DISTINCT date, hour FROM station_hourly)
),
per_station AS (
  SELECT start_station_id, min(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS first_hour,
         max(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS last_hour,
         count(DISTINCT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS active_hours
  FROM active_hours GROUP BY start_station_id
)
SELECT p.start_station_id, p.first_hour, p.last_hour, CAST(p.active_hours AS BIGINT) AS active_hours,
       CAST(b.pos - a.pos + 1 AS BIGINT) AS span_hours, p.active_hours / (b.pos - a.pos + 1) AS coverage
FROM per_station p JOIN sys_hours a ON a.datetime = p.first_hour JOIN sys_hours b ON b.datetime = p.last_hour
""")

PARQUET_ROUNDTRIP_SQL = SYSTEM_HOURLY_TOTALS_SQL
