"""Reference SQL (DuckDB dialect) for the station-share, allocation and split queries."""

from demandcast.plans.features_sql import FEATURE_CTE

SHARES_CTE = FEATURE_CTE + """,
slots AS (
  SELECT d.weekday, h.hour FROM
    (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS weekday) d,
    (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
),
slot_sums AS (SELECT start_station_id, weekday, hour, sum(hourly_count) AS trips FROM active_hours GROUP BY ALL),
long_profile AS (
  SELECT c.start_station_id, c.start_station_name AS station_name, lower(s.weekday) AS dow, s.hour,
         CAST(coalesce(m.trips, 0) AS BIGINT) AS trips
  FROM canonical c CROSS JOIN slots s
  LEFT JOIN slot_sums m ON m.start_station_id = c.start_station_id AND m.weekday = s.weekday AND m.hour = s.hour
),
shares AS (
  SELECT start_station_id, station_name, dow, hour,
         CASE WHEN sum(trips) OVER (PARTITION BY dow, hour) = 0 THEN 0.0
              ELSE trips / sum(trips) OVER (PARTITION BY dow, hour) END AS share
  FROM long_profile
),
slot_forecast AS (
  SELECT lower(dayname(datetime)) AS dow, hour, avg(hourly_count) AS forecast FROM series GROUP BY 1, 2
),
allocation AS (
  SELECT sh.start_station_id, sh.station_name, s.datetime, f.forecast, f.forecast * sh.share AS station_pred
  FROM series s JOIN slot_forecast f ON f.dow = lower(dayname(s.datetime)) AND f.hour = s.hour
  JOIN shares sh ON sh.dow = f.dow AND sh.hour = f.hour
),
hashed AS (
  SELECT *, md5('42:' || strftime(datetime, '%Y-%m-%d %H:%M:%S')) AS h, count(*) OVER () AS n FROM features
),
holdout AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY h, datetime) <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
  FROM hashed
)
"""


def _with(body: str) -> str:
    return "WITH " + SHARES_CTE + body


UNPIVOT_PROFILE_SQL = _with("SELECT * FROM long_profile")
STATION_SHARES_SQL = _with("SELECT * FROM shares")
ALLOCATE_FORECAST_SQL = _with("SELECT * FROM allocation")
PREDICTED_SHARE_SQL = _with("""
SELECT start_station_id, station_name, datetime,
       CASE WHEN sum(station_pred) OVER (PARTITION BY datetime) = 0 THEN NULL
            ELSE station_pred / sum(station_pred) OVER (PARTITION BY datetime) END AS predicted_share
FROM allocation
""")
SAMPLE_STATIONS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || station_name)) AS INTEGER) AS rank, station_name
FROM (SELECT DISTINCT station_name FROM shares) ORDER BY md5('42:' || station_name) LIMIT 2
""")
HOLDOUT_SPLIT_SQL = _with("SELECT datetime, split FROM holdout")
MEAN_BASELINE_SQL = _with("""
SELECT datetime, CAST(hourly_count AS DOUBLE) AS actual,
       (SELECT avg(hourly_count) FROM holdout WHERE split = 'train') AS predicted
FROM holdout WHERE split = 'test'
""")
CHRONOLOGICAL_SPLIT_SQL = _with("""
SELECT datetime, CASE WHEN row_number() OVER (ORDER BY datetime) > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT datetime, count(*) OVER () AS n FROM features)
""")
TIME_SERIES_FOLDS_SQL = _with("""
, positioned AS (SELECT datetime, row_number() OVER (ORDER BY datetime) - 1 AS pos, count(*) OVER () AS n FROM features),
folds AS (SELECT CAST(k AS INTEGER) AS fold, (SELECT max(n) FROM positioned) - (5 - k) * 672 AS start FROM range(5) t(k))
SELECT f.fold, CAST(f.start AS BIGINT) AS train_rows, CAST(672 AS BIGINT) AS test_rows,
       (SELECT datetime FROM positioned WHERE pos = f.start - 1) AS train_last,
       (SELECT datetime FROM positioned WHERE pos = f.start) AS test_first,
       (SELECT datetime FROM positioned WHERE pos = f.start + 671) AS test_last
FROM folds f ORDER BY f.fold
""")
