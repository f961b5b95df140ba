"""Reference SQL (DuckDB dialect) stating what the feature queries return."""

from demandcast.plans.ingest_sql import HARMONIZED_TRIPS_CTE
from demandcast.plans.weather_sql import FLATTEN_CTE

FEATURE_CTE = HARMONIZED_TRIPS_CTE + "," + FLATTEN_CTE + """,
totals AS (SELECT date, hour, CAST(sum(hourly_count) AS BIGINT) AS total FROM station_hourly GROUP BY date, hour),
series AS (
  SELECT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS datetime, hour, total AS hourly_count, date FROM totals
),
origin AS (SELECT min(datetime) AS o FROM series),
timed AS (
  SELECT s.*, CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
         CAST(year(date) AS INTEGER) AS year, CAST(floor(date_diff('hour', o, datetime) / 24) AS INTEGER) AS day_index
  FROM series s, origin
),
years AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS y FROM totals),
e1 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
e2 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM e1),
e3 AS (SELECT *, (b - f + 1) // 3 AS g FROM e2),
e4 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM e3),
e5 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM e4),
e6 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e5),
firsts AS (SELECT y, make_date(y, mo, 1) AS first, mo FROM years, range(1, 13) r(mo)),
nth AS (
  SELECT y, mo, first + CAST((1 - isodow(first) + 7) % 7 AS INTEGER) AS first_monday,
         first + CAST((4 - isodow(first) + 7) % 7 AS INTEGER) AS first_thursday,
         last_day(first) - CAST((isodow(last_day(first)) - 1 + 7) % 7 AS INTEGER) AS last_monday
  FROM firsts
),
candidates AS (
  SELECT make_date(y, 1, 1) AS date, 'New Year''s Day' AS name, 1 AS priority FROM years
  UNION ALL SELECT make_date(y, 6, 19), 'Juneteenth', 1 FROM years
  UNION ALL SELECT make_date(y, 7, 4), 'Independence Day', 1 FROM years
  UNION ALL SELECT make_date(y, 11, 11), 'Veterans Day', 1 FROM years
  UNION ALL SELECT make_date(y, 12, 25), 'Christmas Day', 1 FROM years
  UNION ALL SELECT make_date(y, 1, 20), 'Inauguration Day', 2 FROM years WHERE y >= 2017 AND (y - 2017) % 4 = 0
  UNION ALL SELECT first_monday + 14, 'Martin Luther King Jr. Day', 3 FROM nth WHERE mo = 1
  UNION ALL SELECT first_monday + 14, 'Washington''s Birthday', 3 FROM nth WHERE mo = 2
  UNION ALL SELECT last_monday, 'Memorial Day', 3 FROM nth WHERE mo = 5
  UNION ALL SELECT first_monday, 'Labor Day', 3 FROM nth WHERE mo = 9
  UNION ALL SELECT first_monday + 7, 'Columbus Day', 3 FROM nth WHERE mo = 10
  UNION ALL SELECT first_thursday + 21, 'Thanksgiving Day', 3 FROM nth WHERE mo = 11
  UNION ALL SELECT make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER), CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)), 'Easter', 4 FROM e6
  UNION ALL SELECT make_date(y, 10, 31), 'Halloween', 5 FROM years
),
calendar AS (SELECT CAST(date AS DATE) AS date, arg_min(name, priority) AS holiday_name FROM candidates GROUP BY 1),
present_names AS (
  SELECT holiday_name, CAST(row_number() OVER (ORDER BY holiday_name) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT holiday_name FROM calendar WHERE date IN (SELECT date FROM series))
),
flags AS (
  SELECT t.datetime, t.date,
         CAST(c.holiday_name IS NOT NULL AS INTEGER) AS is_holiday,
         CAST(EXISTS (SELECT 1 FROM calendar c2 WHERE abs(date_diff('day', c2.date, t.date)) <= 1) AS INTEGER) AS is_near_holiday,
         coalesce(p.code, -1) AS holiday_code
  FROM timed t LEFT JOIN calendar c ON c.date = t.date LEFT JOIN present_names p ON p.holiday_name = c.holiday_name
),
joined AS (
  SELECT t.*, w.temperature_2m, w.precipitation, w.temperature_2m AS temperature_in_celsius,
         w.precipitation AS precipitation_in_mm
  FROM timed t LEFT JOIN weather w ON w.datetime = t.datetime
),
daily AS (
  SELECT date, CAST(sum(hourly_count) AS BIGINT) AS daily_total, CAST(min(day_index) AS INTEGER) AS day_index
  FROM joined GROUP BY date
),
coef AS (
  SELECT coalesce(regr_intercept(ln(greatest(daily_total, 0.001)), day_index), avg(ln(greatest(daily_total, 0.001)))) AS a,
         coalesce(regr_slope(ln(greatest(daily_total, 0.001)), day_index), 0) AS b FROM daily
),
trend AS (SELECT d.date, d.day_index, exp(a + b * d.day_index) AS trend, b AS slope, a AS intercept FROM daily d, coef),
features AS (
  SELECT j.datetime, j.hour, j.hourly_count, j.dow, j.month, j.year, j.day_index,
         CAST(j.dow IN (5, 6) AS INTEGER) AS is_weekend,
         CAST(j.dow BETWEEN 0 AND 4 AND j.hour IN (7, 8, 9, 16, 17) AS INTEGER) AS work_rush,
         sin(2 * pi() * j.hour / 24) AS hour_sin, cos(2 * pi() * j.hour / 24) AS hour_cos,
         sin(2 * pi() * j.dow / 7) AS dow_sin, cos(2 * pi() * j.dow / 7) AS dow_cos,
         sin(2 * pi() * (j.month - 1) / 12) AS month_sin, cos(2 * pi() * (j.month - 1) / 12) AS month_cos,
         j.date, f.is_holiday, f.is_near_holiday, f.holiday_code,
         j.temperature_2m, j.precipitation, j.temperature_in_celsius, j.precipitation_in_mm,
         exp(coef.a + coef.b * j.day_index) AS trend
  FROM joined j JOIN flags f USING (datetime), coef
)
"""


def _with(body: str) -> str:
    return "WITH " + FEATURE_CTE + body


HOURLY_SERIES_SQL = _with("SELECT datetime, hour, hourly_count FROM series")
TIME_FEATURES_SQL = _with("SELECT datetime, dow, month, year, day_index FROM timed")
CYCLIC_FEATURES_SQL = _with("""
SELECT datetime, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
       sin(2 * pi() * (month - 1) / 12) AS month_sin, cos(2 * pi() * (month - 1) / 12) AS month_cos
FROM timed
""")
CALENDAR_FLAGS_SQL = _with("""
SELECT datetime, CAST(dow IN (5, 6) AS INTEGER) AS is_weekend,
       CAST(dow BETWEEN 0 AND 4 AND hour IN (7, 8, 9, 16, 17) AS INTEGER) AS work_rush
FROM timed
""")
HOLIDAY_CALENDAR_SQL = _with("SELECT date, holiday_name FROM calendar")
HOLIDAY_FLAGS_SQL = _with("SELECT datetime, date, is_holiday, is_near_holiday, holiday_code FROM flags")
_AS_OF = """(SELECT datetime, hourly_count, {v}, date_diff('hour', read_at, datetime) AS age FROM series ASOF LEFT JOIN
  (SELECT datetime AS read_at, avg({v}) AS {v} FROM weather WHERE {v} IS NOT NULL GROUP BY ALL) r ON datetime >= read_at)"""
WEATHER_AS_OF_SQL = _with(f"""
SELECT datetime, t.hourly_count, CASE WHEN t.age <= 3 THEN temperature_2m END AS temperature_2m, CASE WHEN p.age <= 3 THEN precipitation END AS precipitation,
       CASE WHEN t.age <= 3 THEN t.age END AS temperature_age, CASE WHEN p.age <= 3 THEN p.age END AS precipitation_age
FROM {_AS_OF.format(v='temperature_2m')} t JOIN {_AS_OF.format(v='precipitation')} p USING (datetime)
""")
JOIN_WEATHER_SQL = _with(
    "SELECT datetime, hourly_count, temperature_2m, precipitation, temperature_in_celsius, precipitation_in_mm FROM joined"
)
DAILY_TOTALS_SQL = _with("SELECT date, daily_total, day_index FROM daily ORDER BY day_index")
LOG_LINEAR_TREND_SQL = _with("SELECT date, day_index, trend, slope, intercept FROM trend")
BUILD_FEATURE_TABLE_SQL = _with("SELECT * FROM features")
FEATURE_MATRIX_SQL = _with("""
SELECT datetime, CAST(hourly_count AS DOUBLE) AS label,
       [CAST(hour AS DOUBLE), dow, month, day_index, is_weekend, work_rush, hour_sin, hour_cos, dow_sin, dow_cos,
        month_sin, month_cos, is_holiday, is_near_holiday, holiday_code, temperature_2m, precipitation,
        temperature_in_celsius, precipitation_in_mm, trend] AS features
FROM features
""")
