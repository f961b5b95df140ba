"""Reference SQL (DuckDB dialect) stating what the report queries return."""

from demandcast.plans.features_sql import FEATURE_CTE


def _with(body: str) -> str:
    return "WITH " + FEATURE_CTE + body


_SHORT = "['Mon','Tue','Wed','Thu','Fri','Sat','Sun']"

DEMAND_BY_WEEKDAY_SQL = _with(
    f"SELECT dow, {_SHORT}[dow + 1] AS day, CAST(sum(hourly_count) AS BIGINT) AS trips FROM features GROUP BY dow ORDER BY dow"
)
DEMAND_BY_DAY_TYPE_SQL = _with(
    "SELECT CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, "
    "CAST(sum(hourly_count) AS BIGINT) AS trips FROM features GROUP BY is_weekend"
)
DEMAND_BY_HOUR_SQL = _with(
    "SELECT hour, CAST(sum(hourly_count) AS BIGINT) AS trips FROM features GROUP BY hour ORDER BY hour"
)
DEMAND_HOUR_BY_WEEKDAY_SQL = _with(f"""
SELECT h.hour, {_SHORT}[d.dow + 1] AS day,
       (SELECT CAST(sum(hourly_count) AS BIGINT) FROM features f WHERE f.hour = h.hour AND f.dow = d.dow) AS trips
FROM (SELECT DISTINCT hour FROM features) h, (SELECT DISTINCT dow FROM features) d
""")
DEMAND_HOUR_BY_DAY_TYPE_SQL = _with("""
SELECT h.hour, CASE WHEN d.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       (SELECT CAST(sum(hourly_count) AS BIGINT) FROM features f WHERE f.hour = h.hour AND f.is_weekend = d.is_weekend) AS trips
FROM (SELECT DISTINCT hour FROM features) h, (SELECT DISTINCT is_weekend FROM features) d
""")
DEMAND_BY_HOLIDAY_TYPE_SQL = _with("""
, classes AS (
  SELECT CASE WHEN is_holiday = 1 THEN 'Holiday' WHEN is_near_holiday = 1 THEN 'Near Holiday' ELSE 'Non-Holiday' END AS holiday_type,
         hourly_count FROM features
)
SELECT s.ord, s.holiday_type, (SELECT avg(hourly_count) FROM classes c WHERE c.holiday_type = s.holiday_type) AS mean_trips
FROM (VALUES (1, 'Holiday'), (2, 'Near Holiday'), (3, 'Non-Holiday')) s(ord, holiday_type) ORDER BY s.ord
""")
DAILY_ACTUAL_VS_TREND_SQL = _with(
    "SELECT date, CAST(sum(hourly_count) AS BIGINT) AS actual, min(trend) AS trend FROM features GROUP BY date ORDER BY date"
)
DEMAND_BY_MONTH_SQL = _with("""
SELECT CAST(m.month AS INTEGER) AS month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][m.month] AS month_name,
       (SELECT CAST(sum(hourly_count) AS BIGINT) FROM features f WHERE f.month = m.month AND f.year <> 2025) AS trips
FROM range(1, 13) m(month) ORDER BY 1
""")
DEMAND_BY_YEAR_SQL = _with(
    "SELECT year, CAST(sum(hourly_count) AS BIGINT) AS trips FROM features WHERE year <> 2025 GROUP BY year ORDER BY year"
)
DEMAND_BY_WORK_RUSH_SQL = _with("""
SELECT r.work_rush, coalesce((SELECT avg(hourly_count) FROM features f WHERE f.work_rush = r.work_rush AND f.year <> 2025), 0.0) AS mean_trips
FROM (VALUES (0), (1)) r(work_rush) ORDER BY 1
""")


def _hexbin(x: str) -> str:
    return _with(f"""
, pts AS (SELECT CAST({x} AS DOUBLE) AS x, CAST(hourly_count AS DOUBLE) AS y FROM features WHERE {x} IS NOT NULL AND hourly_count IS NOT NULL),
raw AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts),
wid AS (
  SELECT CASE WHEN x0 = x1 THEN x0 - CASE WHEN x0 = 0 THEN 0.1 ELSE abs(x0) * 0.1 END ELSE x0 END AS x0,
         CASE WHEN x0 = x1 THEN x1 + CASE WHEN x0 = 0 THEN 0.1 ELSE abs(x0) * 0.1 END ELSE x1 END AS x1,
         CASE WHEN y0 = y1 THEN y0 - CASE WHEN y0 = 0 THEN 0.1 ELSE abs(y0) * 0.1 END ELSE y0 END AS y0,
         CASE WHEN y0 = y1 THEN y1 + CASE WHEN y0 = 0 THEN 0.1 ELSE abs(y0) * 0.1 END ELSE y1 END AS y1
  FROM raw
),
b AS (SELECT x0 - 1e-9 * (x1 - x0) AS xmin, x1 + 1e-9 * (x1 - x0) AS xmax, y0 AS ymin, y1 AS ymax FROM wid),
g AS (SELECT xmin, ymin, (xmax - xmin) / 40 AS sx, (ymax - ymin) / 23 AS sy FROM b),
uv AS (SELECT g.*, (x - xmin) / sx AS u, (y - ymin) / sy AS v FROM pts, g),
c AS (
  SELECT *, round_even(u, 0) AS ia, round_even(v, 0) AS ja, floor(u) AS ib, floor(v) AS jb FROM uv
),
pick AS (
  SELECT *, (u - ia) ^ 2 + 3 * (v - ja) ^ 2 < (u - ib - 0.5) ^ 2 + 3 * (v - jb - 0.5) ^ 2 AS use_a FROM c
)
SELECT CASE WHEN use_a THEN 'A' ELSE 'B' END AS lattice,
       CAST(CASE WHEN use_a THEN ia ELSE ib END AS INTEGER) AS i,
       CAST(CASE WHEN use_a THEN ja ELSE jb END AS INTEGER) AS j,
       any_value(xmin) + (CAST(CASE WHEN use_a THEN ia ELSE ib END AS INTEGER) + CASE WHEN use_a THEN 0 ELSE 0.5 END) * any_value(sx) AS center_x,
       any_value(ymin) + (CAST(CASE WHEN use_a THEN ja ELSE jb END AS INTEGER) + CASE WHEN use_a THEN 0 ELSE 0.5 END) * any_value(sy) AS center_y,
       CAST(count(*) AS BIGINT) AS hours
FROM pick GROUP BY 1, 2, 3, use_a
""")


PRECIPITATION_HEXBIN_SQL = _hexbin("precipitation_in_mm")
TEMPERATURE_HEXBIN_SQL = _hexbin("temperature_in_celsius")

WEATHER_DEMAND_CORRELATION_SQL = _with("""
SELECT year, CAST(count(*) AS BIGINT) AS hours,
       corr(CAST(hourly_count AS DOUBLE), temperature_2m) AS temperature_corr,
       corr(CAST(hourly_count AS DOUBLE), precipitation) AS precipitation_corr
FROM features GROUP BY year ORDER BY year
""")

_LONG_FORM = [
    ("demand_by_weekday", DEMAND_BY_WEEKDAY_SQL, "dow", ["trips"]),
    ("demand_by_day_type", DEMAND_BY_DAY_TYPE_SQL, "day_type", ["trips"]),
    ("demand_by_hour", DEMAND_BY_HOUR_SQL, "hour", ["trips"]),
    ("demand_hour_by_weekday", DEMAND_HOUR_BY_WEEKDAY_SQL, "hour, day", ["trips"]),
    ("demand_hour_by_day_type", DEMAND_HOUR_BY_DAY_TYPE_SQL, "hour, day_type", ["trips"]),
    ("precipitation_hexbin", PRECIPITATION_HEXBIN_SQL, "lattice, i, j", ["hours"]),
    ("temperature_hexbin", TEMPERATURE_HEXBIN_SQL, "lattice, i, j", ["hours"]),
    ("demand_by_holiday_type", DEMAND_BY_HOLIDAY_TYPE_SQL, "holiday_type", ["mean_trips"]),
    ("daily_actual_vs_trend", DAILY_ACTUAL_VS_TREND_SQL, "date", ["actual", "trend"]),
    ("demand_by_month", DEMAND_BY_MONTH_SQL, "month", ["trips"]),
    ("demand_by_year", DEMAND_BY_YEAR_SQL, "year", ["trips"]),
    ("demand_by_work_rush", DEMAND_BY_WORK_RUSH_SQL, "work_rush", ["mean_trips"]),
]
EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, concat_ws('|', {keys}) AS row_key, '{measure}' AS measure, CAST({measure} AS DOUBLE) AS value FROM ({sql})"
    for report, sql, keys, measures in _LONG_FORM for measure in measures
)
