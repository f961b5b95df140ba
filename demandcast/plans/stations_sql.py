"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`demandcast.plans.stations` return."""

from demandcast.plans.ingest_sql import _TOKENS, _US, HARMONIZED_TRIPS_CTE


def _null(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _time(c: str) -> str:
    part = lambda k: f"regexp_extract({c}, '{_US}', {k})"
    return f"""TRY_CAST(CASE
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') THEN {c}
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?')
        THEN replace({c}, 'T', ' ') || CASE WHEN length({c}) = 16 THEN ':00' ELSE '' END
      WHEN regexp_full_match({c}, '{_US}')
        THEN {part(3)} || '-' || lpad({part(1)}, 2, '0') || '-' || lpad({part(2)}, 2, '0') || ' ' || lpad({part(4)}, 2, '0')
             || ':' || {part(5)} || ':' || coalesce(nullif({part(7)}, ''), '00')
    END AS TIMESTAMP)"""


def _decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?\\d+(\\.\\d+)?') THEN CAST({c} AS DOUBLE) END"


_FIELDS = {
    "rides_legacy": "NULL, starttime, stoptime, start_station_id, start_station_name, start_station_latitude, start_station_longitude, "
                    "end_station_id, end_station_name, end_station_latitude, end_station_longitude, usertype, bikeid",
    "rides_titled": "NULL, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, "
                    "end_station_id, end_station_name, end_station_latitude, end_station_longitude, user_type, bike_id",
    "rides_current": "ride_id, started_at, ended_at, start_station_id, start_station_name, start_lat, start_lng, "
                     "end_station_id, end_station_name, end_lat, end_lng, member_casual, NULL",
}
_NAMES = ("ride_id", "started_at", "ended_at", "start_id", "start_name", "start_lat", "start_lng", "end_id", "end_name", "end_lat", "end_lng", "rider", "bike")


def _journeys(tables: tuple[str, ...], name: str = "journeys", merged: bool = False) -> str:
    """Trips with both ends; ``merged``: rows equal in all fields but the file are one, with their number."""
    def source(t: str) -> str:
        return f"(SELECT * EXCLUDE (source_file), count(*) AS copies FROM {t} GROUP BY ALL)" if merged else f"(SELECT *, 1 AS copies FROM {t})"

    union = " UNION ALL ".join(f"SELECT {_FIELDS[t]}, copies, '{t}' FROM {source(t)}" for t in tables)
    nulled = ", ".join(f"{_null(f'CAST({c} AS VARCHAR)')} AS {c}" for c in _NAMES)
    return f"""{name}_text({', '.join(_NAMES)}, copies, layout) AS ({union}),
{name}_null AS (SELECT {nulled}, copies, layout FROM {name}_text),
{name} AS (SELECT *, {_time('started_at')} AS start_time, {_time('ended_at')} AS end_time FROM {name}_null)"""


_ALL, _OLD = tuple(_FIELDS), ("rides_legacy", "rides_titled")
_EVENTS = f"""{_journeys(_ALL)},
events AS (
  SELECT start_id AS station_id, start_time AS time, 1 AS leaving FROM journeys WHERE start_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_id, end_time, -1 FROM journeys WHERE end_id IS NOT NULL AND end_time IS NOT NULL
)"""

STATION_BIKE_BALANCE_SQL = f"""WITH {_EVENTS},
hours AS (SELECT station_id, CAST(time AS DATE) AS date, hour(time) AS hour, sum(leaving) AS n, count(*) FILTER (leaving = 1) AS d,
                 count(*) FILTER (leaving = -1) AS a FROM events GROUP BY ALL),
running AS (SELECT *, sum(n) OVER (PARTITION BY station_id, date ORDER BY hour) AS so_far FROM hours)
SELECT station_id, date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net, CAST(greatest(0, max(so_far)) AS BIGINT) AS bikes_needed
FROM running GROUP BY station_id, date"""

MAINTENANCE_WINDOWS_SQL = f"""WITH {HARMONIZED_TRIPS_CTE.strip().rstrip(',')}, {_EVENTS},
used AS (SELECT station_id, (isodow(time) - 1) * 24 + hour(time) AS slot, count(*) AS n FROM events
         WHERE station_id IN (SELECT start_station_id FROM whitelist) GROUP BY ALL),
windows AS (
  SELECT i.station_id, f.first, coalesce(sum(u.n), 0) AS events
  FROM (SELECT DISTINCT station_id FROM used) i CROSS JOIN (SELECT range AS first FROM range(168)) f
  LEFT JOIN used u ON u.station_id = i.station_id AND (u.slot - f.first + 168) % 168 < 4
  GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY events, first) AS place, sum(events) OVER (PARTITION BY station_id) / 4 AS total FROM windows)
SELECT station_id, dayname(DATE '2024-01-01' + CAST(first // 24 AS INTEGER)) AS weekday, CAST(first % 24 AS INTEGER) AS hour,
       CAST(events AS BIGINT) AS events, events / total AS share FROM best WHERE place = 1"""


def _positions(tables: str, name: str) -> str:
    return f"""{name}_at AS (
  SELECT start_id AS id, {_decimal('start_lat')} AS lat, {_decimal('start_lng')} AS lng FROM journeys WHERE layout IN ({tables}) AND start_id IS NOT NULL),
{name}_n AS (SELECT id, lat, lng, count(*) AS n FROM {name}_at WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND lat <> 0 AND lng <> 0 GROUP BY ALL),
{name} AS (SELECT id, lat, lng, sum(n) OVER (PARTITION BY id) AS trips FROM {name}_n QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, lat, lng) = 1)"""


def _metres(a: str, b: str) -> str:
    return (f"2 * 6371000 * asin(sqrt(pow(sin(radians({a}.lat - {b}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat))"
            f" * pow(sin(radians({a}.lng - {b}.lng) / 2), 2)))")


_CURRENT = _positions("'rides_current'", "now")
STATION_ID_CROSSWALK_SQL = f"""WITH {_journeys(_ALL)}, {_positions("'rides_legacy', 'rides_titled'", 'was')}, {_CURRENT},
pairs AS (SELECT was.id, now.id AS other, {_metres('was', 'now')} AS d FROM was, now),
near AS (SELECT * FROM pairs WHERE d <= 100 QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, other) = 1)
SELECT was.id AS old_station_id, other AS current_station_id, CAST(round(d) AS INTEGER) AS distance_m, CAST(trips AS BIGINT) AS trips
FROM was LEFT JOIN near USING (id)"""

NEW_SITE_DEMAND_SQL = f"""WITH {HARMONIZED_TRIPS_CTE.strip().rstrip(',')}, {_journeys(_ALL)}, {_CURRENT},
stations AS (SELECT * FROM now WHERE id IN (SELECT start_station_id FROM whitelist)),
away AS (
  SELECT start_lat AS a, start_lng AS o, 0 AS is_end FROM journeys WHERE layout = 'rides_current' AND start_id IS NULL
  UNION ALL SELECT end_lat, end_lng, 1 FROM journeys WHERE layout = 'rides_current' AND end_id IS NULL),
placed AS (SELECT CAST(a AS DECIMAL(20, 15)) AS lat, CAST(o AS DECIMAL(20, 15)) AS lng, is_end FROM away
           WHERE abs({_decimal('a')}) <= 90 AND abs({_decimal('o')}) <= 180 AND {_decimal('a')} <> 0 AND {_decimal('o')} <> 0),
cells AS (SELECT CAST(round(lat * 100) AS INTEGER) AS y, CAST(round(lng * 100) AS INTEGER) AS x, count(*) FILTER (is_end = 0) AS starts,
                 sum(is_end) AS ends FROM placed GROUP BY ALL),
middle AS (SELECT y, x, y / 100 AS lat, x / 100 AS lng FROM cells),
near AS (SELECT y, x, CAST(round(min({_metres('middle', 'stations')})) AS INTEGER) AS nearest_m FROM middle, stations GROUP BY ALL),
held AS (SELECT CAST(round(CAST(lat AS DECIMAL(20, 15)) * 100) AS INTEGER) AS y, CAST(round(CAST(lng AS DECIMAL(20, 15)) * 100) AS INTEGER) AS x, count(*) AS n
         FROM stations GROUP BY ALL)
SELECT y AS lat_cell, x AS lng_cell, starts, CAST(ends AS BIGINT) AS ends, coalesce(n, 0) AS stations, nearest_m
FROM cells LEFT JOIN near USING (y, x) LEFT JOIN held USING (y, x)"""

BIKE_RELOCATIONS_SQL = f"""WITH {_journeys(_OLD, merged=True)},
linked AS (
  SELECT bike, start_id, start_time, lag(end_id) OVER w AS from_id, lag(end_time) OVER w AS left_at FROM journeys
  WHERE bike IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  WINDOW w AS (PARTITION BY bike ORDER BY start_time, end_time, start_id NULLS LAST, end_id NULLS LAST)
)
SELECT bike AS bike_id, from_id AS from_station_id, left_at, start_id AS to_station_id, start_time AS found_at
FROM linked WHERE left_at <= start_time AND from_id <> start_id"""

#: Exact counts; the job may be off by a small share of the month's trips.
BUSY_ROUTES_SQL = f"""WITH {_journeys(_ALL)},
routes AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_id, end_id, count(*) AS trips FROM journeys
           WHERE start_time IS NOT NULL AND start_id IS NOT NULL AND end_id IS NOT NULL GROUP BY ALL)
SELECT month, start_id AS start_station_id, end_id AS end_station_id, trips, CAST(month_trips AS BIGINT) AS month_trips
FROM (SELECT *, sum(trips) OVER (PARTITION BY month) AS month_trips FROM routes) WHERE trips >= 0.001 * month_trips"""

SILENT_STATIONS_SQL = f"""WITH {_journeys(_ALL)},
starts AS (SELECT DISTINCT start_id, start_time FROM journeys WHERE start_id IS NOT NULL AND start_time IS NOT NULL),
gaps AS (SELECT *, lead(start_time) OVER (PARTITION BY start_id ORDER BY start_time) AS until, max(start_time) OVER () AS latest FROM starts)
SELECT start_id AS start_station_id, start_time AS silent_from, until AS silent_until
FROM gaps WHERE coalesce(until, latest) - start_time >= INTERVAL 24 HOUR"""

_TYPED = f"""ride_id, start_time, end_time, start_id AS start_station_id, start_name AS start_station_name,
       {_decimal('start_lat')} AS start_lat, {_decimal('start_lng')} AS start_lng, end_id AS end_station_id, end_name AS end_station_name,
       {_decimal('end_lat')} AS end_lat, {_decimal('end_lng')} AS end_lng,
       CASE WHEN rider IN ('member', 'Subscriber') THEN 'member' WHEN rider IN ('casual', 'Customer') THEN 'casual' END AS rider"""
_ORDER = ", ".join(f"{c} NULLS LAST" for c in ("start_time", "end_time", "start_station_id", "start_station_name", "start_lat", "start_lng",
                                              "end_station_id", "end_station_name", "end_lat", "end_lng", "rider"))
BUILD_TRIP_TABLE_SQL = f"""WITH {_journeys(_OLD, 'older', merged=True)}, {_journeys(('rides_current',), 'newer')},
rides AS (SELECT {_TYPED} FROM newer WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND ride_id IS NOT NULL)
SELECT {_TYPED}, copies FROM older WHERE start_time IS NOT NULL AND end_time IS NOT NULL
UNION ALL
SELECT *, count(*) OVER (PARTITION BY ride_id) AS copies FROM rides QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {_ORDER}) = 1"""
