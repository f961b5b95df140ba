"""Hourly feature operators: calendar parts, cyclic terms, flags, holidays, weather, trend.

The hourly series has one row per local hour with trips, so it is bounded by
the time span (about 105,000 rows for twelve years) no matter how many trips
feed it. State that must be identical at fit and scoring time (day-index
origin, trend coefficients, holiday codes) is fitted once into a small
:class:`FeatureState` and applied as literals, never recomputed from scoring data.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import holiday_candidates, hour_start, hours_between
from demandcast.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS

RUSH_HOURS = (7, 8, 9, 16, 17)


@dataclass
class FeatureState:
    """Fitted feature state, saved beside the model."""

    origin: str  # earliest hour of the fitted series, 'yyyy-MM-dd HH:mm:ss'
    intercept: float
    slope: float
    holiday_codes: dict[str, int] = field(default_factory=dict)
    imputation: dict[str, float] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        return FeatureState(**json.loads(text))


def hourly_series(totals: DataFrame) -> DataFrame:
    """datetime (local wall clock), hour and hourly_count from (date, hour, total)."""
    count_col = "total" if "total" in totals.columns else "hourly_count"
    return totals.select(
        hour_start(F.col("date"), F.col("hour").cast("int")).alias("datetime"),
        F.col("hour").cast("int").alias("hour"),
        F.col(count_col).cast("long").alias("hourly_count"),
    )


def series_origin(series: DataFrame) -> str | None:
    """Earliest hour of a series as text (fitted state)."""
    row = series.agg(F.min("datetime").alias("o")).first()
    return None if row["o"] is None else row["o"].strftime("%Y-%m-%d %H:%M:%S")


def _origin_lit(origin: str) -> F.Column:
    return F.lit(origin).cast("timestamp_ntz")


def time_features(series: DataFrame, origin: str) -> DataFrame:
    """Add dow (Monday 0), month, year, date and day_index (whole 24 h periods since origin)."""
    day_index = F.floor(hours_between(_origin_lit(origin), F.col("datetime")) / 24).cast("int")
    return (
        series.withColumn("date", F.to_date("datetime"))
        .withColumn("dow", F.weekday("date"))
        .withColumn("month", F.month("date"))
        .withColumn("year", F.year("date"))
        .withColumn("day_index", day_index)
    )


def cyclic_features(df: DataFrame) -> DataFrame:
    """Sine and cosine of hour/24, dow/7 and (month-1)/12 turns."""
    two_pi = 2 * math.pi
    return (
        df.withColumn("hour_sin", F.sin(two_pi * F.col("hour") / 24))
        .withColumn("hour_cos", F.cos(two_pi * F.col("hour") / 24))
        .withColumn("dow_sin", F.sin(two_pi * F.col("dow") / 7))
        .withColumn("dow_cos", F.cos(two_pi * F.col("dow") / 7))
        .withColumn("month_sin", F.sin(two_pi * (F.col("month") - 1) / 12))
        .withColumn("month_cos", F.cos(two_pi * (F.col("month") - 1) / 12))
    )


def calendar_flags(df: DataFrame, rush_hours: tuple[int, ...] = RUSH_HOURS) -> DataFrame:
    """is_weekend (Saturday/Sunday) and work_rush (weekday commute hours; holidays not excluded)."""
    return df.withColumn("is_weekend", F.col("dow").isin(5, 6).cast("int")).withColumn(
        "work_rush", (F.col("dow").between(0, 4) & F.col("hour").isin(*rush_hours)).cast("int")
    )


def holiday_calendar(years: DataFrame) -> DataFrame:
    """Holiday dimension: one name per date for each year in ``years`` (column ``year``).

    Rules are evaluated per year and the lowest priority wins a shared date.
    """
    return (
        years.select(F.explode(holiday_candidates(F.col("year"))).alias("c"))
        .where(F.col("c.date").isNotNull())
        .groupBy(F.col("c.date").alias("date"))
        .agg(F.min_by("c.holiday_name", "c.priority").alias("holiday_name"))
    )


def years_of(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct years of a date column (a handful of rows)."""
    return df.select(F.year(date_col).alias("year")).distinct()


def fit_holiday_codes(dates: DataFrame, calendar: DataFrame) -> dict[str, int]:
    """Zero-based code-point rank of the holiday names falling on the given dates."""
    names = (
        dates.select("date").distinct().join(F.broadcast(calendar), "date")
        .select("holiday_name").distinct().collect()
    )
    return {n: i for i, n in enumerate(sorted(r["holiday_name"] for r in names))}


def holiday_flags(df: DataFrame, calendar: DataFrame, codes: dict[str, int]) -> DataFrame:
    """is_holiday, is_near_holiday (a holiday within one day) and holiday_code (-1 if none).

    The calendar has at most 14 rows per year, so it is broadcast; the
    near-holiday band becomes an equi-join on dates shifted by -1, 0, +1.
    """
    cal = F.broadcast(calendar.select("date", "holiday_name"))
    near = F.broadcast(
        calendar.select(F.explode(F.array(*[F.date_add("date", k) for k in (-1, 0, 1)])).alias("date"))
        .distinct()
        .withColumn("near", F.lit(1))
    )
    code_map = F.create_map(*[x for name, code in sorted(codes.items()) for x in (F.lit(name), F.lit(code))]) if codes else None
    code = F.coalesce(code_map[F.col("holiday_name")], F.lit(-1)) if code_map is not None else F.lit(-1)
    return (
        df.join(cal, "date", "left")
        .join(near, "date", "left")
        .withColumn("is_holiday", F.col("holiday_name").isNotNull().cast("int"))
        .withColumn("is_near_holiday", F.coalesce(F.col("near"), F.lit(0)).cast("int"))
        .withColumn("holiday_code", code.cast("int"))
        .drop("holiday_name", "near")
    )


def join_weather(series: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on the exact local hour; copies kept under the unit-suffixed names.

    A duplicated weather hour duplicates its demand row, as the published
    feature table does; :func:`demandcast.sources.weather.duplicate_weather_hours`
    reports such hours.
    """
    return (
        series.join(weather.select("datetime", "temperature_2m", "precipitation"), "datetime", "left")
        .withColumn("temperature_in_celsius", F.col("temperature_2m"))
        .withColumn("precipitation_in_mm", F.col("precipitation"))
    )


def weather_as_of(series: DataFrame, weather: DataFrame, max_age: int = 3) -> DataFrame:
    """One weather reading per hour of the series: its own, else the latest of the ``max_age`` hours before.

    Each variable is judged alone; repeated readings of an hour are averaged. Every
    reading is handed on to the hours that it may serve, so an equality join finds the
    youngest, and no later reading is ever used. Ages are in hours, null without a value.
    """
    variables = {"temperature_2m": "temperature_age", "precipitation": "precipitation_age"}
    hourly = weather.groupBy("datetime").agg(*(F.avg(v).alias(v) for v in variables))
    served = hourly.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age")).withColumn(
        "datetime", F.col("datetime") + F.make_dt_interval(hours=F.col("age"))
    )
    youngest = served.groupBy("datetime").agg(
        *(F.min(F.when(F.col(v).isNotNull(), F.struct("age", v))).alias(f"latest_{v}") for v in variables)
    )
    return series.join(youngest, "datetime", "left").select(
        "datetime", "hourly_count", *(F.col(f"latest_{v}.{v}").alias(v) for v in variables),
        *(F.col(f"latest_{v}.age").alias(a) for v, a in variables.items()),
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """One point per date: sum of hourly_count and the date's first day_index."""
    return rows.groupBy("date").agg(
        F.sum("hourly_count").cast("long").alias("daily_total"),
        F.min("day_index").cast("int").alias("day_index"),
    )


def fit_trend(daily: DataFrame) -> tuple[float, float]:
    """Least-squares fit of ln(max(total, 0.001)) on day_index; returns (intercept, slope).

    A single date (or a single day index) gives slope 0 and the mean log total.
    """
    y = F.log(F.greatest(F.col("daily_total").cast("double"), F.lit(0.001)))
    row = daily.select(y.alias("y"), F.col("day_index").cast("double").alias("x")).agg(
        F.regr_intercept("y", "x").alias("a"), F.regr_slope("y", "x").alias("b"), F.avg("y").alias("m")
    ).first()
    if row["b"] is None or row["a"] is None or math.isnan(row["b"]):
        return (float(row["m"]) if row["m"] is not None else 0.0), 0.0
    return float(row["a"]), float(row["b"])


def apply_trend(df: DataFrame, intercept: float, slope: float) -> DataFrame:
    """trend = exp(intercept + slope * day_index): a daily level, not divided by 24."""
    return df.withColumn("trend", F.exp(F.lit(intercept) + F.lit(slope) * F.col("day_index")))


def fit_feature_state(series: DataFrame, weather: DataFrame, calendar: DataFrame) -> FeatureState:
    """Fit origin, holiday codes and trend coefficients on a series (small driver results only)."""
    origin = series_origin(series)
    if origin is None:
        raise ValueError("cannot fit features on an empty hourly series")
    timed = time_features(series, origin)
    codes = fit_holiday_codes(timed, calendar)
    intercept, slope = fit_trend(daily_totals(join_weather(timed, weather)))
    return FeatureState(origin=origin, intercept=intercept, slope=slope, holiday_codes=codes)


def state_of_table(features: DataFrame, calendar: DataFrame) -> FeatureState:
    """The state of a whole feature table, fitted on its rows."""
    origin = series_origin(features)
    if origin is None:
        raise ValueError("cannot fit features on an empty feature table")
    intercept, slope = fit_trend(daily_totals(features))
    return FeatureState(origin=origin, intercept=intercept, slope=slope, holiday_codes=fit_holiday_codes(features, calendar))


def hours_after(series: DataFrame, hours: int) -> DataFrame:
    """The wall-clock hours that follow the latest one of a series, as a series without counts."""
    step = lambda k: F.col("latest") + F.make_dt_interval(hours=F.lit(k))
    ahead = series.agg(F.max("datetime").alias("latest")).select(
        F.explode(F.sequence(step(1), step(hours), F.expr("INTERVAL 1 HOUR"))).alias("datetime")
    )
    return ahead.select("datetime", F.hour("datetime").alias("hour"), F.lit(None).cast("long").alias("hourly_count"))


def feature_table(series: DataFrame, weather: DataFrame, calendar: DataFrame, state: FeatureState) -> DataFrame:
    """The 24-column hourly feature table, using fitted ``state``."""
    df = time_features(series, state.origin)
    df = calendar_flags(df)
    df = cyclic_features(df)
    df = holiday_flags(df, calendar, state.holiday_codes)
    df = join_weather(df, weather)
    df = apply_trend(df, state.intercept, state.slope)
    return df.select(*FEATURE_TABLE_COLUMNS)


def feature_matrix(features: DataFrame) -> DataFrame:
    """datetime, label (hourly_count) and the 20 model inputs as an array of doubles (nulls kept)."""
    return features.select(
        "datetime",
        F.col("hourly_count").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
    )
