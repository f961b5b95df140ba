"""Running the forecast: the coming week, bikes to provide, honest back-tests, and monitoring.

The weekly jobs start from the tables that the ingest, weather and feature jobs have
saved. Back-test and monitoring only ever fit on hours before those that they score.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_start
from demandcast.operators import allocation as al
from demandcast.operators import features as fe
from demandcast.operators import model as md
from demandcast.operators import movements as mv
from demandcast.operators import stations as st
from demandcast.operators import trips as tr
from demandcast.plans import ingest
from demandcast.plans.features import FeatureInputs, feature_inputs
from demandcast.plans.forecast import load_artifacts, save_model, shares_from
from demandcast.session import ensure_checkpoint_dir, run_dir
from demandcast.sources import weather as w
from demandcast.sources.journeys import landed_journeys
from demandcast.sources.storage import overwrite_parquet, read_parquet

log = logging.getLogger(__name__)

WEEK_HOURS = 7 * 24
#: Weather of the same weekday a year ago stands in for a weather forecast.
WEATHER_LAG_DAYS = 364


def weather_last_year(raw_weather: DataFrame) -> DataFrame:
    """Readings moved on by 52 weeks; those that repeat an hour are averaged."""
    hourly = w.normalize_weather(raw_weather).groupBy("datetime").agg(
        F.avg("temperature_2m").alias("temperature_2m"), F.avg("precipitation").alias("precipitation")
    )
    return hourly.withColumn("datetime", F.col("datetime") + F.make_dt_interval(days=F.lit(WEATHER_LAG_DAYS)))


def forecast_next_week(
    spark: SparkSession, features_path: str, profile_path: str, weather_path: str, out_dir: str | None = None,
    settings: md.TreeSettings = md.TreeSettings(),
) -> DataFrame:
    """Expected trips per station for each of the 168 hours after the feature table ends.

    Reads the saved feature table, station profile and raw weather table, fits state and
    model on all feature rows and saves them with the shares. Writes
    ``station_forecast`` under ``out_dir`` and returns it: datetime, start_station_id,
    station_name, system_pred and station_pred.
    """
    out_dir = out_dir or run_dir(spark, "next_week")
    ensure_checkpoint_dir(spark)
    rows = read_parquet(spark, features_path)
    ahead = fe.hours_after(rows, WEEK_HOURS).checkpoint()
    # A forecast hour may lie next to a holiday of the following year.
    dates = rows.select("date").union(ahead.select(F.to_date("datetime"))).union(ahead.select(F.date_add(F.to_date("datetime"), 1)))
    calendar = fe.holiday_calendar(fe.years_of(dates)).checkpoint()
    state = fe.state_of_table(rows, calendar)
    model = md.fit(rows, settings)
    state.imputation = md.imputation_values(model)
    shares = st.station_shares(st.unpivot_profile(read_parquet(spark, profile_path))).checkpoint()
    save_model(spark, model, state, out_dir, shares)

    weather = weather_last_year(read_parquet(spark, weather_path))
    system = md.predict(model, fe.feature_table(ahead, weather, calendar, state)).select("datetime", F.col("predicted").alias("system_pred"))
    stations = al.allocate(system.checkpoint(), shares, value="system_pred").select(
        "datetime", "start_station_id", "station_name", "system_pred", "station_pred"
    )
    return read_parquet(spark, overwrite_parquet(stations, f"{out_dir}/station_forecast"))


def bikes_needed(station_forecast: DataFrame, events: DataFrame) -> DataFrame:
    """Per station and date: expected departures and arrivals, and the bikes it must hold at first.

    ``events`` are past departures and arrivals. A station gets that part of an hour's
    system forecast as arrivals which it had of all arrivals at these stations in the same
    hour of the week.
    """
    slot = lambda ts: ((F.weekday(ts) * 24 + F.hour(ts)).alias("slot"))
    hours = station_forecast.select("start_station_id", "datetime", "system_pred", "station_pred", slot("datetime"))
    arrived = events.where("is_arrival").groupBy(F.col("station_id").alias("start_station_id"), slot("time")).agg(F.count("*").alias("n"))
    own = arrived.join(hours.select("start_station_id").distinct(), "start_station_id", "left_semi")
    totals = own.groupBy("slot").agg(F.sum("n").alias("everywhere"))
    share = own.join(F.broadcast(totals), "slot").select("start_station_id", "slot", (F.col("n") / F.col("everywhere")).alias("share"))
    flows = hours.join(share, ["start_station_id", "slot"], "left").select(
        "start_station_id", F.to_date("datetime").alias("date"), "datetime", F.col("station_pred").alias("leaving"),
        (F.col("system_pred") * F.coalesce("share", F.lit(0.0))).alias("arriving"),
    )
    so_far = Window.partitionBy("start_station_id", "date").orderBy("datetime")
    running = flows.withColumn("short", F.sum(F.col("leaving") - F.col("arriving")).over(so_far))
    return running.groupBy("start_station_id", "date").agg(
        F.sum("leaving").alias("departures"), F.sum("arriving").alias("arrivals"),
        F.greatest(F.lit(0.0), F.max("short")).alias("bikes_needed"),
    )


def bikes_needed_next_week(
    spark: SparkSession, tables_dir: str, features_path: str, profile_path: str, weather_path: str, out_dir: str | None = None,
    settings: md.TreeSettings = md.TreeSettings(),
) -> DataFrame:
    """Bikes that each station must hold at the start of each day of the coming week.

    Makes the weekly forecast from the saved tables, takes arrivals from the landed trips,
    and writes ``bikes_needed`` under ``out_dir`` beside the forecast.
    """
    out_dir = out_dir or run_dir(spark, "next_week")
    forecast = forecast_next_week(spark, features_path, profile_path, weather_path, out_dir, settings)
    needed = bikes_needed(forecast, mv.station_arrivals(landed_journeys(spark, tables_dir)))
    return read_parquet(spark, overwrite_parquet(needed, f"{out_dir}/bikes_needed"))


def fitted_before(inputs: FeatureInputs, cut: F.Column, settings: md.TreeSettings) -> tuple[PipelineModel, fe.FeatureState]:
    """Model and feature state of the hours before ``cut``."""
    before = inputs.series.where(F.col("datetime") < cut)
    state = fe.fit_feature_state(before, inputs.weather, inputs.calendar)
    model = md.fit(fe.feature_table(before, inputs.weather, inputs.calendar, state), settings)
    state.imputation = md.imputation_values(model)
    return model, state


def station_backtest(spark: SparkSession, tables_dir: str, settings: md.TreeSettings = md.TreeSettings()) -> DataFrame:
    """Station forecasts of each time-series fold, made from the hours before it alone, and their errors.

    Returns fold, start_station_id, hours, actual_trips, predicted_trips, mae and
    baseline_mae (of the station's mean hourly trips before the fold).
    """
    inputs = feature_inputs(spark, tables_dir)
    state = fe.fit_feature_state(inputs.series, inputs.weather, inputs.calendar)
    folds = md.time_series_folds(fe.feature_table(inputs.series, inputs.weather, inputs.calendar, state).checkpoint()).collect()
    bounds = [(f["fold"], str(f["test_first"]), str(f["test_last"])) for f in folds]
    return reduce(DataFrame.unionByName, backtest(spark, tables_dir, inputs, bounds, settings))


def backtest(
    spark: SparkSession, tables_dir: str, inputs: FeatureInputs, folds: list[tuple[int, str, str]], settings: md.TreeSettings,
) -> list[DataFrame]:
    """Station errors per fold (number, first and last test hour). Folds are fitted at the same time."""
    folder = run_dir(spark, "backtest")
    trips = ingest.harmonize_trip_schemas(spark, tables_dir)
    counts = read_parquet(spark, overwrite_parquet(tr.station_hourly_counts(tr.parse_trip_times(trips)), f"{folder}/station_hours"))
    whitelist = read_parquet(spark, overwrite_parquet(tr.active_stations(trips), f"{folder}/whitelist"))
    at = hour_start(F.col("date"), F.col("hour"))

    def run(fold: tuple[int, str, str]) -> DataFrame:
        number, first, last = fold
        cut, end = F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")
        model, state = fitted_before(inputs, cut, settings)
        tested = inputs.series.where(F.col("datetime").between(cut, end))
        scored = md.predict(model, fe.feature_table(tested, inputs.weather, inputs.calendar, state))
        system = scored.groupBy("datetime").agg(F.avg("predicted").alias("forecast"))
        past = counts.where(at < cut)
        known_hours = inputs.series.where(F.col("datetime") < cut).count()
        mean = st.active_station_hours(past, whitelist).select("start_station_id").distinct().join(
            past.groupBy("start_station_id").agg((F.sum("hourly_count") / known_hours).alias("usual")), "start_station_id"
        )
        actual = counts.where(at.between(cut, end)).groupBy("start_station_id", at.alias("datetime")).agg(F.sum("hourly_count").alias("actual"))
        hourly = (
            al.allocate(system.checkpoint(), shares_from(past, whitelist)).join(actual, ["start_station_id", "datetime"], "left")
            .join(mean, "start_station_id").withColumn("actual", F.coalesce("actual", F.lit(0)))
        )
        errors = hourly.groupBy("start_station_id").agg(
            F.count("*").alias("hours"), F.sum("actual").cast("long").alias("actual_trips"), F.sum("station_pred").alias("predicted_trips"),
            F.avg(F.abs(F.col("actual") - F.col("station_pred"))).alias("mae"), F.avg(F.abs(F.col("actual") - F.col("usual"))).alias("baseline_mae"),
        )
        return read_parquet(spark, overwrite_parquet(errors.select(F.lit(number).alias("fold"), "*"), f"{folder}/fold_{number}"))

    with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
        return list(pool.map(run, folds))


def monitor_and_retrain(
    spark: SparkSession, tables_dir: str, service_start: str = "2024-06-01", tolerance: float = 1.25, out_dir: str | None = None,
    settings: md.TreeSettings = md.TreeSettings(),
) -> DataFrame:
    """Scores the model in service month by month, and replaces it after a month with too large an error.

    Too large is more than ``tolerance`` times the relative error of the model's first
    month, so with a tolerance of 1 or more no model is replaced before its second month is
    over: months in service, not trips, bound the number of fits.
    The next model is fitted on everything before the month that it starts in. Saves
    each model with its feature state as ``models/<date>`` and writes ``monitoring`` under
    ``out_dir``; returns month, trained_before, hours, mae, relative_error and retrain.
    """
    out_dir = out_dir or run_dir(spark, "monitoring")
    inputs = feature_inputs(spark, tables_dir)
    report, cut = [], service_start
    while cut is not None:
        since = F.lit(cut).cast("timestamp_ntz")
        waiting = inputs.series.where(F.col("datetime") >= since)
        if waiting.isEmpty():
            break
        save_model(spark, *fitted_before(inputs, since, settings), f"{out_dir}/models/{cut}")
        model, state = load_artifacts(spark, f"{out_dir}/models/{cut}")
        error = F.abs(F.col("actual") - F.col("predicted"))
        months = md.predict(model, fe.feature_table(waiting, inputs.weather, inputs.calendar, state)).groupBy(
            F.trunc(F.to_date("datetime"), "month").alias("month")
        ).agg(F.count("*").alias("hours"), F.avg(error).alias("mae"), F.try_divide(F.sum(error), F.sum("actual")).alias("relative_error"))
        in_service = months.withColumn("next", F.add_months("month", 1).cast("string")).orderBy("month").collect()
        trained_before, cut = cut, None
        limit = None if in_service[0]["relative_error"] is None else tolerance * in_service[0]["relative_error"]
        for m in in_service:
            worn = limit is not None and m["relative_error"] is not None and m["relative_error"] > limit
            report.append((str(m["month"]), trained_before, m["hours"], m["mae"], m["relative_error"], worn))
            if worn:
                cut = m["next"]
                log.info("retraining for %s: relative error %.3f", cut, m["relative_error"])
                break
    schema = "month string, trained_before string, hours long, mae double, relative_error double, retrain boolean"
    table = spark.createDataFrame(report, schema).withColumns({c: F.to_date(c) for c in ("month", "trained_before")})
    return read_parquet(spark, overwrite_parquet(table, f"{out_dir}/monitoring", single_file=True))
