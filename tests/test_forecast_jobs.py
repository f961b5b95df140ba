"""Model, forecast and approximate queries on sf0.01, checked against brute-force or exact values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import allocation as al
from demandcast.operators import features as fe
from demandcast.plans import features, forecast, ingest, reports
from demandcast.plans import forecast_sql
from tests.helpers import assert_same_rows, data_dir, duck, linked_tables


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def db(folder):
    return duck(folder)


@pytest.fixture(scope="module")
def fit(spark, folder):
    return forecast.fitted(spark, folder)


def test_approx_daily_active_stations_within_error(spark, folder):
    clean = ingest.parse_trip_times(spark, folder).where(F.col("start_station_id").isNotNull())
    exact = {r[0]: r[1] for r in clean.groupBy("date").agg(F.count_distinct("start_station_id")).collect()}
    approx = {r[0]: r[1] for r in ingest.approx_daily_active_stations(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_quantiles_rank_within_tolerance(spark, folder):
    series = features.hourly_series(spark, folder).withColumn("year", F.year("datetime"))
    by_year = {}
    for r in series.select("year", "hourly_count").collect():
        by_year.setdefault(r[0], []).append(r[1])
    for row in reports.approx_hourly_demand_quantiles(spark, folder).collect():
        values = sorted(by_year[row["year"]])
        n = len(values)
        assert row["hours"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["year"], col)


def test_model_queries(spark, folder, db, fit):
    assert_same_rows(forecast.holdout_split(spark, folder), db, forecast_sql.HOLDOUT_SPLIT_SQL)
    assert_same_rows(forecast.mean_baseline(spark, folder), db, forecast_sql.MEAN_BASELINE_SQL)
    trained = forecast.train_demand_model(spark, folder, fit=fit).first()
    assert trained["trees"] == 100 and trained["test_mae"] < trained["baseline_mae"]
    n = features.build_feature_table(spark, folder).count()
    assert trained["n_test"] == math.ceil(0.2 * n) and trained["n_train"] + trained["n_test"] == n

    scored = forecast.predict_demand(spark, folder, fit=fit)
    assert scored.count() == n and scored.where(F.col("predicted").isNull()).count() == 0
    curve = forecast.validation_curve(spark, folder, fit=fit).collect()
    assert len(curve) == 100 and sum(r["best"] for r in curve) == 1
    best = min(curve, key=lambda r: (r["test_rmse"], r["trees"]))
    assert best["best"]

    metrics = {r["model"]: r for r in forecast.regression_metrics(spark, folder, fit=fit).collect()}
    test = scored.where(F.col("split") == "test").collect()
    mae = sum(abs(r["actual"] - r["predicted"]) for r in test) / len(test)
    assert metrics["model"]["mae"] == pytest.approx(mae)
    row = forecast.model_metrics(spark, folder, fit=fit).first()
    assert row["test_mae"] == pytest.approx(mae) and row["baseline_mae"] == pytest.approx(metrics["baseline"]["mae"])
    cv = forecast.cross_validated_mae(spark, folder).collect()
    assert [r["test_rows"] for r in cv] == [672] * 5 and all(r["mae"] >= 0 for r in cv)
    assert row["cv_mae_mean"] == pytest.approx(sum(r["mae"] for r in cv) / 5)

    hist = forecast.residual_histogram(spark, folder, fit=fit).collect()
    assert len(hist) == 50 and sum(r["rows"] for r in hist) == len(test)
    heat = forecast.residual_heatmap(spark, folder, fit=fit).collect()
    assert sum(r["hours"] for r in heat) == len(test)
    rt = forecast.model_roundtrip(spark, folder, fit=fit)
    assert rt.count() == n and rt.where(F.col("predicted") != F.col("reloaded")).count() == 0


def test_station_forecasts(spark, folder, fit):
    out = forecast.train_and_forecast(spark, folder, fit=fit)
    per_hour = out.groupBy("datetime").agg(F.sum("station_pred").alias("p"))
    scored = forecast.predict_demand(spark, folder, fit=fit).where(F.col("split") == "test").select("datetime", "predicted")
    # A duplicated weather hour gives two test rows (and two forecasts) for one datetime.
    wanted = scored.groupBy("datetime").agg(F.sum("predicted").alias("predicted"))
    joined = per_hour.join(wanted, "datetime").collect()
    assert len(joined) == wanted.count()
    assert all(r["p"] == pytest.approx(r["predicted"]) or r["p"] == 0 for r in joined)
    errors = forecast.station_forecast_errors(spark, folder, fit=fit)
    n_test = scored.count()
    assert {r["hours"] for r in errors.collect()} == {n_test}
    weekly = forecast.weekly_predicted_share(spark, folder, fit=fit).collect()
    assert {r["station_name"] for r in weekly} == {r["station_name"] for r in forecast.sample_stations(spark, folder).collect()}


def test_score_new_hours_uses_saved_state(spark, folder, tmp_path):
    out_dir = str(tmp_path / "scoring")
    rows = forecast.score_new_hours(spark, folder, cutoff="2025-01-01 00:00:00", out_dir=out_dir).collect()
    assert rows and all(r["predicted"] is not None for r in rows)
    assert all(r["datetime"] >= dt.datetime(2025, 1, 1) for r in rows)
    _, state = forecast.load_artifacts(spark, out_dir)
    origin = dt.datetime.fromisoformat(state.origin)
    assert origin < dt.datetime(2025, 1, 1)
    for r in rows:
        assert r["day_index"] == math.floor((r["datetime"] - origin).total_seconds() / 3600 / 24)
        assert r["trend"] == pytest.approx(math.exp(state.intercept + state.slope * r["day_index"]))


def test_remaining_model_reports(spark, folder, fit):
    folds = forecast.time_series_folds(spark, folder)
    assert folds.count() > 0
    importance = forecast.feature_importance(spark, folder, fit=fit).collect()
    assert len(importance) == 20
    rows = forecast.actual_vs_predicted(spark, folder, fit=fit).collect()
    assert len(rows) == fit.scored.where("split = 'test'").count()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert forecast.model_vs_baseline(spark, folder, fit=fit).count() > 0
    assert features.feature_preview(spark, folder).count() == 5


def test_jobs_see_trips_added_between_two_calls(spark, folder, tmp_path):
    """The current layout is empty in the first call and full in the second."""
    tables = linked_tables(folder, tmp_path / "tables", without="rides_current")
    current = spark.read.parquet(f"{folder}/rides_current.parquet")
    current.limit(0).write.parquet(f"{tables}/rides_current.parquet")
    before = forecast.holdout_split(spark, tables).count()
    current.write.mode("append").parquet(f"{tables}/rides_current.parquet")
    assert forecast.holdout_split(spark, tables).count() > before


def test_errors_by_station_size(spark):
    # Made-up stations: volumes 9 and 10 lie in different bands, 99 in the second one.
    errors = spark.createDataFrame(
        [("a", 2, 0, 1.0), ("b", 2, 4, 1.0), ("c", 2, 16, 4.0)], "start_station_id string, hours long, actual_trips long, mae double"
    )
    trips = spark.createDataFrame([("a", 9), ("b", 4), ("b", 6), ("c", 99)], "start_station_id string, trips long")
    got = [tuple(r) for r in al.station_error_by_size(errors, trips).collect()]
    assert got == [(1, 1, 9, 0, 1.0, None), (10, 2, 109, 20, 2.5, 0.5)]


def test_profile_and_shares_sum_the_trips_once(spark, tmp_path):
    """Every sum behind them starts from one stage table of made-up trips, not from the trips again."""
    trip = ("202501-a.csv", "2025-01-06 08:10:00", "A", "Here", "40.1", "-73.9")
    rows = [trip, trip, (*trip[:2], "B", "There", "40.2", "-73.8"), ("202412-a.csv", "2024-12-30 08:00:00", "B", "Was there", "40.2", "-73.8")]
    names = "source_file string, started_at string, start_station_id string, start_station_name string, start_lat string, start_lng string"
    for table in ("rides_legacy", "rides_titled", "rides_current"):
        kept = rows if table == "rides_current" else []
        spark.createDataFrame(kept, names).write.parquet(f"{tmp_path}/{table}.parquet")
    slots = ingest.active_station_slots(spark, str(tmp_path))
    shares = forecast.station_shares(spark, str(tmp_path)).where("dow = 'monday' and hour = 8")
    assert {(r["start_station_id"], r["station_name"], r["share"]) for r in shares.collect()} == {("A", "Here", 0.5), ("B", "There", 0.5)}
    assert not [f for f in forecast._shares(spark, str(tmp_path)).inputFiles() if "rides_" in f]
    assert sorted((r["start_station_name"], r["hourly_count"]) for r in slots.collect()) == [("Here", 2), ("There", 1), ("Was there", 1)]


def test_slot_forecast_reads_the_trips_once(spark, tiny):
    hours, shares = forecast._slot_forecast(spark, tiny)
    assert not [f for df in (hours, shares) for f in df.inputFiles() if "rides_" in f]
    assert hours.count() == ingest.hourly_totals(spark, tiny).count()
