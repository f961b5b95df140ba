"""Evaluation arithmetic on hand cases, and the model on a planted signal."""

import datetime as dt
import math
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from demandcast.operators import diagnostics as dg
from demandcast.operators import features as fe
from demandcast.operators import model as md
from demandcast.plans.forecast import save_model
from demandcast.schemas import FEATURE_COLUMNS


def test_metrics_on_hand_case(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, predicted double")
    m = md.regression_metrics(scored, scored).where(F.col("model") == "model").first()
    assert m["mae"] == pytest.approx(2 / 3) and m["rmse"] == pytest.approx(math.sqrt(4 / 3))
    assert m["r2"] == pytest.approx(-1.0)
    full = md.fullset_errors(scored).first()
    assert full["bias"] == pytest.approx(-2 / 3)


def test_fold_bounds():
    assert md.fold_bounds(10, folds=2, test_size=3) == [(0, 4, 7), (1, 7, 10)]
    with pytest.raises(ValueError, match="more than 3360"):
        md.fold_bounds(3360)


def test_residual_histogram_two_bins(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0), (10.0, 0.0)], "actual double, predicted double")
    got = dg.residual_histogram(spark, scored, bins=2).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["rows"]) for r in got] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    flat = spark.createDataFrame([(3.0, 1.0)] * 4, "actual double, predicted double")
    got = dg.residual_histogram(spark, flat).collect()
    assert len(got) == 50 and sum(r["rows"] for r in got) == 4
    assert got[0]["lower"] == pytest.approx(1.5) and got[-1]["upper"] == pytest.approx(2.5)


def _planted(spark, hours=24 * 60):
    """Two months of made-up hours whose count is a known function of hour, weekday and temperature."""
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(hours):
        t = start + dt.timedelta(hours=i)
        dow, h = t.weekday(), t.hour
        temp = 10 + 8 * math.sin(i / 37.0)
        count = 20 + (40 if h in (8, 17) and dow < 5 else 0) + 2 * temp + (i % 3)
        feats = {c: 0.0 for c in FEATURE_COLUMNS}
        feats.update(hour=h, dow=dow, month=t.month, day_index=i // 24, temperature_2m=None if i % 50 == 0 else temp,
                     temperature_in_celsius=None if i % 50 == 0 else temp, precipitation=0.0, precipitation_in_mm=0.0)
        rows.append((t, int(count), *[None if feats[c] is None else float(feats[c]) for c in FEATURE_COLUMNS]))
    schema = "datetime timestamp_ntz, hourly_count bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_model_beats_baseline_and_roundtrips(spark, tmp_path):
    data = md.hash_split(_planted(spark)).cache()
    settings = md.TreeSettings(trees=15)
    model = md.fit(data.where(F.col("split") == "train"), settings)
    scored = md.predict(model, data).cache()
    assert scored.where(F.col("predicted").isNull()).count() == 0
    metrics = {r["model"]: r for r in md.regression_metrics(
        scored.where(F.col("split") == "test"), md.mean_baseline(data)).collect()}
    assert metrics["model"]["mae"] < metrics["baseline"]["mae"]
    model.write().overwrite().save(str(tmp_path / "model"))
    from pyspark.ml import PipelineModel

    again = md.predict(PipelineModel.load(str(tmp_path / "model")), data)
    a = sorted((r["datetime"], r["predicted"]) for r in scored.collect())
    b = sorted((r["datetime"], r["predicted"]) for r in again.collect())
    assert a == b
    curve = md.validation_curve(model, data.where(F.col("split") == "test")).collect()
    assert len(curve) == 15 and sum(r["best"] for r in curve) == 1


def test_hash_split_sizes_and_stability(spark):
    data = _planted(spark, hours=100)
    one = {r["datetime"]: r["split"] for r in md.hash_split(data).collect()}
    two = {r["datetime"]: r["split"] for r in md.hash_split(data.repartition(7)).collect()}
    assert one == two
    assert sum(v == "test" for v in one.values()) == 20
    chrono = md.chronological_split(data).collect()
    last_train = max(r["datetime"] for r in chrono if r["split"] == "train")
    assert all(r["datetime"] > last_train for r in chrono if r["split"] == "test")


def test_forecast_calibration_buckets(spark):
    rows = [(float(i % 7), float(i)) for i in range(200)]
    scored = spark.createDataFrame(rows, "actual double, predicted double")
    got = dg.forecast_calibration(scored).collect()
    assert sum(r["hours"] for r in got) == 200
    assert [r["bucket"] for r in got] == sorted(r["bucket"] for r in got) and max(r["bucket"] for r in got) <= 10
    means = [r["mean_predicted"] for r in got]
    assert means == sorted(means)
    assert all(got[i]["max_predicted"] < got[i + 1]["min_predicted"] for i in range(len(got) - 1))


def test_fit_ignores_input_partitioning(spark):
    data = md.hash_split(_planted(spark, hours=24 * 20)).cache()
    settings = md.TreeSettings(trees=5)
    train = data.where(F.col("split") == "train")
    a = md.fit(train.repartition(3), settings)
    b = md.fit(train.orderBy(F.desc("datetime")).repartition(11), settings)
    pa = sorted((r["datetime"], r["predicted"]) for r in md.predict(a, data).collect())
    pb = sorted((r["datetime"], r["predicted"]) for r in md.predict(b, data).collect())
    assert pa == pb


def test_residual_histogram_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.choice([0.1, 0.3, 0.7, 1.3, -2.9]) * rnd.randint(1, 9) for _ in range(400)] + [0.0, 2.5]
    scored = spark.createDataFrame([(v, 0.0) for v in values], "actual double, predicted double")
    got = [(r["bin"], r["rows"]) for r in dg.residual_histogram(spark, scored).collect()]
    lo, hi = min(values), max(values)
    width = (hi - lo) / 50
    want = []
    for b in range(1, 51):
        lower, upper = lo + (b - 1) * width, lo + b * width
        want.append((b, sum(1 for v in values if lower <= v < upper or (b == 50 and v == hi))))
    assert got == want


def test_saving_feature_state_starts_no_python_worker(spark, tmp_path, monkeypatch):
    state = fe.FeatureState("2024-01-01 00:00:00", 1.5, -0.25, {"New Year's Day": 0}, {"temperature_2m": 11.0})
    monkeypatch.setattr(type(spark), "createDataFrame", Mock(side_effect=AssertionError("rows come from Python")))
    save_model(spark, Mock(), state, str(tmp_path))
    lines = spark.read.text(f"{tmp_path}/feature_state").collect()
    assert [fe.FeatureState.from_json(r["value"]) for r in lines] == [state]
