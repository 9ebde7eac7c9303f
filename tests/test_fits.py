"""Fitted correctors against plain pandas/NumPy reimplementations of their definitions."""
from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from wxcast.plans import coefficients, models

DAY = 86400


def scored(folder):
    p = pd.read_parquet(os.path.join(data_root(), folder, "pairs.parquet"))
    p = p.dropna(subset=["obs_2t", "gdps_2t"]).copy()
    p["t"] = p.forecast_time.astype("int64") // 1_000_000
    p["ov"] = p.obs_valid.astype("int64") // 1_000_000
    p["error"] = p.gdps_2t - p.obs_2t
    return p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lagged_linear_matches_numpy(spark, folder):
    p = scored(folder)
    known = {(r.station, r.step_id, r.t): (r.error, r.ov) for r in p.itertuples()}

    def lags(row):
        nearest, found = max(1, -(-row.step_id * 3 // 24)), []
        for day in range(nearest, nearest + 7):
            error, reported = known.get((row.station, row.step_id, row.t - day * DAY), (0.0, 0))
            found.append(error if reported < row.t else 0.0)
        return found

    p["lags"] = [lags(row) for row in p.itertuples()]
    split = pd.Timestamp("2020-12-01", tz="UTC").value // 1_000_000_000
    coef = {}
    for key, g in p[p.t < split].groupby(["station", "step_id"]):
        if len(g) >= 8:
            x = np.column_stack([np.ones(len(g)), np.array(g.lags.tolist())])
            coef[key] = np.linalg.lstsq(x, -g.error.to_numpy(), rcond=None)[0]
    got = {(r.station, r.forecast_time, r.step_id): r.prediction for r in models.lagged_linear(spark, os.path.join(data_root(), folder)).collect()}
    assert len(got) == len(p[["station", "forecast_time", "step_id"]].drop_duplicates())
    for row in p.itertuples():
        c = coef.get((row.station, row.step_id), np.zeros(8))
        want = row.gdps_2t + c[0] + np.dot(c[1:], row.lags)
        assert got[row.station, row.forecast_time.to_pydatetime().replace(tzinfo=None), row.step_id] == pytest.approx(want, abs=1e-5)


def test_lagged_fit_recovers_planted_weights(spark):
    # Invented series whose errors follow earlier errors, with runs missing; at step 16 two days are never known.
    rng = np.random.default_rng(5)
    weights, rows = np.array([0.5, 0.0, -0.3, 0.0, 0.0, 0.2, 0.0]), []
    for station, step in [("A", 2), ("B", 16)]:
        errors = {}
        nearest = max(1, -(-step * 3 // 24))
        for day in range(400):
            if rng.random() < 0.1:
                continue
            past = [errors.get(day - nearest - lag, 0.0) for lag in range(7)]
            # A report exactly at the run time is not known yet.
            past = [0.0 if (nearest + lag) * 24 == step * 3 else e for lag, e in enumerate(past)]
            errors[day] = -(1.5 + np.dot(weights, past)) + rng.normal(0, 1e-3) + (rng.normal() if day < 20 else 0)
            run = pd.Timestamp("2020-01-01") + pd.Timedelta(days=day)
            valid = run + pd.Timedelta(hours=3 * step)
            rows.append((station, run.to_pydatetime(), step, valid.to_pydatetime(), float(10.0 - errors[day]), 10.0, float(errors[day])))
    df = spark.createDataFrame(rows, "station string, forecast_time timestamp, step_id int, obs_valid timestamp, obs_2t double, gdps_2t double, error double")
    lagged = models.with_lags(df, "error").where("forecast_time >= '2020-02-01'")
    found = {r.station: r.coef for r in models.fit_lagged(lagged).collect()}
    assert found["A"] == pytest.approx([1.5, *weights], abs=0.02)
    # The first lag of B is a gap throughout and gets no weight.
    assert found["B"][1] == pytest.approx(0, abs=1e-9) and found["B"][3] == pytest.approx(-0.3, abs=0.02)


def test_dependent_lags_share_the_weight(spark):
    rng = np.random.default_rng(6)
    rows = [("A", 1, float(20 + 0.8 * e), 20.0, [float(e), float(e), 0.0]) for e in rng.normal(0, 2, 50)]
    df = spark.createDataFrame(rows, "station string, step_id int, obs_2t double, gdps_2t double, lags array<double>")
    assert models.fit_lagged(df, 3).first().coef == pytest.approx([0, 0.4, 0.4, 0], abs=1e-8)


def test_seasonal_fit_matches_pooled_ridge(spark):
    folder = "sf0.01"
    p = scored(folder)
    st = pd.read_parquet(os.path.join(data_root(), folder, "stations.parquet"))[["station", "station_id"]]
    p = p[(p.forecast_time >= pd.Timestamp("2019-01-01", tz="UTC")) & (p.forecast_time < pd.Timestamp("2020-07-01", tz="UTC"))]
    p = p.merge(st, on="station")
    hour = p.forecast_time.dt.hour
    p = p[hour.isin([0, 12])].copy()
    p["f"] = 2 * (np.minimum(p.forecast_time.dt.dayofyear, 365) - 1) + (p.forecast_time.dt.hour == 12)
    p["xy"], p["xx"] = p.gdps_2t * p.obs_2t, p.gdps_2t ** 2
    stats = p.groupby(["station_id", "f", "step_id"]).agg(n=("obs_2t", "size"), sx=("gdps_2t", "sum"), sy=("obs_2t", "sum"),
                                                        sxx=("xx", "sum"), sxy=("xy", "sum"))
    table = stats.to_dict("index")
    want = {}
    for (s, f, k) in table:
        tot = np.zeros(5)
        for lead in [k - 8, k, k + 8]:
            lead = k if lead < 0 or lead > 80 else lead
            for i in range(61):
                cell = table.get((s, (f + 2 * (i - 30)) % 730, lead))
                if cell:
                    tot += [cell["n"], cell["sx"], cell["sy"], cell["sxx"], cell["sxy"]]
        n, sx, sy, sxx, sxy = tot
        a = np.array([[sxx + 1.0, sx], [sx, n + 1.0]])
        w, b = np.linalg.solve(a, [sxy + 1.0, sy])
        want[(s, f, k)] = (int(n), w, b)
    got = {(r.station_id, r.forecast_id, r.step_id): (r.n_pooled, r.weights[0], r.bias)
           for r in coefficients.seasonal_mos_fit(spark, os.path.join(data_root(), folder)).collect()}
    assert got.keys() == want.keys()
    for k, (n, w, b) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(w, rel=1e-7) and got[k][2] == pytest.approx(b, rel=1e-7, abs=1e-9)


def test_round_search_on_a_prefix_agrees_with_the_full_curve():
    # Made-up validation curves: noisy descents, plateaus and repeated values.
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(1, 120))
        drift = np.cumsum(rng.normal(-0.01, 0.05, n))
        curve = np.round(1.0 + drift, int(rng.integers(1, 4))).tolist()
        full = models.best_rounds(curve, patience=10)
        for m in range(1, n + 1):
            rounds, stopped = models._patience_search(curve[:m], 10)
            if stopped:
                assert rounds == full
        assert models._patience_search(curve, 10)[0] == full


def test_first_trees_equal_a_shorter_fit(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rng = np.random.default_rng(7)
    rows = [(float(a), float(b), float(a * b)) for a, b in rng.normal(0, 1, (400, 2))]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, label double"))
    long, short = (GBTRegressor(maxIter=n, maxDepth=3, seed=1).fit(df) for n in (6, 2))
    cut = models.first_trees(long, 2)
    assert cut.getNumTrees == 2
    assert cut.featureImportances.toArray() == pytest.approx(short.featureImportances.toArray())
    assert [r.prediction for r in cut.transform(df).collect()] == pytest.approx([r.prediction for r in short.transform(df).collect()])


def test_random_forest_without_training_runs_keeps_test_rows(spark, tmp_path):
    pairs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pairs.parquet"))
    late = pairs.where("forecast_time >= '2021-06-01'")
    late.write.parquet(str(tmp_path / "pairs.parquet"))
    found = models.random_forest(spark, str(tmp_path), split="2020-12-01")
    assert found.count() == late.dropna(subset=["obs_2t", *[c for c in pairs.columns if c.startswith("gdps_")]]).count() > 0
    assert found.agg({"predicted_error": "max"}).first()[0] == 0
