"""Properties from the workload's own checks: no leakage, smoothing and fitting invariants."""
from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wxcast.operators.linear import fit_cells
from wxcast.operators.normal_equations import normal_sums, solve_normal
from wxcast.plans import coefficients, correctors, documents
from wxcast.sources.tables import read_table


def copy_tables(spark, src, names, edit=None):
    d = tempfile.mkdtemp(prefix="run-")
    for n in names:
        df = read_table(spark, src, n)
        if edit and n in edit:
            df = edit[n](df)
        df.write.parquet(os.path.join(d, f"{n}.parquet"))
    return d


def test_reports_from_the_future_never_change_persistence(spark):
    src = os.path.join(data_root(), "sf0.01")
    base = {(r.station, r.forecast_time, r.step_id): r.prediction for r in correctors.persistence_debias(spark, src).collect()}
    # Push every report past the end of time: no history is visible any more.
    late = copy_tables(spark, src, ["pairs"], {"pairs": lambda df: df.withColumn("obs_valid", F.lit(dt.datetime(2100, 1, 1)))})
    p = read_table(spark, src, "pairs").where(F.col("gdps_2t").isNotNull())
    hidden = {(r.station, r.forecast_time, r.step_id): r.prediction for r in correctors.persistence_debias(spark, late).collect()}
    assert hidden == {(r.station, r.forecast_time, r.step_id): r.gdps_2t for r in p.collect()}
    assert base.keys() == hidden.keys() and base != hidden


def test_smoothing_keeps_constants(spark):
    src = os.path.join(data_root(), "sf0.01")
    const = copy_tables(spark, src, ["mos_coefficients"], {"mos_coefficients": lambda df: df.withColumn("bias", F.lit(0.5)).withColumn("weights", F.array(F.lit(0.9)))})
    for r in coefficients.circular_smooth(spark, const).collect():
        assert r.bias_smooth == pytest.approx(0.5)
    for r in coefficients.coefficient_smooth_2d(spark, const).collect():
        assert (r.weight_smooth, r.bias_smooth) == (pytest.approx(0.9), pytest.approx(0.5))


def test_fits_recover_planted_coefficients(spark):
    rnd = random.Random(1)
    rows = []
    for cell in range(4):
        for _ in range(200):
            x1, x2 = rnd.uniform(-20, 20), rnd.uniform(0, 10)
            rows.append((cell, x1, x2, 0.75 * x1 + 0.1 * cell + 2.0, 1.5 - 0.5 * x1 + 2.0 * x2))
    df = spark.createDataFrame(rows, "cell int, x1 double, x2 double, y double, z double").repartition(3)
    fit = {r.cell: (r.w, r.b) for r in fit_cells(df, ["cell"], "x1", "y").collect()}
    for cell, (w, b) in fit.items():
        assert w == pytest.approx(0.75) and b == pytest.approx(2.0 + 0.1 * cell)
    coef = solve_normal(normal_sums(df, ["cell"], [F.col("x1"), F.col("x2")], F.col("z")), ["cell"], 2, ridge=0.0).collect()
    for r in coef:
        assert r.coef == pytest.approx([1.5, -0.5, 2.0])


def test_untrained_cells_are_the_identity(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (1, 3.0, 4.0), (1, 3.0, 5.0)], "cell int, x double, y double")
    fit = {r.cell: (r.n, r.w, r.b) for r in fit_cells(df, ["cell"], "x", "y").collect()}
    assert fit == {0: (1, 1.0, 0.0), 1: (2, 1.0, 0.0)}


def test_swob_measurements_types(spark):
    out = documents.swob_measurements(spark, os.path.join(data_root(), "sf0.01"))
    assert dict(out.dtypes)["stn_pres"] == "double" and dict(out.dtypes)["pk_wnd_rmk"] == "string"
    assert out.where(F.col("stn_pres") <= 0).count() == 0
    assert out.where(F.col("path").contains("minute")).count() == 0


def test_persistence_worked_example(spark):
    # Made-up pair rows for the test: one station and lead over four daily runs.
    t = dt.datetime(2021, 1, 10)
    rows = [
        ("S", t - dt.timedelta(days=3), 0, 0, t - dt.timedelta(days=3), 12.0, 10.0),  # bias 2
        ("S", t - dt.timedelta(days=2), 0, 0, t - dt.timedelta(days=2), 14.0, 10.0),  # bias 4
        ("S", t - dt.timedelta(days=1), 0, 0, t - dt.timedelta(days=1), None, 10.0),  # missing forecast
        ("S", t, 0, 0, t, 10.0, 3.0),                                                  # the target
    ]
    d = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, "station string, forecast_time timestamp, step long, step_id int, obs_valid timestamp, "
                                "gdps_2t double, obs_2t double").write.parquet(os.path.join(d, "pairs.parquet"))
    got = {r.forecast_time: r.prediction for r in correctors.persistence_debias(spark, d, window=4).collect()}
    assert got[t] == pytest.approx(10.0 - (2.0 + 4.0) / 4)


@pytest.mark.parametrize("offsets", [(-8, 0, 8), (-1, 0, 1), (0,), (-30, 5)])
def test_served_leads_invert_own_neighbours(spark, offsets):
    from collections import Counter

    from wxcast.operators.seasonal import lead_neighbours, leads_served_own

    n = 81
    ks = spark.range(n).select(F.col("id").cast("int").alias("k"))
    forward = ks.select("k", F.explode(lead_neighbours(F.col("k"), list(offsets), n, "own")).alias("lead"))
    back = ks.select(F.col("k").alias("lead"), F.explode(leads_served_own(F.col("k"), list(offsets), n)).alias("k"))
    assert Counter(tuple(r) for r in forward.select("k", "lead").collect()) == Counter(
        tuple(r) for r in back.select("k", "lead").collect()
    )
