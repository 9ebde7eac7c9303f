"""Operators of the wider pair pipeline: projections, pivots, features and reshaping."""
from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wxcast.operators import packed_interpolation
from wxcast.operators.features import (
    error_columns,
    feature_assemble,
    fit_zscore,
    normalize,
    one_hot_stations,
    run_label,
    run_time_from_label,
    run_time_from_parts,
)
from wxcast.operators.pairing import forecast_columns, forecast_project, observation_project, synoptic_filter
from wxcast.operators.tables import ColumnRule, apply_rules, date_split, metrics_unpivot, tagged_union
from wxcast.plans import grids
from wxcast.sources.grid import MESSAGES_SCHEMA
from wxcast.sources.metar import network_stations
from wxcast.sources.pairs import FORECAST_FIELDS, PAIRS_SCHEMA
from wxcast.sources.tables import broadcast_parts, read_table

T = dt.datetime


def test_pair_table_agrees_with_build_pairs(spark):
    root = os.path.join(data_root(), "sf0.01")
    wide = grids.pair_table(spark, root)
    assert wide.schema == PAIRS_SCHEMA
    narrow = {(r.station, r.forecast_time, r.step_id): (r.obs_valid, round(r.obs_2t, 9), round(r.gdps_2t, 9))
              for r in grids.build_pairs(spark, root).collect()}
    got = {(r.station, r.forecast_time, r.step_id): (r.obs_valid, round(r.obs_2t, 9), round(r.gdps_2t, 9))
           for r in wide.collect()}
    assert got == narrow
    assert wide.where(F.col("gdps_prmsl").isNotNull() & (F.col("gdps_prmsl") > 2000)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_choosing_messages_inside_the_pivot_equals_resolving_them_first(spark, folder):
    root = os.path.join(data_root(), folder)
    messages, stations = grids.messages_table(spark, root), read_table(spark, root, "stations")
    first = forecast_project(grids.fields_at_stations(messages, stations, keep_outside=True))
    inside = forecast_project(grids.field_candidates(messages, stations), prefer=grids.CANDIDATE_ORDER)
    assert first.schema == inside.schema
    assert sorted(first.collect()) == sorted(inside.collect())


def test_packed_fields_equal_one_row_per_message_and_station(spark, monkeypatch):
    monkeypatch.setattr(packed_interpolation, "STATIONS_TOGETHER", 2)
    run, south, north = T(2020, 1, 1), (10.0, 20.0, 1.0, 1.0, 3, 3), (11.0, 20.0, 0.5, 1.0, 4, 3)
    ramp = [280.0 + k * k for k in range(12)]
    holes = [float("nan"), None, *ramp[2:9]]
    m = spark.createDataFrame([
        ("a", 1, run, 0, "2t", "heightAboveGround", 2, "K", south, ramp[:9]),
        ("b", 1, run, 0, "2t", "heightAboveGround", 2, "K", south, ramp[3:]),
        ("a", 2, run, 0, "2d", "heightAboveGround", 2, "K", south, holes),
        ("b", 9, run, 0, "2t", "heightAboveGround", 2, "K", north, ramp),
        ("b", 8, run, 0, "2r", "heightAboveGround", 2, "%", north, ramp),
        ("b", 7, run, 1, "2r", "heightAboveGround", 2, "%", north, None),
    ], MESSAGES_SCHEMA)
    places = spark.createDataFrame(
        [("both", 11.3, 21.6), ("edge", 12.0, 22.0), ("south", 10.2, 20.1), ("north", 12.4, 21.0), ("off", 40.0, 21.0),
         ("nowhere", None, 1.0), ("silent", 11.0, 21.0)],
        "station string, latitude double, longitude double",
    )
    times = F.array(F.lit(run), F.lit(run + dt.timedelta(hours=3)))
    heard = places.where("station <> 'silent'").select("station", F.explode(times).alias("valid"))
    got = packed_interpolation.fields_at_reports(grids.labelled(m), places, heard, FORECAST_FIELDS)
    got = got.select("station", *forecast_columns())
    want = forecast_project(grids.field_candidates(m, places), prefer=grids.CANDIDATE_ORDER).where("station <> 'silent'")
    assert got.schema == want.schema and want.count() == 12
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_the_grid_of_least_origin_serves_where_grids_overlap(spark, tmp_path):
    messages = [
        ("a", 1, T(2020, 1, 1), 0, "2t", "heightAboveGround", 2, "K", (10.0, 20.0, 1.0, 1.0, 3, 3), [280.0] * 9),
        ("b", 9, T(2020, 1, 1), 0, "2t", "heightAboveGround", 2, "K", (11.0, 20.0, 1.0, 1.0, 3, 3), [290.0] * 9),
    ]
    m = spark.createDataFrame(messages, MESSAGES_SCHEMA)
    places = spark.createDataFrame([("both", 11.5, 21.0), ("north", 12.5, 21.0), ("off", 40.0, 21.0)],
                                   "station string, latitude double, longitude double")
    for outside in (False, True):
        want = {"both": 280.0, "north": 290.0} | ({"off": None} if outside else {})
        for got in (grids.t2m_at_stations(m, places, outside), grids.fields_at_stations(m, places, outside)):
            rows = got.collect()
            assert len(rows) == len(want) and {r.station: r.value for r in rows} == want
    m.write.parquet(str(tmp_path / "grid_messages.parquet"))
    places.write.parquet(str(tmp_path / "stations.parquet"))
    rows = grids.distance_weighted_interp(spark, str(tmp_path)).collect()
    assert sorted((r.station, r.value) for r in rows) == [("both", pytest.approx(280.0)), ("north", pytest.approx(290.0))]


def test_stencils_in_several_parts(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("station"))
    parts = broadcast_parts(rows, ["station"], max_rows=100)
    assert len(parts) == 10 and sum(p.count() for p in parts) == 1000


def test_synoptic_filter_worked_example(spark):
    times = [T(2020, 1, 1, 2, 39), T(2020, 1, 1, 2, 40), T(2020, 1, 1, 3, 20), T(2020, 1, 1, 3, 21), T(2020, 1, 1, 4, 0)]
    df = spark.createDataFrame([("S", t, 50.0) for t in times], "station string, valid timestamp, tmpf double")
    got = [r.valid for r in synoptic_filter(df, "2019-12-31", "2020-01-02", tolerance_min=20).orderBy("valid").collect()]
    assert got == [T(2020, 1, 1, 2, 40), T(2020, 1, 1, 3, 20)]


def test_observation_projection_units(spark):
    df = spark.createDataFrame([("S", T(2020, 1, 1), 1.0, 2.0, 3.0, 212.0, 32.0, 1.94384, 1000.0, 90.0, 50.0, 0.1)],
                               "station string, valid timestamp, lat double, lon double, elevation double, tmpf double, "
                               "dwpf double, sknt double, mslp double, drct double, relh double, p01i double")
    r = observation_project(df).first()
    assert (round(r.obs_2t, 9), round(r.obs_2d, 9), round(r.obs_10si, 9), r.obs_prmsl) == (100.0, 0.0, 1.0, 1000.0)


def test_run_labels_round_trip(spark):
    r = spark.range(1).select(
        run_time_from_parts(F.lit(20201126), F.lit(0)).alias("a"),
        run_time_from_parts(F.lit(20201126), F.lit(1200)).alias("b"),
    ).select("a", "b", run_label(F.col("b")).alias("lb"), run_time_from_label(F.lit("2020112612")).alias("c")).first()
    assert (r.a, r.b, r.lb, r.c) == (T(2020, 11, 26), T(2020, 11, 26, 12), "2020112612", T(2020, 11, 26, 12))


def test_normalize_and_features(spark):
    df = spark.createDataFrame([(10.0, 50.0, 180.0, 100.0, 45.0, -90.0, T(2020, 1, 1), 1.0, 2.0)],
                               "gdps_2t double, obs_2r double, gdps_10wdir double, elevation double, latitude double, "
                               "longitude double, forecast_time timestamp, obs_2t double, gdps_prate double")
    n = normalize(df, {"gdps_2t": (5.0, 2.5)}).first()
    assert (n.gdps_2t, n.obs_2r, n.gdps_10wdir, n.latitude, n.longitude) == (2.0, 0.5, 0.5, 0.5, -0.5)
    assert n.gdps_prate == pytest.approx(2 ** (1 / 3))
    f = feature_assemble(df, features=["gdps_2t"]).first().features
    assert f[0] == 10.0 and f[-1] == 1.0 and f[-2] == pytest.approx(1 / 366)
    e = error_columns(df, {"2t": F.col("gdps_2t") - F.col("obs_2t")}).first()
    assert (e.error_2t, e.squared_error_2t, e.abs_error_2t) == (9.0, 81.0, 9.0)
    assert fit_zscore(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"]) == {"x": (2.0, pytest.approx(2 ** 0.5))}


def test_reshaping_helpers(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, v double")
    b = spark.createDataFrame([(1,)], "k int")
    u = tagged_union({"a": a, "b": b}).orderBy("origin").collect()
    assert [(r.k, r.v, r.origin) for r in u] == [(1, 2.0, "a"), (1, None, "b")]
    m = metrics_unpivot(spark.createDataFrame([(0, 1.0, 2.0)], "step_id int, mae double, rmse double"), ["step_id"], ["mae", "rmse"])
    assert sorted((r.variable, r.value) for r in m.collect()) == [("mae", 1.0), ("rmse", 2.0)]
    s = date_split(spark.createDataFrame([(T(2020, 1, 1),), (T(2020, 8, 1),), (T(2022, 1, 1),)], "forecast_time timestamp"),
                   {"train": ("2019-01-01", "2020-07-01"), "test": ("2020-07-01", "2021-12-01")})
    assert [r.split for r in s.orderBy("forecast_time").collect()] == ["train", "test"]
    rules = [ColumnRule("tmpf", "t_c", lambda c: (c - 32) * 5 / 9, required=True), ColumnRule("gone", "g")]
    out = apply_rules(spark.createDataFrame([(212.0,), (None,)], "tmpf double"), rules).collect()
    assert [(r.t_c, r.g) for r in out] == [(100.0, None)]


def test_network_station_lists(spark):
    # A made-up network listing for the test.
    body = '{"features": [{"properties": {"sid": "CYUL"}}, {"properties": {"sid": "0E0"}}, {"properties": {}}]}'
    got = sorted(r.station for r in network_stations(spark.createDataFrame([(body,)], "body string")).collect())
    assert got == ["0E0", "CYUL"]


def test_one_hot_stations(spark):
    df = spark.createDataFrame([(0,), (2,), (-1,)], "station_idx int")
    got = [r.station_onehot.toArray().tolist() for r in one_hot_stations(df, 3).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_station_lists_keep_codes_as_text(spark, tmp_path):
    from wxcast.sources.stations import read_station_csv, read_station_list

    # Made-up station rows for the test.
    (tmp_path / "s.csv").write_text("station,latitude,longitude,elevation\n0E0,45.5,-73.6,36.0\nCYUL,45.47,-73.74,-44.0\n")
    (tmp_path / "s.txt").write_text(" 0E0 \n\nCYUL\n")
    csv = read_station_csv(spark, str(tmp_path / "s.csv")).orderBy("station").collect()
    assert [(r.station, r.elevation) for r in csv] == [("0E0", 36.0), ("CYUL", -44.0)]
    assert sorted(r.station for r in read_station_list(spark, str(tmp_path / "s.txt")).collect()) == ["0E0", "CYUL"]
