"""Worked examples and properties of the operators, on small tables built here."""
from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from wxcast.functions.scores import angular_error, gaussian_crps, score_aggs
from wxcast.functions.timekeys import forecast_id, model_version
from wxcast.operators.asof import bracketing_reports, nearest_within
from wxcast.operators.folds import calendar_fold_parts
from wxcast.operators.pairs import unordered_pairs
from wxcast.operators.ranking import exact_quantiles, with_positions
from wxcast.operators.seasonal import circular_sums, lead_neighbours
from wxcast.plans.training import history_window
from wxcast.sources.grid import MESSAGES_SCHEMA, label
from wxcast.sources.metar import clean_reports
from wxcast.streaming.notifications import parse_announcements, topic_regex

T = dt.datetime


def test_forecast_id_and_model_version(spark):
    df = spark.createDataFrame(
        [(T(2020, 1, 1, 0),), (T(2020, 1, 1, 12),), (T(2020, 12, 30, 12),), (T(2020, 12, 31, 12),), (T(2020, 12, 31, 6),)],
        "t timestamp",
    )
    assert [r[0] for r in df.select(forecast_id(F.col("t"))).collect()] == [0, 1, 729, 729, None]
    mv = spark.createDataFrame([(T(2019, 7, 2, 12),), (T(2019, 7, 3),), (T(2021, 12, 1),)], "t timestamp")
    assert [r[0] for r in mv.select(model_version(F.col("t"))).collect()] == [0, 1, 2]


def test_angular_error_and_scores(spark):
    assert spark.range(1).select(angular_error(F.lit(10.0), F.lit(350.0))).first()[0] == pytest.approx(0.349066, abs=1e-6)
    r = spark.createDataFrame([(3.0,), (-4.0,)], "e double").agg(*score_aggs(F.col("e"))).first()
    assert (r["bias"], r["mae"], round(r["rmse"], 6)) == (-0.5, 3.5, 3.535534)


def test_gaussian_crps_at_the_observation(spark):
    v = spark.range(1).select(gaussian_crps(F.lit(5.0), F.lit(1.0), F.lit(5.0))).first()[0]
    assert v == pytest.approx(0.233695, abs=1e-6)


def test_first_loaded_report_after_dropping_missing_temperature(spark):
    rows = [
        ("S1", T(2020, 10, 1, 3), None, T(2020, 10, 2), 1, 2),
        ("S1", T(2020, 10, 1, 3), 50.0, T(2020, 10, 3), 2, 2),
        ("S1", T(2020, 10, 1, 3), 51.0, T(2020, 10, 4), 3, 2),
        ("S1", T(2020, 10, 1, 3), 50.0, T(2020, 10, 3), 2, 2),  # an exact repeat
    ]
    df = spark.createDataFrame(rows, "station string, valid timestamp, tmpf double, fetched_at timestamp, fetch_id long, line_no int")
    out = clean_reports(df, payload=["tmpf"]).collect()
    assert [(r.tmpf, r.fetch_id) for r in out] == [(50.0, 2)]


@pytest.mark.parametrize(
    "reports, expected",
    [
        ([T(2020, 1, 1, 2, 50), T(2020, 1, 1, 3, 5)], T(2020, 1, 1, 3, 5)),
        ([T(2020, 1, 1, 2, 50), T(2020, 1, 1, 3, 10)], T(2020, 1, 1, 2, 50)),
        ([T(2020, 1, 1, 3, 21)], None),
        ([T(2020, 1, 1, 3, 20)], T(2020, 1, 1, 3, 20)),
    ],
)
def test_nearest_report_within_tolerance(spark, reports, expected):
    targets = spark.createDataFrame([("S", T(2020, 1, 1, 3))], "station string, valid timestamp")
    reps = spark.createDataFrame([("S", t) for t in reports], "station string, obs_valid timestamp")
    out = nearest_within(targets, reps, 1200).collect()
    assert (out[0].obs_valid if out else None) == expected


def test_nearest_report_matches_brute_force(spark):
    rnd = random.Random(3)
    base = T(2020, 1, 1)
    reps = [("S%d" % (i % 3), base + dt.timedelta(minutes=rnd.randrange(0, 3000))) for i in range(300)]
    tgts = [("S%d" % (i % 3), base + dt.timedelta(hours=3 * i)) for i in range(16)]
    got = {(r.station, r.valid): r.obs_valid for r in nearest_within(
        spark.createDataFrame(tgts, "station string, valid timestamp"),
        spark.createDataFrame(reps, "station string, obs_valid timestamp"), 1200).collect()}
    for s, v in tgts:
        cands = sorted((abs((o - v).total_seconds()), o) for s2, o in reps if s2 == s and abs((o - v).total_seconds()) <= 1200)
        assert got.get((s, v)) == (cands[0][1] if cands else None)


def test_bracketing_reports_match_brute_force(spark):
    rnd = random.Random(5)
    start, end = T(2020, 10, 1, 3), T(2020, 10, 4)
    reps = [("S", T(2020, 9, 30) + dt.timedelta(minutes=rnd.randrange(0, 6000))) for _ in range(40)]
    df = spark.createDataFrame(reps, "station string, valid timestamp")
    got = {r.time: (r.prev.t if r.prev else None, r.next.t if r.next else None)
           for r in bracketing_reports(df, df, start, end).collect()}
    times = [start + dt.timedelta(hours=3 * k) for k in range(23)]
    assert sorted(got) == times
    for t in times:
        before = max((v for _, v in reps if v <= t), default=None)
        after = min((v for _, v in reps if v >= t), default=None)
        assert got[t] == (before, after)


def _message(spark, values, ny, nx, lat0=0.0, lon0=0.0, d=1.0):
    row = ("p", 1, T(2020, 1, 1), 0, "2t", "heightAboveGround", 2, "K",
           Row(lat0=lat0, lon0=lon0, dlat=d, dlon=d, ny=ny, nx=nx), [float(v) for v in values])
    return spark.createDataFrame([row], MESSAGES_SCHEMA)


def test_circular_window_wraps_round_the_axis(spark):
    cells = spark.createDataFrame([(1, i, float(i + 1)) for i in range(4)], "s int, f int, v double")
    out = circular_sums(cells, cells, ["s"], "f", {"v": F.col("v")}, 1, -1, 1, period=4)
    got = {r.f: r.v / r.n_cells for r in out.collect()}
    assert [round(got[i], 9) for i in range(4)] == [round(7 / 3, 9), 2.0, 3.0, round(8 / 3, 9)]


def test_lead_neighbours_replace_outside_leads(spark):
    r = spark.range(1).select(
        lead_neighbours(F.lit(2), [-8, 0, 8], 81, "own").alias("own"),
        lead_neighbours(F.lit(0), [-1, 0, 1], 81, "clamp").alias("clamp"),
    ).first()
    assert r.own == [2, 2, 10] and r.clamp == [0, 0, 1]


def test_positions_are_a_dense_total_order(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = with_positions(df, ["k"]).select("k", "position").collect()
    assert sorted((r.position, r.k) for r in got) == [(i, i) for i in range(5000)]


def test_fixed_batches_cut_in_order(spark):
    df = spark.range(7).select(F.col("id").alias("k"))
    got = with_positions(df, ["k"]).select("k", F.floor(F.col("position") / 5).alias("b")).collect()
    assert sorted((r.k, r.b) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (6, 1)]


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(11)
    data = [("g%d" % (i % 3), rnd.gauss(0, 3)) for i in range(999)] + [("one", 4.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.q1, r.m) for r in exact_quantiles(df, "v", {"q1": 0.25, "m": 0.5}, ["g"]).collect()}
    for g in {g for g, _ in data}:
        vals = sorted(v for gg, v in data if gg == g)
        def q(p):
            pos = p * (len(vals) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(q(0.25)) and got[g][2] == pytest.approx(q(0.5))


def test_unordered_pairs_are_complete_and_unique(spark):
    df = spark.createDataFrame([(f"K{i:03d}", i) for i in range(23)], "k string, v int")
    for blocks in (1, 4):
        got = sorted((r.k_a, r.k_b) for r in unordered_pairs(df, "k", blocks).collect())
        keys = [f"K{i:03d}" for i in range(23)]
        assert got == [(a, b) for a in keys for b in keys if a < b]


def test_calendar_folds_worked_example():
    parts = calendar_fold_parts(T(2020, 12, 1), T(2021, 11, 30))
    assert len(parts) == 24
    assert (parts[0].start, parts[0].end) == (T(2020, 9, 1), T(2020, 11, 30))
    assert (parts[1].start, parts[1].end) == (T(2020, 12, 1), T(2020, 12, 31))


def test_message_labels(spark):
    df = spark.createDataFrame(
        [("t", "isobaricInhPa", 850), ("t", "isobaricInhPa", 700), ("2t", "heightAboveGround", 2), ("gh", "isobaricInhPa", 600)],
        "s string, lt string, l int",
    )
    assert [r[0] for r in df.select(label(F.col("s"), F.col("lt"), F.col("l"))).collect()] == ["t_850", None, "2t", None]


def test_topic_patterns():
    import re

    rx = re.compile(topic_regex("v02.post.model_gem_global.25km.grib2.lat_lon.#"))
    assert rx.match("v02.post.model_gem_global.25km.grib2.lat_lon.00.075")
    assert rx.match("v02.post.model_gem_global.25km.grib2.lat_lon")
    assert not rx.match("v02.post.observations.swob-ml.20201001.S1L")
    star = re.compile(topic_regex("a.*.c"))
    assert star.match("a.b.c") and not star.match("a.c") and not star.match("a.b.d.c")


def test_announcement_parsing(spark):
    # Made-up announcements for the test: one good, one with a doubled space.
    rows = [
        (T(2020, 11, 26), "k", "20201126034111.267 https://host /a/CMC_glb_TMP_TGL_2_latlon.15x.15_2020112600_P012.grib2"),
        (T(2020, 11, 26), "k", "20201126034111  https://host /a/x.grib2"),
    ]
    df = spark.createDataFrame(rows, "received_at timestamp, routing_key string, value string")
    out = parse_announcements(df).collect()
    assert out[0].run_label == "2020112600" and not out[0].malformed
    assert out[0].target == "2020112600/CMC_glb_TMP_TGL_2_latlon.15x.15_2020112600_P012.grib2"
    assert out[1].malformed


def test_stations_outside_the_grid_keep_a_null_forecast(spark):
    from wxcast.plans.grids import t2m_at_stations

    msg = _message(spark, [273.15, 283.15, 293.15, 303.15], 2, 2)
    st = spark.createDataFrame([("IN", 0.25, 0.5), ("OUT", 1.5, 0.5)], "station string, latitude double, longitude double")
    inside = {r.station: r.value for r in t2m_at_stations(msg, st).collect()}
    both = {r.station: r.value for r in t2m_at_stations(msg, st, keep_outside=True).collect()}
    assert inside == {"IN": pytest.approx(283.15)}
    assert both == {"IN": pytest.approx(283.15), "OUT": None}


def test_history_has_gaps_late_reports_and_repeated_rows(spark, tmp_path):
    run = dt.datetime(2020, 3, 31)
    rows = [("A", run - dt.timedelta(days=d), 1, run - dt.timedelta(days=d, hours=-3), 1.0, 1.0 + d) for d in (0, 1, 2, 30, 31)]
    rows.append(rows[2])
    rows.append(("A", run - dt.timedelta(days=5), 1, run, 1.0, 9.0))  # its report is not known before the run
    rows.append(("A", run - dt.timedelta(days=6), 1, run - dt.timedelta(days=6), 1.0, None))
    rows.append(("A", run - dt.timedelta(hours=12), 1, run - dt.timedelta(hours=9), 1.0, 7.0))  # another time of day
    schema = "station string, forecast_time timestamp, step_id int, obs_valid timestamp, obs_2t double, gdps_2t double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pairs.parquet"))
    got = {r.forecast_time: r.history for r in history_window(spark, str(tmp_path)).collect()}
    want = [None] * 30
    want[29], want[28], want[0] = 1.0, 2.0, 30.0
    assert got[run] == want
    assert got[run - dt.timedelta(days=31)] == [None] * 30
    assert got[run - dt.timedelta(days=30)] == [None] * 29 + [31.0]
