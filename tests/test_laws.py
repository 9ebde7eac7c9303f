"""Jobs whose result is a law, a sample or a model: checked against brute force or stated bounds."""
from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wxcast.plans import models, reports, stations, streams, training, verification
from wxcast.streaming.notifications import GLOBAL_GRIB_TOPIC, topic_regex


def root(folder="sf0.01"):
    return os.path.join(data_root(), folder)


def pairs_pd(folder="sf0.01"):
    return pd.read_parquet(os.path.join(root(folder), "pairs.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaussian_crps_matches_closed_form(spark, folder):
    p = pairs_pd(folder).dropna(subset=["obs_2t", "gdps_2t"])
    got = {r.step_id: (r.n, r.crps) for r in verification.gaussian_crps(spark, root(folder)).collect()}
    for step, g in p.groupby("step_id"):
        vals = []
        for mu, y in zip(g.gdps_2t, g.obs_2t):
            z = (mu - y) / 2.0
            cdf = 0.5 * (1 + math.erf(z / math.sqrt(2)))
            pdf = math.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
            vals.append(2.0 * (z * (2 * cdf - 1) + 2 * pdf - 1 / math.sqrt(math.pi)))
        assert got[step][0] == len(vals)
        assert got[step][1] == pytest.approx(sum(vals) / len(vals), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_are_within_rank_tolerance(spark, folder):
    p = pairs_pd(folder).dropna(subset=["obs_2t", "gdps_2t"])
    p["a"] = (p.gdps_2t - p.obs_2t).abs()
    got = {r.step_id: r for r in verification.error_quantiles_approx(spark, root(folder)).collect()}
    for step, g in p.groupby("step_id"):
        vals = sorted(g.a)
        n = len(vals)
        for q, v in ((0.5, got[step].p50), (0.9, got[step].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_row_sample_is_repeatable_and_keeps_repeats_together(spark):
    r = pd.read_parquet(os.path.join(root(), "metar_reports.parquet"))
    a = reports.row_sample(spark, root()).collect()
    b = reports.row_sample(spark, root()).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = len(r)
    assert abs(len(a) - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 5
    kept = {(x.fetch_id, x.line_no) for x in a}
    copies = r.groupby(["fetch_id", "line_no"]).size()
    for key in kept:
        assert sum(1 for x in a if (x.fetch_id, x.line_no) == key) == copies[key]


def test_shuffle_is_a_seeded_permutation(spark):
    a = {(r.station, r.forecast_time, r.step_id): r.position for r in training.shuffle_examples(spark, root()).collect()}
    b = {(r.station, r.forecast_time, r.step_id): r.position for r in training.shuffle_examples(spark, root()).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    in_key_order = [a[k] for k in sorted(a)]
    assert in_key_order != sorted(in_key_order)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_farthest_point_sample_matches_greedy_brute_force(spark, folder):
    st = pd.read_parquet(os.path.join(root(folder), "stations.parquet")).sort_values("station")

    def ang(a, b):
        la, lb = math.radians(a.latitude), math.radians(b.latitude)
        c = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(math.radians(a.longitude) - math.radians(b.longitude))
        return math.acos(max(-1.0, min(1.0, c)))

    rows = list(st.itertuples())
    chosen = [min(rows, key=lambda r: r.station.encode())]
    while len(chosen) < min(200, len(rows)):
        rest = [r for r in rows if r.station not in {c.station for c in chosen}]
        best = max(rest, key=lambda r: (min(ang(r, c) for c in chosen), [-b for b in r.station.encode()]))
        chosen.append(best)
    got = {r.station: r.pick_order for r in stations.farthest_point_sample(spark, root(folder)).collect()}
    assert got == {c.station: i for i, c in enumerate(chosen)}


def test_farthest_points_need_few_jobs(spark, monkeypatch):
    # Invented stations, some at the same place.
    rng = np.random.default_rng(9)
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, 3000))), rng.uniform(-180, 180, 3000)
    lat[10:20], lon[10:20] = lat[0], lon[0]
    df = spark.createDataFrame([(f"S{i:04}", float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))], "station string, latitude double, longitude double")
    jobs, fetch = [], stations.farthest_stations
    monkeypatch.setattr(stations, "farthest_stations", lambda *a: jobs.append(1) or fetch(*a))
    picked = [int(r["station"][1:]) for r in stations.choose_farthest(df.cache(), 200, fetched=500)]
    a, b = np.radians(lat), np.radians(lon)
    nearest, want = np.full(3000, np.inf), [0]
    while len(want) < 200:
        i = want[-1]
        angle = np.arccos(np.clip(np.sin(a) * np.sin(a[i]) + np.cos(a) * np.cos(a[i]) * np.cos(b - b[i]), -1, 1))
        nearest = np.minimum(nearest, angle)
        nearest[i] = -1
        want.append(int(nearest.argmax()))
    assert picked == want and len(jobs) <= 20


def _parse_body(body):
    lines = body.split("\n")
    header = lines[0].split(",")
    numeric = {"lon", "lat", "elevation", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti", "mslp", "vsby", "gust",
               "skyl1", "skyl2", "skyl3", "skyl4", "ice_accretion_1hr", "ice_accretion_3hr", "ice_accretion_6hr",
               "peak_wind_gust", "peak_wind_drct", "feel"}
    for i, line in enumerate(lines[1:], start=2):
        if line == "":
            continue
        fields = line.split(",")
        if len(fields) != len(header):
            continue
        rec, bad = dict(zip(header, fields)), False
        for k, v in rec.items():
            if v in ("M", ""):
                rec[k] = None
            elif k == "p01i" and v == "T":
                rec[k] = 0.0001
            elif k in numeric:
                try:
                    rec[k] = float(v)
                except ValueError:
                    bad = True
            elif k in ("valid", "peak_wind_time"):
                try:
                    rec[k] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M")
                except ValueError:
                    bad = True
        if not bad:
            yield i, rec


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metar_ingest_matches_a_plain_parser(spark, folder):
    f = pd.read_parquet(os.path.join(root(folder), "metar_fetches.parquet"))
    stored = pd.read_parquet(os.path.join(root(folder), "metar_reports.parquet"))
    have = {(s, v.to_pydatetime().replace(tzinfo=None)) for s, v in zip(stored.station, stored.valid)}
    best = {}
    for row in f[f.http_status == 200].itertuples():
        for line_no, rec in _parse_body(row.body):
            if rec.get("tmpf") is None:
                continue
            key = (rec["station"], rec["valid"])
            order = (row.fetched_at, row.fetch_id, line_no)
            if key not in best or order < best[key][0]:
                best[key] = (order, rec["tmpf"], row.fetch_id)
    want = sorted((k[0], k[1], round(v[1], 6), v[2]) for k, v in best.items() if k not in have)
    got = sorted((r.station, r.valid, round(r.tmpf, 6), r.fetch_id) for r in reports.metar_ingest(spark, root(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notification_landing_matches_a_plain_pass(spark, folder):
    n = pd.read_parquet(os.path.join(root(folder), "notifications.parquet"))
    rx = re.compile(topic_regex(GLOBAL_GRIB_TOPIC))
    best = defaultdict(lambda: None)
    for row in n.itertuples():
        if not rx.match(row.routing_key):
            continue
        parts = row.value.split(" ")
        if len(parts) != 3 or not re.match(r"^[0-9]{14}", parts[0]):
            continue
        try:
            t = dt.datetime.strptime(parts[0][:14], "%Y%m%d%H%M%S")
        except ValueError:
            continue
        base = parts[2].rsplit("/", 1)[-1]
        tokens = base.rsplit(".", 1)[0].split("_")
        if len(tokens) < 7 or tokens[6] == "":
            continue
        url = parts[1] + parts[2]
        cur = best[url]
        if cur is None or t < cur[0]:
            best[url] = (t, f"{tokens[6]}/{base}", tokens[6])
    got = {r.url: (r.announced_at, r.target, r.run_label) for r in streams.notification_landing(spark, root(folder)).collect()}
    assert got == dict(best)


@pytest.mark.parametrize("name", ["boosted_trees", "random_forest", "per_station_model"])
def test_error_models_do_not_degrade_the_forecast(spark, name):
    out = getattr(models, name)(spark, root())
    p = spark.read.parquet(os.path.join(root(), "pairs.parquet"))
    r = out.join(p, ["station", "forecast_time", "step_id"]).agg(
        F.sqrt(F.avg(F.pow(F.col("obs_2t") - (F.col("gdps_2t") - F.col("predicted_error")), 2))).alias("m"),
        F.sqrt(F.avg(F.pow(F.col("obs_2t") - F.col("gdps_2t"), 2))).alias("raw"),
    ).first()
    assert r["m"] <= 1.02 * r["raw"]
