"""Splits, positions, time zones and repeated ingestion on inputs that test data rarely hold."""
from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from wxcast.operators.ranking import with_positions
from wxcast.plans.training import fraction_bounds
from wxcast.sources.metar import network_names
from wxcast.sources.tables import append_new
from wxcast.streaming.notifications import parse_announcements


def test_split_bounds_for_every_row_count():
    for n in range(1, 101):
        assert fraction_bounds(n, 0.7, 0.1) == (7 * n // 10, 8 * n // 10)


def test_positions_with_further_columns(spark):
    rows = spark.range(3_000_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("k"), F.xxhash64("id", F.lit(1)).alias("other"), F.lit("x").alias("text")
    )
    got = with_positions(rows, ["k"]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (3_000_000, 0, 2_999_999)


def test_append_twice_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, reason string")
    for _ in range(2):
        append_new(rows, str(tmp_path / "rejects"))
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_short_file_names_are_not_malformed(spark):
    rows = [(dt.datetime(2020, 10, 1), "k", "20201001000000 http://host /a/short.grib2")]
    df = spark.createDataFrame(rows, "received_at timestamp, routing_key string, value string")
    row = parse_announcements(df).first()
    assert not row["malformed"] and row["url"] == "http://host/a/short.grib2"


def test_network_names():
    assert network_names([], ["QC"]) == ["CA_QC_ASOS"]
    assert network_names(["NY"]) == ["NY_ASOS", "AWOS"]


ZONE_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from wxcast.plans import correctors, grids, training
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate()
for job in (training.calendar_folds, training.expanding_folds, training.training_length_folds, training.history_densify,
            correctors.backtest_scores, grids.missing_runs):
    df = job(spark, sys.argv[1])
    text = [f"coalesce(cast(`{c}` as string), '-')" for c in df.columns]
    text = [f"coalesce(cast(round(`{c}`, 6) as string), '-')" if t == "double" else x for (c, t), x in zip(df.dtypes, text)]
    print("ROWS", job.__name__, df.selectExpr(f"xxhash64({', '.join(text)}) h").selectExpr(
        "count(*)", "sum(cast(h as decimal(38, 0)))").first())
"""


def test_results_do_not_depend_on_the_drivers_time_zone(sf0001):
    seen = []
    for zone in ("UTC", "America/Toronto"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
        out = subprocess.run([sys.executable, "-c", ZONE_SCRIPT, sf0001], env=env, capture_output=True, text=True, timeout=300)
        assert out.returncode == 0, out.stderr[-2000:]
        seen.append([line for line in out.stdout.splitlines() if line.startswith("ROWS")])
    assert len(seen[0]) == 6 and seen[0] == seen[1]
