"""Audits and derived keys of the archived pair table."""
from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.timekeys import forecast_id, model_version, valid_time
from wxcast.operators.ranking import with_positions
from wxcast.sources.pairs import in_range, load_pairs, scan_pairs
from wxcast.sources.tables import read_table

VALID_HOURS = [0, 3, 6, 9, 12, 15, 18, 21]


def time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Valid time, lead, run hour, seasonal forecast id and model version per pair row."""
    p = load_pairs(spark, root)
    return p.select(
        "station", "forecast_time", "step_id",
        valid_time(F.col("forecast_time"), F.col("step")).alias("valid"),
        F.floor(F.col("step") / 3600).cast("long").alias("lead_hours"),
        F.hour("forecast_time").alias("run_hour"),
        forecast_id(F.col("forecast_time")).alias("forecast_id"),
        model_version(F.col("forecast_time")).alias("model_version"),
    )


def standardize(spark: SparkSession, root: str, cols=("obs_2t", "gdps_2t")) -> DataFrame:
    """Z-scores with the data's own mean and population deviation (0 deviation gives NULL)."""
    p = load_pairs(spark, root)
    stats = p.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col("station"), F.col("forecast_time"), F.col("step_id")]
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0:
            out.append(F.lit(None).cast("double").alias(f"z_{c}"))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return p.select(*out)


def station_dictionary(stations: DataFrame) -> DataFrame:
    """Station code to dense id: rank of the code in byte order, from 0."""
    return with_positions(stations.select("station").distinct(), ["station"], "station_idx").withColumn(
        "station_idx", F.col("station_idx").cast("int")
    )


def station_encode(spark: SparkSession, root: str) -> DataFrame:
    """Dense id of each station of the pair table, -1 when not in the catalogue."""
    codes = load_pairs(spark, root).select("station").distinct()
    dictionary = station_dictionary(read_table(spark, root, "stations"))
    return codes.join(dictionary, "station", "left").select(
        "station", F.coalesce("station_idx", F.lit(-1)).cast("int").alias("station_idx")
    )


def min_support_filter(spark: SparkSession, root: str, n: int = 1400) -> DataFrame:
    """Pair rows of stations with more than ``n`` rows."""
    p = load_pairs(spark, root)
    supported = p.groupBy("station").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") > n)
    return p.join(supported.select("station"), "station", "left_semi").select("station", "forecast_time", "step_id")


def station_timespan(spark: SparkSession, root: str) -> DataFrame:
    p = load_pairs(spark, root)
    return p.groupBy("station").agg(
        F.min("forecast_time").alias("first_run"),
        F.max("forecast_time").alias("last_run"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("forecast_time").alias("n_runs"),
    )


def reporting_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median daily rows per station over days with rows (day of obs_valid)."""
    daily = load_pairs(spark, root).groupBy("station", F.to_date("obs_valid").alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # A station's daily counts are bounded by its number of days, not by data volume.
    return daily.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("rows").alias("mean_daily"),
        F.median("rows").cast("double").alias("median_daily"),
    )


def station_hour_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Station by valid-hour count matrix of the 3-hourly hours."""
    p = load_pairs(spark, root).withColumn("vh", F.hour(valid_time(F.col("forecast_time"), F.col("step"))))
    piv = p.where(F.col("vh").isin(VALID_HOURS)).groupBy("station").pivot("vh", VALID_HOURS).count()
    stations = p.select("station").distinct()
    out = stations.join(piv, "station", "left")
    return out.select(
        "station", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in VALID_HOURS]
    )


def run_spacing(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of gaps between a station's consecutive runs, in whole hours."""
    runs = load_pairs(spark, root).select("station", "forecast_time").distinct()
    # One window row per distinct run of a station: bounded by the archive's time span.
    w = Window.partitionBy("station").orderBy("forecast_time")
    gaps = runs.select(
        "station",
        F.floor((F.unix_seconds("forecast_time") - F.unix_seconds(F.lag("forecast_time").over(w))) / 3600)
        .cast("long")
        .alias("gap_hours"),
    ).where(F.col("gap_hours").isNotNull())
    return gaps.groupBy("station", "gap_hours").agg(F.count(F.lit(1)).alias("n"))


def pairs_scan(
    spark: SparkSession, root: str, begin: str = "2020-12-01", end: str = "2021-12-01", subset: str = "bootstrap"
) -> DataFrame:
    """Pair rows of a run range and station subset, without step 0 and incomplete rows."""
    return scan_pairs(
        load_pairs(spark, root),
        read_table(spark, root, "stations"),
        begin=begin,
        end=end,
        subset=subset,
        columns=["station", "forecast_time", "step_id", "obs_2t", "gdps_2t"],
    )


def expected_work(spark: SparkSession, first_day: date, last_day: date, n_steps: int = 81) -> DataFrame:
    """Work items (run, step) for 00 and 12 UTC runs of an inclusive day range."""
    start = first_day.isoformat() + " 00:00:00"
    stop = last_day.isoformat() + " 12:00:00"
    return spark.range(1).select(
        F.explode(F.sequence(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(stop)), F.expr("INTERVAL 12 HOURS"))).alias(
            "forecast_time"
        )
    ).select("forecast_time", F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))).alias("step_id"))


def pending_work(
    spark: SparkSession, root: str, first_day: date = date(2021, 1, 1), last_day: date = date(2021, 1, 31)
) -> DataFrame:
    """Run and step items of a day range with no pairs yet, for an incremental backfill."""
    done = (
        load_pairs(spark, root)
        .where(in_range("forecast_time", first_day.isoformat(), (last_day + timedelta(days=1)).isoformat()))
        .select("forecast_time", "step_id")
        .distinct()
    )
    return expected_work(spark, first_day, last_day).join(done, ["forecast_time", "step_id"], "left_anti")


def split_station_gap(
    spark: SparkSession,
    root: str,
    train=("2019-01-01", "2020-07-01"),
    test=("2020-12-01", "2021-12-01"),
) -> DataFrame:
    """Stations with training rows but no test rows."""
    p = load_pairs(spark, root)
    tr = p.where(in_range("forecast_time", *train)).select("station").distinct()
    te = p.where(in_range("forecast_time", *test)).select("station").distinct()
    return tr.join(te, "station", "left_anti")


# Reference SQL (DuckDB) of the jobs above, for tests.

STATION_TIMESPAN_SQL = """
SELECT station, min(forecast_time) AS first_run, max(forecast_time) AS last_run, count(*) AS n_rows,
       count(DISTINCT forecast_time) AS n_runs FROM pairs GROUP BY station
"""

MIN_SUPPORT_FILTER_SQL = """
SELECT station, forecast_time, step_id FROM pairs
WHERE station IN (SELECT station FROM pairs GROUP BY station HAVING count(*) > 1400)
"""

RUN_SPACING_SQL = """
WITH r AS (SELECT DISTINCT station, forecast_time FROM pairs),
g AS (SELECT station, CAST(floor((epoch(forecast_time) - epoch(lag(forecast_time) OVER (PARTITION BY station ORDER BY forecast_time))) / 3600) AS BIGINT) AS gap_hours FROM r)
SELECT station, gap_hours, count(*) AS n FROM g WHERE gap_hours IS NOT NULL GROUP BY ALL
"""

TIME_KEYS_SQL = """
SELECT station, forecast_time, step_id, forecast_time + to_seconds(step) AS valid, CAST(step // 3600 AS BIGINT) AS lead_hours,
       CAST(hour(forecast_time) AS INTEGER) AS run_hour,
       CAST(CASE WHEN hour(forecast_time) = 0 THEN 2 * (least(dayofyear(forecast_time), 365) - 1)
                 WHEN hour(forecast_time) = 12 THEN 2 * (least(dayofyear(forecast_time), 365) - 1) + 1 END AS INTEGER) AS forecast_id,
       CAST(CASE WHEN forecast_time < TIMESTAMPTZ '2019-07-03 00:00:00+00' THEN 0
                 WHEN forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00' THEN 1 ELSE 2 END AS INTEGER) AS model_version
FROM pairs
"""

STATION_ENCODE_SQL = """
WITH d AS (SELECT station, CAST(row_number() OVER (ORDER BY station) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT station FROM stations))
SELECT p.station, CAST(coalesce(d.idx, -1) AS INTEGER) AS station_idx FROM (SELECT DISTINCT station FROM pairs) p
LEFT JOIN d ON d.station = p.station
"""

PENDING_WORK_SQL = """
WITH runs AS (SELECT t AS forecast_time FROM range(TIMESTAMPTZ '2021-01-01 00:00:00+00', TIMESTAMPTZ '2021-02-01 00:00:00+00',
              INTERVAL 12 HOUR) x(t)),
items AS (SELECT forecast_time, CAST(s AS INTEGER) AS step_id FROM runs CROSS JOIN range(81) y(s))
SELECT * FROM items i WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.forecast_time = i.forecast_time AND p.step_id = i.step_id)
"""

STATION_HOUR_PIVOT_SQL = """
WITH v AS (SELECT station, hour(forecast_time + to_seconds(step)) AS h FROM pairs)
SELECT station, count_if(h = 0) AS h00, count_if(h = 3) AS h03, count_if(h = 6) AS h06, count_if(h = 9) AS h09,
       count_if(h = 12) AS h12, count_if(h = 15) AS h15, count_if(h = 18) AS h18, count_if(h = 21) AS h21
FROM v GROUP BY station
"""

STANDARDIZE_SQL = """
SELECT station, forecast_time, step_id,
       CASE WHEN (SELECT stddev_pop(obs_2t) FROM pairs) = 0 THEN NULL
            ELSE (obs_2t - (SELECT avg(obs_2t) FROM pairs)) / (SELECT stddev_pop(obs_2t) FROM pairs) END AS z_obs_2t,
       CASE WHEN (SELECT stddev_pop(gdps_2t) FROM pairs) = 0 THEN NULL
            ELSE (gdps_2t - (SELECT avg(gdps_2t) FROM pairs)) / (SELECT stddev_pop(gdps_2t) FROM pairs) END AS z_gdps_2t
FROM pairs
"""

REPORTING_PROFILE_SQL = """
WITH d AS (SELECT station, CAST(obs_valid AS DATE) AS day, count(*) AS c FROM pairs GROUP BY ALL)
SELECT station, count(*) AS n_days, avg(c) AS mean_daily, quantile_cont(c, 0.5) AS median_daily FROM d GROUP BY station
"""

SPLIT_STATION_GAP_SQL = """
SELECT DISTINCT station FROM pairs WHERE forecast_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00'
EXCEPT
SELECT station FROM pairs WHERE forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00'
  AND forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00'
"""

PAIRS_SCAN_SQL = """
SELECT p.station, p.forecast_time, p.step_id, p.obs_2t, p.gdps_2t FROM pairs p
WHERE p.forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00' AND p.forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00'
  AND p.step_id > 0 AND p.obs_2t IS NOT NULL AND p.gdps_2t IS NOT NULL
  AND p.station IN (SELECT station FROM stations WHERE subset = 'bootstrap')
"""
