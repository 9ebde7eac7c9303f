"""What changes do to forecasts and their correctors: a new station, a new model version, the next run."""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.geo import central_angle
from wxcast.functions.timekeys import valid_time_from_step_id
from wxcast.functions.units import fahrenheit_to_celsius
from wxcast.operators.asof import nearest_within
from wxcast.plans.coefficients import STATION_FORECAST_SQL, station_forecast
from wxcast.plans.reports import reports_table
from wxcast.sources.metar import clean_reports
from wxcast.sources.pairs import load_pairs, scored_rows
from wxcast.sources.tables import read_table, utc

DAY = 86400

#: When the weather model was replaced.
MODEL_CHANGE = datetime(2019, 7, 3)


def _rms(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def missed(spark: SparkSession, root: str) -> DataFrame:
    """Pair rows with ``missed``, what the forecast lacks to the observation."""
    return scored_rows(load_pairs(spark, root)).withColumn("missed", F.col("obs_2t") - F.col("gdps_2t"))


def issued_forecast_scores(spark: SparkSession, root: str, tolerance_s: int = 20 * 60) -> DataFrame:
    """Raw and corrected forecasts as issued, against the reports that came later, by lead."""
    forecasts = station_forecast(spark, root)
    reports = clean_reports(reports_table(spark, root).where("tmpf >= -600"), payload=["tmpf"]).withColumnRenamed("valid", "obs_valid")
    nearest = nearest_within(forecasts, reports, tolerance_s, payload=["tmpf"])
    pairs = forecasts.join(nearest, ["station", "valid"]).withColumn("obs_2t", fahrenheit_to_celsius(F.col("tmpf")))
    raw, corrected = F.col("raw_2t") - F.col("obs_2t"), F.col("corrected_2t") - F.col("obs_2t")
    scores = pairs.groupBy("step_id").agg(
        F.count("*").alias("n"), F.avg(raw).alias("bias_raw"), F.avg(corrected).alias("bias_corrected"),
        _rms(raw).alias("rmse_raw"), _rms(corrected).alias("rmse_corrected"),
    )
    share = F.col("rmse_corrected") / F.col("rmse_raw")
    return scores.withColumn("skill", F.when(F.col("rmse_raw") > 0, 1 - share * share))


def run_blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast of an hour, the one before it and their mean, by the newest one's lead."""
    rows = missed(spark, root).withColumn("hour", valid_time_from_step_id(F.col("forecast_time"), F.col("step_id")))
    # The runs that reach one hour: a few dozen at most.
    before = F.lag("gdps_2t").over(Window.partitionBy("station", "hour").orderBy("forecast_time"))
    both = rows.withColumn("previous", before).where("previous IS NOT NULL")
    newest, previous, seen = F.col("gdps_2t"), F.col("previous"), F.col("obs_2t")
    return both.groupBy("step_id").agg(
        F.count("*").alias("n"), F.avg(F.abs(newest - previous)).alias("mean_abs_change"), _rms(newest - seen).alias("rmse_newest"),
        _rms(previous - seen).alias("rmse_previous"), _rms((newest + previous) / 2 - seen).alias("rmse_blend"),
    )


def model_change_recovery(
    spark: SparkSession, root: str, change: datetime = MODEL_CHANGE, periods: int = 12, days: int = 30
) -> DataFrame:
    """After a change of the weather model: a corrector trained before it against one trained since, by period.

    Both correct by the mean error per station and lead, from reports known when a period starts.
    """
    start, length = utc(change), days * DAY

    def period(t: Column) -> Column:
        return F.floor((F.unix_micros(t) - F.unix_micros(start)) / (length * 1_000_000)).cast("int")

    rows = missed(spark, root).withColumn("k", period(F.col("forecast_time"))).withColumn("old", F.col("forecast_time") < start)
    # The first period that may learn from a row: both its run and its report lie before it.
    usable = F.greatest(period(F.col("obs_valid")) + 1, F.when(F.col("old"), 0).otherwise(F.col("k") + 1), F.lit(0))
    sums = rows.withColumn("from", usable).where(F.col("from") < periods).groupBy("station", "step_id", "old", "from").agg(
        F.sum("missed").alias("s"), F.count("*").alias("c")
    )
    # At most two entries a period.
    known = sums.groupBy("station", "step_id").agg(F.collect_list(F.struct("old", "from", "s", "c")).alias("known"))

    def correction(old: bool) -> Column:
        part = F.filter("known", lambda x: (x["old"] == old) & (x["from"] <= F.col("k")))
        total = F.aggregate(part, F.lit(0.0), lambda a, x: a + x["s"])
        count = F.aggregate(part, F.lit(0.0), lambda a, x: a + x["c"])
        return F.coalesce(F.when(count > 0, total / count), F.lit(0.0))

    test = rows.where(F.col("k").between(0, periods - 1)).join(known, ["station", "step_id"], "left")
    scores = test.groupBy("k").agg(
        F.count("*").alias("n"), _rms(F.col("missed")).alias("rmse_raw"),
        _rms(F.col("missed") - correction(True)).alias("rmse_old"), _rms(F.col("missed") - correction(False)).alias("rmse_new"),
    )
    starts = spark.createDataFrame([(k,) for k in range(periods)], "k int")
    begun = F.timestamp_seconds(F.unix_seconds(start) + F.col("k") * length)
    return starts.join(scores, "k", "left").select(
        begun.alias("period_start"), F.coalesce("n", F.lit(0)).alias("n"), "rmse_raw", "rmse_old", "rmse_new"
    )


def cold_start_correction(
    spark: SparkSession, root: str, new_from: datetime = datetime(2020, 7, 1), donors: int = 5, days: int = 90
) -> DataFrame:
    """A new station corrected by its neighbours' recent errors alone, tested on its second quarter."""
    places = read_table(spark, root, "stations").select("station", "latitude", "longitude").dropDuplicates(["station"])
    rows = missed(spark, root).join(places.select("station"), "station", "left_semi")
    first = places.join(rows.groupBy("station").agg(F.min("forecast_time").alias("first")), "station")
    new = first.where(F.col("first") >= utc(new_from))
    old = first.where(F.col("first") < utc(new_from)).select(
        F.col("station").alias("donor"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    )
    # Blocks of known stations, so that no task meets all of them.
    block = F.pmod(F.xxhash64("donor"), F.lit(32))
    angle = central_angle(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    met = new.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(31).cast("long")))).join(old.withColumn("block", block), "block")
    nearest = Window.partitionBy("station").orderBy("angle", "donor")
    chosen = met.withColumn("angle", angle).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= donors)
    chosen = chosen.select("station", "donor", "first")

    span = F.make_dt_interval(F.lit(days))
    lent = rows.select(F.col("station").alias("donor"), "obs_valid", "missed").join(chosen.select("donor", "first").distinct(), "donor")
    biases = lent.where((F.col("obs_valid") >= F.col("first") - span) & (F.col("obs_valid") < F.col("first"))).groupBy("donor", "first").agg(
        F.avg("missed").alias("bias")
    )
    learned = new.select("station", "first").join(
        chosen.join(biases, ["donor", "first"]).groupBy("station").agg(F.count("*").alias("n_donors"), F.avg("bias").alias("correction")),
        "station", "left",
    ).select("station", "first", F.coalesce("n_donors", F.lit(0)).alias("n_donors"), F.coalesce("correction", F.lit(0.0)).alias("correction"))
    tested = rows.join(learned, "station").where(
        (F.col("forecast_time") >= F.col("first") + span) & (F.col("forecast_time") < F.col("first") + span + span)
    ).groupBy("station").agg(
        F.count("*").alias("n_test"), _rms(F.col("missed")).alias("rmse_raw"), _rms(F.col("missed") - F.col("correction")).alias("rmse_corrected")
    )
    return learned.join(tested, "station", "left").select(
        "station", "n_donors", "correction", F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse_raw", "rmse_corrected"
    )


# Reference SQL (DuckDB), for tests.

ISSUED_FORECAST_SCORES_SQL = "WITH fcst(station, forecast_time, step_id, valid, raw, corrected) AS (" + STATION_FORECAST_SQL + """),
r AS (SELECT *, (tmpf - 32) * 5 / 9 AS x FROM metar_reports WHERE tmpf >= -600
      QUALIFY row_number() OVER (PARTITION BY station, valid ORDER BY fetched_at, fetch_id, line_no) = 1),
m AS (SELECT f.*, r.x FROM fcst f JOIN r ON r.station = f.station AND abs(epoch(r.valid) - epoch(f.valid)) <= 1200
      QUALIFY row_number() OVER (PARTITION BY f.station, f.forecast_time, f.step_id ORDER BY abs(epoch(r.valid) - epoch(f.valid)), r.valid) = 1)
SELECT step_id, count(*), avg(raw - x), avg(corrected - x), sqrt(avg((raw - x) ** 2)), sqrt(avg((corrected - x) ** 2)),
       1 - avg((corrected - x) ** 2) / nullif(avg((raw - x) ** 2), 0) FROM m GROUP BY step_id
"""

_MISSED = """
p AS (SELECT *, obs_2t - gdps_2t AS e, forecast_time + to_hours(3 * step_id) AS hour FROM pairs
      WHERE gdps_2t IS NOT NULL AND obs_2t IS NOT NULL)
"""

RUN_BLEND_SCORES_SQL = "WITH" + _MISSED + """,
b AS (SELECT n.*, (SELECT arg_max(o.gdps_2t, o.forecast_time) FROM p o
                   WHERE o.station = n.station AND o.hour = n.hour AND o.forecast_time < n.forecast_time) AS prev FROM p n)
SELECT step_id, count(*), avg(abs(gdps_2t - prev)), sqrt(avg((gdps_2t - obs_2t) ** 2)), sqrt(avg((prev - obs_2t) ** 2)),
       sqrt(avg(((gdps_2t + prev) / 2 - obs_2t) ** 2)) FROM b WHERE prev IS NOT NULL GROUP BY step_id
"""

MODEL_CHANGE_RECOVERY_SQL = "WITH" + _MISSED + """,
k AS (SELECT TIMESTAMPTZ '2019-07-03 00:00:00+00' + to_days(CAST(30 * i AS INTEGER)) AS s FROM range(12) r(i)),
c AS (SELECT s, station, step_id, avg(e) FILTER (forecast_time < TIMESTAMPTZ '2019-07-03 00:00:00+00') AS old,
             avg(e) FILTER (forecast_time >= TIMESTAMPTZ '2019-07-03 00:00:00+00' AND forecast_time < s) AS new
      FROM k JOIN p ON obs_valid < s GROUP BY ALL)
SELECT k.s, count(p.e), sqrt(avg(p.e ** 2)), sqrt(avg((p.e - coalesce(old, 0)) ** 2)), sqrt(avg((p.e - coalesce(new, 0)) ** 2))
FROM k LEFT JOIN p ON p.forecast_time >= k.s AND p.forecast_time < k.s + INTERVAL 30 DAY
LEFT JOIN c ON c.s = k.s AND c.station = p.station AND c.step_id = p.step_id GROUP BY k.s
"""

COLD_START_CORRECTION_SQL = "WITH" + _MISSED + """,
f AS (SELECT s.station, any_value(s.latitude) AS lat, any_value(s.longitude) AS lon, min(forecast_time) AS f
      FROM stations s JOIN p ON p.station = s.station GROUP BY s.station),
d AS (SELECT n.station, n.f, o.station AS donor FROM f n JOIN f o ON n.f >= TIMESTAMPTZ '2020-07-01 00:00:00+00'
      AND o.f < TIMESTAMPTZ '2020-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY n.station ORDER BY acos(greatest(-1, least(1, sin(radians(n.lat)) * sin(radians(o.lat))
        + cos(radians(n.lat)) * cos(radians(o.lat)) * cos(radians(n.lon) - radians(o.lon))))), o.station) <= 5),
b AS (SELECT d.station, donor, avg(e) AS bias FROM d JOIN p ON p.station = donor AND obs_valid >= d.f - INTERVAL 90 DAY AND obs_valid < d.f GROUP BY ALL),
c AS (SELECT f.station, f.f, count(b.bias) AS n, coalesce(avg(b.bias), 0) AS c FROM f LEFT JOIN b ON b.station = f.station
      WHERE f.f >= TIMESTAMPTZ '2020-07-01 00:00:00+00' GROUP BY f.station, f.f)
SELECT c.station, n, c, count(p.e), sqrt(avg(p.e ** 2)), sqrt(avg((p.e - c) ** 2)) FROM c LEFT JOIN p ON p.station = c.station
  AND p.forecast_time >= c.f + INTERVAL 90 DAY AND p.forecast_time < c.f + INTERVAL 180 DAY GROUP BY c.station, n, c
"""
