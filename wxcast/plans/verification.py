"""Verification of the 2 m temperature forecast against reports.

All scores use error = forecast - observation, pooled over rows.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.functions.scores import angular_error, gaussian_crps as crps_expr, score_aggs
from wxcast.functions.timekeys import STEP_SECONDS
from wxcast.operators.features import error_columns
from wxcast.operators.ranking import exact_quantiles
from wxcast.operators.selection import selected_quantiles
from wxcast.sources.pairs import FORECAST_FIELDS, KEY, in_range, load_pairs, scored_rows

SPLIT_DATE = "2020-12-01"


def error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Count, bias, MAE, MSE and RMSE by lead and run hour."""
    rows = scored_rows(load_pairs(spark, root)).withColumn("run_hour", F.hour("forecast_time"))
    return rows.groupBy("step_id", "run_hour").agg(*score_aggs(F.col("error"))).select(
        "step_id",
        "run_hour",
        (F.col("step_id") * (STEP_SECONDS // 3600)).cast("int").alias("lead_hours"),
        "n", "bias", "mae", "mse", "rmse",
    )


def error_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Scores by station and calendar month of the run."""
    rows = scored_rows(load_pairs(spark, root)).withColumn("month", F.date_format("forecast_time", "yyyy-MM"))
    return rows.groupBy("station", "month").agg(*score_aggs(F.col("error"))).select(
        "station", "month", "n", "bias", "mae", "rmse"
    )


def monthly_corrections(train: DataFrame) -> DataFrame:
    """Mean observed-minus-forecast per station, calendar month of the run and lead."""
    return train.groupBy("station", F.month("forecast_time").alias("run_month"), "step_id").agg(
        F.avg(F.col("obs_2t") - F.col("gdps_2t")).alias("correction")
    )


def skill_score(spark: SparkSession, root: str, split: str = SPLIT_DATE) -> DataFrame:
    """Per lead, 1 - MSE(monthly debias) / MSE(raw) on runs after ``split``."""
    rows = scored_rows(load_pairs(spark, root))
    corr = monthly_corrections(rows.where(in_range("forecast_time", None, split)))
    scored = (
        rows.where(in_range("forecast_time", split, None))
        .withColumn("run_month", F.month("forecast_time"))
        .join(corr, ["station", "run_month", "step_id"])
        .withColumn("corrected", F.col("gdps_2t") + F.col("correction"))
    )
    agg = scored.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("gdps_2t") - F.col("obs_2t"), 2)).alias("mse_raw"),
        F.avg(F.pow(F.col("corrected") - F.col("obs_2t"), 2)).alias("mse_corrected"),
    )
    return agg.withColumn(
        "skill",
        F.when(F.col("mse_raw") == 0, F.lit(None).cast("double")).otherwise(
            1 - F.col("mse_corrected") / F.col("mse_raw")
        ),
    )


def measured_columns(pairs: DataFrame) -> list[str]:
    """Double columns of the pair table from latitude to the last forecast field."""
    cols = pairs.columns
    start, stop = cols.index("latitude"), cols.index("gdps_v_500")
    return [c for c in cols[start : stop + 1] if dict(pairs.dtypes)[c] == "double"]


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation, extremes and exact quartiles of every measured column."""
    pairs = load_pairs(spark, root)
    cols = measured_columns(pairs)
    long = pairs.select(*cols).unpivot([], cols, "column_name", "value")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = selected_quantiles(long, ["column_name"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return basic.join(quant, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def difference(element: str) -> Column:
    return F.col(f"gdps_{element}") - F.col(f"obs_{element}")


def direction_angle(element: str) -> Column:
    return angular_error(F.col(f"gdps_{element}"), F.col(f"obs_{element}"))


#: The elements of the error table, with the error function of each.
ELEMENT_ERRORS = {"2t": difference, "2r": difference, "10si": difference, "10wdir": direction_angle}


def pair_errors(spark: SparkSession, root: str, errors: dict[str, Callable[[str], Column]] = ELEMENT_ERRORS) -> DataFrame:
    """Every pair row with the signed, squared and absolute error of the caller's elements."""
    found = error_columns(load_pairs(spark, root), {element: error(element) for element, error in errors.items()})
    return found.select(*KEY, *[f"{kind}{element}" for element in errors for kind in ("error_", "squared_error_", "abs_error_")])


def error_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of attributes and forecast fields with the error, one pass."""
    pairs = load_pairs(spark, root)
    cols = ["latitude", "longitude", "elevation", "step_id", *[f"gdps_{f}" for f in FORECAST_FIELDS]]
    err = F.col("gdps_2t") - F.col("obs_2t")
    aggs = []
    for i, c in enumerate(cols):
        ok = F.col(c).isNotNull() & err.isNotNull()
        x = F.when(ok, F.col(c).cast("double"))
        e = F.when(ok, err)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.corr(x, e).alias(f"r{i}"),
            (F.min(x) < F.max(x)).alias(f"vx{i}"),
            (F.min(e) < F.max(e)).alias(f"ve{i}"),
        ]
    wide = pairs.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.when((F.col(f"n{i}") >= 2) & F.col(f"vx{i}") & F.col(f"ve{i}"), F.col(f"r{i}")).alias("correlation"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def error_histogram(spark: SparkSession, root: str, lo: int = -20, hi: int = 20) -> DataFrame:
    """Unit-width bins over [lo, hi]; the last bin includes ``hi``; empty bins kept."""
    n_bins = hi - lo
    rows = scored_rows(load_pairs(spark, root)).where((F.col("error") >= lo) & (F.col("error") <= hi))
    binned = rows.select(F.least(F.floor("error").cast("int") - lo, F.lit(n_bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("bin") + lo).cast("double").alias("lower"),
            (F.col("bin") + lo + 1).cast("double").alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def error_by_quantile(spark: SparkSession, root: str) -> DataFrame:
    """MAE within each quartile [edge q-1, edge q) of the observed temperature."""
    rows = scored_rows(load_pairs(spark, root))
    edges = exact_quantiles(rows, "obs_2t", {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "q4": 1.0}).first()
    bins = spark.range(1, 5).select(F.col("id").cast("int").alias("quartile"))
    if edges is None:
        return bins.select(
            "quartile",
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
            F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("double").alias("mae"),
        )
    e = [edges[f"q{i}"] for i in range(5)]
    q = F.lit(None).cast("int")
    for i in range(4, 0, -1):
        q = F.when((F.col("obs_2t") >= e[i - 1]) & (F.col("obs_2t") < e[i]), F.lit(i)).otherwise(q)
    agg = (
        rows.select(q.alias("quartile"), F.abs("error").alias("abs_error"))
        .where(F.col("quartile").isNotNull())
        .groupBy("quartile")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
    )
    lo = F.element_at(F.array(*[F.lit(v) for v in e[:4]]), F.col("quartile"))
    hi = F.element_at(F.array(*[F.lit(v) for v in e[1:]]), F.col("quartile"))
    return bins.join(agg, "quartile", "left").select(
        "quartile", lo.alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0)).alias("n"), "mae"
    )


def error_spatial_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of per-station MAE on latitude and on longitude."""
    pairs = load_pairs(spark, root)
    coords = pairs.groupBy("station").agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))
    mae = scored_rows(pairs).groupBy("station").agg(F.avg(F.abs("error")).alias("mae"))
    per_station = mae.join(coords, "station")
    aggs = []
    for c in ["latitude", "longitude"]:
        aggs += [
            F.count(c).alias(f"{c}_n"),
            F.countDistinct(c).alias(f"{c}_d"),
            F.covar_pop("mae", c).alias(f"{c}_cov"),
            F.var_pop(c).alias(f"{c}_var"),
            F.avg(c).alias(f"{c}_mean"),
        ]
    wide = per_station.agg(F.avg("mae").alias("mae_mean"), *aggs)
    entries = []
    for c in ["latitude", "longitude"]:
        ok = F.col(f"{c}_d") >= 2
        slope = F.when(ok, F.col(f"{c}_cov") / F.col(f"{c}_var"))
        entries.append(
            F.struct(
                F.lit(c).alias("coordinate"),
                F.col(f"{c}_n").alias("n_stations"),
                slope.alias("slope"),
                F.when(ok, F.col("mae_mean") - slope * F.col(f"{c}_mean")).alias("intercept"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def wind_direction_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean short-way-round angular error of 10 m wind direction per lead, radians."""
    rows = load_pairs(spark, root).where(F.col("gdps_10wdir").isNotNull() & F.col("obs_10wdir").isNotNull())
    return rows.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(angular_error(F.col("gdps_10wdir"), F.col("obs_10wdir"))).alias("mean_error"),
    )


def worst_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k stations by 2 m temperature RMSE (ties by code); a distributed top-k."""
    per_station = scored_rows(load_pairs(spark, root)).groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")
    )
    top = per_station.orderBy(F.desc("rmse"), F.asc("station")).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rmse"), F.asc("station"))).cast("int").alias("rank"),
        "station", "n", "rmse",
    )


def error_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of |error| per lead (bounded memory)."""
    rows = scored_rows(load_pairs(spark, root)).withColumn("a", F.abs("error"))
    agg = rows.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("a", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("step_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def gaussian_crps(spark: SparkSession, root: str, sigma: float = 2.0) -> DataFrame:
    """Mean CRPS per lead of N(raw forecast, sigma) against the report."""
    rows = scored_rows(load_pairs(spark, root))
    crps = crps_expr(F.col("gdps_2t"), F.lit(sigma), F.col("obs_2t"))
    return rows.groupBy("step_id").agg(F.count(F.lit(1)).alias("n"), F.avg(crps).alias("crps"))


def diurnal_station_flag(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """Flag stations whose 00 UTC counts at leads 6 h and 18 h differ; RMSE by flag and lead."""
    rows = scored_rows(load_pairs(spark, root)).where(F.hour("forecast_time") == 0)
    counts = rows.groupBy("station").agg(
        F.count_if(F.col("step_id") == 2).alias("c6"), F.count_if(F.col("step_id") == 6).alias("c18")
    )
    flags = counts.select(
        "station",
        ((F.col("c6") > 0) & (F.col("c18") > 0) & (F.abs(F.col("c6") - F.col("c18")) > threshold)).alias("flagged"),
    )
    return (
        rows.join(flags, "station")
        .groupBy("flagged", "step_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    )




# Reference SQL (DuckDB, tables as views named like the tables): the same
# results written in the most direct form, used to test the jobs above.

ERROR_BY_LEAD_SQL = """
SELECT step_id, CAST(hour(forecast_time) AS INTEGER) AS run_hour, CAST(3 * step_id AS INTEGER) AS lead_hours,
       count(*) AS n, avg(gdps_2t - obs_2t) AS bias, avg(abs(gdps_2t - obs_2t)) AS mae,
       avg((gdps_2t - obs_2t) ^ 2) AS mse, sqrt(avg((gdps_2t - obs_2t) ^ 2)) AS rmse
FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL
GROUP BY ALL
"""

ERROR_BY_DIMENSION_SQL = """
SELECT station, strftime(forecast_time, '%Y-%m') AS month, count(*) AS n, avg(gdps_2t - obs_2t) AS bias,
       avg(abs(gdps_2t - obs_2t)) AS mae, sqrt(avg((gdps_2t - obs_2t) ^ 2)) AS rmse
FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL
GROUP BY ALL
"""

SKILL_SCORE_SQL = """
WITH r AS (SELECT * FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
c AS (SELECT station, month(forecast_time) AS m, step_id, avg(obs_2t - gdps_2t) AS corr
      FROM r WHERE forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' GROUP BY ALL),
s AS (SELECT r.step_id, r.gdps_2t, r.obs_2t, r.gdps_2t + c.corr AS corrected FROM r
      JOIN c ON r.station = c.station AND month(r.forecast_time) = c.m AND r.step_id = c.step_id
      WHERE r.forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00')
SELECT step_id, count(*) AS n, avg((gdps_2t - obs_2t) ^ 2) AS mse_raw, avg((corrected - obs_2t) ^ 2) AS mse_corrected,
       CASE WHEN avg((gdps_2t - obs_2t) ^ 2) = 0 THEN NULL
            ELSE 1 - avg((corrected - obs_2t) ^ 2) / avg((gdps_2t - obs_2t) ^ 2) END AS skill
FROM s GROUP BY step_id
"""

ERROR_HISTOGRAM_SQL = """
WITH e AS (SELECT gdps_2t - obs_2t AS err FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(40) t(i))
SELECT b.bin, CAST(-20 + b.bin AS DOUBLE) AS lower, CAST(-19 + b.bin AS DOUBLE) AS upper,
       (SELECT count(*) FROM e WHERE (err >= -20 + b.bin AND err < -19 + b.bin) OR (b.bin = 39 AND err = 20)) AS n
FROM b
"""

COLUMN_SUMMARY_SQL = """
WITH u AS (UNPIVOT (SELECT latitude, longitude, elevation, obs_2t, obs_2d, obs_10si, obs_prmsl, obs_10wdir, obs_2r,
       obs_p01i, gdps_2t, gdps_2d, gdps_10si, gdps_10wdir, gdps_10u, gdps_10v, gdps_prmsl, gdps_2r, gdps_prate,
       gdps_hpbl, gdps_al, gdps_thick, gdps_t_850, gdps_t_500, gdps_gh_1000, gdps_gh_850, gdps_gh_500, gdps_q_850,
       gdps_q_500, gdps_u_500, gdps_v_500 FROM pairs) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u GROUP BY column_name
"""

WORST_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rmse DESC, station) AS INTEGER) AS rank, station, n, rmse FROM (
  SELECT station, count(*) AS n, sqrt(avg((gdps_2t - obs_2t) ^ 2)) AS rmse FROM pairs
  WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL GROUP BY station)
QUALIFY rank <= 10
"""

ERROR_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min({c}) < max({c}) AND min(gdps_2t - obs_2t) < max(gdps_2t - obs_2t)
            THEN corr({c}, gdps_2t - obs_2t) END AS correlation
       FROM pairs WHERE {c} IS NOT NULL AND gdps_2t IS NOT NULL AND obs_2t IS NOT NULL"""
    for c in ["latitude", "longitude", "elevation", "step_id", *[f"gdps_{f}" for f in FORECAST_FIELDS]]
)

ERROR_BY_QUANTILE_SQL = """
WITH r AS (SELECT obs_2t, abs(gdps_2t - obs_2t) AS a FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
e AS (SELECT min(obs_2t) AS e0, quantile_cont(obs_2t, 0.25) AS e1, quantile_cont(obs_2t, 0.5) AS e2,
             quantile_cont(obs_2t, 0.75) AS e3, max(obs_2t) AS e4 FROM r),
q AS (SELECT 1 AS quartile, e0 AS lo, e1 AS hi FROM e UNION ALL SELECT 2, e1, e2 FROM e
      UNION ALL SELECT 3, e2, e3 FROM e UNION ALL SELECT 4, e3, e4 FROM e)
SELECT CAST(q.quartile AS INTEGER) AS quartile, q.lo, q.hi, count(r.a) AS n, avg(r.a) AS mae
FROM q LEFT JOIN r ON r.obs_2t >= q.lo AND r.obs_2t < q.hi GROUP BY ALL
"""

ERROR_SPATIAL_TREND_SQL = """
WITH c AS (SELECT station, min(latitude) AS latitude, min(longitude) AS longitude FROM pairs GROUP BY station),
m AS (SELECT station, avg(abs(gdps_2t - obs_2t)) AS mae FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL GROUP BY station),
s AS (SELECT m.mae, c.latitude, c.longitude FROM m JOIN c USING (station))
SELECT 'latitude' AS coordinate, count(*) AS n_stations,
       CASE WHEN count(DISTINCT latitude) >= 2 THEN regr_slope(mae, latitude) END AS slope,
       CASE WHEN count(DISTINCT latitude) >= 2 THEN regr_intercept(mae, latitude) END AS intercept FROM s
UNION ALL
SELECT 'longitude', count(*), CASE WHEN count(DISTINCT longitude) >= 2 THEN regr_slope(mae, longitude) END,
       CASE WHEN count(DISTINCT longitude) >= 2 THEN regr_intercept(mae, longitude) END FROM s
"""

WIND_DIRECTION_ERROR_SQL = """
SELECT step_id, count(*) AS n,
       avg(least(abs(radians(gdps_10wdir - obs_10wdir)), 2 * pi() - abs(radians(gdps_10wdir - obs_10wdir)))) AS mean_error
FROM pairs WHERE gdps_10wdir IS NOT NULL AND obs_10wdir IS NOT NULL GROUP BY step_id
"""

DIURNAL_STATION_FLAG_SQL = """
WITH r AS (SELECT * FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL AND hour(forecast_time) = 0),
c AS (SELECT station, count_if(step_id = 2) AS c6, count_if(step_id = 6) AS c18 FROM r GROUP BY station),
f AS (SELECT station, c6 > 0 AND c18 > 0 AND abs(c6 - c18) > 30 AS flagged FROM c)
SELECT f.flagged, r.step_id, count(*) AS n, sqrt(avg((r.gdps_2t - r.obs_2t) ^ 2)) AS rmse
FROM r JOIN f USING (station) GROUP BY ALL
"""



def error_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Scores by lead, by station and lead, by valid hour and by lead day, from one scan of the pairs."""
    from wxcast.functions.timekeys import valid_time

    rows = scored_rows(load_pairs(spark, root)).select(
        "station", "step_id", "error",
        F.hour(valid_time(F.col("forecast_time"), F.col("step"))).alias("valid_hour"),
        F.floor(F.col("step") / 86400).cast("int").alias("lead_day"),
    )
    sets = [["step_id"], ["station", "step_id"], ["valid_hour"], ["lead_day"]]
    return scores_by_dimensions(rows, sets).select("grouping_id", "station", "step_id", "valid_hour", "lead_day", "n", "bias", "mae", "mse", "rmse")


def scores_by_dimensions(rows, dimension_sets: list[list[str]]):
    """Error scores for several groupings in one scan (grouping sets).

    ``dimension_sets`` such as ``[["step_id"], ["station", "step_id"],
    ["valid_hour"]]``; columns not in a set are NULL in its rows and
    ``grouping_id`` tells the sets apart.
    """
    cols = sorted({c for s in dimension_sets for c in s})
    g = rows.groupingSets([[F.col(c) for c in s] for s in dimension_sets], *cols)
    return g.agg(F.grouping_id().alias("grouping_id"), *score_aggs(F.col("error")))

ERROR_BY_DIMENSIONS_SQL = """
WITH r AS (SELECT station, step_id, gdps_2t - obs_2t AS e, hour(forecast_time + to_seconds(step)) AS valid_hour,
                  CAST(floor(step / 86400) AS INTEGER) AS lead_day
           FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL)
SELECT CAST(GROUPING_ID(lead_day, station, step_id, valid_hour) AS BIGINT) AS grouping_id, station, step_id,
       CAST(valid_hour AS INTEGER) AS valid_hour, lead_day, count(e) AS n, avg(e) AS bias, avg(abs(e)) AS mae,
       avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM r GROUP BY GROUPING SETS ((step_id), (station, step_id), (valid_hour), (lead_day))
"""

PAIR_ERRORS_SQL = """
WITH e AS (SELECT station, forecast_time, step_id, gdps_2t - obs_2t AS a, gdps_2r - obs_2r AS b, gdps_10si - obs_10si AS c,
           radians(180 - abs(180 - abs(gdps_10wdir - obs_10wdir))) AS d FROM pairs)
SELECT station, forecast_time, step_id, a, a * a, abs(a), b, b * b, abs(b), c, c * c, abs(c), d, d * d, abs(d) FROM e
"""
