"""Bias correctors of the 2 m temperature forecast and their scores."""
from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.operators.folds import assign_folds, calendar_fold_parts
from wxcast.operators.linear import fit_cells, ols_moments, solve_ols
from wxcast.operators.ranking import exact_quantiles
from wxcast.plans.verification import monthly_corrections
from wxcast.sources.pairs import KEY, in_range, load_pairs, scored_rows
from wxcast.sources.tables import utc

DAY = 86400


def _scores_of(err_minus_e):
    return [
        F.count(err_minus_e).alias("n"),
        F.avg(F.abs(err_minus_e)).alias("mae"),
        F.sqrt(F.avg(err_minus_e * err_minus_e)).alias("rmse"),
    ]


def constant_baselines(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """Constant error predictions: 0 and +/- mean or median absolute training error."""
    rows = scored_rows(load_pairs(spark, root))
    train = rows.where(in_range("forecast_time", None, split)).withColumn("a", F.abs("error"))
    mean_abs = train.agg(F.avg("a")).first()[0]
    med = exact_quantiles(train, "a", {"m": 0.5}).first()
    median_abs = None if med is None else med["m"]
    baselines = [
        ("zero", 0.0),
        ("plus_mean_abs", mean_abs),
        ("minus_mean_abs", None if mean_abs is None else -mean_abs),
        ("plus_median_abs", median_abs),
        ("minus_median_abs", None if median_abs is None else -median_abs),
    ]
    test = rows.where(in_range("forecast_time", split, None))
    aggs = []
    for i, (_, e) in enumerate(baselines):
        d = F.col("error") - F.lit(e).cast("double")
        aggs += [F.count(d).alias(f"n{i}"), F.avg(F.abs(d)).alias(f"mae{i}"), F.sqrt(F.avg(d * d)).alias(f"rmse{i}")]
    n_test = F.count(F.lit(1))
    wide = test.agg(n_test.alias("n_all"), *aggs)
    entries = [
        F.struct(
            F.lit(name).alias("baseline"),
            F.lit(e).cast("double").alias("e"),
            F.col("n_all").alias("n"),
            F.col(f"mae{i}").alias("mae"),
            F.col(f"rmse{i}").alias("rmse"),
        )
        for i, (name, e) in enumerate(baselines)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


def station_baselines(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """Per-station +/- |mean| or |median| training error; unseen stations predict 0."""
    rows = scored_rows(load_pairs(spark, root))
    train = rows.where(in_range("forecast_time", None, split))
    means = train.groupBy("station").agg(F.abs(F.avg("error")).alias("m"))
    medians = exact_quantiles(train, "error", {"md": 0.5}, ["station"]).select("station", F.abs("md").alias("md"))
    per_station = means.join(medians, "station")
    test = rows.where(in_range("forecast_time", split, None)).join(per_station, "station", "left")
    names = {
        "plus_mean": F.coalesce(F.col("m"), F.lit(0.0)),
        "minus_mean": -F.coalesce(F.col("m"), F.lit(0.0)),
        "plus_median": F.coalesce(F.col("md"), F.lit(0.0)),
        "minus_median": -F.coalesce(F.col("md"), F.lit(0.0)),
    }
    aggs = []
    for i, e in enumerate(names.values()):
        d = F.col("error") - e
        aggs += [F.avg(F.abs(d)).alias(f"mae{i}"), F.sqrt(F.avg(d * d)).alias(f"rmse{i}")]
    wide = test.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = [
        F.struct(F.lit(name).alias("baseline"), F.col("n"), F.col(f"mae{i}").alias("mae"), F.col(f"rmse{i}").alias("rmse"))
        for i, name in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


def last_year_baseline(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """Error predicted as the station's mean training error on the same calendar day."""
    rows = scored_rows(load_pairs(spark, root)).withColumn("md", F.date_format("forecast_time", "MM-dd"))
    hist = rows.where(in_range("forecast_time", None, split)).groupBy("station", "md").agg(F.avg("error").alias("e"))
    test = rows.where(in_range("forecast_time", split, None))
    return test.join(hist, ["station", "md"], "left").select(*KEY, F.coalesce("e", F.lit(0.0)).alias("e_hat"))


def monthly_debias(spark: SparkSession, root: str, split: str = "2020-07-01") -> DataFrame:
    """Forecast plus the mean obs-minus-forecast of its station, run month and lead."""
    rows = scored_rows(load_pairs(spark, root))
    corr = monthly_corrections(rows.where(in_range("forecast_time", None, split)))
    target = rows.where(in_range("forecast_time", split, None)).withColumn("run_month", F.month("forecast_time"))
    return target.join(corr, ["station", "run_month", "step_id"]).select(
        *KEY, "gdps_2t", (F.col("gdps_2t") + F.col("correction")).alias("corrected"), "obs_2t"
    )


def persistence_debias(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    """Subtract the mean bias of the last ``window`` daily slots known at run time.

    Slots without a visible bias count as 0 and the divisor is always
    ``window``, the target's own slot included.
    """
    p = load_pairs(spark, root)
    w = (
        Window.partitionBy("station", "step_id")
        .orderBy(F.unix_seconds("forecast_time"))
        .rangeBetween(-(window - 1) * DAY, -1)
    )
    entry = F.struct(
        F.unix_seconds("forecast_time").alias("t"),
        (F.col("gdps_2t") - F.col("obs_2t")).alias("bias"),
        F.col("obs_valid").alias("obs_valid"),
    )
    t = F.unix_seconds("forecast_time")
    h = p.withColumn("_hist", F.collect_list(entry).over(w))
    visible = F.filter(
        "_hist",
        lambda e: ((t - e["t"]) % DAY == 0) & e["bias"].isNotNull() & (e["obs_valid"] < F.col("forecast_time")),
    )
    total = F.aggregate(visible, F.lit(0.0), lambda acc, e: acc + e["bias"])
    return h.where(F.col("gdps_2t").isNotNull()).select(*KEY, (F.col("gdps_2t") - total / window).alias("prediction"))


def yearly_mos(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """Least-squares corrector per station, run cycle and lead of day."""
    rows = scored_rows(load_pairs(spark, root)).where(in_range("forecast_time", None, split))
    rows = rows.where(F.hour("forecast_time").isin(0, 12)).select(
        "station",
        F.when(F.hour("forecast_time") == 12, 1).otherwise(0).alias("cycle"),
        (F.col("step_id") % 8).alias("lead_cycle"),
        "gdps_2t",
        "obs_2t",
    )
    return fit_cells(rows, ["station", "cycle", "lead_cycle"], "gdps_2t", "obs_2t").select(
        "station", "cycle", "lead_cycle", "n", "w", "b"
    )


MOS_SPLITS = {
    "train": ("2019-01-01", "2020-07-01"),
    "validation": ("2020-07-01", "2020-12-01"),
    "test": ("2020-12-01", "2021-12-01"),
}


def mos_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumn("run_hour", F.hour("forecast_time")).withColumn("lead_cycle", F.col("step_id") % 8)


def fit_mos(pairs: DataFrame, splits=MOS_SPLITS) -> tuple[DataFrame, DataFrame]:
    """Fit the cell corrector on training runs; return (coefficients, scored rows)."""
    rows = mos_cells(scored_rows(pairs))
    split = F.lit(None).cast("string")
    for name, (a, b) in splits.items():
        split = F.when(in_range("forecast_time", a, b), name).otherwise(split)
    rows = rows.withColumn("split", split).where(F.col("split").isNotNull())
    cells = ["station", "run_hour", "lead_cycle"]
    coef = fit_cells(rows.where(F.col("split") == "train"), cells, "gdps_2t", "obs_2t")
    scored = (
        rows.where(F.col("split") != "train")
        .join(coef.select(*cells, "w", "b"), cells, "left")
        .withColumn("prediction", F.coalesce(F.col("w"), F.lit(1.0)) * F.col("gdps_2t") + F.coalesce(F.col("b"), F.lit(0.0)))
    )
    return coef, scored


def mos_train_test(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of raw and corrected forecasts on validation and test runs."""
    _, scored = fit_mos(load_pairs(spark, root))
    aggs = []
    for s in ["validation", "test"]:
        on = F.col("split") == s
        raw = F.when(on, F.pow(F.col("gdps_2t") - F.col("obs_2t"), 2))
        cor = F.when(on, F.pow(F.col("prediction") - F.col("obs_2t"), 2))
        aggs += [F.count_if(on).alias(f"n_{s}"), F.sqrt(F.avg(raw)).alias(f"raw_{s}"), F.sqrt(F.avg(cor)).alias(f"cor_{s}")]
    wide = scored.agg(*aggs)
    entries = [
        F.struct(
            F.lit(s).alias("split"),
            F.col(f"n_{s}").cast("long").alias("n"),
            F.col(f"raw_{s}").alias("rmse_raw"),
            F.col(f"cor_{s}").alias("rmse_corrected"),
        )
        for s in ["validation", "test"]
    ]
    return wide.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


def write_mos(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the coefficient table and the scored validation and test rows (fails if they exist unless ``mode`` says)."""
    coef, scored = fit_mos(pairs)
    coef.select("station", "run_hour", "lead_cycle", "w", "b", "n").write.mode(mode).parquet(f"{path}/coefficients")
    scored.select(*KEY, "split", "obs_2t", "gdps_2t", "prediction").write.mode(mode).partitionBy("split").parquet(
        f"{path}/scored"
    )


def gaussian_mos(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """Normal predictive distribution: linear mean, then linear spread of scaled residuals."""
    train = scored_rows(load_pairs(spark, root)).where(in_range("forecast_time", None, split))
    mean_fit = solve_ols(train.agg(*ols_moments(F.col("gdps_2t"), F.col("obs_2t"))), identity=False).first()
    n = mean_fit["n"]
    if not mean_fit["trained"]:
        return spark.range(1).select(
            F.lit(n).cast("long").alias("n"), *[F.lit(None).cast("double").alias(c) for c in "abcd"]
        )
    a, b = mean_fit["b"], mean_fit["w"]
    resid = math.sqrt(math.pi / 2) * F.abs(F.col("obs_2t") - F.lit(a) - F.lit(b) * F.col("gdps_2t"))
    spread = solve_ols(train.agg(*ols_moments(F.col("gdps_2t"), resid)), identity=False)
    return spread.select(
        F.col("n").cast("long"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.col("b").alias("c"), F.col("w").alias("d")
    )


def adapt_new_stations(
    spark: SparkSession, root: str, new_from: str = "2020-07-01", fit_until: str = "2021-06-01"
) -> DataFrame:
    """Residual bias of newly added stations over a frozen forecast; known stations get 0."""
    p = load_pairs(spark, root)
    rows = scored_rows(p)
    first = rows.groupBy("station").agg(F.min("forecast_time").alias("first_run"))
    fit = (
        rows.where(in_range("forecast_time", None, fit_until))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("obs_2t") - F.col("gdps_2t")).alias("c"))
    )
    stations = p.select("station").distinct()
    is_new = F.coalesce(F.col("first_run") >= F.to_timestamp(F.lit(new_from)), F.lit(False))
    return (
        stations.join(first, "station", "left")
        .join(fit, "station", "left")
        .select(
            "station",
            is_new.alias("is_new"),
            F.when(is_new, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_fit"),
            F.when(is_new, F.coalesce("c", F.lit(0.0))).otherwise(0.0).alias("correction"),
        )
    )


def adaptation_curve(
    spark: SparkSession, root: str, new_from: str = "2020-07-01", lengths=(7, 14, 30, 60, 90), test_days=(90, 180)
) -> DataFrame:
    """Test RMSE of a new station's bias corrector after L days of its own data.

    Per station the training sums for every L and the test moments are
    gathered in one aggregation; the RMSE follows algebraically.
    """
    rows = scored_rows(load_pairs(spark, root)).withColumn("r", F.col("obs_2t") - F.col("gdps_2t"))
    first = rows.groupBy("station").agg(F.min("forecast_time").alias("F")).where(
        F.col("F") >= F.to_timestamp(F.lit(new_from))
    )
    age = F.unix_seconds("forecast_time") - F.unix_seconds("F")
    x = rows.join(first, "station").withColumn("age", age)
    in_test = (F.col("age") >= test_days[0] * DAY) & (F.col("age") < test_days[1] * DAY)
    aggs = [
        F.count_if(in_test).alias("n_test"),
        F.sum(F.when(in_test, F.col("r"))).alias("s1"),
        F.sum(F.when(in_test, F.col("r") * F.col("r"))).alias("s2"),
    ]
    for length in lengths:
        tr = (F.col("age") >= 0) & (F.col("age") < length * DAY)
        aggs += [F.count_if(tr).alias(f"n{length}"), F.avg(F.when(tr, F.col("r"))).alias(f"c{length}")]
    per = x.groupBy("station").agg(*aggs)
    entries = []
    for length in lengths:
        c = F.coalesce(F.col(f"c{length}"), F.lit(0.0))
        msq = (F.col("s2") - 2 * c * F.col("s1")) / F.col("n_test") + c * c
        entries.append(
            F.struct(
                F.lit(length).alias("train_days"),
                F.col(f"n{length}").cast("long").alias("n_train"),
                F.col("n_test").cast("long").alias("n_test"),
                F.when(F.col("n_test") > 0, F.sqrt(F.greatest(msq, F.lit(0.0)))).alias("rmse"),
            )
        )
    return per.select("station", F.explode(F.array(*entries)).alias("x")).select("station", "x.*")


def backtest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Monthly backtest of a per-station, per-lead bias; MAE and RMSE per fold and mean."""
    rows = scored_rows(load_pairs(spark, root))
    parts = calendar_fold_parts(datetime(2020, 12, 1), datetime(2021, 11, 1))
    assigned = assign_folds(rows, parts)
    bias = (
        assigned.where(F.col("part") == "train")
        .groupBy("fold", "station", "step_id")
        .agg(F.avg("error").alias("bias"))
    )
    test = assigned.where(F.col("part") == "test").join(bias, ["fold", "station", "step_id"], "left")
    d = F.col("obs_2t") - (F.col("gdps_2t") - F.coalesce(F.col("bias"), F.lit(0.0)))
    per_fold = test.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(d)).alias("mae"), F.sqrt(F.avg(d * d)).alias("rmse"))
    tests = [F.struct(F.lit(p.fold).alias("fold"), utc(p.start).alias("test_start")) for p in parts if p.part == "test"]
    starts = spark.range(1).select(F.inline(F.array(*tests)))
    folds = starts.join(per_fold, "fold", "left").select(
        "fold", "test_start", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "rmse"
    )
    mean = folds.agg(
        F.lit(-1).alias("fold"),
        F.lit(None).cast("timestamp").alias("test_start"),
        F.sum("n").cast("long").alias("n"),
        F.avg(F.when(F.col("n") > 0, F.col("mae"))).alias("mae"),
        F.avg(F.when(F.col("n") > 0, F.col("rmse"))).alias("rmse"),
    )
    return folds.unionByName(mean)


# Reference SQL (DuckDB) of the jobs above, for tests.

MONTHLY_DEBIAS_SQL = """
WITH r AS (SELECT * FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
c AS (SELECT station, month(forecast_time) AS m, step_id, avg(obs_2t - gdps_2t) AS corr FROM r
      WHERE forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00' GROUP BY ALL)
SELECT r.station, r.forecast_time, r.step_id, r.gdps_2t, r.gdps_2t + c.corr AS corrected, r.obs_2t FROM r
JOIN c ON c.station = r.station AND c.m = month(r.forecast_time) AND c.step_id = r.step_id
WHERE r.forecast_time >= TIMESTAMPTZ '2020-07-01 00:00:00+00'
"""

YEARLY_MOS_SQL = """
WITH r AS (SELECT station, CASE WHEN hour(forecast_time) = 12 THEN 1 ELSE 0 END AS cycle, step_id % 8 AS lead_cycle,
                  gdps_2t AS x, obs_2t AS y FROM pairs
           WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL AND forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00'
             AND hour(forecast_time) IN (0, 12))
SELECT station, CAST(cycle AS INTEGER) AS cycle, CAST(lead_cycle AS INTEGER) AS lead_cycle, count(*) AS n,
       CASE WHEN count(*) < 2 OR min(x) = max(x) THEN 1.0 ELSE regr_slope(y, x) END AS w,
       CASE WHEN count(*) < 2 OR min(x) = max(x) THEN 0.0 ELSE regr_intercept(y, x) END AS b
FROM r GROUP BY ALL
"""

MOS_TRAIN_TEST_SQL = """
WITH r AS (SELECT *, hour(forecast_time) AS h, step_id % 8 AS lc,
             CASE WHEN forecast_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00' THEN 'train'
                  WHEN forecast_time >= TIMESTAMPTZ '2020-07-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' THEN 'validation'
                  WHEN forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00' THEN 'test' END AS split
           FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
c AS (SELECT station, h, lc, CASE WHEN count(*) < 2 OR min(gdps_2t) = max(gdps_2t) THEN 1.0 ELSE regr_slope(obs_2t, gdps_2t) END AS w,
             CASE WHEN count(*) < 2 OR min(gdps_2t) = max(gdps_2t) THEN 0.0 ELSE regr_intercept(obs_2t, gdps_2t) END AS b
      FROM r WHERE split = 'train' GROUP BY ALL),
s AS (SELECT r.split, r.obs_2t, r.gdps_2t, coalesce(c.w, 1.0) * r.gdps_2t + coalesce(c.b, 0.0) AS pred FROM r
      LEFT JOIN c USING (station, h, lc) WHERE r.split IN ('validation', 'test')),
names AS (SELECT * FROM (VALUES ('validation'), ('test')) t(split))
SELECT names.split, count(s.obs_2t) AS n, sqrt(avg((s.gdps_2t - s.obs_2t) ^ 2)) AS rmse_raw,
       sqrt(avg((s.pred - s.obs_2t) ^ 2)) AS rmse_corrected
FROM names LEFT JOIN s USING (split) GROUP BY names.split
"""

CONSTANT_BASELINES_SQL = """
WITH r AS (SELECT forecast_time, gdps_2t - obs_2t AS e FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
t AS (SELECT avg(abs(e)) AS ma, quantile_cont(abs(e), 0.5) AS md FROM r WHERE forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00'),
b AS (SELECT 'zero' AS baseline, 0.0 AS e FROM t UNION ALL SELECT 'plus_mean_abs', ma FROM t UNION ALL SELECT 'minus_mean_abs', -ma FROM t
      UNION ALL SELECT 'plus_median_abs', md FROM t UNION ALL SELECT 'minus_median_abs', -md FROM t)
SELECT b.baseline, b.e, count(r.e) AS n, avg(abs(r.e - b.e)) AS mae, sqrt(avg((r.e - b.e) ^ 2)) AS rmse
FROM b CROSS JOIN (SELECT * FROM r WHERE forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00') r GROUP BY b.baseline, b.e
"""

STATION_BASELINES_SQL = """
WITH r AS (SELECT station, forecast_time, gdps_2t - obs_2t AS e FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
s AS (SELECT station, abs(avg(e)) AS m, abs(quantile_cont(e, 0.5)) AS md FROM r
      WHERE forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' GROUP BY station),
t AS (SELECT r.e, coalesce(s.m, 0) AS m, coalesce(s.md, 0) AS md FROM r LEFT JOIN s USING (station)
      WHERE r.forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00'),
u AS (SELECT 'plus_mean' AS baseline, e - m AS d FROM t UNION ALL SELECT 'minus_mean', e + m FROM t
      UNION ALL SELECT 'plus_median', e - md FROM t UNION ALL SELECT 'minus_median', e + md FROM t)
SELECT baseline, count(*) AS n, avg(abs(d)) AS mae, sqrt(avg(d ^ 2)) AS rmse FROM u GROUP BY baseline
"""

PERSISTENCE_DEBIAS_SQL = """
SELECT t.station, t.forecast_time, t.step_id,
       t.gdps_2t - coalesce(sum(h.gdps_2t - h.obs_2t), 0) / 7 AS prediction
FROM pairs t LEFT JOIN pairs h ON h.station = t.station AND h.step_id = t.step_id
  AND h.forecast_time IN (t.forecast_time - INTERVAL 1 DAY, t.forecast_time - INTERVAL 2 DAY, t.forecast_time - INTERVAL 3 DAY,
                          t.forecast_time - INTERVAL 4 DAY, t.forecast_time - INTERVAL 5 DAY, t.forecast_time - INTERVAL 6 DAY)
  AND h.gdps_2t IS NOT NULL AND h.obs_2t IS NOT NULL AND h.obs_valid < t.forecast_time
WHERE t.gdps_2t IS NOT NULL
GROUP BY t.station, t.forecast_time, t.step_id, t.gdps_2t
"""

LAST_YEAR_BASELINE_SQL = """
WITH r AS (SELECT *, strftime(forecast_time, '%m-%d') AS md, gdps_2t - obs_2t AS e FROM pairs
           WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
h AS (SELECT station, md, avg(e) AS e_hat FROM r WHERE forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' GROUP BY ALL)
SELECT r.station, r.forecast_time, r.step_id, coalesce(h.e_hat, 0.0) AS e_hat FROM r LEFT JOIN h USING (station, md)
WHERE r.forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00'
"""

ADAPT_NEW_STATIONS_SQL = """
WITH r AS (SELECT * FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
f AS (SELECT station, min(forecast_time) AS first_run FROM r GROUP BY station),
c AS (SELECT station, count(*) AS n, avg(obs_2t - gdps_2t) AS c FROM r
      WHERE forecast_time < TIMESTAMPTZ '2021-06-01 00:00:00+00' GROUP BY station),
s AS (SELECT DISTINCT station FROM pairs)
SELECT s.station, coalesce(f.first_run >= TIMESTAMPTZ '2020-07-01 00:00:00+00', false) AS is_new,
       CASE WHEN coalesce(f.first_run >= TIMESTAMPTZ '2020-07-01 00:00:00+00', false) THEN coalesce(c.n, 0) ELSE 0 END AS n_fit,
       CASE WHEN coalesce(f.first_run >= TIMESTAMPTZ '2020-07-01 00:00:00+00', false) THEN coalesce(c.c, 0.0) ELSE 0.0 END AS correction
FROM s LEFT JOIN f USING (station) LEFT JOIN c USING (station)
"""

ADAPTATION_CURVE_SQL = """
WITH r AS (SELECT station, forecast_time, obs_2t - gdps_2t AS d FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
f AS (SELECT station, min(forecast_time) AS F FROM r GROUP BY station HAVING min(forecast_time) >= TIMESTAMPTZ '2020-07-01 00:00:00+00'),
l AS (SELECT * FROM (VALUES (7), (14), (30), (60), (90)) v(L)),
c AS (SELECT f.station, f.F, l.L, (SELECT count(*) FROM r WHERE r.station = f.station AND r.forecast_time >= f.F
                                     AND r.forecast_time < f.F + to_days(l.L)) AS n_train,
             coalesce((SELECT avg(d) FROM r WHERE r.station = f.station AND r.forecast_time >= f.F
                       AND r.forecast_time < f.F + to_days(l.L)), 0.0) AS corr FROM f CROSS JOIN l)
SELECT c.station, CAST(c.L AS INTEGER) AS train_days, c.n_train, count(r.d) AS n_test, sqrt(avg((r.d - c.corr) ^ 2)) AS rmse
FROM c LEFT JOIN r ON r.station = c.station AND r.forecast_time >= c.F + INTERVAL 90 DAY AND r.forecast_time < c.F + INTERVAL 180 DAY
GROUP BY c.station, c.L, c.n_train
"""

BACKTEST_SCORES_SQL = """
WITH r AS (SELECT station, step_id, forecast_time, obs_2t, gdps_2t, gdps_2t - obs_2t AS e FROM pairs
           WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
s AS (SELECT CAST(i AS INTEGER) AS fold, TIMESTAMPTZ '2020-12-01 00:00:00+00' + to_months(CAST(i AS INTEGER)) AS start FROM range(12) x(i)),
b AS (SELECT s.fold, r.station, r.step_id, avg(r.e) AS bias FROM s JOIN r
      ON r.forecast_time >= s.start - INTERVAL 1 DAY - INTERVAL 90 DAY AND r.forecast_time < s.start - INTERVAL 1 DAY GROUP BY ALL),
t AS (SELECT s.fold, s.start, r.obs_2t - (r.gdps_2t - coalesce(b.bias, 0.0)) AS d FROM s
      JOIN r ON r.forecast_time >= s.start AND r.forecast_time < s.start + INTERVAL 30 DAY
      LEFT JOIN b ON b.fold = s.fold AND b.station = r.station AND b.step_id = r.step_id),
per AS (SELECT s.fold, s.start AS test_start, count(t.d) AS n, avg(abs(t.d)) AS mae, sqrt(avg(t.d ^ 2)) AS rmse
        FROM s LEFT JOIN t USING (fold) GROUP BY s.fold, s.start)
SELECT * FROM per
UNION ALL
SELECT -1, NULL, sum(n), avg(CASE WHEN n > 0 THEN mae END), avg(CASE WHEN n > 0 THEN rmse END) FROM per
"""

GAUSSIAN_MOS_SQL = """
WITH r AS (SELECT gdps_2t AS x, obs_2t AS y FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL
           AND forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00'),
m AS (SELECT count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, min(x) < max(x) AND count(*) >= 2 AS ok FROM r),
s AS (SELECT regr_intercept(sqrt(pi() / 2) * abs(r.y - m.a - m.b * r.x), r.x) AS c,
             regr_slope(sqrt(pi() / 2) * abs(r.y - m.a - m.b * r.x), r.x) AS d FROM r CROSS JOIN m)
SELECT m.n, CASE WHEN ok THEN a END AS a, CASE WHEN ok THEN b END AS b, CASE WHEN ok THEN c END AS c,
       CASE WHEN ok THEN d END AS d FROM m CROSS JOIN s
"""
