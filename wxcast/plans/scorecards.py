"""Side-by-side scores: elements, correctors, station sets and training lengths.

All scores of one job come from sums that Spark combines before it shuffles them.
"""
from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.scores import angular_error
from wxcast.operators.features import TARGET_DEVIATION
from wxcast.operators.folds import month_starts
from wxcast.operators.linear import fit_cells
from wxcast.operators.tables import metrics_unpivot, tagged_union
from wxcast.plans.correctors import DAY, MOS_SPLITS, mos_cells
from wxcast.plans.verification import monthly_corrections
from wxcast.sources.pairs import in_range, load_pairs, scored_rows
from wxcast.sources.tables import read_table

# Forecast elements that stations measure too.
MEASURED = ["2t", "2d", "10si", "prmsl", "2r", "10wdir"]
DIRECTION = "10wdir"


def verification_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every measured element by lead, with the least and greatest RMSE of a station.

    A direction's error is the smallest angle in radians; it has no sign, so its bias is NULL.
    """

    def error(element: str) -> Column:
        forecast, observed = F.col(f"gdps_{element}"), F.col(f"obs_{element}")
        return angular_error(forecast, observed) if element == DIRECTION else forecast - observed

    entries = F.array(*[F.struct(F.lit(e).alias("element"), error(e).alias("error")) for e in MEASURED])
    errors = load_pairs(spark, root).select(
        "station", "step_id", F.explode(F.filter(entries, lambda x: x["error"].isNotNull())).alias("x")
    ).select("station", "step_id", "x.*")
    stations = errors.groupBy("element", "step_id", "station").agg(
        F.count("error").alias("n"), F.sum("error").alias("total"),
        F.sum(F.abs("error")).alias("absolute"), F.sum(F.col("error") * F.col("error")).alias("squared"),
    )
    own = F.sqrt(F.col("squared") / F.col("n"))
    n = F.sum("n")
    return stations.groupBy("element", "step_id").agg(
        n.alias("n"), F.when(F.col("element") != DIRECTION, F.sum("total") / n).alias("bias"),
        (F.sum("absolute") / n).alias("mae"), F.sqrt(F.sum("squared") / n).alias("rmse"),
        F.count("station").alias("n_stations"), F.min(own).alias("best_rmse"), F.max(own).alias("worst_rmse"),
    )


def corrector_comparison(spark: SparkSession, root: str, history_days: int = 29) -> DataFrame:
    """The raw forecast, a persistence, a monthly and a linear corrector on the same test rows, by lead."""
    rows = mos_cells(scored_rows(load_pairs(spark, root))).withColumn("run_month", F.month("forecast_time"))
    train = rows.where(in_range("forecast_time", *MOS_SPLITS["train"]))
    begin, end = MOS_SPLITS["test"]
    first = (datetime.fromisoformat(begin) - timedelta(days=history_days)).isoformat(" ")

    # Only runs a whole number of days earlier count, so a frame holds one run a day.
    seconds = F.unix_seconds("forecast_time")
    earlier = (
        Window.partitionBy("station", "step_id", F.pmod(seconds, F.lit(DAY)))
        .orderBy(F.floor(seconds / DAY)).rangeBetween(-history_days, -1)
    )
    recent = rows.where(in_range("forecast_time", first, end)).withColumn(
        "history", F.collect_list(F.struct("error", "obs_valid")).over(earlier)
    )
    known = F.filter("history", lambda h: h["obs_valid"] < F.col("forecast_time"))
    bias = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, h: a + h["error"]) / F.size(known))
    test = recent.withColumn("recent_bias", bias).where(in_range("forecast_time", begin, end))

    cell = ["station", "run_hour", "lead_cycle"]
    test = test.join(monthly_corrections(train), ["station", "run_month", "step_id"], "left").join(
        fit_cells(train, cell, "gdps_2t", "obs_2t").select(*cell, "w", "b"), cell, "left"
    )
    forecast, zero = F.col("gdps_2t"), F.lit(0.0)
    predictions = {
        "raw": forecast,
        "persistence": forecast - F.coalesce("recent_bias", zero),
        "monthly": forecast + F.coalesce("correction", zero),
        "mos": F.coalesce(F.col("w") * forecast + F.col("b"), forecast),
    }
    errors = test.select("step_id", *[(p - F.col("obs_2t")).alias(name) for name, p in predictions.items()])
    scores = errors.groupBy("step_id").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(
            F.avg(name).alias("bias"), F.avg(F.abs(name)).alias("mae"), F.avg(F.col(name) * F.col(name)).alias("mse")
        ).alias(name) for name in predictions
    ])
    raw_mse = F.col("raw.mse")
    return scores.select("step_id", "n", F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("corrector"), F.col(name)["bias"].alias("bias"), F.col(name)["mae"].alias("mae"),
            F.sqrt(F.col(name)["mse"]).alias("rmse"),
            F.when(raw_mse > 0, 1 - F.col(name)["mse"] / raw_mse).alias("skill"),
        ) for name in predictions
    ]))).select("corrector", "step_id", "n", "bias", "mae", "rmse", "skill")


def long_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores of all correctors and of all forecast elements in one long table, a score per row."""

    def long(wide: DataFrame, series: str) -> DataFrame:
        scores = [c for c in wide.columns if c not in (series, "step_id")]
        doubles = wide.select(F.col(series).alias("series"), "step_id", *[F.col(c).cast("double") for c in scores])
        return metrics_unpivot(doubles, ["series", "step_id"], scores)

    both = {"corrector": corrector_comparison(spark, root), "element": verification_scorecard(spark, root)}
    stacked = tagged_union({series: long(wide, series) for series, wide in both.items()}, "evaluation")
    return stacked.select("evaluation", "series", "step_id", "variable", "value")


def evaluation_set_scores(spark: SparkSession, root: str) -> DataFrame:
    """A corrector trained on the reference stations, scored on all, the reference and the new stations."""
    subset = F.col("subset")
    members = read_table(spark, root, "stations").groupBy("station").agg(
        F.coalesce(F.bool_or(subset == "reference"), F.lit(False)).alias("reference"),
        F.coalesce(F.bool_or(subset == "bootstrap"), F.lit(False)).alias("bootstrap"),
    ).withColumn("full", F.lit(True))
    rows = mos_cells(scored_rows(load_pairs(spark, root))).join(members, "station")
    cell = ["run_hour", "lead_cycle"]
    train = rows.where(in_range("forecast_time", *MOS_SPLITS["train"]) & F.col("reference"))
    # At most 24 x 8 cells, whatever the input.
    fits = F.broadcast(fit_cells(train, cell, "gdps_2t", "obs_2t").select(*cell, "w", "b"))
    held_out = rows.where(in_range("forecast_time", MOS_SPLITS["validation"][0], MOS_SPLITS["test"][1])).join(fits, cell, "left")
    corrected = F.coalesce(F.col("w") * F.col("gdps_2t") + F.col("b"), F.col("gdps_2t")) - F.col("obs_2t")
    squares = held_out.select(
        "forecast_time", "full", "reference", "bootstrap",
        (F.col("error") * F.col("error")).alias("raw"), (corrected * corrected).alias("corrected"),
    )
    groups = [(split, chosen) for split in ("validation", "test") for chosen in ("full", "reference", "bootstrap")]

    def score(split: str, chosen: str) -> Column:
        here = in_range("forecast_time", *MOS_SPLITS[split]) & F.col(chosen)
        return F.struct(
            F.lit(split).alias("split"), F.lit(chosen).alias("station_set"), F.count_if(here).alias("n"),
            F.sqrt(F.avg(F.when(here, F.col("raw")))).alias("rmse_raw"),
            F.sqrt(F.avg(F.when(here, F.col("corrected")))).alias("rmse_corrected"),
        )

    scores = squares.agg(*[score(*g).alias("_".join(g)) for g in groups])
    return scores.select(F.inline(F.array(*["_".join(g) for g in groups]))).withColumn(
        "loss", F.col("rmse_corrected") / TARGET_DEVIATION
    )


def training_length_scores(
    spark: SparkSession, root: str, first: datetime = datetime(2020, 8, 1), last: datetime = datetime(2021, 11, 1),
    lengths: tuple[int, ...] = (30, 90, 180, 270, 365),
) -> DataFrame:
    """Each month's scores after training a linear corrector on the days before it, for several lengths.

    Ranges are whole days, so the pair rows are summed once per cell and day.  Fits and squared
    errors then follow from sums of those sums: no pair row is copied into the ranges that hold it.
    """
    epoch = datetime(1970, 1, 1)
    starts = [(t - epoch).days for t in month_starts(first, last + timedelta(days=32))]
    months = list(zip(starts, starts[1:]))
    x, r = F.col("gdps_2t"), F.col("obs_2t") - F.col("gdps_2t")
    sums = {"n": F.lit(1), "x": x, "r": r, "xx": x * x, "xr": x * r, "rr": r * r}
    cell = ["station", "run_hour", "lead_cycle"]

    def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums], F.min("low").alias("low"), F.max("high").alias("high"))

    daily = summed(mos_cells(scored_rows(load_pairs(spark, root))).select(
        *cell, F.floor(F.unix_seconds("forecast_time") / DAY).alias("day"),
        *[c.alias(s) for s, c in sums.items()], x.alias("low"), x.alias("high"),
    ), [*cell, "day"])

    ranges = F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(days).alias("train_days")) for start, _ in months for days in lengths
    ])
    day = F.col("day")
    used = F.filter(ranges, lambda f: (day < f["start"]) & (day >= f["start"] - f["train_days"]))
    train = summed(daily.select("*", F.inline(used)), [*cell, "start", "train_days"])
    n, mean_x, mean_r = F.col("n"), F.col("x") / F.col("n"), F.col("r") / F.col("n")
    slope = (F.col("xr") / n - mean_x * mean_r) / (F.col("xx") / n - mean_x * mean_x)
    # The corrector adds g * forecast + h to the forecast; untrained cells add nothing.
    fitted = train.withColumn("g", F.when((n > 1) & (F.col("low") < F.col("high")), slope)).select(
        *cell, "start", "train_days", n.alias("n_train"),
        F.coalesce("g", F.lit(0.0)).alias("g"), F.coalesce(mean_r - F.col("g") * mean_x, F.lit(0.0)).alias("h"),
    )

    held_in = F.filter(F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in months]),
                       lambda m: (day >= m["start"]) & (day < m["end"]))
    validation = summed(daily.select("*", F.inline(held_in)), [*cell, "start"]).withColumn(
        "train_days", F.explode(F.array(*map(F.lit, lengths)))
    )
    g, h = F.coalesce("g", F.lit(0.0)), F.coalesce("h", F.lit(0.0))
    left_over = (
        F.col("rr") + g * g * F.col("xx") + h * h * n - 2 * g * F.col("xr") - 2 * h * F.col("r") + 2 * g * h * F.col("x")
    )
    scores = validation.join(fitted, [*cell, "start", "train_days"], "full").groupBy("start", "train_days").agg(
        F.sum("n_train").alias("n_train"), F.sum("n").alias("n"),
        F.sum("rr").alias("raw"), F.sum(F.greatest(left_over, F.lit(0.0))).alias("corrected"),
    )
    every = spark.range(1).select(F.inline(ranges))
    return every.join(scores, ["start", "train_days"], "left").select(
        F.timestamp_seconds(F.col("start").cast("long") * DAY).alias("val_start"), "train_days",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.sqrt(F.col("raw") / F.col("n")).alias("rmse_raw"), F.sqrt(F.col("corrected") / F.col("n")).alias("rmse_corrected"),
    )


# Reference SQL (DuckDB) of the jobs above, for tests.

VERIFICATION_SCORECARD_SQL = """
WITH e AS (
  SELECT '2t' AS element, station, step_id, gdps_2t - obs_2t AS e FROM pairs
  UNION ALL SELECT '2d', station, step_id, gdps_2d - obs_2d FROM pairs
  UNION ALL SELECT '10si', station, step_id, gdps_10si - obs_10si FROM pairs
  UNION ALL SELECT 'prmsl', station, step_id, gdps_prmsl - obs_prmsl FROM pairs
  UNION ALL SELECT '2r', station, step_id, gdps_2r - obs_2r FROM pairs
  UNION ALL SELECT '10wdir', station, step_id,
    acos(greatest(-1, least(1, cos(radians(gdps_10wdir - obs_10wdir))))) FROM pairs
    WHERE gdps_10wdir IS NOT NULL AND obs_10wdir IS NOT NULL),
s AS (SELECT element, step_id, station, sqrt(avg(e * e)) AS own FROM e WHERE e IS NOT NULL GROUP BY ALL),
b AS (SELECT element, step_id, count(*) AS n_stations, min(own) AS best, max(own) AS worst FROM s GROUP BY ALL)
SELECT e.element, e.step_id, count(*) AS n, CASE WHEN e.element <> '10wdir' THEN avg(e) END AS bias, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, any_value(n_stations), any_value(best), any_value(worst)
FROM e JOIN b USING (element, step_id) WHERE e IS NOT NULL GROUP BY e.element, e.step_id
"""

CORRECTOR_COMPARISON_SQL = """
WITH r AS (SELECT *, hour(forecast_time) AS h, step_id % 8 AS k, month(forecast_time) AS m FROM pairs
           WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
tr AS (SELECT * FROM r WHERE forecast_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00'),
te AS (SELECT * FROM r WHERE forecast_time >= TIMESTAMPTZ '2020-12-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00'),
mo AS (SELECT station, m, step_id, avg(obs_2t - gdps_2t) AS c FROM tr GROUP BY ALL),
fit AS (SELECT station, h, k, covar_pop(obs_2t, gdps_2t) / var_pop(gdps_2t) AS w, avg(obs_2t) AS my, avg(gdps_2t) AS mx
        FROM tr GROUP BY ALL HAVING count(*) > 1 AND min(gdps_2t) < max(gdps_2t)),
pe AS (SELECT t.station, t.forecast_time, t.step_id, avg(p.gdps_2t - p.obs_2t) AS c
       FROM (SELECT DISTINCT station, forecast_time, step_id FROM te) t JOIN r p ON p.station = t.station AND p.step_id = t.step_id
        AND p.obs_valid < t.forecast_time AND (epoch(t.forecast_time) - epoch(p.forecast_time)) % 86400 = 0
        AND p.forecast_time < t.forecast_time AND p.forecast_time >= t.forecast_time - INTERVAL 29 DAY GROUP BY ALL),
x AS (SELECT te.step_id, te.obs_2t AS o, te.gdps_2t AS raw, te.gdps_2t - coalesce(pe.c, 0) AS persistence,
             te.gdps_2t + coalesce(mo.c, 0) AS monthly, coalesce(w * (te.gdps_2t - mx) + my, te.gdps_2t) AS mos
      FROM te LEFT JOIN pe ON pe.station = te.station AND pe.forecast_time = te.forecast_time AND pe.step_id = te.step_id
      LEFT JOIN mo ON mo.station = te.station AND mo.m = te.m AND mo.step_id = te.step_id
      LEFT JOIN fit ON fit.station = te.station AND fit.h = te.h AND fit.k = te.k),
u AS (SELECT 'raw' AS corrector, step_id, raw - o AS e, raw - o AS e0 FROM x
      UNION ALL SELECT 'persistence', step_id, persistence - o, raw - o FROM x
      UNION ALL SELECT 'monthly', step_id, monthly - o, raw - o FROM x
      UNION ALL SELECT 'mos', step_id, mos - o, raw - o FROM x)
SELECT corrector, step_id, count(*) AS n, avg(e), avg(abs(e)), sqrt(avg(e * e)),
       CASE WHEN avg(e0 * e0) > 0 THEN 1 - avg(e * e) / avg(e0 * e0) END FROM u GROUP BY ALL
"""

EVALUATION_SET_SCORES_SQL = """
WITH r AS (SELECT p.*, hour(forecast_time) AS h, step_id % 8 AS k,
                  CASE WHEN forecast_time < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN NULL
                       WHEN forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00' THEN 'train'
                       WHEN forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' THEN 'validation'
                       WHEN forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00' THEN 'test' END AS split
           FROM pairs p WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL AND station IN (SELECT station FROM stations)),
fit AS (SELECT h, k, covar_pop(obs_2t, gdps_2t) / var_pop(gdps_2t) AS w, avg(obs_2t) AS my, avg(gdps_2t) AS mx FROM r
        WHERE split = 'train' AND station IN (SELECT station FROM stations WHERE subset = 'reference')
        GROUP BY ALL HAVING count(*) > 1 AND min(gdps_2t) < max(gdps_2t)),
x AS (SELECT split, station, gdps_2t - obs_2t AS e, coalesce(w * (gdps_2t - mx) + my, gdps_2t) - obs_2t AS c FROM r LEFT JOIN fit USING (h, k)),
sets AS (SELECT DISTINCT 'full' AS station_set, station FROM stations UNION ALL SELECT DISTINCT subset, station FROM stations),
g AS (SELECT * FROM (VALUES ('validation'), ('test')) a(split) CROSS JOIN (VALUES ('full'), ('reference'), ('bootstrap')) b(station_set)),
y AS (SELECT * FROM x JOIN sets USING (station))
SELECT g.split, g.station_set, count(e) AS n, sqrt(avg(e * e)), sqrt(avg(c * c)), sqrt(avg(c * c)) / 12.662
FROM g LEFT JOIN y ON y.split = g.split AND y.station_set = g.station_set GROUP BY ALL
"""

TRAINING_LENGTH_SCORES_SQL = """
WITH r AS (SELECT *, hour(forecast_time) AS h, step_id % 8 AS k FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL),
f AS (SELECT TIMESTAMPTZ '2020-08-01 00:00:00+00' + to_months(CAST(i AS INTEGER)) AS start, CAST(d AS INTEGER) AS days
      FROM range(16) m(i) CROSS JOIN (VALUES (30), (90), (180), (270), (365)) l(d)),
tr AS (SELECT start, days, station, h, k, count(*) AS n, min(gdps_2t) < max(gdps_2t) AND count(*) > 1 AS ok,
              covar_pop(obs_2t, gdps_2t) / nullif(var_pop(gdps_2t), 0) AS w, avg(obs_2t) AS my, avg(gdps_2t) AS mx
       FROM f JOIN r ON forecast_time < start AND forecast_time >= start - to_days(days) GROUP BY ALL),
v AS (SELECT f.start, f.days, gdps_2t - obs_2t AS e, CASE WHEN ok THEN w * (gdps_2t - mx) + my ELSE gdps_2t END - obs_2t AS c
      FROM f JOIN r ON forecast_time >= f.start AND forecast_time < f.start + INTERVAL 1 MONTH
      LEFT JOIN tr ON tr.start = f.start AND tr.days = f.days AND tr.station = r.station AND tr.h = r.h AND tr.k = r.k),
a AS (SELECT start, days, sum(n) AS n_train FROM tr GROUP BY ALL),
b AS (SELECT start, days, count(*) AS n, sqrt(avg(e * e)) AS raw, sqrt(avg(c * c)) AS cor FROM v GROUP BY ALL)
SELECT start, days, CAST(coalesce(n_train, 0) AS BIGINT), coalesce(n, 0), raw, cor
FROM f LEFT JOIN a USING (start, days) LEFT JOIN b USING (start, days)
"""

LONG_SCORES_SQL = "WITH c(series, step_id, n, bias, mae, rmse, skill) AS (" + CORRECTOR_COMPARISON_SQL + """),
e(series, step_id, n, bias, mae, rmse, n_stations, best_rmse, worst_rmse) AS (""" + VERIFICATION_SCORECARD_SQL + """),
cd AS (SELECT series, step_id, COLUMNS(* EXCLUDE (series, step_id))::DOUBLE FROM c),
ed AS (SELECT series, step_id, COLUMNS(* EXCLUDE (series, step_id))::DOUBLE FROM e)
SELECT 'corrector', series, step_id, variable, value FROM cd UNPIVOT INCLUDE NULLS (value FOR variable IN (n, bias, mae, rmse, skill))
UNION ALL
SELECT 'element', series, step_id, variable, value FROM ed
UNPIVOT INCLUDE NULLS (value FOR variable IN (n, bias, mae, rmse, n_stations, best_rmse, worst_rmse))
"""
