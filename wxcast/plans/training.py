"""Training sets, batching, history windows and backtest folds."""
from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.timekeys import forecast_id, model_version
from wxcast.operators.features import network_features, target_scaled
from wxcast.operators.folds import FoldPart, calendar_fold_parts, fold_summary
from wxcast.operators.ranking import with_positions
from wxcast.operators.tables import DEFAULT_SPLIT, date_split, transform_chain
from wxcast.sources.pairs import KEY, in_range, load_pairs, scored_rows
from wxcast.sources.tables import read_table, utc_time

N_STATIONS = 1226
DAY = 86400


def fixed_size_batches(spark: SparkSession, root: str, size: int = 10000) -> DataFrame:
    """Batches of exactly ``size`` rows in run order; only the last may be short."""
    p = load_pairs(spark, root).select(*KEY)
    pos = with_positions(p, ["forecast_time", "station", "step_id"])
    return pos.select(*KEY, F.floor(F.col("position") / size).cast("long").alias("batch_id"))


def fraction_bounds(n: int, train: float, validation: float) -> tuple[int, int]:
    """Positions at which validation and test start; fractions count as written, so 0.7 + 0.1 is 0.8."""
    first, second = Fraction(str(train)), Fraction(str(validation))
    return math.floor(first * n), math.floor((first + second) * n)


def fraction_split(spark: SparkSession, root: str, train: float = 0.7, validation: float = 0.1) -> DataFrame:
    """Ordered train/validation/test split by row count in run order."""
    p = load_pairs(spark, root).select(*KEY)
    n = p.count()
    pos = with_positions(p, ["forecast_time", "station", "step_id"])
    n_train, n_val = fraction_bounds(n, train, validation)
    return pos.select(
        *KEY,
        F.when(F.col("position") < n_train, "train")
        .when(F.col("position") < n_val, "validation")
        .otherwise("test")
        .alias("split"),
    )


def random_split(spark: SparkSession, root: str, seed: int = 7, fractions=(0.7, 0.1, 0.2)) -> DataFrame:
    """Seeded random train/validation/test split by a hash of the row key (repeatable, no ordering)."""
    p = load_pairs(spark, root).select(*KEY)
    u = F.pmod(F.xxhash64(F.lit(seed), *KEY), F.lit(1 << 30)) / float(1 << 30)
    a, b = fractions[0], fractions[0] + fractions[1]
    return p.select(*KEY, F.when(u < a, "train").when(u < b, "validation").otherwise("test").alias("split"))


def shuffle_examples(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A full seeded permutation: positions 0..n-1 ordered by a seeded hash of the key."""
    p = load_pairs(spark, root).select(*KEY)
    keyed = p.withColumn("_h", F.xxhash64(F.lit(seed), *KEY))
    pos = with_positions(keyed, ["_h", *KEY])
    return pos.select(*KEY, "position")


def step_examples(spark: SparkSession, root: str, length: int = N_STATIONS, n_steps: int = 81) -> DataFrame:
    """One padded example per (run, step): stations in code order, then padding.

    A group is bounded by the station count; a group longer than ``length``
    raises an error.
    """
    rows = scored_rows(load_pairs(spark, root)).where(F.col("step_id") < n_steps)
    g = rows.groupBy("forecast_time", "step_id").agg(
        F.sort_array(F.collect_list(F.struct("station", "obs_2t", "gdps_2t"))).alias("m")
    )
    n = F.size("m")
    pad = F.lit(length) - n
    checked = g.withColumn(
        "n_real",
        F.when(n > length, F.raise_error(F.lit(f"step example longer than {length} stations"))).otherwise(n).cast("int"),
    )
    return checked.select(
        "forecast_time",
        "step_id",
        "n_real",
        F.concat(F.transform("m", lambda x: x["station"]), F.array_repeat(F.lit(None).cast("string"), pad)).alias("stations"),
        F.concat(F.transform("m", lambda x: x["obs_2t"]), F.array_repeat(F.lit(0.0), pad)).alias("obs"),
        F.concat(F.transform("m", lambda x: x["gdps_2t"]), F.array_repeat(F.lit(0.0), pad)).alias("forecast"),
        F.concat(F.array_repeat(F.lit(False), F.col("n_real")), F.array_repeat(F.lit(True), pad)).alias("padding"),
    )


def history_densify(spark: SparkSession, root: str, n_days: int = 30, n_steps: int = 81) -> DataFrame:
    """Dense station x day x lead cube of the 00 UTC runs over the last ``n_days`` days."""
    p = load_pairs(spark, root)
    last_day = p.where(F.hour("forecast_time") == 0).agg(F.max(F.to_date("forecast_time")).alias("t")).first()["t"]
    stations = p.select("station").distinct()
    if last_day is None:
        return stations.select(
            "station", F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("step_id"),
            F.lit(None).cast("double").alias("obs_2t"), F.lit(None).cast("double").alias("gdps_2t"),
        ).limit(0)
    first_day = last_day - timedelta(days=n_days - 1)
    cube = stations.select(
        "station", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    ).select("station", "day", F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))).alias("step_id"))
    runs = p.where(
        in_range("forecast_time", first_day.isoformat(), (last_day + timedelta(days=1)).isoformat())
        & (F.hour("forecast_time") == 0)
    ).select("station", F.to_date("forecast_time").alias("day"), "step_id", "obs_2t", "gdps_2t")
    return cube.join(runs, ["station", "day", "step_id"], "left")


def _visible_history(p: DataFrame, span_days: int) -> DataFrame:
    """Collect, per row, the earlier rows of the same station, lead and time of day within ``span_days``.

    Only rows a whole number of days earlier can be looked up, so the window is
    also split by time of day: a partition holds one station-lead-hour series,
    bounded by the number of runs rather than by data volume, and each frame
    holds at most ``span_days`` rows. Rows without an error are left out.
    """
    t = F.unix_seconds("forecast_time")
    w = (
        Window.partitionBy("station", "step_id", F.pmod(t, F.lit(DAY)))
        .orderBy(t)
        .rangeBetween(-span_days * DAY, -1)
    )
    bias = F.col("gdps_2t") - F.col("obs_2t")
    entry = F.when(
        bias.isNotNull(),
        F.struct(t.alias("t"), bias.alias("bias"), F.col("obs_valid").alias("obs_valid")),
    )
    return p.withColumn("_hist", F.collect_list(entry).over(w))


def history_window(spark: SparkSession, root: str, n_days: int = 30) -> DataFrame:
    """Trailing same-hour, same-lead errors, hiding reports not yet known at the run time."""
    p = load_pairs(spark, root)
    h = _visible_history(p, n_days)
    ago = F.transform("_hist", lambda e: F.floor((F.unix_seconds("forecast_time") - e["t"]) / DAY).cast("int"))
    known = F.transform("_hist", lambda e: F.when(e["obs_valid"] < F.col("forecast_time"), e["bias"]))

    def on_days(series):
        """The known error of each day, NULL where the series has none (position 0 is no entry)."""
        return F.transform(
            F.sequence(F.lit(n_days), F.lit(1), F.lit(-1)),
            lambda day: F.get(series["known"], F.array_position(series["ago"], day).cast("int") - 1),
        )

    # Bound by an outer transform, both arrays are made once per row and not once per day.
    hist = F.transform(F.array(F.struct(ago.alias("ago"), known.alias("known"))), on_days)[0]
    return h.select(*KEY, hist.cast("array<double>").alias("history"))


def training_export(spark: SparkSession, root: str) -> DataFrame:
    """Features, target and time keys of 2019 training and 2020 validation runs."""
    from wxcast.operators.features import training_features

    return training_features(load_pairs(spark, root))


def network_input(stations: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Transform of pair rows into normalised features, target and the ids that select embeddings.

    Rows without one of the features are left out; a missing report gives a NULL target, and a
    station that the catalogue lacks the id -1.
    """
    ids = stations.groupBy("station").agg(F.min("station_id").cast("long").alias("station_id"))

    def prepare(pairs: DataFrame) -> DataFrame:
        rows = pairs.select(
            *KEY, forecast_id(F.col("forecast_time")).alias("forecast_id"), model_version(F.col("forecast_time")).alias("model_id"),
            F.array(*network_features()).alias("features"), target_scaled(F.col("obs_2t")).alias("target"),
        ).where(F.forall("features", lambda x: x.isNotNull()))
        return rows.join(ids, "station", "left").select(
            *KEY, F.coalesce("station_id", F.lit(-1).cast("long")).alias("station_id"), "forecast_id", "model_id", "features", "target"
        )

    return prepare


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The networks' input: normalised features and target, and the ids that select embeddings."""
    return network_input(read_table(spark, root, "stations"))(load_pairs(spark, root))


def group_stations(rows: DataFrame) -> DataFrame:
    """One example per run and lead: its stations' ids, features and targets in order of their codes.

    An example is as long as the station list.
    """
    members = F.sort_array(F.collect_list(F.struct("station", "station_id", "features", "target")))
    grouped = rows.groupBy("forecast_time", "step_id", "split").agg(members.alias("m"))
    return grouped.select(
        "forecast_time", "step_id", "split", F.size("m").cast("long").alias("n_stations"),
        F.col("m.station_id").alias("station_ids"), F.col("m.features").alias("features"), F.col("m.target").alias("targets"),
    )


def attention_examples(spark: SparkSession, root: str, steps: list[Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """The attention model's examples from pair rows, by a chain of transforms that the caller may choose and order.

    Without ``steps`` rows are normalised and assembled, split by run time, and grouped.
    """
    if steps is None:
        steps = [network_input(read_table(spark, root, "stations")), lambda rows: date_split(rows, DEFAULT_SPLIT), group_stations]
    return transform_chain(load_pairs(spark, root), steps)


def calendar_folds(spark: SparkSession, root: str) -> DataFrame:
    """Monthly folds, 24 h gap, 90-day training cap: rows and time extremes per part."""
    parts = calendar_fold_parts(datetime(2020, 12, 1), datetime(2021, 11, 30))
    return fold_summary(spark, load_pairs(spark, root), parts)


def expanding_fold_parts(t0: datetime, t_end: datetime, month_days: int = 30, start: int = 3, period: int = 3) -> list[FoldPart]:
    """Growing training range, then validation and test, right-closed; t0 is in training."""
    m = timedelta(days=month_days)
    parts, j = [], 0
    while True:
        a = t0 + (start + period * j) * m
        b = a + period * m
        c = b + period * m
        if c > t_end:
            break
        parts += [
            FoldPart(j, "train", t0, a, left_closed=False, right_closed=True, include=t0),
            FoldPart(j, "validation", a, b, left_closed=False, right_closed=True),
            FoldPart(j, "test", b, c, left_closed=False, right_closed=True),
        ]
        j += 1
    return parts


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    p = load_pairs(spark, root)
    ext = p.agg(utc_time(F.min("forecast_time")).alias("a"), utc_time(F.max("forecast_time")).alias("b")).first()
    parts = [] if ext["a"] is None else expanding_fold_parts(*map(datetime.fromisoformat, ext))
    if not parts:
        return spark.createDataFrame([], "fold int, part string, n long, first_run timestamp, last_run timestamp")
    return fold_summary(spark, p, parts)


def training_length_folds(
    spark: SparkSession, root: str, test_start: datetime = datetime(2021, 6, 1), lengths=(7, 14, 30, 60, 90, 180, 365)
) -> DataFrame:
    """Training windows of several lengths before a fixed test start; last fifth validates."""
    parts = []
    for length in lengths:
        n_val = int(0.2 * length)
        begin = test_start - timedelta(days=length)
        split = test_start - timedelta(days=n_val)
        parts += [FoldPart(length, "train", begin, split), FoldPart(length, "validation", split, test_start)]
    return fold_summary(spark, load_pairs(spark, root), parts).withColumnRenamed("fold", "train_days")


# Reference SQL (DuckDB) of the jobs above, for tests.

FIXED_SIZE_BATCHES_SQL = """
SELECT station, forecast_time, step_id,
       CAST((row_number() OVER (ORDER BY forecast_time, station, step_id) - 1) // 10000 AS BIGINT) AS batch_id FROM pairs
"""

HISTORY_WINDOW_SQL = """
WITH o AS (SELECT t.station, t.forecast_time, t.step_id, i,
                  (SELECT h.gdps_2t - h.obs_2t FROM pairs h WHERE h.station = t.station AND h.step_id = t.step_id
                     AND h.forecast_time = t.forecast_time - to_days(CAST(30 - i AS INTEGER)) AND h.obs_valid < t.forecast_time) AS v
           FROM pairs t CROSS JOIN range(30) r(i))
SELECT station, forecast_time, step_id, list(v ORDER BY i) AS history FROM o GROUP BY ALL
"""

CALENDAR_FOLDS_SQL = """
WITH s AS (SELECT CAST(i AS INTEGER) AS fold, TIMESTAMPTZ '2020-12-01 00:00:00+00' + to_months(CAST(i AS INTEGER)) AS start FROM range(12) x(i)),
parts AS (SELECT fold, 'train' AS part, start - INTERVAL 1 DAY - INTERVAL 90 DAY AS a, start - INTERVAL 1 DAY AS b FROM s
          UNION ALL SELECT fold, 'test', start, start + INTERVAL 30 DAY FROM s)
SELECT fold, part, count(p.forecast_time) AS n, min(p.forecast_time) AS first_run, max(p.forecast_time) AS last_run
FROM parts LEFT JOIN pairs p ON p.forecast_time >= parts.a AND p.forecast_time < parts.b GROUP BY fold, part
"""

HISTORY_DENSIFY_SQL = """
WITH t AS (SELECT CAST(max(forecast_time) AS DATE) AS last_day FROM pairs WHERE hour(forecast_time) = 0),
days AS (SELECT CAST(t.last_day - CAST(i AS INTEGER) AS DATE) AS day FROM t CROSS JOIN range(30) r(i)),
cube AS (SELECT s.station, d.day, CAST(k AS INTEGER) AS step_id FROM (SELECT DISTINCT station FROM pairs) s
         CROSS JOIN days d CROSS JOIN range(81) x(k))
SELECT c.station, c.day, c.step_id, p.obs_2t, p.gdps_2t FROM cube c
LEFT JOIN pairs p ON p.station = c.station AND p.step_id = c.step_id AND hour(p.forecast_time) = 0
 AND CAST(p.forecast_time AS DATE) = c.day
"""

FRACTION_SPLIT_SQL = """
WITH r AS (SELECT station, forecast_time, step_id, row_number() OVER (ORDER BY forecast_time, station, step_id) - 1 AS i,
                  count(*) OVER () AS n FROM pairs)
SELECT station, forecast_time, step_id,
       CASE WHEN i < floor(0.7 * n) THEN 'train' WHEN i < floor(0.8 * n) THEN 'validation' ELSE 'test' END AS split FROM r
"""

TRAINING_LENGTH_FOLDS_SQL = """
WITH l AS (SELECT * FROM (VALUES (7), (14), (30), (60), (90), (180), (365)) v(L)),
parts AS (SELECT L, 'train' AS part, TIMESTAMPTZ '2021-06-01 00:00:00+00' - to_days(L) AS a,
                 TIMESTAMPTZ '2021-06-01 00:00:00+00' - to_days(CAST(floor(0.2 * L) AS INTEGER)) AS b FROM l
          UNION ALL
          SELECT L, 'validation', TIMESTAMPTZ '2021-06-01 00:00:00+00' - to_days(CAST(floor(0.2 * L) AS INTEGER)),
                 TIMESTAMPTZ '2021-06-01 00:00:00+00' FROM l)
SELECT CAST(L AS INTEGER) AS train_days, part, count(p.forecast_time) AS n, min(p.forecast_time) AS first_run,
       max(p.forecast_time) AS last_run
FROM parts LEFT JOIN pairs p ON p.forecast_time >= parts.a AND p.forecast_time < parts.b GROUP BY ALL
"""

TRAINING_EXPORT_SQL = """
SELECT station, forecast_time, step_id, CASE WHEN year(forecast_time) = 2019 THEN 'train' ELSE 'validation' END AS split,
       [gdps_2t, gdps_2d, gdps_10si, gdps_prmsl,
        sin(2 * pi() * dayofyear(forecast_time + to_seconds(step)) / 366.0),
        sin(2 * pi() * hour(forecast_time + to_seconds(step)) / 24.0), step / (237 * 3600.0)] AS features,
       obs_2t AS target
FROM pairs WHERE year(forecast_time) IN (2019, 2020) AND obs_2t IS NOT NULL AND gdps_2t IS NOT NULL
  AND gdps_2d IS NOT NULL AND gdps_10si IS NOT NULL AND gdps_prmsl IS NOT NULL
"""

STEP_EXAMPLES_SQL = """
WITH r AS (SELECT * FROM pairs WHERE obs_2t IS NOT NULL AND gdps_2t IS NOT NULL AND step_id < 81),
g AS (SELECT forecast_time, step_id, CAST(count(*) AS INTEGER) AS n_real, list(station ORDER BY station) AS s,
             list(obs_2t ORDER BY station) AS o, list(gdps_2t ORDER BY station) AS f FROM r GROUP BY ALL)
SELECT forecast_time, step_id, n_real,
       list_concat(s, list_transform(range(1226 - n_real), lambda x: CAST(NULL AS VARCHAR))) AS stations,
       list_concat(o, list_transform(range(1226 - n_real), lambda x: 0.0)) AS obs,
       list_concat(f, list_transform(range(1226 - n_real), lambda x: 0.0)) AS forecast,
       list_concat(list_transform(range(n_real), lambda x: false), list_transform(range(1226 - n_real), lambda x: true)) AS padding
FROM g
"""

EXPANDING_FOLDS_SQL = """
WITH e AS (SELECT min(forecast_time) AS t0, max(forecast_time) AS t1 FROM pairs),
f AS (SELECT CAST(j AS INTEGER) AS fold, t0, t0 + to_days(CAST(30 * (3 + 3 * j) AS INTEGER)) AS a,
             t0 + to_days(CAST(30 * (6 + 3 * j) AS INTEGER)) AS b, t0 + to_days(CAST(30 * (9 + 3 * j) AS INTEGER)) AS c
      FROM e CROSS JOIN range(1000) r(j) WHERE t0 + to_days(CAST(30 * (9 + 3 * j) AS INTEGER)) <= t1),
parts AS (SELECT fold, 'train' AS part, t0 AS lo, a AS hi, true AS incl_lo FROM f
          UNION ALL SELECT fold, 'validation', a, b, false FROM f UNION ALL SELECT fold, 'test', b, c, false FROM f)
SELECT fold, part, count(p.forecast_time) AS n, min(p.forecast_time) AS first_run, max(p.forecast_time) AS last_run
FROM parts LEFT JOIN pairs p ON (p.forecast_time > parts.lo OR (parts.incl_lo AND p.forecast_time = parts.lo))
 AND p.forecast_time <= parts.hi
GROUP BY fold, part
"""

MODEL_FEATURES_SQL = """
WITH ids AS (SELECT station, min(station_id) AS station_id FROM stations GROUP BY station),
f AS (SELECT *, [(gdps_2t - 9.8198) / 12.986, (gdps_gh_500 - 5661.8) / 195.47, (gdps_thick * 10 - 5525.8) / 199.63,
        (gdps_q_500 - 0.00086652) / 0.00082185, (gdps_u_500 - 13.445) / 11.286, (gdps_v_500 + 0.5291) / 10.798,
        (gdps_10si - 3.3827) / 2.2737, (gdps_al - 20.382) / 12.725, (gdps_10u - 0.48103) / 2.7273,
        (gdps_10v - 0.22835) / 2.9773, (gdps_2d - 3.8937) / 11.986, (gdps_gh_1000 - 134.2) / 65.682,
        (gdps_gh_500 - 5661.8) / 195.47, (gdps_gh_850 - 1481.2) / 73.154, (gdps_prmsl - 1016.5) / 8.2304,
        (gdps_q_850 - 0.0050483) / 0.0038303, (gdps_t_500 + 16.717) / 8.3867, (gdps_t_850 - 6.2828) / 10.911,
        latitude / 90, longitude / 180, (ln(elevation + 44.000001) - 5.069) / 1.5448, dayofyear(forecast_time) / 366,
        CASE WHEN hour(forecast_time) = 0 THEN 1 ELSE 0 END]::DOUBLE[] AS features FROM pairs)
SELECT f.station, forecast_time, step_id, coalesce(station_id, -1),
       CASE hour(forecast_time) WHEN 0 THEN 2 * (least(dayofyear(forecast_time), 365) - 1)
                                WHEN 12 THEN 2 * (least(dayofyear(forecast_time), 365) - 1) + 1 END,
       CASE WHEN forecast_time < TIMESTAMPTZ '2019-07-03 00:00:00+00' THEN 0
            WHEN forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00' THEN 1 ELSE 2 END,
       features, (obs_2t - 10.565) / 12.662
FROM f LEFT JOIN ids ON ids.station = f.station WHERE len(list_filter(features, lambda x: x IS NULL)) = 0
"""

ATTENTION_EXAMPLES_SQL = """
WITH f(station, forecast_time, step_id, station_id, forecast_id, model_id, features, target) AS (""" + MODEL_FEATURES_SQL + """),
s AS (SELECT *, CASE WHEN forecast_time < TIMESTAMPTZ '2020-07-01 00:00:00+00' THEN 'train'
                     WHEN forecast_time < TIMESTAMPTZ '2020-12-01 00:00:00+00' THEN 'validation' ELSE 'test' END AS split FROM f
      WHERE forecast_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2021-12-01 00:00:00+00')
SELECT forecast_time, step_id, split, count(*), list(station_id ORDER BY station), list(features ORDER BY station), list(target ORDER BY station)
FROM s GROUP BY ALL
"""
