"""Seasonal corrector cells: smoothing, variability, fitting and application.

A cell is (station_id, forecast_id 0..729, step_id).  Stored cells are the
fitted ones only; a missing cell acts as the identity (weight 1, bias 0).
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.functions.timekeys import N_FORECAST_IDS, forecast_id, valid_time_from_step_id
from wxcast.functions.units import kelvin_to_celsius
from wxcast.operators.seasonal import centred_offsets, circular_sums, lead_neighbours, leads_served_own
from wxcast.plans.grids import T2M_AT_STATIONS, messages_table, t2m_at_stations
from wxcast.sources.pairs import in_range, load_pairs, scored_rows
from wxcast.sources.tables import read_table

CELL = ["station_id", "forecast_id", "step_id"]
N_LEADS = 81


def coefficients_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored cells; repeated rows of a cell are copies and count once."""
    return read_table(spark, root, "mos_coefficients").dropDuplicates(CELL)


def circular_smooth(spark: SparkSession, root: str, size: int = 3, dilation: int = 1) -> DataFrame:
    """Moving mean of the bias along the wrapping forecast axis, over stored cells present."""
    c = coefficients_table(spark, root)
    m_lo, m_hi = centred_offsets(size, dilation)
    s = circular_sums(c, c, ["station_id", "step_id"], "forecast_id", {"bsum": F.col("bias")}, dilation, m_lo, m_hi)
    return s.select(*CELL, "n_cells", (F.col("bsum") / F.col("n_cells")).alias("bias_smooth"))


def smooth_2d(
    cells: DataFrame,
    targets: DataFrame,
    sums: dict,
    f_size: int = 3,
    f_dilation: int = 1,
    lead_offsets=(-1, 0, 1),
    lead_mode: str = "clamp",
) -> DataFrame:
    """Separable box over (forecast id, lead): wrap on the season, lead rule per ``lead_mode``.

    Returns the targets with summed ``sums`` and ``n_cells`` over all
    offsets; a repeated edge lead is counted each time.
    """
    m_lo, m_hi = centred_offsets(f_size, f_dilation)
    expanded = targets.select(
        *CELL, F.posexplode(lead_neighbours(F.col("step_id"), list(lead_offsets), N_LEADS, lead_mode)).alias("j", "lead")
    )
    probes = expanded.select("station_id", "forecast_id", F.col("lead").alias("step_id")).distinct()
    s = circular_sums(cells, probes, ["station_id", "step_id"], "forecast_id", sums, f_dilation, m_lo, m_hi)
    s = s.withColumnRenamed("step_id", "lead")
    joined = expanded.join(s, ["station_id", "forecast_id", "lead"])
    return joined.groupBy(*CELL).agg(*[F.sum(n).alias(n) for n in sums], F.sum("n_cells").alias("n_cells"))


def coefficient_smooth_2d(spark: SparkSession, root: str) -> DataFrame:
    """3 x 3 box over forecast id (wrapping) and lead (edge repeated) of weights[0] and bias."""
    c = coefficients_table(spark, root)
    sm = smooth_2d(c, c.select(*CELL), {"wsum": F.col("weights")[0], "bsum": F.col("bias")})
    return sm.select(
        *CELL,
        (F.col("wsum") / F.col("n_cells")).alias("weight_smooth"),
        (F.col("bsum") / F.col("n_cells")).alias("bias_smooth"),
    )


def coefficient_variability(spark: SparkSession, root: str) -> DataFrame:
    """Population deviation of coefficients over days, averaged over stations, per cycle and lead."""
    c = coefficients_table(spark, root).withColumn("cycle", (F.col("forecast_id") % 2).cast("int"))
    per_station = c.groupBy("station_id", "cycle", "step_id").agg(
        F.stddev_pop(F.col("weights")[0]).alias("sw"), F.stddev_pop("bias").alias("sb")
    )
    return per_station.groupBy("cycle", "step_id").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("sw").alias("std_weight"), F.avg("sb").alias("std_bias")
    )


def with_cells(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair rows with station_id (by exact code) and seasonal forecast_id; other run hours drop."""
    ids = stations.select("station", F.col("station_id").cast("long").alias("station_id")).dropDuplicates(["station"])
    return (
        pairs.join(ids, "station")
        .withColumn("forecast_id", forecast_id(F.col("forecast_time")))
        .where(F.col("forecast_id").isNotNull())
    )


# Rolling prediction window: forecast ids f + 2 (i - 30) for i = 0..60 (same run
# cycle, one month either side) and leads k - 8, k, k + 8.
ROLLING_F_STRIDE, ROLLING_F_HALF = 2, 30
ROLLING_LEADS = (-8, 0, 8)


def rolling_cell_factors(cells: DataFrame, targets: DataFrame, leads: tuple[int, ...] = ROLLING_LEADS) -> DataFrame:
    """Average weight and bias over the rolling window, missing cells as the identity.

    Window sums are computed once per needed (station, forecast id, lead)
    probe and sent to the target leads that use that probe, so the targets
    are read once.  Cells that receive sums but are no target are dropped
    by the caller's join.
    """
    n_off = (2 * ROLLING_F_HALF + 1) * len(leads)
    sums = {"wsum": F.col("weights")[0] - 1.0, "bsum": F.col("bias")}
    probes = targets.select(
        "station_id", "forecast_id",
        F.explode(lead_neighbours(F.col("step_id"), list(leads), N_LEADS, "own")).alias("step_id"),
    ).distinct()
    s = circular_sums(
        cells, probes, ["station_id", "step_id"], "forecast_id", sums, ROLLING_F_STRIDE, -ROLLING_F_HALF, ROLLING_F_HALF
    )
    served = s.select(
        "station_id", "forecast_id", F.explode(leads_served_own(F.col("step_id"), list(leads), N_LEADS)).alias("step_id"),
        "wsum", "bsum",
    )
    agg = served.groupBy(*CELL).agg(F.sum("wsum").alias("wsum"), F.sum("bsum").alias("bsum"))
    return agg.select(*CELL, (1.0 + F.col("wsum") / n_off).alias("w_mean"), (F.col("bsum") / n_off).alias("b_mean"))


def rolling_mos_predict(spark: SparkSession, root: str) -> DataFrame:
    """Mean prediction of the 183 neighbouring cells; coefficients are averaged once per cell."""
    rows = with_cells(
        load_pairs(spark, root).where(F.col("gdps_2t").isNotNull()), read_table(spark, root, "stations")
    )
    targets = rows.select(*CELL).distinct()
    factors = rolling_cell_factors(coefficients_table(spark, root), targets)
    return rows.join(factors, CELL).select(
        "station", "forecast_time", "step_id", (F.col("w_mean") * F.col("gdps_2t") + F.col("b_mean")).alias("prediction")
    )


# A forecast issued from the grids uses cells from 61 runs before its own to 59 after it,
# every other one, and the leads 12 and 4 steps earlier and 4 later.
ISSUED_SHIFT, ISSUED_LEADS = -1, (-12, -4, 4)


def station_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Raw and corrected 2 m temperature at every station inside a grid, from grids and stored cells alone."""
    stations = read_table(spark, root, "stations")
    raw = t2m_at_stations(messages_table(spark, root), stations).withColumn("raw_2t", kelvin_to_celsius(F.col("value")))
    rows = with_cells(raw, stations).withColumn(
        "forecast_id", F.pmod(F.col("forecast_id") + ISSUED_SHIFT, F.lit(N_FORECAST_IDS))
    )
    factors = rolling_cell_factors(coefficients_table(spark, root), rows.select(*CELL).distinct(), ISSUED_LEADS)
    return rows.join(factors, CELL).select(
        "station", "forecast_time", "step_id", valid_time_from_step_id(F.col("forecast_time"), F.col("step_id")).alias("valid"),
        "raw_2t", (F.col("w_mean") * F.col("raw_2t") + F.col("b_mean")).alias("corrected_2t"),
    )


def seasonal_mos_fit(
    spark: SparkSession, root: str, begin: str = "2019-01-01", end: str = "2020-07-01", ridge: float = 1.0
) -> DataFrame:
    """Per-cell linear correctors pooled over neighbouring forecast ids and leads.

    Sufficient statistics of each cell are pooled with the rolling window
    (same cycle, +/- 30 days; leads k - 8, k, k + 8) and a ridge problem
    shrinking toward the identity (weight 1, bias 0) is solved per cell.
    """
    rows = with_cells(
        scored_rows(load_pairs(spark, root)).where(in_range("forecast_time", begin, end)), read_table(spark, root, "stations")
    )
    x, y = F.col("gdps_2t"), F.col("obs_2t")
    stats = rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
    )
    names = ["n", "sx", "sy", "sxx", "sxy"]
    pooled = smooth_2d(
        stats, stats.select(*CELL), {f"p_{c}": F.col(c) for c in names},
        f_size=2 * ROLLING_F_HALF + 1, f_dilation=ROLLING_F_STRIDE, lead_offsets=ROLLING_LEADS, lead_mode="own",
    )
    a11 = F.col("p_sxx") + ridge
    a12 = F.col("p_sx")
    a22 = F.col("p_n") + ridge
    r1 = F.col("p_sxy") + ridge
    r2 = F.col("p_sy")
    det = a11 * a22 - a12 * a12
    w = (r1 * a22 - a12 * r2) / det
    b = (a11 * r2 - a12 * r1) / det
    return pooled.select(
        *CELL, F.col("p_n").cast("long").alias("n_pooled"), F.array(w).alias("weights"), b.alias("bias")
    )


# Reference SQL (DuckDB): brute-force statements that enumerate every
# window offset, used to test the window-based jobs above.

CIRCULAR_SMOOTH_SQL = """
WITH c AS (SELECT DISTINCT ON (station_id, forecast_id, step_id) * FROM mos_coefficients)
SELECT t.station_id, t.forecast_id, t.step_id, CAST(count(n.bias) AS INTEGER) AS n_cells, avg(n.bias) AS bias_smooth
FROM c t JOIN c n ON n.station_id = t.station_id AND n.step_id = t.step_id
 AND n.forecast_id IN ((t.forecast_id + 729) % 730, t.forecast_id, (t.forecast_id + 1) % 730)
GROUP BY ALL
"""

COEFFICIENT_SMOOTH_2D_SQL = """
WITH c AS (SELECT DISTINCT ON (station_id, forecast_id, step_id) * FROM mos_coefficients),
o AS (SELECT t.station_id, t.forecast_id, t.step_id, (t.forecast_id + i - 1 + 730) % 730 AS f2,
             greatest(0, least(80, t.step_id + j - 1)) AS k2
      FROM c t CROSS JOIN range(3) a(i) CROSS JOIN range(3) b(j))
SELECT o.station_id, o.forecast_id, o.step_id, avg(n.weights[1]) AS weight_smooth, avg(n.bias) AS bias_smooth
FROM o JOIN c n ON n.station_id = o.station_id AND n.forecast_id = o.f2 AND n.step_id = o.k2
GROUP BY ALL
"""

COEFFICIENT_VARIABILITY_SQL = """
WITH c AS (SELECT DISTINCT ON (station_id, forecast_id, step_id) * FROM mos_coefficients),
s AS (SELECT station_id, CAST(forecast_id % 2 AS INTEGER) AS cycle, step_id, stddev_pop(weights[1]) AS sw, stddev_pop(bias) AS sb
      FROM c GROUP BY ALL)
SELECT cycle, step_id, count(*) AS n_stations, avg(sw) AS std_weight, avg(sb) AS std_bias FROM s GROUP BY ALL
"""

ROLLING_MOS_PREDICT_SQL = """
WITH c AS (SELECT DISTINCT ON (station_id, forecast_id, step_id) * FROM mos_coefficients),
p AS (SELECT p.station, p.forecast_time, p.step_id, p.gdps_2t, s.station_id,
             CASE WHEN hour(p.forecast_time) = 0 THEN 2 * (least(dayofyear(p.forecast_time), 365) - 1)
                  WHEN hour(p.forecast_time) = 12 THEN 2 * (least(dayofyear(p.forecast_time), 365) - 1) + 1 END AS f
      FROM pairs p JOIN stations s ON s.station = p.station WHERE p.gdps_2t IS NOT NULL),
o AS (SELECT p.*, (p.f + 2 * (i - 30) + 7300) % 730 AS f2,
             CASE WHEN p.step_id + 8 * (j - 1) < 0 OR p.step_id + 8 * (j - 1) > 80 THEN p.step_id ELSE p.step_id + 8 * (j - 1) END AS k2
      FROM p CROSS JOIN range(61) a(i) CROSS JOIN range(3) b(j) WHERE p.f IS NOT NULL)
SELECT o.station, o.forecast_time, o.step_id,
       avg(CASE WHEN c.station_id IS NULL THEN o.gdps_2t ELSE c.weights[1] * o.gdps_2t + c.bias END) AS prediction
FROM o LEFT JOIN c ON c.station_id = o.station_id AND c.forecast_id = o.f2 AND c.step_id = o.k2
GROUP BY o.station, o.forecast_time, o.step_id
"""

STATION_FORECAST_SQL = "WITH" + T2M_AT_STATIONS + """,
c AS (SELECT DISTINCT ON (station_id, forecast_id, step_id) * FROM mos_coefficients),
ids AS (SELECT DISTINCT ON (station) station, station_id FROM stations),
r AS (SELECT fc.station, ids.station_id, forecast_time, step_id, value - 273.15 AS x,
             2 * (least(dayofyear(forecast_time), 365) - 1) + CASE WHEN hour(forecast_time) = 12 THEN 1 ELSE 0 END AS f
      FROM fc JOIN ids ON ids.station = fc.station WHERE hour(forecast_time) IN (0, 12)),
o AS (SELECT r.*, (f + 2 * i - 61 + 730) % 730 AS f2,
             CASE WHEN step_id + 8 * j - 12 BETWEEN 0 AND 80 THEN step_id + 8 * j - 12 ELSE step_id END AS k2
      FROM r CROSS JOIN range(61) a(i) CROSS JOIN range(3) b(j))
SELECT o.station, forecast_time, o.step_id, forecast_time + to_hours(3 * o.step_id) AS valid, x AS raw_2t,
       avg(CASE WHEN c.station_id IS NULL THEN x ELSE c.weights[1] * x + c.bias END) AS corrected_2t
FROM o LEFT JOIN c ON c.station_id = o.station_id AND c.forecast_id = o.f2 AND c.step_id = o.k2 GROUP BY ALL
"""
