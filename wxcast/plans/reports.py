"""Station report cleaning, quality audits and archive ingest."""
from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.functions.units import fahrenheit_to_celsius
from wxcast.operators.asof import bracketing_reports, gap_minutes
from wxcast.operators.pairing import OBSERVATION_RULES
from wxcast.sources.metar import clean_reports, has_temperature, new_reports, parse_responses, report_times, request_query
from wxcast.sources.report_store import between_times
from wxcast.sources.tables import read_table

PERIOD_START = datetime(2020, 10, 1)
PERIOD_END = datetime(2021, 1, 1)
# Gap thresholds of the report audit, in minutes, with their column names.
GAP_THRESHOLDS = [
    ("gt_5m", 5), ("gt_10m", 10), ("gt_15m", 15), ("gt_20m", 20), ("gt_60m", 60),
    ("gt_120m", 120), ("gt_6h", 360), ("gt_12h", 720), ("gt_24h", 1440),
]


def reports_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metar_reports")


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Reports with temperature, one per (station, valid): the first loaded."""
    r = clean_reports(reports_table(spark, root), payload=["tmpf"])
    return r.select("station", "valid", "tmpf", "fetch_id", "line_no")


SYNOPTIC_MICROS = 3 * 3600 * 1_000_000


def synoptic_observations(spark: SparkSession, root: str, tolerance_min: int = 15) -> DataFrame:
    """The report nearest to each 3-hourly time of a station, in forecast units.

    The order that chooses the report also settles repeated loads of it, so one aggregation does both.
    """
    at = F.unix_micros("valid")
    nearest = F.floor((at + SYNOPTIC_MICROS // 2) / SYNOPTIC_MICROS) * SYNOPTIC_MICROS
    near = has_temperature(reports_table(spark, root)).withColumn("_time", nearest).withColumn("_off", F.abs(at - F.col("_time")))
    order = ["_off", "valid", "fetched_at", "fetch_id", "line_no"]
    chosen = near.where(F.col("_off") <= tolerance_min * 60_000_000).groupBy("station", "_time").agg(
        F.min(F.struct(*order, *[source for source, _, _ in OBSERVATION_RULES])).alias("r")
    )
    return chosen.select(
        "station", F.timestamp_micros("_time").alias("synoptic_time"), F.col("r.valid").alias("obs_valid"),
        *[convert(F.col("r")[source]).cast("double").alias(name) for source, name, convert in OBSERVATION_RULES],
    )


def station_series(spark: SparkSession, root: str) -> DataFrame:
    """Each station's cleaned reports as one time-ordered list of (valid, tmpf)."""
    r = clean_reports(reports_table(spark, root), payload=["tmpf"])
    return r.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("valid", "tmpf"))).alias("series"),
    )


# Impossible-value rules: name, column, predicate.
RANGE_RULES = [
    ("wind_above_400", lambda: F.col("sknt") > 400),
    ("temperature_below_minus_600", lambda: F.col("tmpf") < -600),
    ("negative_elevation", lambda: F.col("elevation") < 0),
]


def range_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per (fetch_id, line_no, rule) broken; NULL breaks no rule."""
    r = reports_table(spark, root)
    hits = F.filter(
        F.array(*[F.when(pred(), F.lit(name)) for name, pred in RANGE_RULES]), lambda x: x.isNotNull()
    )
    return (
        r.select("fetch_id", "line_no", "station", "valid", F.explode(hits).alias("rule"))
        .select("fetch_id", "line_no", "rule", "station", "valid")
        .dropDuplicates(["fetch_id", "line_no", "rule"])
    )


def value_frequency(spark: SparkSession, root: str, column: str = "skyc1") -> DataFrame:
    """Rows per stored value of a field, repeats included; NULL is its own group."""
    return reports_table(spark, root).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL (or NaN) count and ratio per column of the report table."""
    r = reports_table(spark, root)
    types = dict(r.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(r.columns):
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n{i}"))
    wide = r.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n_null"),
            (F.col(f"n{i}") / F.col("_rows")).alias("ratio"),
        )
        for i, c in enumerate(r.columns)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


def row_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Repeatable Bernoulli sample decided by a seeded hash of (fetch_id, line_no)."""
    r = reports_table(spark, root)
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), "fetch_id", "line_no"), F.lit(scale))
    return r.where(u < int(fraction * scale)).select("station", "valid", "fetch_id", "line_no", "tmpf")


def daily_obs_counts(
    spark: SparkSession, root: str, first: date = date(2020, 10, 1), last: date = date(2020, 12, 31), low: int = 8
) -> DataFrame:
    """Reports per station and day, zero-filled over the period; days below ``low`` flagged."""
    r = report_times(reports_table(spark, root))
    counts = r.groupBy("station", F.to_date("valid").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = r.select("station").distinct().select("station", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    out = days.join(counts, ["station", "day"], "left").select("station", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out.withColumn("low", F.col("n") < low)


def station_coverage(
    spark: SparkSession, root: str, first: date = date(2020, 10, 1), last: date = date(2020, 12, 31),
    per_day: int = 8, select_above: float = 0.995,
) -> DataFrame:
    """Share of days with more than ``per_day`` reports within 10 minutes of an hour."""
    n_days = (last - first).days + 1
    r = report_times(reports_table(spark, root))
    near = r.where((F.minute("valid") <= 10) | (F.minute("valid") >= 50))
    day = F.to_date("valid")
    daily = near.where((day >= F.lit(first)) & (day <= F.lit(last))).groupBy("station", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    covered = daily.where(F.col("n") > per_day).groupBy("station").agg(F.count(F.lit(1)).alias("covered"))
    stations = read_table(spark, root, "stations").select("station")
    cov = F.coalesce(F.col("covered"), F.lit(0)) / n_days
    return stations.join(covered, "station", "left").select("station", cov.alias("coverage"), (cov > select_above).alias("selected"))


def match_rate(spark: SparkSession, root: str, tolerance_min: int = 20, flag_above: float = 0.01) -> DataFrame:
    """Share of 3-hourly valid times without a report within the tolerance, per station."""
    reports = has_temperature(reports_table(spark, root)).select("station", "valid")
    stations = read_table(spark, root, "stations").select("station")
    br = bracketing_reports(reports, stations, PERIOD_START, PERIOD_END)
    gap = F.least(
        F.unix_micros("time") - F.unix_micros("prev.t"), F.unix_micros("next.t") - F.unix_micros("time")
    )
    matched = F.coalesce(gap <= tolerance_min * 60_000_000, F.lit(False))
    per = br.groupBy("station").agg(F.count(F.lit(1)).alias("n_times"), F.count_if(~matched).alias("n_unmatched"))
    share = F.col("n_unmatched") / F.col("n_times")
    return per.select(
        "station", F.col("n_times").cast("long"), F.col("n_unmatched").cast("long"),
        share.alias("unmatched_share"), (share > flag_above).alias("flagged"),
    )


def _axis_start() -> datetime:
    return datetime(2020, 10, 1, 3)


def nearest_obs_gap(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from each 3-hourly model time to the station's closest report."""
    r = report_times(reports_table(spark, root))
    br = bracketing_reports(r, r, _axis_start(), PERIOD_END)
    return br.select("station", "time", gap_minutes(F.col("prev.t"), F.col("next.t"), F.col("time")).alias("gap_minutes"))


def gap_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per station, model times whose closest report is beyond each threshold."""
    gaps = nearest_obs_gap(spark, root)
    return gaps.groupBy("station").agg(
        *[F.count_if(F.col("gap_minutes") > m).cast("long").alias(name) for name, m in GAP_THRESHOLDS]
    )


def station_quality_select(spark: SparkSession, root: str) -> DataFrame:
    """Stations with no gap above 24 h, fewer than 48 above 60 min and fewer than 2 above 12 h."""
    g = gap_statistics(spark, root)
    return g.where((F.col("gt_24h") == 0) & (F.col("gt_60m") < 48) & (F.col("gt_12h") < 2)).select("station")


def resample_observations(spark: SparkSession, root: str) -> DataFrame:
    """Reports on a 3-hourly axis: temperature linear in time, precipitation from the nearest."""
    r = clean_reports(reports_table(spark, root), payload=["tmpf", "p01i"])
    br = bracketing_reports(r, r, _axis_start(), PERIOD_END, payload=["tmpf", "p01i"])
    t = F.unix_seconds("time")
    tp, tn = F.unix_seconds("prev.t"), F.unix_seconds("next.t")
    both = F.col("prev").isNotNull() & F.col("next").isNotNull()
    frac = F.when(tn == tp, F.lit(0.0)).otherwise((t - tp) / (tn - tp))
    tmpf = F.when(both, F.col("prev.tmpf") + (F.col("next.tmpf") - F.col("prev.tmpf")) * frac)
    nearest = F.when((t - tp) <= (tn - t), F.col("prev.p01i")).otherwise(F.col("next.p01i"))
    return br.select("station", "time", tmpf.alias("tmpf"), F.when(both, nearest).alias("p01i"))


def station_catalog(reports: DataFrame) -> DataFrame:
    """Distinct stations with the coordinates of their earliest report and time extremes."""
    first = F.min(F.struct("valid", "fetched_at", "fetch_id", "line_no", "lat", "lon", "elevation"))
    return reports.groupBy("station").agg(
        first.alias("f"),
        F.countDistinct("valid").alias("n_times"),
        F.min("valid").alias("first_valid"),
        F.max("valid").alias("last_valid"),
    ).select(
        "station",
        F.col("f.lat").alias("latitude"),
        F.col("f.lon").alias("longitude"),
        F.col("f.elevation").alias("elevation"),
        "n_times", "first_valid", "last_valid",
    )


def station_catalog_export(spark: SparkSession, root: str) -> DataFrame:
    return station_catalog(reports_table(spark, root))


def write_station_catalog(catalog: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with header station,latitude,longitude,elevation, sorted by station code (one file)."""
    (
        catalog.select("station", "latitude", "longitude", "elevation")
        .coalesce(1)
        .sortWithinPartitions("station")
        .write.mode(mode)
        .option("header", True)
        .csv(path)
    )


def metar_fetch_plan(
    spark: SparkSession, root: str, begin: date = date(2020, 10, 1), end: date = date(2021, 1, 1)
) -> DataFrame:
    """One archive request per station of the catalogue for a date range."""
    stations = read_table(spark, root, "stations")
    return stations.select("station", request_query(F.col("station"), begin, end).alias("query"))


def metar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Reports parsed from raw responses that the report table does not hold yet; it is read over their time range alone."""
    reports, _, _ = parse_responses(read_table(spark, root, "metar_fetches"))
    stored = between_times(reports_table(spark, root), reports)
    return new_reports(reports, stored).select("station", "valid", "tmpf", "fetch_id")


def observed_celsius(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_2t", fahrenheit_to_celsius(F.col("tmpf")))


# Reference SQL (DuckDB): direct, unoptimised statements of the same results.

_CLEAN_REPORTS = """
clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, valid
          ORDER BY fetched_at, fetch_id, line_no) AS rn FROM metar_reports WHERE tmpf IS NOT NULL) WHERE rn = 1)
"""

OBSERVATION_DEDUP_SQL = "WITH" + _CLEAN_REPORTS + "SELECT station, valid, tmpf, fetch_id, line_no FROM clean"

DAILY_OBS_COUNTS_SQL = "WITH" + _CLEAN_REPORTS + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-10-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
st AS (SELECT DISTINCT station FROM clean),
cnt AS (SELECT station, CAST(valid AS DATE) AS day, count(*) AS n FROM clean GROUP BY ALL)
SELECT st.station, days.day, coalesce(cnt.n, 0) AS n, coalesce(cnt.n, 0) < 8 AS low
FROM st CROSS JOIN days LEFT JOIN cnt ON cnt.station = st.station AND cnt.day = days.day
"""

STATION_COVERAGE_SQL = "WITH" + _CLEAN_REPORTS + """,
d AS (SELECT station, CAST(valid AS DATE) AS day, count(*) AS n FROM clean
      WHERE (minute(valid) <= 10 OR minute(valid) >= 50)
        AND CAST(valid AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-12-31' GROUP BY ALL),
c AS (SELECT station, count(*) AS covered FROM d WHERE n > 8 GROUP BY station)
SELECT s.station, coalesce(c.covered, 0) / 92.0 AS coverage, coalesce(c.covered, 0) / 92.0 > 0.995 AS selected
FROM stations s LEFT JOIN c ON c.station = s.station
"""

NEAREST_OBS_GAP_SQL = "WITH" + _CLEAN_REPORTS + """,
axis AS (SELECT t AS time FROM range(TIMESTAMPTZ '2020-10-01 03:00:00+00', TIMESTAMPTZ '2021-01-01 00:00:00+00',
         INTERVAL 3 HOUR) r(t)),
st AS (SELECT DISTINCT station FROM clean)
SELECT st.station, axis.time,
       CAST(min(abs(epoch(c.valid) - epoch(axis.time))) / 60 AS BIGINT) AS gap_minutes
FROM st CROSS JOIN axis JOIN clean c ON c.station = st.station
GROUP BY ALL
"""

GAP_STATISTICS_SQL = "WITH g AS (" + NEAREST_OBS_GAP_SQL + """)
SELECT station, count_if(gap_minutes > 5) AS gt_5m, count_if(gap_minutes > 10) AS gt_10m,
       count_if(gap_minutes > 15) AS gt_15m, count_if(gap_minutes > 20) AS gt_20m, count_if(gap_minutes > 60) AS gt_60m,
       count_if(gap_minutes > 120) AS gt_120m, count_if(gap_minutes > 360) AS gt_6h, count_if(gap_minutes > 720) AS gt_12h,
       count_if(gap_minutes > 1440) AS gt_24h
FROM g GROUP BY station
"""

MATCH_RATE_SQL = """
WITH r AS (SELECT DISTINCT station, valid FROM metar_reports WHERE tmpf IS NOT NULL),
axis AS (SELECT t AS time FROM range(TIMESTAMPTZ '2020-10-01 00:00:00+00', TIMESTAMPTZ '2021-01-01 00:00:00+00',
         INTERVAL 3 HOUR) x(t)),
m AS (SELECT DISTINCT s.station, axis.time FROM stations s CROSS JOIN axis JOIN r ON r.station = s.station
      AND abs(epoch(r.valid) - epoch(axis.time)) <= 1200)
SELECT s.station, 736 AS n_times, 736 - count(m.time) AS n_unmatched, (736 - count(m.time)) / 736.0 AS unmatched_share,
       (736 - count(m.time)) / 736.0 > 0.01 AS flagged
FROM stations s LEFT JOIN m ON m.station = s.station GROUP BY s.station
"""

RANGE_CHECK_SQL = """
SELECT DISTINCT fetch_id, line_no, rule, station, valid FROM (
  SELECT *, 'wind_above_400' AS rule FROM metar_reports WHERE sknt > 400
  UNION ALL SELECT *, 'temperature_below_minus_600' FROM metar_reports WHERE tmpf < -600
  UNION ALL SELECT *, 'negative_elevation' FROM metar_reports WHERE elevation < 0)
"""

VALUE_FREQUENCY_SQL = "SELECT skyc1 AS value, count(*) AS n FROM metar_reports GROUP BY skyc1"

STATION_CATALOG_EXPORT_SQL = """
SELECT station, arg_min(lat, (valid, fetched_at, fetch_id, line_no)) AS latitude,
       arg_min(lon, (valid, fetched_at, fetch_id, line_no)) AS longitude,
       arg_min(elevation, (valid, fetched_at, fetch_id, line_no)) AS elevation,
       count(DISTINCT valid) AS n_times, min(valid) AS first_valid, max(valid) AS last_valid
FROM metar_reports GROUP BY station
"""

RESAMPLE_OBSERVATIONS_SQL = "WITH" + _CLEAN_REPORTS + """,
axis AS (SELECT t AS time FROM range(TIMESTAMPTZ '2020-10-01 03:00:00+00', TIMESTAMPTZ '2021-01-01 00:00:00+00',
         INTERVAL 3 HOUR) r(t)),
st AS (SELECT DISTINCT station FROM clean),
b AS (SELECT st.station, axis.time,
        (SELECT max(valid) FROM clean c WHERE c.station = st.station AND c.valid <= axis.time) AS tp,
        (SELECT min(valid) FROM clean c WHERE c.station = st.station AND c.valid >= axis.time) AS tn
      FROM st CROSS JOIN axis)
SELECT b.station, b.time,
  CASE WHEN tp IS NULL OR tn IS NULL THEN NULL WHEN tp = tn THEN p.tmpf
       ELSE p.tmpf + (n.tmpf - p.tmpf) * ((epoch(b.time) - epoch(tp)) / (epoch(tn) - epoch(tp))) END AS tmpf,
  CASE WHEN tp IS NULL OR tn IS NULL THEN NULL
       WHEN epoch(b.time) - epoch(tp) <= epoch(tn) - epoch(b.time) THEN p.p01i ELSE n.p01i END AS p01i
FROM b LEFT JOIN clean p ON p.station = b.station AND p.valid = b.tp
       LEFT JOIN clean n ON n.station = b.station AND n.valid = b.tn
"""

STATION_SERIES_SQL = "WITH" + _CLEAN_REPORTS + """
SELECT station, count(*) AS n, list({'valid': valid, 'tmpf': tmpf} ORDER BY valid) AS series FROM clean GROUP BY station
"""

_REPORT_COLUMNS = [
    ("station", False), ("valid", False), ("lon", True), ("lat", True), ("elevation", True), ("tmpf", True),
    ("dwpf", True), ("relh", True), ("drct", True), ("sknt", True), ("p01i", True), ("alti", True), ("mslp", True),
    ("vsby", True), ("gust", True), ("skyc1", False), ("skyc2", False), ("skyl1", True), ("skyl2", True),
    ("wxcodes", False), ("ice_accretion_1hr", True), ("peak_wind_gust", True), ("peak_wind_drct", True),
    ("peak_wind_time", False), ("feel", True), ("metar", False), ("fetch_id", False), ("line_no", False),
    ("fetched_at", False),
]
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL{f' OR isnan({c})' if d else ''}) AS n_null, "
    f"count_if({c} IS NULL{f' OR isnan({c})' if d else ''}) / count(*) AS ratio FROM metar_reports"
    for c, d in _REPORT_COLUMNS
)

STATION_QUALITY_SELECT_SQL = "WITH s AS (" + GAP_STATISTICS_SQL + """)
SELECT station FROM s WHERE gt_24h = 0 AND gt_60m < 48 AND gt_12h < 2
"""

METAR_FETCH_PLAN_SQL = """
SELECT station, 'data=all&tz=Etc%2FUTC&format=onlycomma&latlon=yes&elev=yes&station=' || station
       || '&year1=2020&month1=10&day1=1&year2=2021&month2=1&day2=1' AS query FROM stations
"""

SYNOPTIC_OBSERVATIONS_SQL = """
WITH d AS (SELECT * FROM metar_reports WHERE tmpf IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station, valid ORDER BY fetched_at, fetch_id, line_no) = 1),
s AS (SELECT *, time_bucket(INTERVAL 3 HOUR, valid + INTERVAL 90 MINUTE, TIMESTAMPTZ '2020-01-01 00:00:00+00') AS t FROM d)
SELECT station, t, valid, (tmpf - 32) * 5 / 9, (dwpf - 32) * 5 / 9, sknt / 1.94384, mslp, drct, relh, p01i FROM s
WHERE abs(epoch(valid) - epoch(t)) <= 900
QUALIFY row_number() OVER (PARTITION BY station, t ORDER BY abs(epoch(valid) - epoch(t)), valid) = 1
"""
