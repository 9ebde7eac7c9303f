"""Reports of several networks in one form, checks against neighbours, and what the crawl still lacks."""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.geo import central_angle
from wxcast.functions.units import fahrenheit_to_celsius, knots_to_ms
from wxcast.operators.tables import ColumnRule, apply_rules, tagged_union
from wxcast.plans.documents import swob_ingest
from wxcast.plans.reports import PERIOD_END, PERIOD_START, reports_table, synoptic_observations
from wxcast.sources.tables import read_table, utc

#: How a stored report becomes an observation record.
RECORD_RULES = [
    ColumnRule("station", "station", required=True),
    ColumnRule("lat", "latitude", required=True),
    ColumnRule("lon", "longitude", required=True),
    ColumnRule("elevation", "elevation", required=True),
    ColumnRule("valid", "obs_valid", required=True),
    ColumnRule("tmpf", "obs_2t", fahrenheit_to_celsius, required=True),
    ColumnRule("dwpf", "obs_2d", fahrenheit_to_celsius),
    ColumnRule("sknt", "obs_10si", knots_to_ms),
    ColumnRule("mslp", "obs_prmsl"),
    ColumnRule("drct", "obs_10wdir"),
    ColumnRule("relh", "obs_2r"),
    ColumnRule("p01i", "obs_p01i"),
]

EARTH_RADIUS_KM = 6371.0


def observation_records(spark: SparkSession, root: str, rules: list[ColumnRule] = RECORD_RULES) -> DataFrame:
    """Stored reports converted by the caller's rules, which also give the result its columns."""
    return apply_rules(reports_table(spark, root), rules)


def all_networks(spark: SparkSession, root: str) -> DataFrame:
    """Surface reports and automatic-station documents as one table in common units, nothing merged or dropped."""
    metar = reports_table(spark, root).select(
        "station", "valid", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "elevation",
        fahrenheit_to_celsius(F.col("tmpf")).alias("obs_2t"), F.col("mslp").alias("obs_prmsl"),
    )
    swob = swob_ingest(spark, root).select(
        F.col("msc_id").alias("station"), F.col("obs_time").alias("valid"), "latitude", "longitude", "elevation",
        F.col("air_temp").alias("obs_2t"), F.col("mslp").alias("obs_prmsl"),
    )
    both = tagged_union({"metar": metar, "swob": swob}, "network")
    return both.select("network", *metar.columns)


def stations_within(stations: DataFrame, km: float) -> DataFrame:
    """Pairs ``station``, ``neighbour`` of different stations at most ``km`` apart along the sphere.

    Stations are dealt into cubes as wide as the distance, so only those in the same or an adjoining
    cube meet, near the poles and the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = km / EARTH_RADIUS_KM
    cube = [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    axes = ["x", "y", "z"]
    here = stations.select("station", "latitude", "longitude", *[c.alias(a) for c, a in zip(cube, axes)])
    around = here
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    other = here.select(F.col("station").alias("neighbour"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), *axes)
    angle = central_angle(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    near = around.join(other, axes).where((F.col("station") != F.col("neighbour")) & (angle * EARTH_RADIUS_KM <= km))
    return near.select("station", "neighbour")


def neighbour_check(spark: SparkSession, root: str, km: float = 100.0) -> DataFrame:
    """Each 3-hourly temperature against the median of the stations around it, to find faulty sensors."""
    stations = read_table(spark, root, "stations").dropDuplicates(["station"])
    seen = synoptic_observations(spark, root).select("station", "synoptic_time", "obs_2t").join(
        stations.select("station"), "station", "left_semi"
    )
    others = seen.select(F.col("station").alias("neighbour"), "synoptic_time", F.col("obs_2t").alias("other"))
    around = seen.join(stations_within(stations, km), "station").join(others, ["neighbour", "synoptic_time"])
    # A group holds one value per neighbouring station.
    checked = around.groupBy("station", "synoptic_time").agg(
        F.first("obs_2t").alias("obs_2t"), F.count("*").alias("n_neighbours"), F.median("other").alias("neighbour_median")
    )
    return checked.withColumn("departure", F.col("obs_2t") - F.col("neighbour_median"))


def crawl_gaps(spark: SparkSession, root: str, begin: datetime = PERIOD_START, end: datetime = PERIOD_END) -> DataFrame:
    """Each station's time ranges that no successful response covers, with the attempts that failed there."""
    stations = read_table(spark, root, "stations").select("station").distinct()
    # Requests repeat; only their distinct ranges are put in order.
    ranges = (
        read_table(spark, root, "metar_fetches")
        .where("end_date > begin_date")
        .groupBy("station", F.col("begin_date").alias("a"), F.col("end_date").alias("b"))
        .agg(F.max(F.col("http_status") == 200).alias("covers"), F.count_if(F.col("http_status") != 200).alias("failed"))
        .join(stations, "station", "left_semi")
    )
    edges = stations.select("station", F.inline(F.array(
        F.struct(F.lit(None).cast("timestamp").alias("a"), utc(begin).alias("b")),
        F.struct(utc(end).alias("a"), utc(datetime(9999, 1, 1)).alias("b")),
    )))
    covered = ranges.where("covers").select("station", "a", "b").union(edges)
    before = Window.partitionBy("station").orderBy(F.col("a").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.select("station", F.max("b").over(before).alias("gap_begin"), F.least("a", utc(end)).alias("gap_end")).where(
        "gap_begin < gap_end"
    )
    # An attempt touches a gap if it begins before the gap's end, unless it has ended by the gap's begin.
    gap, failed = F.struct("gap_begin", "gap_end").alias("gap"), ranges.where("failed > 0")

    def marks(rows: DataFrame, time: str, kind: int, began: str = "0L", ended: str = "0L", gap=F.lit(None)) -> DataFrame:
        # At equal times ends come first, then the gaps' marks, then begins.
        return rows.select("station", F.col(time).alias("t"), F.lit(kind).alias("kind"), F.expr(began).alias("began"), F.expr(ended).alias("ended"), gap.alias("gap"))

    events = (
        marks(gaps, "gap_begin", 0, gap=gap)
        .union(marks(gaps, "gap_end", 0, gap=gap))
        .union(marks(failed, "a", 1, began="failed"))
        .union(marks(failed, "b", -1, ended="failed"))
    )
    upto = Window.partitionBy("station").orderBy("t", "kind")
    counted = events.withColumns({"began": F.sum("began").over(upto), "ended": F.sum("ended").over(upto)}).where("gap IS NOT NULL")
    touched = F.max(F.when(F.col("t") == F.col("gap.gap_end"), F.col("began"))) - F.max(
        F.when(F.col("t") == F.col("gap.gap_begin"), F.col("ended"))
    )
    return counted.groupBy("station", "gap").agg(touched.alias("n_failed")).select("station", "gap.*", "n_failed")


# Reference SQL (DuckDB), for tests.

OBSERVATION_RECORDS_SQL = """
SELECT station, lat, lon, elevation, valid, (tmpf - 32) * 5 / 9, (dwpf - 32) * 5 / 9, sknt / 1.94384, mslp, drct, relh, p01i
FROM metar_reports WHERE tmpf IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND elevation IS NOT NULL
"""

NEIGHBOUR_CHECK_SQL = """
WITH d AS (SELECT * FROM metar_reports WHERE tmpf IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station, valid ORDER BY fetched_at, fetch_id, line_no) = 1),
b AS (SELECT *, time_bucket(INTERVAL 3 HOUR, valid + INTERVAL 90 MINUTE, TIMESTAMPTZ '2020-01-01 00:00:00+00') AS t FROM d),
s AS (SELECT station, t, (tmpf - 32) * 5 / 9 AS x FROM b WHERE abs(epoch(valid) - epoch(t)) <= 900
      QUALIFY row_number() OVER (PARTITION BY station, t ORDER BY abs(epoch(valid) - epoch(t)), valid) = 1),
n AS (SELECT a.station, b.station AS other FROM stations a JOIN stations b ON a.station <> b.station
      AND 6371 * acos(greatest(-1, least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(a.longitude - b.longitude))))) <= 100)
SELECT s.station, s.t, s.x, count(*), median(o.x), s.x - median(o.x)
FROM s JOIN n ON n.station = s.station JOIN s o ON o.station = n.other AND o.t = s.t GROUP BY s.station, s.t, s.x
"""

CRAWL_GAPS_SQL = """
WITH f AS (SELECT * FROM metar_fetches WHERE end_date > begin_date),
cut AS (SELECT station, TIMESTAMPTZ '2020-10-01 00:00:00+00' AS t FROM stations
        UNION SELECT station, end_date FROM f WHERE http_status = 200),
free AS (SELECT DISTINCT c.station, c.t FROM cut c JOIN stations s ON s.station = c.station
         WHERE c.t >= TIMESTAMPTZ '2020-10-01 00:00:00+00' AND c.t < TIMESTAMPTZ '2021-01-01 00:00:00+00'
         AND NOT EXISTS (SELECT 1 FROM f WHERE f.station = c.station AND http_status = 200 AND begin_date <= c.t AND end_date > c.t)),
g AS (SELECT station, t AS a, least(TIMESTAMPTZ '2021-01-01 00:00:00+00',
        coalesce((SELECT min(begin_date) FROM f WHERE f.station = free.station AND http_status = 200 AND begin_date > t),
                 TIMESTAMPTZ '2021-01-01 00:00:00+00')) AS b FROM free)
SELECT station, a, b, (SELECT count(*) FROM f WHERE f.station = g.station AND http_status <> 200 AND begin_date < b AND end_date > a) FROM g
"""

# The second part's documents are read from XML, which SQL does not do.
SURFACE_REPORTS_SQL = """
SELECT 'metar', station, valid, lat, lon, elevation, (tmpf - 32) * 5 / 9, mslp FROM metar_reports
"""
