"""Grid archive audits, grid scans and interpolation of forecasts to stations."""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.functions.timekeys import STEP_SECONDS, valid_time_from_step_id
from wxcast.functions.units import fahrenheit_to_celsius, kelvin_to_celsius
from wxcast.operators.asof import nearest_within
from wxcast.operators.features import run_time_from_label
from wxcast.operators.interpolation import (
    CANDIDATE_ORDER,
    at_stencils,
    grid_geometries,
    grid_rank,
    interpolate_to_stations,
    nearest_node,
    preferred_value,
    station_points,
)
from wxcast.operators.node_means import node_means
from wxcast.sources.grid import (
    EXPECTED_STEPS,
    MESSAGES_SCHEMA,
    SMALL_FILE_BYTES,
    archive_files,
    file_parts,
    keep_level,
    labelled,
    node_values,
    strided_nodes,
    superseded_messages,
)
from wxcast.sources.metar import clean_reports
from wxcast.sources.tables import broadcast_parts, conform, read_table, utc

ORIGIN = ["lat0", "lon0"]


def messages_table(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "grid_messages"), MESSAGES_SCHEMA)


def files_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_files")


# ---------------------------------------------------------------- archive audits


def grid_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Archive files by region, run and step; the latlon.24x.24 name wins over the plain one."""
    f = archive_files(files_table(spark, root))
    best = f.groupBy("region", "run", "step_hours").agg(F.min(F.struct("scheme", "path", "size")).alias("b"))
    return best.select("region", "run", "step_hours", F.col("b.path").alias("path"), F.col("b.size").alias("size"))


def run_completeness(spark: SparkSession, root: str, expected: int = EXPECTED_STEPS) -> DataFrame:
    """Steps present against the expected count, and too-small files, per archived run."""
    f = archive_files(files_table(spark, root))
    agg = f.groupBy("region", "run").agg(
        F.countDistinct("step_hours").alias("n_steps"),
        F.countDistinct(F.when(F.col("size") < SMALL_FILE_BYTES, F.col("path"))).alias("n_small"),
    )
    return agg.select("region", "run", "n_steps", (F.lit(expected) - F.col("n_steps")).alias("missing"), "n_small")


def missing_runs(
    spark: SparkSession, root: str, first: datetime = datetime(2019, 1, 1, 0), last: datetime = datetime(2021, 11, 30, 12)
) -> DataFrame:
    """Expected 12-hourly runs that no store holds, per region."""
    parts = file_parts(files_table(spark, root))
    held = parts.select("region", "run_label").distinct()
    regions = parts.select("region").distinct()
    expected = regions.select(
        "region", F.explode(F.sequence(utc(first), utc(last), F.expr("INTERVAL 12 HOURS"))).alias("run")
    ).withColumn("run_label", F.date_format("run", "yyyyMMddHH"))
    return expected.join(held, ["region", "run_label"], "left_anti").select("region", "run")


def duplicate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs listed in both the archive and the scratch store."""
    parts = file_parts(files_table(spark, root))
    a = parts.where(F.col("store") == "archive").select("region", "run_label")
    s = parts.where(F.col("store") == "scratch").select("region", "run_label")
    return a.intersect(s)


def limit_per_run(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """First ``n`` archive paths of each run in byte order (a run holds at most a few hundred files)."""
    parts = file_parts(files_table(spark, root).where(F.col("store") == "archive")).select(
        "region", "run_label", "path"
    ).distinct()
    w = Window.partitionBy("region", "run_label").orderBy("path")
    return parts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select("path")


def run_labels(spark: SparkSession, root: str) -> DataFrame:
    """The archive's run labels as run times and as the date and time numbers of grid messages.

    Labels that name no run keep their row, without times.
    """
    parts = F.split("path", "/")
    labels = files_table(spark, root).where(F.size(parts) >= 3).select(F.get(parts, F.lit(1)).alias("label")).distinct()
    time = F.when(F.col("label").rlike("^[0-9]{10}$") & (F.length("label") == 10), run_time_from_label(F.col("label")))
    return labels.withColumn("forecast_time", time).select(
        "label", "forecast_time", F.date_format("forecast_time", "yyyyMMdd").cast("int").alias("data_date"),
        (F.hour("forecast_time") * 100).alias("data_time"),
    )


# ---------------------------------------------------------------- message scans


def field_difference(spark: SparkSession, root: str, first_step: int = 0, last_step: int = 80) -> DataFrame:
    """Fields present in only one of a run's first and last steps."""
    m = messages_table(spark, root).select(
        "forecast_time", "step_id", F.col("geometry.lat0").alias("lat0"), F.col("geometry.lon0").alias("lon0"),
        F.concat_ws(":", "short_name", "level_type", F.col("level").cast("string")).alias("field"),
    )
    keys = ["forecast_time", "lat0", "lon0"]
    a = m.where(F.col("step_id") == first_step).select(*keys, "field").distinct().withColumn("in_a", F.lit(True))
    b = m.where(F.col("step_id") == last_step).select(*keys, "field").distinct().withColumn("in_b", F.lit(True))
    both = (
        a.select(*keys).distinct().join(b.select(*keys).distinct(), keys)
    )
    diff = a.join(b, [*keys, "field"], "full_outer").where(F.col("in_a").isNull() | F.col("in_b").isNull())
    return diff.join(both, keys, "left_semi").select(
        *keys, "field", F.when(F.col("in_a"), F.lit(f"step_{first_step}")).otherwise(F.lit(f"step_{last_step}")).alias("only_in")
    )


def grid_decimate(spark: SparkSession, root: str, stride: int = 10, short_name: str = "2t") -> DataFrame:
    """Every ``stride``-th node on both axes of the chosen field, gathered from the packed grid."""
    m = messages_table(spark, root).where(F.col("short_name") == short_name)
    return m.select("path", "message_no", F.explode(strided_nodes(F.col("values"), F.col("geometry"), stride)).alias("n")).select(
        "path", "message_no", "n.y", "n.x", "n.value"
    )


def field_mean(spark: SparkSession, root: str, short_name: str = "2t") -> DataFrame:
    """Mean over all nodes and runs per step; per-message sums are reduced before any shuffle."""
    m = messages_table(spark, root).where(F.col("short_name") == short_name)
    per_msg = m.select(
        "path", "message_no", "forecast_time", "step_id",
        F.col("geometry.lat0").alias("lat0"), F.col("geometry.lon0").alias("lon0"),
        F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v.cast("double")).alias("s"),
        F.size("values").cast("long").alias("c"),
    )
    best = per_msg.groupBy("forecast_time", "step_id", "lat0", "lon0").agg(
        F.max(F.struct("message_no", "path", "s", "c")).alias("w")
    )
    return best.groupBy("step_id").agg(F.sum("w.c").alias("n"), (F.sum("w.s") / F.sum("w.c")).alias("mean_k"))


def node_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean over runs of every labelled field at each grid node and lead, from sums made where the grids are read."""
    return node_means(current_labelled(messages_table(spark, root)))


def level_thin(spark: SparkSession, root: str) -> DataFrame:
    """Messages kept by archive thinning (isobaric levels outside the keep list dropped)."""
    m = messages_table(spark, root)
    return m.where(keep_level(F.col("level_type"), F.col("level"))).select(
        "path", "message_no", "short_name", "level_type", "level"
    )


def thin_archive(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the kept messages, values included, as a new archive with the same schema."""
    conform(messages, MESSAGES_SCHEMA).where(keep_level(F.col("level_type"), F.col("level"))).write.mode(mode).parquet(path)


def current_labelled(messages: DataFrame) -> DataFrame:
    """Labelled messages without those replaced by a later message of the same label."""
    lab = labelled(messages).withColumn("lat0", F.col("geometry.lat0")).withColumn("lon0", F.col("geometry.lon0"))
    old = superseded_messages(lab, ["forecast_time", "step_id", "lat0", "lon0", "field"])
    key = ["path", "message_no"]
    for part in broadcast_parts(old, key):
        lab = lab.join(part, key, "left_anti")
    return lab


def grid_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled value per run, step, field and node (the whole grid is the output)."""
    m = current_labelled(messages_table(spark, root))
    g = F.col("geometry")
    return m.select("forecast_time", "step_id", "field", "geometry", F.explode(node_values(F.col("values"), g)).alias("n")).select(
        "forecast_time", "step_id", "field",
        (g["lat0"] + F.col("n.y") * g["dlat"]).alias("latitude"),
        (g["lon0"] + F.col("n.x") * g["dlon"]).alias("longitude"),
        F.col("n.value").alias("value"),
    )


# ---------------------------------------------------------------- interpolation


def field_candidates(messages: DataFrame, stations: DataFrame, inside_only: bool = False) -> DataFrame:
    """Every labelled field bilinear at every station, one row per message (repeats not resolved)."""
    keep = ["path", "message_no", "forecast_time", "step_id", "field"]
    return interpolate_to_stations(labelled(messages), stations, keep, inside_only=inside_only)


def fields_at_stations(messages: DataFrame, stations: DataFrame, keep_outside: bool = False) -> DataFrame:
    """Every labelled field bilinear at each station, one value per run, step and field.

    Of overlapping grids the one of least origin serves, and its latest message.
    With ``keep_outside`` stations outside every grid get NULL values.
    """
    candidates = field_candidates(messages, stations, inside_only=not keep_outside)
    return preferred_value(candidates, ["station", "forecast_time", "step_id", "field"], CANDIDATE_ORDER)


def bilinear_at_stations(spark: SparkSession, root: str) -> DataFrame:
    return fields_at_stations(messages_table(spark, root), read_table(spark, root, "stations")).select(
        "station", "forecast_time", "step_id", "field", "value"
    )


def t2m_at_stations(messages: DataFrame, stations: DataFrame, keep_outside: bool = False) -> DataFrame:
    """2 m temperature (K) bilinear at the stations, one value per run and step (see ``fields_at_stations``)."""
    m = messages.where(F.col("short_name") == "2t")
    candidates = interpolate_to_stations(m, stations, ["path", "message_no", "forecast_time", "step_id"], inside_only=not keep_outside)
    return preferred_value(candidates, ["station", "forecast_time", "step_id"], CANDIDATE_ORDER)


def pair_forecasts(forecasts: DataFrame, reports: DataFrame, tolerance_s: int = 20 * 60) -> DataFrame:
    """Pair each (station, run, step) forecast with the nearest cleaned report in tolerance.

    The nearest report is chosen once per distinct (station, valid time)
    and then joined to every run valid at that time.
    """
    f = forecasts.withColumn("valid", valid_time_from_step_id(F.col("forecast_time"), F.col("step_id")))
    r = clean_reports(reports, payload=["tmpf"]).select("station", F.col("valid").alias("obs_valid"), "tmpf")
    best = nearest_within(f, r, tolerance_s, payload=["tmpf"])
    return f.join(best, ["station", "valid"]).select(
        "station", "forecast_time", "step_id",
        (F.col("step_id").cast("long") * STEP_SECONDS).alias("step"),
        "obs_valid",
        fahrenheit_to_celsius(F.col("tmpf")).alias("obs_2t"),
        kelvin_to_celsius(F.col("value")).alias("gdps_2t"),
    )


def build_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The pair table: 2 m forecasts at stations with the nearest report within 20 minutes.

    A station outside the grid keeps its pairs with a NULL forecast.
    """
    fc = t2m_at_stations(messages_table(spark, root), read_table(spark, root, "stations"), keep_outside=True)
    return pair_forecasts(fc, read_table(spark, root, "metar_reports"))


def pair_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide pair table: every labelled forecast field and the report columns, nearest report within 20 minutes."""
    from wxcast.operators.pairing import pair_table as build

    messages = labelled(messages_table(spark, root))
    return build(messages, read_table(spark, root, "stations"), read_table(spark, root, "metar_reports"))


class UnmatchedRunsError(RuntimeError):
    """Runs whose forecasts found no report at all; their pairs were not written."""

    def __init__(self, runs):
        super().__init__(f"{len(runs)} run(s) without any matching report: {', '.join(str(r) for r in sorted(runs))}")
        self.runs = runs


def backfill_pairs(spark: SparkSession, messages: DataFrame, reports: DataFrame, stations: DataFrame, store: str) -> int:
    """Build and write the pairs of every run not yet in ``store``; returns the runs written.

    Runs already written are skipped (the store is partitioned by run date
    and hour and each run is replaced alone).  Runs without any match are
    reported by raising ``UnmatchedRunsError`` after the others are written.
    """
    from wxcast.sources.pairs import write_pairs, written_runs

    todo = conform(messages, MESSAGES_SCHEMA).join(written_runs(spark, store), "forecast_time", "left_anti")
    pairs = pair_forecasts(t2m_at_stations(todo, stations, keep_outside=True), reports).cache()
    runs = todo.select("forecast_time").distinct()
    matched = pairs.select("forecast_time").distinct()
    unmatched = [r.forecast_time for r in runs.join(matched, "forecast_time", "left_anti").collect()]
    n_runs = matched.count()
    if n_runs:
        write_pairs(pairs, store)
    pairs.unpersist()
    if unmatched:
        raise UnmatchedRunsError(unmatched)
    return n_runs


def exact_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Reports made exactly at a forecast valid time, paired with every run valid then."""
    fc = t2m_at_stations(messages_table(spark, root), read_table(spark, root, "stations")).withColumn(
        "valid", valid_time_from_step_id(F.col("forecast_time"), F.col("step_id"))
    )
    r = clean_reports(read_table(spark, root, "metar_reports"), payload=["tmpf"])
    return fc.join(r, ["station", "valid"]).select(
        "station", "forecast_time", "step_id",
        fahrenheit_to_celsius(F.col("tmpf")).alias("obs_2t"),
        kelvin_to_celsius(F.col("value")).alias("gdps_2t"),
    )


def spacetime_interp(spark: SparkSession, root: str, max_lead_h: int = 240) -> DataFrame:
    """2 m forecast at each report's place and time: bilinear in space, linear between steps.

    Consecutive steps of a run form segments; a report joins the segment
    whose 3-hour interval holds it through an equi-join on a 3-hour time
    bucket (each segment probes the two buckets it can overlap).
    """
    stations = read_table(spark, root, "stations")
    fc = t2m_at_stations(messages_table(spark, root), stations)
    seg_w = Window.partitionBy("station", "forecast_time").orderBy("step_id")
    seg = fc.select(
        "station", "forecast_time", "step_id", "value",
        F.lead("step_id").over(seg_w).alias("next_step"),
        F.lead("value").over(seg_w).alias("next_value"),
    ).withColumn("t0", F.unix_seconds(valid_time_from_step_id(F.col("forecast_time"), F.col("step_id"))))
    seg = seg.withColumn("_b", F.explode(F.array(F.floor(F.col("t0") / STEP_SECONDS), F.floor(F.col("t0") / STEP_SECONDS) + 1)))
    r = clean_reports(read_table(spark, root, "metar_reports"), payload=["tmpf"]).join(
        stations.select("station"), "station", "left_semi"
    )
    r = r.select("station", "valid", "tmpf", F.unix_seconds("valid").alias("tv")).withColumn(
        "_b", F.floor(F.col("tv") / STEP_SECONDS)
    )
    j = r.join(seg, ["station", "_b"]).where(
        (F.col("tv") >= F.col("t0")) & (F.col("tv") < F.col("t0") + STEP_SECONDS)
        & (F.col("tv") - F.unix_seconds("forecast_time") <= max_lead_h * 3600)
    )
    w = (F.col("tv") - F.col("t0")) / STEP_SECONDS
    exact = F.col("tv") == F.col("t0")
    has_next = F.col("next_step") == F.col("step_id") + 1
    value = F.when(exact, F.col("value")).when(has_next, F.col("value") * (1 - w) + F.col("next_value") * w)
    return j.where(exact | has_next).select(
        "station", "valid", "forecast_time",
        fahrenheit_to_celsius(F.col("tmpf")).alias("obs_2t"),
        kelvin_to_celsius(value).alias("value_c"),
    ).where(F.col("value_c").isNotNull())


def nearest_grid_node(spark: SparkSession, root: str) -> DataFrame:
    """Closest node of any grid geometry to each station, by Euclidean distance in degrees."""
    geoms = grid_geometries(messages_table(spark, root))
    pts = station_points(read_table(spark, root, "stations"))
    return nearest_node(pts, geoms, per_geometry=False)


def distance_weighted_interp(spark: SparkSession, root: str) -> DataFrame:
    """Blend of the nearest node and three neighbours toward the station, weights (D - d_i) / 3D."""
    m = messages_table(spark, root).where(F.col("short_name") == "2t")
    geoms = grid_geometries(m)
    near = nearest_node(station_points(read_table(spark, root, "stations")), geoms, per_geometry=True)
    g = F.col("geometry")
    near = near.where(
        (F.abs(F.col("lat") - F.col("node_lat")) <= F.abs(g["dlat"])) & (F.abs(F.col("lon") - F.col("node_lon")) <= F.abs(g["dlon"]))
    )
    sy = F.when(F.col("lat") >= F.col("node_lat"), 1).otherwise(-1)
    sx = F.when(F.col("lon") >= F.col("node_lon"), 1).otherwise(-1)

    def node(dy, dx):
        y, x = F.col("y") + dy, F.col("x") + dx
        inside = (y >= 0) & (y < g["ny"]) & (x >= 0) & (x < g["nx"])
        d = F.sqrt(F.pow(F.col("lat") - (g["lat0"] + y * g["dlat"]), 2) + F.pow(F.col("lon") - (g["lon0"] + x * g["dlon"]), 2))
        return F.struct((y * g["nx"] + x + 1).alias("k"), inside.alias("inside"), d.alias("d"))

    stencil = near.select(
        "station", "geometry",
        F.array(node(F.lit(0), F.lit(0)), node(sy, F.lit(0)), node(F.lit(0), sx), node(sy, sx)).alias("nodes"),
    )
    total = F.aggregate("nodes", F.lit(0.0), lambda acc, n: acc + n["d"])
    blend = F.aggregate(
        "nodes", F.lit(0.0),
        lambda acc, n: acc + F.element_at("values", n["k"]).cast("double") * (total - n["d"]) / (3 * total),
    )
    all_inside = F.forall("nodes", lambda n: n["inside"])
    first = F.element_at("nodes", 1)
    own = F.element_at("values", first["k"]).cast("double")
    value = F.when(~all_inside, F.lit(None).cast("double")).when(first["d"] == 0, own).otherwise(blend)
    candidates = at_stencils(m, stencil).select(
        "station", "forecast_time", "step_id", "message_no", "path",
        all_inside.alias("inside"), grid_rank().alias("grid"), value.alias("value"),
    )
    return preferred_value(candidates, ["station", "forecast_time", "step_id"], CANDIDATE_ORDER)


# Reference SQL (DuckDB): direct statements of the same results, for tests.

_ARCHIVE_FILES = """
f AS (SELECT DISTINCT store, path, size, split_part(path, '/', 1) AS region,
             regexp_extract(path, '[^/]*$') AS base FROM grid_files WHERE store = 'archive'),
g AS (SELECT *, CASE WHEN regexp_matches(base, '^CMC_glb_latlon\\.24x\\.24_[0-9]{10}_P[0-9]{3}\\.grib2$') THEN 1
                     WHEN regexp_matches(base, '^CMC_glb_[0-9]{10}_P[0-9]{3}\\.grib2$') THEN 2 END AS scheme,
             regexp_extract(base, '_([0-9]{10})_P([0-9]{3})\\.grib2$', 1) AS run_text,
             CAST(regexp_extract(base, '_([0-9]{10})_P([0-9]{3})\\.grib2$', 2) AS INTEGER) AS step_hours FROM f),
h AS (SELECT *, timezone('UTC', try_strptime(run_text, '%Y%m%d%H')) AS run FROM g WHERE scheme IS NOT NULL)
"""

GRID_FILE_CATALOG_SQL = "WITH" + _ARCHIVE_FILES + """
SELECT region, run, step_hours, arg_min(path, (scheme, path)) AS path, arg_min(size, (scheme, path)) AS size
FROM h WHERE run IS NOT NULL GROUP BY ALL
"""

RUN_COMPLETENESS_SQL = "WITH" + _ARCHIVE_FILES + """
SELECT region, run, count(DISTINCT step_hours) AS n_steps, 81 - count(DISTINCT step_hours) AS missing,
       count(DISTINCT CASE WHEN size < 50000000 THEN path END) AS n_small
FROM h WHERE run IS NOT NULL GROUP BY ALL
"""

MISSING_RUNS_SQL = """
WITH regions AS (SELECT DISTINCT split_part(path, '/', 1) AS region FROM grid_files),
held AS (SELECT DISTINCT split_part(path, '/', 1) AS region, split_part(path, '/', 2) AS label FROM grid_files),
exp AS (SELECT t AS run FROM range(TIMESTAMPTZ '2019-01-01 00:00:00+00', TIMESTAMPTZ '2021-11-30 12:00:01+00',
        INTERVAL 12 HOUR) x(t))
SELECT r.region, e.run FROM regions r CROSS JOIN exp e
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.region = r.region AND h.label = strftime(e.run, '%Y%m%d%H'))
"""

DUPLICATE_RUNS_SQL = """
SELECT split_part(path, '/', 1) AS region, split_part(path, '/', 2) AS run_label FROM grid_files WHERE store = 'archive'
INTERSECT
SELECT split_part(path, '/', 1), split_part(path, '/', 2) FROM grid_files WHERE store = 'scratch'
"""

LIMIT_PER_RUN_SQL = """
SELECT path FROM (SELECT DISTINCT path, split_part(path, '/', 1) AS a, split_part(path, '/', 2) AS b
                  FROM grid_files WHERE store = 'archive')
QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY path) <= 3
"""

LEVEL_THIN_SQL = """
SELECT path, message_no, short_name, level_type, level FROM grid_messages
WHERE level_type <> 'isobaricInhPa' OR level IN (1000, 925, 850, 700, 500, 250)
"""

FIELD_MEAN_SQL = """
WITH m AS (SELECT * FROM grid_messages WHERE short_name = '2t'
           QUALIFY row_number() OVER (PARTITION BY forecast_time, step_id, geometry.lat0, geometry.lon0
                                      ORDER BY message_no DESC, path DESC) = 1),
v AS (SELECT step_id, unnest("values") AS x FROM m)
SELECT step_id, count(*) AS n, avg(CAST(x AS DOUBLE)) AS mean_k FROM v GROUP BY step_id
"""

T2M_AT_STATIONS = """
st AS (SELECT station, latitude AS lat, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon FROM stations),
m AS (SELECT * FROM grid_messages WHERE short_name = '2t'),
s AS (SELECT st.station, m.path, m.message_no, m.forecast_time, m.step_id, m.geometry AS g, m."values" AS vals,
             (st.lat - m.geometry.lat0) / m.geometry.dlat AS fy, (st.lon - m.geometry.lon0) / m.geometry.dlon AS fx
      FROM st CROSS JOIN m),
i AS (SELECT *, greatest(least(floor(fy), g.ny - 2), 0) AS y0, greatest(least(floor(fx), g.nx - 2), 0) AS x0 FROM s
      WHERE fy >= 0 AND fy <= g.ny - 1 AND fx >= 0 AND fx <= g.nx - 1),
b AS (SELECT station, forecast_time, step_id, message_no, path, g.lat0, g.lon0,
        (1 - (fy - y0)) * ((1 - (fx - x0)) * CAST(vals[CAST(y0 * g.nx + x0 + 1 AS BIGINT)] AS DOUBLE)
                           + (fx - x0) * CAST(vals[CAST(y0 * g.nx + x0 + 2 AS BIGINT)] AS DOUBLE))
        + (fy - y0) * ((1 - (fx - x0)) * CAST(vals[CAST((y0 + 1) * g.nx + x0 + 1 AS BIGINT)] AS DOUBLE)
                       + (fx - x0) * CAST(vals[CAST((y0 + 1) * g.nx + x0 + 2 AS BIGINT)] AS DOUBLE)) AS value FROM i),
fc AS (SELECT station, forecast_time, step_id, value FROM b
       QUALIFY row_number() OVER (PARTITION BY station, forecast_time, step_id, lat0, lon0
                                  ORDER BY message_no DESC, path DESC) = 1)
"""

_CLEAN = """
clean AS (SELECT * FROM metar_reports WHERE tmpf IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY station, valid ORDER BY fetched_at, fetch_id, line_no) = 1)
"""

BUILD_PAIRS_SQL = "WITH" + T2M_AT_STATIONS + "," + _CLEAN + """,
runs AS (SELECT DISTINCT forecast_time, step_id FROM m),
fc_all AS (SELECT st.station, runs.forecast_time, runs.step_id, fc.value FROM st CROSS JOIN runs
           LEFT JOIN fc ON fc.station = st.station AND fc.forecast_time = runs.forecast_time AND fc.step_id = runs.step_id),
cand AS (SELECT fc.*, c.valid AS obs_valid, c.tmpf,
                abs(epoch(c.valid) - epoch(fc.forecast_time + to_hours(3 * fc.step_id))) AS d
         FROM fc_all fc JOIN clean c ON c.station = fc.station
          AND c.valid BETWEEN fc.forecast_time + to_hours(3 * fc.step_id) - INTERVAL 20 MINUTE
                          AND fc.forecast_time + to_hours(3 * fc.step_id) + INTERVAL 20 MINUTE)
SELECT station, forecast_time, step_id, CAST(step_id AS BIGINT) * 10800 AS step, obs_valid,
       (tmpf - 32) * 5 / 9 AS obs_2t, value - 273.15 AS gdps_2t
FROM cand QUALIFY row_number() OVER (PARTITION BY station, forecast_time, step_id ORDER BY d, obs_valid) = 1
"""

EXACT_TIME_JOIN_SQL = "WITH" + T2M_AT_STATIONS + "," + _CLEAN + """
SELECT fc.station, fc.forecast_time, fc.step_id, (c.tmpf - 32) * 5 / 9 AS obs_2t, fc.value - 273.15 AS gdps_2t
FROM fc JOIN clean c ON c.station = fc.station AND c.valid = fc.forecast_time + to_hours(3 * fc.step_id)
"""

_LABELLED_AT_STATIONS = """
st AS (SELECT station, latitude AS lat, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon FROM stations),
m AS (SELECT *, CASE WHEN short_name IN ('al','hpbl','prate','prmsl','thick','10si','10wdir','10u','10v','2d','2r','2t') THEN short_name
                     WHEN level_type = 'isobaricInhPa' AND ((short_name IN ('t','q') AND level IN (850, 500))
                          OR (short_name = 'gh' AND level IN (1000, 850, 500)) OR (short_name IN ('u','v') AND level = 500))
                     THEN short_name || '_' || CAST(level AS VARCHAR) END AS field FROM grid_messages),
s AS (SELECT st.station, m.path, m.message_no, m.forecast_time, m.step_id, m.field, m.geometry AS g, m."values" AS vals,
             (st.lat - m.geometry.lat0) / m.geometry.dlat AS fy, (st.lon - m.geometry.lon0) / m.geometry.dlon AS fx
      FROM st CROSS JOIN m WHERE m.field IS NOT NULL),
i AS (SELECT *, greatest(least(floor(fy), g.ny - 2), 0) AS y0, greatest(least(floor(fx), g.nx - 2), 0) AS x0 FROM s
      WHERE fy >= 0 AND fy <= g.ny - 1 AND fx >= 0 AND fx <= g.nx - 1),
b AS (SELECT station, forecast_time, step_id, field, message_no, path, g.lat0, g.lon0,
        (1 - (fy - y0)) * ((1 - (fx - x0)) * CAST(vals[CAST(y0 * g.nx + x0 + 1 AS BIGINT)] AS DOUBLE)
                           + (fx - x0) * CAST(vals[CAST(y0 * g.nx + x0 + 2 AS BIGINT)] AS DOUBLE))
        + (fy - y0) * ((1 - (fx - x0)) * CAST(vals[CAST((y0 + 1) * g.nx + x0 + 1 AS BIGINT)] AS DOUBLE)
                       + (fx - x0) * CAST(vals[CAST((y0 + 1) * g.nx + x0 + 2 AS BIGINT)] AS DOUBLE)) AS value FROM i)
"""

BILINEAR_AT_STATIONS_SQL = "WITH" + _LABELLED_AT_STATIONS + """
SELECT station, forecast_time, step_id, field, value FROM b
QUALIFY row_number() OVER (PARTITION BY station, forecast_time, step_id, lat0, lon0, field ORDER BY message_no DESC, path DESC) = 1
"""

GRID_SCAN_SQL = """
WITH m AS (SELECT *, CASE WHEN short_name IN ('al','hpbl','prate','prmsl','thick','10si','10wdir','10u','10v','2d','2r','2t') THEN short_name
                     WHEN level_type = 'isobaricInhPa' AND ((short_name IN ('t','q') AND level IN (850, 500))
                          OR (short_name = 'gh' AND level IN (1000, 850, 500)) OR (short_name IN ('u','v') AND level = 500))
                     THEN short_name || '_' || CAST(level AS VARCHAR) END AS field FROM grid_messages),
w AS (SELECT * FROM m WHERE field IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY forecast_time, step_id, geometry.lat0, geometry.lon0, field
                                 ORDER BY message_no DESC, path DESC) = 1),
v AS (SELECT forecast_time, step_id, field, geometry AS g, unnest("values") AS value, unnest(range(len("values"))) AS k FROM w)
SELECT forecast_time, step_id, field, g.lat0 + (k // g.nx) * g.dlat AS latitude, g.lon0 + (k % g.nx) * g.dlon AS longitude,
       CAST(value AS DOUBLE) AS value FROM v
"""

GRID_DECIMATE_SQL = """
WITH v AS (SELECT path, message_no, geometry AS g, unnest("values") AS value, unnest(range(len("values"))) AS k
           FROM grid_messages WHERE short_name = '2t')
SELECT path, message_no, CAST(k // g.nx AS INTEGER) AS y, CAST(k % g.nx AS INTEGER) AS x, CAST(value AS DOUBLE) AS value
FROM v WHERE (k // g.nx) % 10 = 0 AND (k % g.nx) % 10 = 0
"""

FIELD_DIFFERENCE_SQL = """
WITH f AS (SELECT DISTINCT forecast_time, geometry.lat0 AS lat0, geometry.lon0 AS lon0, step_id,
                  short_name || ':' || level_type || ':' || CAST(level AS VARCHAR) AS field FROM grid_messages),
a AS (SELECT * FROM f WHERE step_id = 0), z AS (SELECT * FROM f WHERE step_id = 80),
runs AS (SELECT DISTINCT forecast_time, lat0, lon0 FROM a INTERSECT SELECT DISTINCT forecast_time, lat0, lon0 FROM z)
SELECT r.forecast_time, r.lat0, r.lon0, a.field, 'step_0' AS only_in FROM runs r JOIN a USING (forecast_time, lat0, lon0)
WHERE NOT EXISTS (SELECT 1 FROM z WHERE z.forecast_time = r.forecast_time AND z.lat0 = r.lat0 AND z.lon0 = r.lon0 AND z.field = a.field)
UNION ALL
SELECT r.forecast_time, r.lat0, r.lon0, z.field, 'step_80' FROM runs r JOIN z USING (forecast_time, lat0, lon0)
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.forecast_time = r.forecast_time AND a.lat0 = r.lat0 AND a.lon0 = r.lon0 AND a.field = z.field)
"""

NEAREST_GRID_NODE_SQL = """
WITH g AS (SELECT DISTINCT geometry AS g FROM grid_messages),
nodes AS (SELECT DISTINCT g.lat0 + y * g.dlat AS node_lat, g.lon0 + x * g.dlon AS node_lon
          FROM g CROSS JOIN range(g.ny) a(y) CROSS JOIN range(g.nx) b(x)),
st AS (SELECT station, latitude AS lat, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon FROM stations)
SELECT station, node_lat, node_lon, sqrt((lat - node_lat) ^ 2 + (lon - node_lon) ^ 2) AS distance
FROM st CROSS JOIN nodes
QUALIFY row_number() OVER (PARTITION BY station ORDER BY sqrt((lat - node_lat) ^ 2 + (lon - node_lon) ^ 2), node_lat, node_lon) = 1
"""

SPACETIME_INTERP_SQL = "WITH" + T2M_AT_STATIONS + "," + _CLEAN + """,
r AS (SELECT c.station, c.valid, c.tmpf FROM clean c WHERE c.station IN (SELECT station FROM stations)),
runs AS (SELECT DISTINCT station, forecast_time FROM fc),
x AS (SELECT r.*, runs.forecast_time, (epoch(r.valid) - epoch(runs.forecast_time)) / 3600.0 AS h FROM r
      JOIN runs ON runs.station = r.station AND runs.forecast_time <= r.valid AND r.valid <= runs.forecast_time + INTERVAL 240 HOUR),
y AS (SELECT *, CAST(floor(h / 3) AS INTEGER) AS s0, ((epoch(valid) - epoch(forecast_time)) - 10800 * floor(h / 3)) / 10800 AS w FROM x)
SELECT y.station, y.valid, y.forecast_time, (y.tmpf - 32) * 5 / 9 AS obs_2t,
       CASE WHEN y.w = 0 THEN a.value ELSE a.value * (1 - y.w) + b.value * y.w END - 273.15 AS value_c
FROM y JOIN fc a ON a.station = y.station AND a.forecast_time = y.forecast_time AND a.step_id = y.s0
LEFT JOIN fc b ON b.station = y.station AND b.forecast_time = y.forecast_time AND b.step_id = y.s0 + 1
WHERE (y.w = 0 OR b.value IS NOT NULL) AND a.value IS NOT NULL
"""

DISTANCE_WEIGHTED_INTERP_SQL = """
WITH m AS (SELECT * FROM grid_messages WHERE short_name = '2t'
           QUALIFY row_number() OVER (PARTITION BY forecast_time, step_id, geometry.lat0, geometry.lon0
                                      ORDER BY message_no DESC, path DESC) = 1),
g AS (SELECT DISTINCT geometry AS g FROM m),
st AS (SELECT station, latitude AS lat, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon FROM stations),
nn AS (SELECT st.station, st.lat, st.lon, g.g, y, x,
              sqrt((st.lat - (g.g.lat0 + y * g.g.dlat)) ^ 2 + (st.lon - (g.g.lon0 + x * g.g.dlon)) ^ 2) AS d
       FROM st CROSS JOIN g CROSS JOIN range(g.g.ny) a(y) CROSS JOIN range(g.g.nx) b(x)
       QUALIFY row_number() OVER (PARTITION BY st.station, g.g ORDER BY d, y, x) = 1),
s AS (SELECT *, CASE WHEN lat >= g.lat0 + y * g.dlat THEN 1 ELSE -1 END AS sy,
                CASE WHEN lon >= g.lon0 + x * g.dlon THEN 1 ELSE -1 END AS sx FROM nn
      WHERE abs(lat - (g.lat0 + y * g.dlat)) <= abs(g.dlat) AND abs(lon - (g.lon0 + x * g.dlon)) <= abs(g.dlon)),
nodes AS (SELECT station, g, j, y + CASE WHEN j IN (1, 3) THEN sy ELSE 0 END AS yy,
                 x + CASE WHEN j IN (2, 3) THEN sx ELSE 0 END AS xx, lat, lon FROM s CROSS JOIN range(4) r(j)),
nd AS (SELECT *, yy >= 0 AND yy < g.ny AND xx >= 0 AND xx < g.nx AS inside,
              sqrt((lat - (g.lat0 + yy * g.dlat)) ^ 2 + (lon - (g.lon0 + xx * g.dlon)) ^ 2) AS dd FROM nodes),
tot AS (SELECT station, g, sum(dd) AS D, bool_and(inside) AS all_in, max(CASE WHEN j = 0 THEN dd END) AS d0 FROM nd GROUP BY ALL),
v AS (SELECT m.forecast_time, m.step_id, nd.station, nd.g, nd.j, nd.dd,
             CAST(m."values"[CAST(nd.yy * nd.g.nx + nd.xx + 1 AS BIGINT)] AS DOUBLE) AS val
      FROM m JOIN nd ON nd.g = m.geometry WHERE nd.inside)
SELECT v.station, v.forecast_time, v.step_id,
       CASE WHEN NOT t.all_in THEN NULL WHEN t.d0 = 0 THEN max(CASE WHEN v.j = 0 THEN v.val END)
            ELSE sum(v.val * (t.D - v.dd) / (3 * t.D)) END AS value
FROM v JOIN tot t ON t.station = v.station AND t.g = v.g
GROUP BY v.station, v.forecast_time, v.step_id, t.all_in, t.d0, t.D
"""

NODE_CLIMATOLOGY_SQL = GRID_SCAN_SQL.rsplit("SELECT", 1)[0] + """
SELECT field, step_id, g.lat0 + (k // g.nx) * g.dlat AS latitude, g.lon0 + (k % g.nx) * g.dlon AS longitude,
       count(value) AS n_runs, avg(CAST(value AS DOUBLE)) AS mean_value FROM v GROUP BY ALL
"""

RUN_LABELS_SQL = """
WITH l AS (SELECT DISTINCT split_part(path, '/', 2) AS label FROM grid_files WHERE len(string_split(path, '/')) >= 3),
t AS (SELECT label, CASE WHEN regexp_full_match(label, '[0-9]{10}') THEN try_strptime(label, '%Y%m%d%H') END AS t FROM l)
SELECT label, t, CAST(strftime(t, '%Y%m%d') AS INTEGER), CAST(hour(t) * 100 AS INTEGER) FROM t
"""
