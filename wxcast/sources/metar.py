"""Surface reports: cleaning, archive request planning and raw CSV ingest."""
from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric fields of an archive response line (parsed as doubles).
NUMERIC_FIELDS = [
    "lon", "lat", "elevation", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti", "mslp", "vsby",
    "gust", "skyl1", "skyl2", "skyl3", "skyl4", "ice_accretion_1hr", "ice_accretion_3hr",
    "ice_accretion_6hr", "peak_wind_gust", "peak_wind_drct", "feel",
]
TIME_FIELDS = ["valid", "peak_wind_time"]
TIME_FORMAT = "yyyy-MM-dd HH:mm"
MISSING = "M"
TRACE = "T"
TRACE_INCHES = 0.0001
LOAD_ORDER = ["fetched_at", "fetch_id", "line_no"]


def has_temperature(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("tmpf").isNotNull() & ~F.isnan("tmpf"))


def first_loaded(reports: DataFrame, keys=("station", "valid"), order=LOAD_ORDER, payload=None) -> DataFrame:
    """One row per key: the first loaded (earliest fetched_at, then fetch_id, then line).

    A min over a struct ordered by the load keys is an aggregation, so
    repeated rows are combined before the shuffle.
    """
    payload = [c for c in (payload if payload is not None else reports.columns) if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_b")
    return reports.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in [*order, *payload]])


def report_times(reports: DataFrame) -> DataFrame:
    """Distinct (station, valid) of reports with a temperature (a hash aggregation, no sort)."""
    return has_temperature(reports).select("station", "valid").distinct()


def clean_reports(reports: DataFrame, payload=None) -> DataFrame:
    """Drop reports without temperature, then keep the first loaded per (station, valid)."""
    return first_loaded(has_temperature(reports), payload=payload)


def request_query(station: Column, begin: date, end: date) -> Column:
    """Archive request query string; month and day are not zero-padded."""
    return F.concat(
        F.lit("data=all&tz=Etc%2FUTC&format=onlycomma&latlon=yes&elev=yes&station="),
        station,
        F.lit(f"&year1={begin.year}&month1={begin.month}&day1={begin.day}"),
        F.lit(f"&year2={end.year}&month2={end.month}&day2={end.day}"),
    )


RETRY_STATUSES = (429, 503)


def fetch_with_retry(fetcher: Callable[[str], tuple[int, str]], query: str, attempts: int = 5, backoff: float = 1.0, sleep=None):
    """Call ``fetcher(query)`` until a status other than 429/503, at most ``attempts`` times."""
    import time

    sleep = sleep or time.sleep
    status, body = None, None
    for i in range(attempts):
        status, body = fetcher(query)
        if status not in RETRY_STATUSES:
            break
        if i + 1 < attempts:
            sleep(backoff * (2**i))
    return status, body, i + 1


def fetch_requests(plan: DataFrame, fetcher: Callable[[str], tuple[int, str]], parallelism: int, **retry) -> DataFrame:
    """Run the planned requests on executors with bounded parallelism.

    ``plan`` has ``station`` and ``query``; the result keeps each request
    with its raw response text, status and number of attempts.  The
    fetcher is injected so tests and deployments choose the transport.
    """

    def run(batches):
        for pdf in batches:
            out = [fetch_with_retry(fetcher, q, **retry) for q in pdf["query"]]
            yield pdf.assign(
                http_status=[o[0] for o in out], body=[o[1] for o in out], attempts=[o[2] for o in out]
            )

    schema = "station string, query string, http_status int, body string, attempts int"
    return plan.select("station", "query").repartition(parallelism).mapInPandas(run, schema)


def _bad_number(name: Column, value: Column) -> Column:
    numeric = F.array_contains(F.array(*[F.lit(n) for n in NUMERIC_FIELDS]), name)
    missing = (value == MISSING) | (value == "") | ((name == "p01i") & (value == TRACE))
    return numeric & ~missing & value.try_cast("double").isNull()


def _bad_time(name: Column, value: Column) -> Column:
    timed = F.array_contains(F.array(*[F.lit(n) for n in TIME_FIELDS]), name)
    missing = (value == MISSING) | (value == "")
    return timed & ~missing & F.try_to_timestamp(value, F.lit(TIME_FORMAT)).isNull()


def response_lines(fetches: DataFrame) -> DataFrame:
    """Lines of successful responses with their header, 1-based line numbers.

    The header is taken from the same row before exploding, so lines never
    need to be joined back to their response.
    """
    ok = fetches.where(F.col("http_status") == 200).select(
        "fetch_id", "station", "fetched_at", F.split("body", "\r?\n").alias("ls")
    )
    lines = ok.select(
        "fetch_id", "station", "fetched_at",
        F.split(F.element_at("ls", 1), ",").alias("header"),
        F.posexplode("ls").alias("pos", "line"),
    )
    return lines.where((F.col("pos") > 0) & (F.col("line") != "")).select(
        "fetch_id",
        F.col("station").alias("request_station"),
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        "header",
        F.split("line", ",", -1).alias("fields"),
    )


def parse_responses(fetches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse archive responses into (reports, rejected lines, failed requests).

    ``M`` or an empty field is NULL and ``T`` in p01i is a trace.  A line
    whose field count differs from the header, or holding an unparseable
    number or time, is rejected with its reason.
    """
    lines = response_lines(fetches)
    same = F.size("fields") == F.size("header")
    pairs = F.arrays_zip(F.col("header").alias("k"), F.col("fields").alias("v"))
    bad_num = F.exists(pairs, lambda e: _bad_number(e["k"], e["v"]))
    bad_time = F.exists(pairs, lambda e: _bad_time(e["k"], e["v"]))
    reason = (
        F.when(~same, "field_count")
        .when(bad_num, "bad_number")
        .when(bad_time, "bad_time")
        .when(~F.array_contains("header", "valid") | ~F.array_contains("header", "station"), "no_key")
    )
    checked = lines.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("fetch_id", "line_no", "reason", "line")
    good = checked.where(F.col("reason").isNull()).withColumn(
        "m", F.when(F.size("fields") == F.size("header"), F.map_from_arrays("header", "fields"))
    )

    def field(name):
        v = F.try_element_at("m", F.lit(name))
        return F.when((v == MISSING) | (v == ""), None).otherwise(v)

    cols = [field("station").alias("station"), F.try_to_timestamp(field("valid"), F.lit(TIME_FORMAT)).alias("valid")]
    for n in NUMERIC_FIELDS:
        v = field(n)
        if n == "p01i":
            cols.append(F.when(v == TRACE, F.lit(TRACE_INCHES)).otherwise(v.try_cast("double")).alias(n))
        else:
            cols.append(v.try_cast("double").alias(n))
    for n in ["skyc1", "skyc2", "skyc3", "skyc4", "wxcodes", "metar"]:
        cols.append(field(n).alias(n))
    cols.append(F.try_to_timestamp(field("peak_wind_time"), F.lit(TIME_FORMAT)).alias("peak_wind_time"))
    reports = good.select(*cols, "fetch_id", "line_no", "fetched_at")
    failed = fetches.where(F.col("http_status") != 200).select("fetch_id", "station", "begin_date", "end_date", "http_status", "url")
    return reports, rejected, failed


def new_reports(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """First loaded parsed report per (station, valid) that the store does not hold yet."""
    fresh = clean_reports(parsed, payload=["tmpf"])
    return fresh.join(stored.select("station", "valid").distinct(), ["station", "valid"], "left_anti")


def network_names(regions: list[str], provinces: list[str] | None = None) -> list[str]:
    """Observation network names: ``CA_xx_ASOS`` for provinces, ``xx_ASOS`` for states, and with states also AWOS."""
    names = [f"CA_{p}_ASOS" for p in (provinces or [])] + [f"{r}_ASOS" for r in regions]
    return names + (["AWOS"] if regions else [])


GEOJSON_SCHEMA = "struct<features: array<struct<properties: struct<sid: string>>>>"


def network_stations(documents: DataFrame, text_col: str = "body") -> DataFrame:
    """Station ids listed in network GeoJSON documents (``features[].properties.sid``)."""
    parsed = documents.select(F.from_json(F.col(text_col), GEOJSON_SCHEMA).alias("g"))
    return parsed.select(F.explode("g.features").alias("f")).select(F.col("f.properties.sid").alias("station")).where(
        F.col("station").isNotNull()
    ).distinct()
