"""Streaming jobs, run to completion over what the source holds."""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wxcast.sources.tables import input_tag, read_table, shared_dir, table_path, use_utc
from wxcast.streaming.feeds import feed_folder
from wxcast.streaming.notifications import landed_tasks, run_arrivals, start_arrivals, start_landing


def _followed(spark: SparkSession, root: str, job: str, start: Callable, result: Callable) -> DataFrame:
    """Read the announcement feed to its present end and return what the stream then holds.

    The announcement table is read as a file stream (the glob lets a single Parquet file act as a
    stream source).  State lives in the shared checkpoint folder, keyed by the source location.
    """
    use_utc(spark)
    source = table_path(root, "notifications")
    home = feed_folder(spark, source + "*", shared_dir(spark, job, input_tag(source)))
    stream = spark.readStream.schema(read_table(spark, root, "notifications").schema).parquet(source + "*")
    start(stream, home).awaitTermination()
    return result(spark, home)


def notification_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land one download task per announced global grid file; restarts resume from the checkpoint."""
    return _followed(spark, root, "notification_landing", start_landing, landed_tasks)


def run_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Which steps of each model run have been announced, and since when the run has been complete."""
    return _followed(spark, root, "run_arrival", start_arrivals, run_arrivals)


# Reference SQL (DuckDB), for tests.

RUN_ARRIVAL_SQL = r"""
WITH n AS (
  SELECT string_split(value, ' ') AS parts FROM notifications
  WHERE regexp_full_match(routing_key, 'v02\.post\.model_gem_global\.25km\.grib2\.lat_lon(\.[^.]+)*')),
f AS (
  SELECT try_strptime(left(parts[1], 14), '%Y%m%d%H%M%S') AS t, regexp_extract(parts[3], '[^/]*$') AS file FROM n
  WHERE len(parts) = 3 AND regexp_matches(parts[1], '^[0-9]{14}')),
r AS (
  SELECT file, t, try_strptime(regexp_extract(file, '_([0-9]{10})_P[0-9]{3}(\.[^.]*)?$', 1), '%Y%m%d%H') AS run,
         try_cast(regexp_extract(file, '_P([0-9]{3})(\.[^.]*)?$', 1) AS INT) AS step FROM f WHERE t IS NOT NULL),
a AS (SELECT run, step, file, min(t) AS t FROM r WHERE run IS NOT NULL AND step % 3 = 0 AND step <= 240 GROUP BY ALL),
s AS (SELECT run, step, min(t) AS t FROM a GROUP BY ALL)
SELECT run, count(*), count(DISTINCT step), min(a.t), max(a.t),
       (SELECT CASE WHEN count(*) = 81 THEN max(s.t) END FROM s WHERE s.run = a.run)
FROM a GROUP BY run
"""
