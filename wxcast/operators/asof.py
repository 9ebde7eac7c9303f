"""Nearest-in-time matching of reports to model times.

Two forms:

* ``nearest_within`` - the closest report within a tolerance, by an
  equi-join on time buckets one tolerance wide (probing three buckets),
  never a range or cartesian join.
* ``bracketing_reports`` - the latest report at or before and the earliest
  at or after each time of a regular axis, with no tolerance.  Reports are
  first reduced to the extreme report of each axis interval, so the window
  that carries them forward holds at most two rows per axis time and per
  station, whatever the report volume of a busy station.
"""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_within(
    targets: DataFrame,
    reports: DataFrame,
    tolerance_s: int,
    key: str = "station",
    target_time: str = "valid",
    report_time: str = "obs_valid",
    payload: list[str] | None = None,
) -> DataFrame:
    """For each distinct (key, target_time), the nearest report within ``tolerance_s``.

    Both ends are included and a tie goes to the earlier report.  Output:
    key, target_time, report_time and the payload columns.  Targets without
    the key column are times that hold for every key.
    """
    payload = payload or []
    width = max(int(tolerance_s), 1)
    on = [key, "_b"] if key in targets.columns else ["_b"]
    t = targets.select(*on[:-1], target_time).distinct()
    t = t.withColumn("_b", F.explode(F.sequence(
        F.floor(F.unix_seconds(target_time) / width) - 1, F.floor(F.unix_seconds(target_time) / width) + 1
    )))
    r = reports.select(key, report_time, *payload).withColumn("_b", F.floor(F.unix_seconds(report_time) / width))
    d = F.abs(F.unix_seconds(report_time) - F.unix_seconds(target_time))
    if key not in targets.columns:
        # Times are few beside reports, which may all lie in a few busy buckets.
        t = F.broadcast(t)
    cand = r.join(t, on).withColumn("_d", d).where(F.col("_d") <= tolerance_s)
    best = cand.groupBy(key, target_time).agg(
        F.min(F.struct("_d", report_time, *payload)).alias("_m")
    )
    return best.select(key, target_time, *[F.col(f"_m.{c}").alias(c) for c in [report_time, *payload]])


def axis_times(start: datetime, end: datetime, step_s: int) -> int:
    """Number of axis times start + k step that are before ``end``."""
    span = (end - start).total_seconds()
    return int(-(-span // step_s))


def bracketing_reports(
    reports: DataFrame,
    stations: DataFrame,
    start: datetime,
    end: datetime,
    step_s: int = 10800,
    payload: list[str] | None = None,
    key: str = "station",
    time_col: str = "valid",
) -> DataFrame:
    """Latest report at or before (``prev``) and earliest at or after (``next``) each axis time.

    ``stations`` lists the keys to emit an axis for; ``prev``/``next`` are
    structs of (time_col, *payload) or NULL.  Axis times are
    ``start + k step`` before ``end``.
    """
    payload = payload or []
    n = axis_times(start, end, step_s)
    t0 = int(start.timestamp()) if start.tzinfo else int((start - datetime(1970, 1, 1)).total_seconds())
    rel = F.unix_seconds(time_col) - t0
    bucket = F.least(F.greatest(F.floor(rel / step_s), F.lit(-1)), F.lit(n)).cast("long")
    entry = F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in payload])
    grouped = reports.select(key, time_col, *payload).withColumn("pos", bucket).groupBy(key, "pos")
    if payload:
        buckets = grouped.agg(F.max(entry).alias("bmax"), F.min(entry).alias("bmin"))
    else:
        # Plain timestamp extremes keep the aggregation hash-based.
        buckets = grouped.agg(F.max(time_col).alias("_hi"), F.min(time_col).alias("_lo")).select(
            key, "pos", F.struct(F.col("_hi").alias("t")).alias("bmax"), F.struct(F.col("_lo").alias("t")).alias("bmin")
        )
    buckets = buckets.withColumn("kind", F.lit(1))
    axis = stations.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("pos")
    ).withColumn("kind", F.lit(0))
    empty = F.lit(None).cast(buckets.schema["bmax"].dataType)
    rows = buckets.unionByName(axis.withColumn("bmax", empty).withColumn("bmin", empty))
    w = Window.partitionBy(key).orderBy("pos", "kind")
    before = F.last("bmax", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("bmin", ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    marked = rows.select(key, "pos", "kind", before.alias("prev"), after.alias("next")).where(F.col("kind") == 0)
    time = F.timestamp_seconds(F.lit(t0) + F.col("pos") * step_s)
    exact = F.col("next.t") == time
    return marked.select(
        key,
        time.alias("time"),
        F.when(exact, F.col("next")).otherwise(F.col("prev")).alias("prev"),
        F.col("next"),
    )


def gap_minutes(prev_t, next_t, time) -> "F.Column":
    """Whole minutes from ``time`` to the nearer of two bracketing report times."""
    before = (F.unix_seconds(time) - F.unix_seconds(prev_t)) / 60
    after = (F.unix_seconds(next_t) - F.unix_seconds(time)) / 60
    return F.least(before, after).cast("long")
