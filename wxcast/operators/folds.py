"""Backtest fold tables and their assignment to rows.

A fold table is a small parameter table (one row per fold and part) with
half-open or right-closed time ranges.  Rows are assigned to folds by
testing every fold range in-line (an array of fold structs filtered per
row), so no join is needed and a row may belong to several folds.
"""
from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.sources.tables import utc


@dataclass(frozen=True)
class FoldPart:
    fold: int
    part: str
    start: datetime
    end: datetime
    left_closed: bool = True
    right_closed: bool = False
    include: datetime | None = None  # an extra instant that belongs to the part


def month_starts(first: datetime, before: datetime) -> list[datetime]:
    out, cur = [], first
    while cur < before:
        out.append(cur)
        cur = datetime(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    return out


def calendar_fold_parts(
    first_test: datetime,
    last_test_day: datetime,
    test_days: int = 30,
    train_days: int = 90,
    gap: timedelta = timedelta(hours=24),
) -> list[FoldPart]:
    """Monthly folds: test [start, start + test_days), train [start - gap - train_days, start - gap)."""
    parts = []
    for i, start in enumerate(month_starts(first_test, last_test_day + timedelta(days=1))):
        parts.append(FoldPart(i, "train", start - gap - timedelta(days=train_days), start - gap))
        parts.append(FoldPart(i, "test", start, start + timedelta(days=test_days)))
    return parts


def fold_array(parts: list[FoldPart]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(p.fold).alias("fold"),
                F.lit(p.part).alias("part"),
                utc(p.start).alias("start"),
                utc(p.end).alias("end"),
                F.lit(p.left_closed).alias("lc"),
                F.lit(p.right_closed).alias("rc"),
                utc(p.include).alias("inc"),
            )
            for p in parts
        ]
    )


def assign_folds(df: DataFrame, parts: list[FoldPart], time_col: str = "forecast_time") -> DataFrame:
    """One output row per (input row, fold part) whose range holds ``time_col``."""
    t = F.col(time_col)

    def member(f: Column) -> Column:
        left = F.when(f["lc"], t >= f["start"]).otherwise(t > f["start"])
        right = F.when(f["rc"], t <= f["end"]).otherwise(t < f["end"])
        return (left & right) | (f["inc"].isNotNull() & (t == f["inc"]))

    return (
        df.withColumn("_f", F.explode(F.filter(fold_array(parts), member)))
        .withColumn("fold", F.col("_f.fold"))
        .withColumn("part", F.col("_f.part"))
        .drop("_f")
    )


def fold_summary(spark, df: DataFrame, parts: list[FoldPart], time_col: str = "forecast_time") -> DataFrame:
    """Rows, first and last time per fold part; empty parts are kept with n = 0.

    Rows are first reduced to one row per distinct time, so the fold test
    runs on runs rather than on pair rows.
    """
    per_time = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    assigned = assign_folds(per_time, parts, time_col)
    agg = assigned.groupBy("fold", "part").agg(
        F.sum("_n").alias("n"), F.min(time_col).alias("first_run"), F.max(time_col).alias("last_run")
    )
    keys = spark.createDataFrame([(p.fold, p.part) for p in parts], "fold int, part string")
    return keys.join(agg, ["fold", "part"], "left").select(
        "fold", "part", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "first_run", "last_run"
    )
