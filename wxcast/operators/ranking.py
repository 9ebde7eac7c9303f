"""Distributed numbering and exact quantiles.

A global ``row_number`` window moves every row into one task.  Instead
rows are range-partitioned by a sort, each partition is counted, and a
row's global position is its partition's offset plus its index within
the partition.  Only the per-partition counts (one row per partition)
are combined in one place.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total order ``order_cols``.

    All other columns break ties.  As sort keys they also stay in both readings of the sorted
    rows, which therefore share one sort and its partition bounds.
    """
    others = [c for c in df.columns if c not in order_cols]
    ordered = (
        df.orderBy(*order_cols, *others)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off")
    )


def exact_quantiles(
    df: DataFrame, value_col: str, probs: dict[str, float], group_cols: list[str] | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p (n - 1).

    NULL values are ignored.  Returns one row per group with ``n`` and one
    column per entry of ``probs``.  No group is gathered into one task.
    """
    group_cols = list(group_cols or [])
    base = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    ranked = with_positions(base, [*group_cols, "_v"], "_pos")
    stats = ranked.groupBy(*group_cols).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("n"))
    wanted = []
    for key, p in probs.items():
        exact = F.lit(p) * (F.col("n") - 1)
        wanted.append(
            F.struct(
                F.lit(key).alias("q"),
                (F.col("_start") + F.floor(exact)).cast("long").alias("lo"),
                (F.col("_start") + F.ceil(exact)).cast("long").alias("hi"),
                (exact - F.floor(exact)).alias("frac"),
            )
        )
    targets = stats.select(*group_cols, "n", F.explode(F.array(*wanted)).alias("t")).select(
        *group_cols, "n", "t.*"
    )
    needed = targets.select(F.explode(F.array("lo", "hi")).alias("_pos")).distinct()
    picked = ranked.join(needed, "_pos", "left_semi").select("_pos", "_v")
    lo = picked.withColumnRenamed("_pos", "lo").withColumnRenamed("_v", "v_lo")
    hi = picked.withColumnRenamed("_pos", "hi").withColumnRenamed("_v", "v_hi")
    solved = (
        targets.join(lo, "lo")
        .join(hi, "hi")
        .withColumn("value", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    )
    out = solved.groupBy(*group_cols, "n").pivot("q", list(probs)).agg(F.first("value"))
    return out
