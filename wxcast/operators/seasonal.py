"""Windows on the seasonal forecast axis (730 run slots that wrap round the year).

``circular_sums`` sums stored cell values over a dilated window of the
wrapping axis at arbitrary probe positions.  Cells near the ends are
copied across the wrap, then a range window partitioned by the cell keys
and the residue of the position modulo the dilation does the sums.  A
window partition holds one station-lead series (at most 730 cells plus
probes), so no key can overload a task.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_FORECAST_IDS = 730


def centred_offsets(size: int, dilation: int) -> tuple[int, int]:
    """Offsets d (k - n div 2), k = 0..n-1, as (lowest, highest) multiples of d."""
    half = size // 2
    return -half, size - 1 - half


def circular_sums(
    cells: DataFrame,
    probes: DataFrame,
    keys: list[str],
    pos: str,
    sums: dict[str, Column],
    stride: int,
    m_lo: int,
    m_hi: int,
    period: int = N_FORECAST_IDS,
) -> DataFrame:
    """For each probe, sums over stored cells at ``pos + stride m mod period``, m in [m_lo, m_hi].

    Returns the probe columns plus one column per entry of ``sums`` and
    ``n_cells`` (cells present in the window).
    """
    span = stride * max(abs(m_lo), abs(m_hi))
    if span >= period:
        raise ValueError("window wider than the period")
    vals = cells.select(*keys, F.col(pos).alias("_p"), *[c.alias(n) for n, c in sums.items()]).withColumn("_cell", F.lit(1))
    wrapped = vals.unionByName(
        vals.where(F.col("_p") < span).withColumn("_p", F.col("_p") + period)
    ).unionByName(vals.where(F.col("_p") >= period - span).withColumn("_p", F.col("_p") - period))
    pr = probes.select(*keys, F.col(pos).alias("_p")).distinct().withColumn("_cell", F.lit(0))
    for n in sums:
        pr = pr.withColumn(n, F.lit(None).cast("double"))
    rows = wrapped.unionByName(pr)
    w = (
        Window.partitionBy(*keys, F.pmod(F.col("_p"), F.lit(stride)))
        .orderBy("_p")
        .rangeBetween(stride * m_lo, stride * m_hi)
    )
    out = rows.select(
        *keys, "_p", "_cell",
        *[F.sum(n).over(w).alias(n) for n in sums],
        F.sum("_cell").over(w).alias("n_cells"),
    ).where(F.col("_cell") == 0)
    return out.select(*keys, F.col("_p").alias(pos), *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in sums], F.col("n_cells").cast("int"))


def leads_served_own(lead: Column, offsets: list[int], n_leads: int) -> Column:
    """Leads k whose ``own``-mode neighbours include ``lead``, once per offset that reaches it.

    The inverse of ``lead_neighbours(k, offsets, n_leads, "own")``: for an
    offset o, k = lead - o when that is a lead, and k = lead itself when
    lead + o falls outside (an outside neighbour is replaced by k).  Summing
    what each lead sends to its served leads equals summing, per k, over its
    neighbours.
    """
    out = []
    for o in offsets:
        k = lead - o
        out.append(F.when((k >= 0) & (k <= n_leads - 1), k))
        if o != 0:
            c = lead + o
            out.append(F.when((c < 0) | (c > n_leads - 1), lead))
    return F.filter(F.array(*out), lambda x: x.isNotNull())


def lead_neighbours(k: Column, offsets: list[int], n_leads: int, mode: str) -> Column:
    """Neighbouring leads of ``k``: ``clamp`` repeats the edge, ``own`` replaces an outside lead by k."""
    out = []
    for o in offsets:
        c = k + o
        if mode == "clamp":
            out.append(F.greatest(F.lit(0), F.least(F.lit(n_leads - 1), c)))
        else:
            out.append(F.when((c < 0) | (c > n_leads - 1), k).otherwise(c))
    return F.array(*out)
