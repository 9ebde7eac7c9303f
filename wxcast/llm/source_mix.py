"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) whole times.
The rest is a sample: each document draws a uniform u, is ranked by its random odds
u / (1 - u) divided by the odds of its inclusion p / (1 - p), and the lowest ranks are
taken until the source's remaining words are reached.  Draws are hashes of the document
id, so reruns agree.  A source's cut is found from a histogram of ranks and the few
documents of one bin; the decision itself is a comparison with that cut.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Bins of the rank histogram of each source.
BINS = 1 << 14

#: Up to so many sources their cuts are broadcast; beyond it the join shuffles.
BROADCAST_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Target words of each source (``source``, ``source_size``).

    Sources in code point order, NULL last, get ``weights`` in turn and split ``share``
    times the total by weight.  No target exceeds ``limit`` times its source; what lies above
    is shared again by weight among the others.  Equivalently every target is the smaller of
    limit and weight times one common level, found by taking sources in the order in which
    they reach their limit.  One row per source takes part.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(limit)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn(
            "level",
            F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn("open", F.col("weight") * F.col("level") < F.col("cap"))
    )
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return ranked.withColumn(
        "target", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap")))
    ).select("source", "source_size", "target")


def _ranked(docs: DataFrame, seed: int) -> DataFrame:
    """Rank key in (0, 1): the Pareto rank q as q / (1 + q); small keys are taken first."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) / (F.col("part") / (1 - F.col("part")))
    return docs.withColumn("rank", F.when(F.col("part") > 0, odds / (1 + odds)).otherwise(F.lit(1.0)))


def _shares(targets: DataFrame) -> DataFrame:
    """Whole copies and the inclusion probability of one more, per source."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + F.lit(1e-12))
    return targets.withColumn("whole", whole.cast("long")).withColumn(
        "part", F.least(F.greatest(rate - whole, F.lit(0.0)), F.lit(1 - 1e-9))
    )


def _with(docs: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """``docs`` with the columns of their source's row; NULL is a source like any other."""
    other = sources.withColumnRenamed("source", "_source")
    other = F.broadcast(other) if few else other
    return docs.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_cuts(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0, seed: int = 17
) -> tuple[DataFrame, bool]:
    """Per source: size, target, whole copies, and the last rank that still gets another copy.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Also tells whether the sources are few
    enough to broadcast.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = stored(_shares(source_targets(totals, weights, share, limit)), "source-shares")
    few = shares.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    drawn = _ranked(_with(sized, shares, few), seed).where((F.col("part") > 0) & (F.col("size") > 0))
    drawn = drawn.withColumn("bin", F.floor(F.col("rank") * BINS)).withColumn(
        "need", F.col("target") - F.col("whole") * F.col("source_size")
    )
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        drawn.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    )
    # The bin in which the running total passes the need; documents in it are taken one by one.
    edge = bins.where((F.col("before") < F.col("need")) & (F.col("before") + F.col("words") >= F.col("need")))
    edge = edge.groupBy("source").agg(F.min(F.struct("bin", "before")).alias("edge"))
    near = _with(drawn, edge, few).where(F.col("bin") == F.col("edge.bin"))
    inside = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.col("edge.before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    # A document that crosses the need is taken when that ends nearer to it.
    taken = near.withColumn("fits", so_far + F.col("size") / 2 <= F.col("need"))
    missed = F.min(F.when(~F.col("fits"), F.struct("rank", "doc_id")))
    cuts = taken.groupBy("source").agg(missed.alias("first_out"), F.max("bin").alias("edge_bin"))
    joined = shares.join(
        cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")
    return stored(joined, "source-cuts"), few


def with_copies(docs: DataFrame, cuts: DataFrame, few: bool, seed: int = 17) -> DataFrame:
    """``docs`` (``doc_id``, ``source``) with their source's columns and ``copies``, the times each is taken."""
    ranked = _ranked(_with(docs, cuts, few), seed)
    inside = F.when(
        F.col("first_out").isNotNull(), F.struct("rank", "doc_id") < F.col("first_out")
    ).otherwise(F.floor(F.col("rank") * BINS) <= F.coalesce(F.col("edge_bin"), F.lit(BINS)))
    extra = (F.col("part") > 0) & inside
    return ranked.withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``; other columns are ignored), a row per input row.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words taken,
    repeats counted).  NULL and empty texts have size 0 and take nothing; documents without a
    source form a source of their own, the last.  Repeated rows count as often as they occur and
    share one draw.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    cuts, few = source_cuts(sized, weights, share, limit, seed)
    mixed = with_copies(sized, cuts, few, seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
