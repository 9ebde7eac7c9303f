"""Approximate nearest neighbours over balanced posting lists.

Centroids of a bounded sample are the lists' heads.  Every vector joins the list of its
nearest head and of any other head almost as near (boundary vectors are replicated).  A
query walks a neighbour graph of the heads, keeps those whose distance stays within a ratio
of the nearest, and compares itself exactly with the vectors of these lists.  Lists are cut
into pieces of bounded size, so a crowded region is searched by many tasks.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Vectors that a list should hold, most heads, and the sampled vectors that place them.
LIST_SIZE, MOST_HEADS, TRAIN_ROWS = 256, 16_384, 40_000

#: Neighbours of a head in the graph.
LINKS = 24

#: Most lists for a vector and for a query, and how much farther than the nearest head they may be.
COPIES, COPY_RATIO = 4, 1.15
PROBES, PROBE_RATIO = 48, 1.6

#: Lists that a query reads however near its nearest head is, as when the query itself became a head.
LEAST_PROBES = 16

#: Vectors in a piece of a list.
PIECE_SIZE = 4_096


@dataclass
class HeadGraph:
    """Heads with links to their nearest neighbours and to a few far ones."""

    heads: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, heads: np.ndarray, seed: int = 1) -> HeadGraph:
        rng, n = np.random.default_rng(seed), len(heads)
        near = []
        for i in range(0, n, 512):
            apart = _squares(heads[i : i + 512], heads)
            near.append(np.argsort(apart, 1, kind="stable")[:, 1 : LINKS + 1])
        far = rng.integers(0, n, (n, 4))
        return cls(heads, np.c_[np.concatenate(near), far], np.unique(rng.integers(0, n, 32)))

    def nearest(self, vector: np.ndarray, most: int, ratio: float, least: int = 1) -> np.ndarray:
        """The ``least`` nearest heads, and up to ``most`` within ``ratio`` times the nearest one's distance."""
        beam = max(24, 2 * most)
        seen = set(self.entries.tolist())
        found = sorted(zip(_squares(vector[None], self.heads[self.entries])[0].tolist(), self.entries.tolist()))
        open_, best = list(found), [(-d, h) for d, h in found]
        best.sort()
        while open_:
            distance, head = heappop(open_)
            if len(best) >= beam and distance > -best[0][0]:
                break
            new = [h for h in self.links[head].tolist() if h not in seen]
            seen.update(new)
            if not new:
                continue
            for d, h in zip(_squares(vector[None], self.heads[new])[0].tolist(), new):
                if len(best) < beam or d < -best[0][0]:
                    heappush(open_, (d, h))
                    heappush(best, (-d, h))
                    if len(best) > beam:
                        heappop(best)
        ordered = sorted((-d, h) for d, h in best)
        reach = ratio**2 * max(ordered[0][0], 1e-12)
        return np.array([h for i, (d, h) in enumerate(ordered[:most]) if i < least or d <= reach], np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def place_heads(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """``count`` centroids of ``sample``; crowded ones pay a price so that lists stay balanced."""
    rng = np.random.default_rng(seed)
    heads = sample[np.sort(rng.choice(len(sample), min(count, len(sample)), replace=False))].copy()
    price = np.zeros(len(heads))
    for _ in range(rounds):
        own = np.concatenate([
            (_squares(sample[i : i + 1024], heads) + price).argmin(1) for i in range(0, len(sample), 1024)
        ])
        sizes = np.bincount(own, minlength=len(heads))
        sums = np.zeros_like(heads)
        np.add.at(sums, own, sample)
        heads[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        spread = _squares(sample[:1024], heads).min(1).mean()
        price += 0.1 * spread * (sizes / max(1, sizes.mean()) - 1)
    return heads


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the rows with an id and a finite vector other than zero."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine & some, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")
    )


def _listed(graph, most: int, ratio: float, least: int = 1):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = [graph.value.nearest(np.asarray(v), most, ratio, least) for v in batch["v"]]
            yield batch.assign(list=lists)

    return assign


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest found rows for every row of ``vectors`` that ``is_query`` (a condition on ``vec_id``).

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Nearness is Euclidean
    distance in double precision on the original vectors, ties go to the smaller id, and a query
    never finds its own id.  NULL, zero and non-finite vectors take no part; vectors of another
    length than the shortest id's are left out too.  Repeated rows count once.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    first = rows.agg(F.min(F.struct("vec_id", F.size("v").alias("n"))).alias("f"), F.count("*").alias("rows")).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not first["rows"]:
        return empty
    rows = rows.where(F.size("v") == first["f"]["n"])
    # No query needs more than k + 1 of equal vectors: the smallest ids stand for all copies.
    same = Window.partitionBy("v").orderBy("vec_id")
    distinct = rows.dropDuplicates(["vec_id"]).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    points = stored(
        distinct.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors"
    )
    count = points.count()
    sample = points.orderBy(F.xxhash64("v")).limit(TRAIN_ROWS).select("v").toPandas()["v"]
    heads = place_heads(np.stack(sample.to_list()), max(1, min(MOST_HEADS, count // LIST_SIZE)))
    graph = spark.sparkContext.broadcast(HeadGraph.build(heads))

    lists = stored(
        points.mapInPandas(_listed(graph, COPIES, COPY_RATIO), "v array<double>, ids array<long>, list array<long>")
        .withColumn("list", F.explode("list")),
        "posting-lists",
    )
    pieces = lists.groupBy("list").agg(F.ceil(F.count("*") / PIECE_SIZE).cast("int").alias("pieces"))
    held = lists.join(pieces, "list").select(
        "v", "ids", F.col("list").alias("list"), F.pmod(F.xxhash64("v"), F.col("pieces")).cast("int").alias("piece")
    )

    # Queries with the same vector share one search; it finds enough to leave any one id out.
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    asked = queries.select("v").distinct()
    probes = (
        asked.mapInPandas(_listed(graph, PROBES, PROBE_RATIO, LEAST_PROBES), "v array<double>, list array<long>")
        .withColumn("list", F.explode("list"))
        .join(pieces, "list")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(F.col("v").alias("asked"), F.col("list").alias("at"), F.col("piece").alias("part"))
    )

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            found = np.stack(right["v"].to_list())
            for v in left["asked"]:
                apart = np.sqrt(((found - np.asarray(v)) ** 2).sum(1))
                near = np.flatnonzero(apart <= np.partition(apart, min(k, len(apart) - 1))[min(k, len(apart) - 1)])
                out += [(v, i, apart[j]) for j in near for i in right["ids"].iloc[j]]
        return pd.DataFrame(out, columns=["v", "vec_id", "score"])

    near = (
        probes.groupBy("at", "part")
        .cogroup(held.groupBy("list", "piece"))
        .applyInPandas(compare, "v array<double>, vec_id long, score double")
        .dropDuplicates(["v", "vec_id"])
    )
    nearest = Window.partitionBy("v").orderBy("score", "vec_id")
    found = near.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.select(F.col("vec_id").alias("query_id"), "v")
        .join(found, "v")
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
