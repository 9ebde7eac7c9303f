"""All unordered pairs of a (dimension) table, distributed by blocks.

Rows are hashed into ``b`` blocks; each block pair (i <= j) is one join
key, so the quadratic output is spread over ``b (b + 1) / 2`` tasks and
every row is replicated only ``b`` times.  No cartesian product operator
is planned.
"""
from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocks_for(n_rows: int, rows_per_block: int = 200) -> int:
    return max(1, math.ceil(n_rows / rows_per_block))


def unordered_pairs(df: DataFrame, key: str, n_blocks: int, suffixes=("_a", "_b")) -> DataFrame:
    """Every unordered pair of distinct rows with ``key_a < key_b``; columns get suffixes."""
    sa, sb = suffixes
    blk = F.pmod(F.xxhash64(F.col(key)), F.lit(n_blocks)).cast("int")
    left = df.select(*[F.col(c).alias(c + sa) for c in df.columns], blk.alias("_p"))
    left = left.withColumn("_q", F.explode(F.sequence(F.col("_p"), F.lit(n_blocks - 1))))
    right = df.select(*[F.col(c).alias(c + sb) for c in df.columns], blk.alias("_q"))
    right = right.withColumn("_p", F.explode(F.sequence(F.lit(0), F.col("_q"))))
    joined = left.join(right, ["_p", "_q"])
    ka, kb = F.col(key + sa), F.col(key + sb)
    joined = joined.where((F.col("_p") < F.col("_q")) | (ka < kb)).where(ka != kb)
    swap = ka > kb
    cols = []
    for c in df.columns:
        a, b = F.col(c + sa), F.col(c + sb)
        cols += [F.when(swap, b).otherwise(a).alias(c + sa), F.when(swap, a).otherwise(b).alias(c + sb)]
    return joined.select(*cols)
