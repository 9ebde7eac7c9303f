"""Exact deduplication by merging runs of text digests up a tree.

Every input partition first reduces its documents to one entry per digest (a run).
Rounds then merge ``FAN_IN`` neighbouring runs at a time: entries with the same digest
meet, the better keeper survives and the counts add up.  Only digests travel, and a
digest shared by a third of all rows still leaves each run as a single entry.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Runs merged into one per round.
FAN_IN = 16

#: The characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _solid(text: Column) -> Column:
    """Text without white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hexadecimal digits."""
    return F.sha2(F.encode(_solid(text), "UTF-8"), 256)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, digest and length of the text without white space, and original length."""
    return docs.select(
        "doc_id",
        text_digest(F.col("text")).alias("text_sha256"),
        F.length(_solid(F.col("text"))).alias("solid_chars"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(entries: DataFrame, runs: int) -> DataFrame:
    """One row per distinct text: its keeper (longest original, then smallest id) and its count.

    The length stands beside the digest in every merge key, so that a merge joins
    entries only when both agree.
    """
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    level = entries.select("run", "text_sha256", "solid_chars", best.alias("best"), F.lit(1).cast("long").alias("rows"))
    while True:
        runs = -(-runs // FAN_IN)
        level = (
            level.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
            .groupBy("run", "text_sha256", "solid_chars")
            .agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
        )
        if runs <= 1:
            return level.select(
                "text_sha256", "solid_chars", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size")
            )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Verdict on every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Texts are
    equal when they agree after white space is deleted; a NULL text equals an empty one.
    The longest original stays, of equally long ones the smallest id (a missing id comes
    last).  Rows that repeat an id and a text are one document and share its verdict.
    """
    entries = stored(digests(docs), "text-digests")
    # "run" numbers the partitions that were read; the bound below covers any of them.
    last = entries.agg(F.max("run")).first()[0] or 0
    keepers = merge_runs(entries, last + 1)
    rows = entries.select("doc_id", "text_sha256", "solid_chars")
    return rows.join(keepers, ["text_sha256", "solid_chars"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
