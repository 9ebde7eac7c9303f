"""File feeds read as keyed streams: progress survives restarts, and replaced files are read anew.

The first value of every key lives in Spark's streaming state.  Results are read from that state,
so a look at what has arrived costs as much as the result is large, not as the feed's history is long.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(there.getFileSystem(spark._jsc.hadoopConfiguration()).exists(there))


def feed_folder(spark: SparkSession, source: str, home: str) -> str:
    """The folder under ``home`` that holds the progress over the present files of ``source``.

    Spark's file stream knows files by path and never reads one twice.  New files go on in the same
    folder; once a file that was read before has another length or time, the feed starts in a new one.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    readings = f"{home}/files"
    try:
        seen = spark.read.parquet(readings)
        reading = seen.agg(F.max("reading")).first()[0]
        seen = seen.where(F.col("reading") == reading).drop("reading")
        new = files.join(seen, "path", "left_anti")
        if not files.join(seen, "path", "left_semi").subtract(seen).isEmpty():
            reading, new = reading + 1, files
    except AnalysisException:
        reading, new = 0, files
    if not new.isEmpty():
        new.withColumn("reading", F.lit(reading)).write.mode("append").parquet(readings)
    return f"{home}/reading-{reading}"


def first_by_key(rows: DataFrame, keys: list[str], first: list[str]) -> DataFrame:
    """Per key the row with the least ``first`` columns; on a stream this is its state."""
    return rows.groupBy(*keys).agg(F.min(F.struct(*first)).alias("first"))


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Keys and first values that a stream of ``first_by_key`` holds; None before its first batch."""
    if not file_exists(spark, f"{checkpoint}/commits/0"):
        return None
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.min.*")
