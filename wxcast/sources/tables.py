"""Table access and small shared helpers for reading and writing.

Tables live as ``<root>/<name>.parquet``.  Readers never infer schemas
from text and always work in UTC.
"""
from __future__ import annotations

import hashlib
import math
import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def use_utc(spark: SparkSession) -> None:
    """All timestamps of the workload are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc(moment: datetime | None) -> Column:
    """Timestamp literal of a naive UTC time, whatever time zone the driver runs in."""
    if moment is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_seconds(F.lit(int((moment - datetime(1970, 1, 1)).total_seconds())))


def utc_time(column: Column) -> Column:
    """A timestamp as text that ``datetime.fromisoformat`` reads as naive UTC, to bring single times to the driver."""
    return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def append_new(rows: DataFrame, path: str) -> None:
    """Append the distinct rows that the Parquet table at ``path`` does not hold yet."""
    try:
        rows = rows.subtract(rows.sparkSession.read.parquet(path).select(rows.columns))
    except AnalysisException:
        rows = rows.distinct()
    rows.write.mode("append").parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to a declared schema; absent columns become NULL.

    Inputs drift over time (fields missing from some files, renamed run
    columns), so jobs conform each input to one declared schema first.
    """
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def broadcast_parts(df: DataFrame, key: list[str], max_rows: int = 1_000_000) -> list[DataFrame]:
    """The table as broadcast parts of about ``max_rows`` rows at most, split by a hash of ``key``.

    Joining a large table with each part in turn never shuffles it, however many rows ``df`` has.
    """
    parts = max(1, math.ceil(df.count() / max_rows))
    part = F.pmod(F.xxhash64(*key), F.lit(parts))
    return [F.broadcast(df.where(part == i)) for i in range(parts)]


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir``.  Only when the
    session names none (as in local tests) is one placed under the SQL
    warehouse directory, which is shared storage on a cluster as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc_dir = spark.sparkContext.getCheckpointDir()
        base = sc_dir
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_wxcast_checkpoints"
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    path = "/".join([base.rstrip("/"), *parts])
    return path


def input_tag(*paths: str) -> str:
    """Short stable tag of input locations, to key state kept for an input."""
    return hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode()).hexdigest()[:12]
