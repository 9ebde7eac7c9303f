"""Intermediate tables kept in the cluster's shared folder."""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wxcast.sources.tables import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with a copy that every executor can read, so a lost
    executor costs at most its running tasks.  Each call makes a new folder; the
    returned frame reads from it, so it must outlive the query.
    """
    spark = df.sparkSession
    path = shared_dir(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
