"""Station lists: the catalogue CSV and plain one-code-per-line lists.

Codes are always strings: a code such as ``0E0`` must never be read as a
number, so schemas are declared, never inferred.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATION_CSV_SCHEMA = "station string, latitude double, longitude double, elevation double"


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue CSV with header ``station,latitude,longitude,elevation``."""
    return spark.read.option("header", True).schema(STATION_CSV_SCHEMA).csv(path)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """One station code per line, trimmed; blank lines are skipped."""
    return spark.read.text(path).select(F.trim("value").alias("station")).where(F.col("station") != "")


def with_subset(stations: DataFrame, subset: str) -> DataFrame:
    return stations.withColumn("subset", F.lit(subset))
