"""The pair table: forecasts interpolated to stations, joined to reports.

Key ``(station, forecast_time, step_id)``.  Written as Parquet
partitioned by run date and run hour so one run can be replaced alone.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wxcast.sources.tables import conform, read_table

# Forecast fields of the pair table, as the gdps_<field> column suffixes.
FORECAST_FIELDS = [
    "2t", "2d", "10si", "10wdir", "10u", "10v", "prmsl", "2r", "prate", "hpbl", "al",
    "thick", "t_850", "t_500", "gh_1000", "gh_850", "gh_500", "q_850", "q_500", "u_500", "v_500",
]
OBS_FIELDS = ["2t", "2d", "10si", "prmsl", "10wdir", "2r", "p01i"]

PAIRS_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("forecast_time", TimestampType()),
        StructField("step", LongType()),
        StructField("step_id", IntegerType()),
        StructField("obs_valid", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation", DoubleType()),
        *[StructField(f"obs_{f}", DoubleType()) for f in OBS_FIELDS],
        *[StructField(f"gdps_{f}", DoubleType()) for f in FORECAST_FIELDS],
    ]
)

KEY = ["station", "forecast_time", "step_id"]


def load_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pairs")


def conform_pairs(df: DataFrame) -> DataFrame:
    """Older files name the run column ``date``; conform to the declared schema."""
    if "forecast_time" not in df.columns and "date" in df.columns:
        df = df.withColumnRenamed("date", "forecast_time")
    return conform(df, PAIRS_SCHEMA)


def scored_rows(pairs: DataFrame) -> DataFrame:
    """Rows with both the observed and the forecast 2 m temperature, plus ``error``."""
    return pairs.where(F.col("obs_2t").isNotNull() & F.col("gdps_2t").isNotNull()).withColumn(
        "error", F.col("gdps_2t") - F.col("obs_2t")
    )


def in_range(col: str, begin: str | None, end: str | None):
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col(col) >= F.to_timestamp(F.lit(begin)))
    if end is not None:
        cond = cond & (F.col(col) < F.to_timestamp(F.lit(end)))
    return cond


def run_date_range(pairs: DataFrame, begin: str | None, end: str | None):
    """Partition filter on ``run_date`` matching a run-time range, when the store is partitioned by it.

    ``forecast_time`` alone cannot prune run-date partitions; this extra,
    redundant predicate lets the scan skip whole partitions.
    """
    if "run_date" not in pairs.columns:
        return F.lit(True)
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col("run_date") >= F.to_date(F.to_timestamp(F.lit(begin))))
    if end is not None:
        cond = cond & (F.col("run_date") <= F.to_date(F.to_timestamp(F.lit(end))))
    return cond


def read_pairs_store(spark: SparkSession, path: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Pairs of a run-partitioned store for runs in [begin, end), pruning partitions."""
    df = spark.read.parquet(path)
    return df.where(in_range("forecast_time", begin, end) & run_date_range(df, begin, end))


def scan_pairs(
    pairs: DataFrame,
    stations: DataFrame | None = None,
    begin: str | None = None,
    end: str | None = None,
    subset: str | None = None,
    drop_step_zero: bool = True,
    required: tuple[str, ...] = ("obs_2t", "gdps_2t"),
    columns: list[str] | None = None,
) -> DataFrame:
    """Pair rows of a run range and station subset.

    The run range is a half-open ``[begin, end)`` filter that reaches the
    Parquet scan (and partition pruning on partitioned stores).  The
    station subset is a semi join against the catalogue.
    """
    out = pairs.where(in_range("forecast_time", begin, end) & run_date_range(pairs, begin, end))
    if drop_step_zero:
        out = out.where(F.col("step_id") > 0)
    for c in required:
        out = out.where(F.col(c).isNotNull())
    if stations is not None and subset is not None:
        chosen = stations.where(F.col("subset") == subset).select("station")
        out = out.join(chosen, "station", "left_semi")
    if columns is not None:
        out = out.select(*columns)
    return out


def write_pairs(df: DataFrame, path: str, replace_runs: bool = False) -> None:
    """Write pairs partitioned by run date and hour.

    New runs are appended.  With ``replace_runs`` the caller asks for the
    partitions of the runs present in ``df`` to be replaced (dynamic
    partition overwrite); other runs are left untouched either way.
    """
    out = (
        df.withColumn("run_date", F.to_date("forecast_time"))
        .withColumn("run_hour", F.hour("forecast_time"))
        .write.partitionBy("run_date", "run_hour")
    )
    if replace_runs:
        out = out.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        out = out.mode("append")
    out.parquet(path)


def written_runs(spark: SparkSession, path: str) -> DataFrame:
    """Runs already present in a pair store (empty when the store does not exist)."""
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(path).select("forecast_time").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "forecast_time timestamp")
