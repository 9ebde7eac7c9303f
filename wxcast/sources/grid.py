"""Gridded forecast messages and the grid file archive.

``grid_messages`` holds one decoded field per row with its geometry and a
packed ``values`` array (row-major).  Jobs never explode a whole grid
unless the output is the whole grid: values are gathered from the packed
array with ``element_at`` at the few nodes that are needed.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GEOMETRY = StructType(
    [
        StructField("lat0", DoubleType()),
        StructField("lon0", DoubleType()),
        StructField("dlat", DoubleType()),
        StructField("dlon", DoubleType()),
        StructField("ny", IntegerType()),
        StructField("nx", IntegerType()),
    ]
)
MESSAGES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("message_no", IntegerType()),
        StructField("forecast_time", TimestampType()),
        StructField("step_id", IntegerType()),
        StructField("short_name", StringType()),
        StructField("level_type", StringType()),
        StructField("level", IntegerType()),
        StructField("units", StringType()),
        StructField("geometry", GEOMETRY),
        StructField("values", ArrayType(FloatType())),
    ]
)

# Fields kept under their short name, whatever their level.
PLAIN_LABELS = ["al", "hpbl", "prate", "prmsl", "thick", "10si", "10wdir", "10u", "10v", "2d", "2r", "2t"]
# Isobaric fields kept as name_level: short name -> pressure levels (hPa).
ISOBARIC_LABELS = {"t": [850, 500], "q": [850, 500], "gh": [1000, 850, 500], "u": [500], "v": [500]}
ISOBARIC = "isobaricInhPa"
# Pressure levels that survive archive thinning (hPa).
THIN_KEEP_LEVELS = [1000, 925, 850, 700, 500, 250]

# The two file-name schemes of the archive, best first.
NAME_SCHEMES = [
    r"^CMC_glb_latlon\.24x\.24_([0-9]{10})_P([0-9]{3})\.grib2$",
    r"^CMC_glb_([0-9]{10})_P([0-9]{3})\.grib2$",
]
EXPECTED_STEPS = 81
SMALL_FILE_BYTES = 50_000_000


def label(short_name: Column, level_type: Column, level: Column) -> Column:
    """Label of a message by the first matching rule, NULL when no rule keeps it."""
    expr = F.when(short_name.isin(PLAIN_LABELS), short_name)
    for name, levels in ISOBARIC_LABELS.items():
        expr = expr.when(
            (short_name == name) & (level_type == ISOBARIC) & level.isin(levels),
            F.concat(short_name, F.lit("_"), level.cast("string")),
        )
    return expr


def labelled(messages: DataFrame) -> DataFrame:
    return messages.withColumn("field", label(F.col("short_name"), F.col("level_type"), F.col("level"))).where(
        F.col("field").isNotNull()
    )


def keep_level(level_type: Column, level: Column) -> Column:
    return (level_type != ISOBARIC) | level.isin(THIN_KEEP_LEVELS)


def superseded_messages(messages: DataFrame, group: list[str]) -> DataFrame:
    """(path, message_no) of messages that a later message of the same group replaces.

    Only metadata is shuffled; the result is small (repeats are rare).
    """
    meta = messages.select("path", "message_no", *group)
    best = meta.groupBy(*group).agg(F.max(F.struct("message_no", "path")).alias("_w"))
    winners = best.select(F.col("_w.path").alias("path"), F.col("_w.message_no").alias("message_no"))
    return meta.select("path", "message_no").join(winners, ["path", "message_no"], "left_anti")


def node_values(values: Column, geometry: Column) -> Column:
    """Every node of a packed grid as struct(y, x, value)."""
    nx = geometry["nx"]
    return F.transform(
        values,
        lambda v, k: F.struct(
            F.floor(k / nx).cast("int").alias("y"), (k % nx).cast("int").alias("x"), v.cast("double").alias("value")
        ),
    )


def strided_nodes(values: Column, geometry: Column, stride: int) -> Column:
    """Nodes with y and x multiples of ``stride``, gathered without expanding the grid."""
    ny, nx = geometry["ny"], geometry["nx"]
    ys = F.sequence(F.lit(0), ny - 1, F.lit(stride))
    xs = F.sequence(F.lit(0), nx - 1, F.lit(stride))
    return F.flatten(
        F.transform(
            ys,
            lambda y: F.transform(
                xs,
                lambda x: F.struct(
                    y.alias("y"), x.alias("x"), F.element_at(values, y * nx + x + 1).cast("double").alias("value")
                ),
            ),
        )
    )


def file_parts(files: DataFrame) -> DataFrame:
    """Region, run folder and base name of each archive path, with its name-scheme rank."""
    base = F.substring_index("path", "/", -1)
    rank = F.when(base.rlike(NAME_SCHEMES[0]), 1).when(base.rlike(NAME_SCHEMES[1]), 2)
    run = F.coalesce(
        F.nullif(F.regexp_extract(base, NAME_SCHEMES[0], 1), F.lit("")),
        F.nullif(F.regexp_extract(base, NAME_SCHEMES[1], 1), F.lit("")),
    )
    step = F.coalesce(
        F.nullif(F.regexp_extract(base, NAME_SCHEMES[0], 2), F.lit("")),
        F.nullif(F.regexp_extract(base, NAME_SCHEMES[1], 2), F.lit("")),
    )
    return files.select(
        "store", "path", "size",
        F.split_part("path", F.lit("/"), F.lit(1)).alias("region"),
        F.split_part("path", F.lit("/"), F.lit(2)).alias("run_label"),
        base.alias("base"),
        rank.alias("scheme"),
        F.try_to_timestamp(run, F.lit("yyyyMMddHH")).alias("run"),
        step.cast("int").alias("step_hours"),
    )


def archive_files(files: DataFrame, store: str = "archive") -> DataFrame:
    """Distinct archive files that follow one of the two name schemes."""
    parts = file_parts(files.where(F.col("store") == store).dropDuplicates(["store", "path"]))
    return parts.where(F.col("scheme").isNotNull() & F.col("run").isNotNull())
