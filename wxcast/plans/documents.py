"""Automatic-station XML documents: ingest, element census and geographic export."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.sources.swob import accepted_and_rejected, first_temperature, parsed, positive, value
from wxcast.sources.tables import append_new, read_table


def docs_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "swob_docs")


def obs_time():
    return F.try_to_timestamp(value("date_tm"))


def swob_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations with the chosen temperature and its source key."""
    ok, _ = accepted_and_rejected(docs_table(spark, root))
    t = first_temperature()
    return ok.select(
        "path",
        value("msc_id").alias("msc_id"),
        value("stn_nam").alias("station_name"),
        obs_time().alias("obs_time"),
        value("lat").try_cast("double").alias("latitude"),
        value("long").try_cast("double").alias("longitude"),
        value("stn_elev").try_cast("double").alias("elevation"),
        t["v"].alias("air_temp"),
        t["k"].alias("temp_source"),
        positive(value("mslp").try_cast("double")).alias("mslp"),
        positive(value("stn_pres").try_cast("double")).alias("stn_pres"),
    )


def write_swob_rejects(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Quarantine rejected documents with their path and reason."""
    _, bad = accepted_and_rejected(docs)
    append_new(bad, path)


def key_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding each element name, and their share of well-formed documents.

    Documents are parsed once: each contributes its distinct names plus one
    NULL marker row, so the document total is counted in the same pass.
    """
    d = parsed(docs_table(spark, root)).where("ok")
    names = d.select(F.explode(F.concat(F.array_distinct("elements._name"), F.array(F.lit(None).cast("string")))).alias("name"))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per distinct element name: a vocabulary, small whatever the document count.
    total = F.max(F.when(F.col("name").isNull(), F.col("n_docs"))).over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("name").isNotNull()).select(
        "name", "n_docs", (F.col("n_docs") / F.col("_total")).alias("share")
    )


def observation_geo_export(spark: SparkSession, root: str) -> DataFrame:
    """Ten-column geographic record per accepted document, point written longitude first."""
    ok, _ = accepted_and_rejected(docs_table(spark, root))
    return ok.select(
        "path",
        F.lit("swob").alias("network"),
        obs_time().alias("valid_time"),
        value("lat").try_cast("double").alias("latitude"),
        value("long").try_cast("double").alias("longitude"),
        value("stn_elev").try_cast("double").alias("elevation"),
        value("air_temp").try_cast("double").alias("air_temperature"),
        value("stn_pres").try_cast("double").alias("station_pressure"),
        value("vis").try_cast("double").alias("visibility"),
        value("wmo_synop_id").alias("wmo_synop_id"),
        F.concat(F.lit("POINT("), value("long"), F.lit(" "), value("lat"), F.lit(")")).alias("geog"),
    )


def write_geo_records(records: DataFrame, table: str, mode: str = "append") -> None:
    """Write geographic records to the caller's table sink (any catalog table name)."""
    records.write.mode(mode).saveAsTable(table)


def swob_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents with their wind, pressure and temperature-extreme groups typed."""
    from wxcast.sources.swob import measurement_columns

    ok, _ = accepted_and_rejected(docs_table(spark, root))
    return ok.select("path", value("msc_id").alias("msc_id"), obs_time().alias("obs_time"), *measurement_columns())
