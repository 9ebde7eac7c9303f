"""The report store: Parquet partitioned by the day of the report.

An ingest only ever asks for reports of the same station and time, so it reads the days that its new
reports fall on and leaves the rest of the store alone, however long the store's history is.
"""
from __future__ import annotations

from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.sources.metar import clean_reports, parse_responses
from wxcast.sources.tables import append_new, utc, utc_time

DAY = "report_day"


def report_days(reports: DataFrame) -> list[date]:
    """The days that reports fall on, as a list: its length is bounded by the calendar."""
    days = reports.where("valid IS NOT NULL").select(F.to_date("valid").alias(DAY)).distinct()
    return sorted(row[DAY] for row in days.collect())


def write_reports(reports: DataFrame, path: str, mode: str = "append") -> None:
    """Write reports by day; a day with very many reports is spread over several files."""
    reports.withColumn(DAY, F.to_date("valid")).hint("rebalance", DAY).write.mode(mode).partitionBy(DAY).parquet(path)


def read_reports(spark: SparkSession, path: str, days: list[date] | None = None) -> DataFrame:
    """Stored reports, of the given days alone if there are any given."""
    stored = spark.read.parquet(path)
    return stored if days is None else stored.where(F.col(DAY).isin(days))


def between_times(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """The part of an unpartitioned report table between the first and the last of ``reports``."""
    first, last = reports.agg(utc_time(F.min("valid")), utc_time(F.date_add(F.max("valid"), 1).cast("timestamp"))).first()
    if first is None:
        return stored.limit(0)
    return stored.where(F.col("valid").between(utc(datetime.fromisoformat(first)), utc(datetime.fromisoformat(last))))


def ingest_responses(spark: SparkSession, fetches: DataFrame, store_path: str, quarantine_path: str, failed_path: str) -> int:
    """Append new reports to the store; quarantine bad lines and failed requests.

    A report is new when the store has none of its station and time.  Stored rows are never changed,
    so running twice on the same input appends nothing the second time.  Reports without a time
    cannot be told apart and are left out.  Returns the number of rows appended.
    """
    reports, rejected, failed = parse_responses(fetches)
    fresh = clean_reports(reports.where("valid IS NOT NULL")).persist()
    try:
        stored = read_reports(spark, store_path, report_days(fresh)).select("station", "valid")
    except AnalysisException:
        stored = None  # the first ingest makes the store
    new = fresh if stored is None else fresh.join(stored.distinct(), ["station", "valid"], "left_anti")
    new = new.persist()
    n = new.count()
    if n:
        write_reports(new, store_path)
    append_new(rejected, quarantine_path)
    append_new(failed, failed_path)
    new.unpersist()
    fresh.unpersist()
    return n
