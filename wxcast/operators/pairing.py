"""The wide pair table: every forecast field at the stations beside the report.

``pair_table`` composes the report side (cleaning, projection to
the units of the pair table, the bucketed nearest-in-time join) and the
forecast side (bilinear fields where a report was found, unit conversion).
The output conforms to the declared pair schema.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.functions.timekeys import STEP_SECONDS, valid_time_from_step_id
from wxcast.functions.units import fahrenheit_to_celsius, kelvin_to_celsius, knots_to_ms, pascal_to_hectopascal
from wxcast.operators.asof import nearest_within
from wxcast.operators.packed_interpolation import fields_at_reports
from wxcast.sources.metar import clean_reports
from wxcast.sources.pairs import FORECAST_FIELDS, PAIRS_SCHEMA
from wxcast.sources.tables import conform

# Forecast fields stored in kelvin (converted to degC) and in pascal (to hPa).
KELVIN_FIELDS = ["2t", "2d", "t_850", "t_500"]
PASCAL_FIELDS = ["prmsl"]


def synoptic_filter(reports: DataFrame, begin: str, end: str, tolerance_min: int = 15, period_h: int = 3) -> DataFrame:
    """Reports with a temperature within ``tolerance_min`` of a ``period_h`` mark, in [begin - tol, end + tol)."""
    period = period_h * 3600
    tol = tolerance_min * 60
    off = F.pmod(F.unix_seconds("valid"), F.lit(period))
    near = (off <= tol) | (off >= period - tol)
    lo = F.to_timestamp(F.lit(begin)) - F.make_dt_interval(mins=F.lit(tolerance_min))
    hi = F.to_timestamp(F.lit(end)) + F.make_dt_interval(mins=F.lit(tolerance_min))
    return reports.where(F.col("tmpf").isNotNull() & near & (F.col("valid") >= lo) & (F.col("valid") < hi))


# Report field -> pair column, with its conversion.
OBSERVATION_RULES = [
    ("tmpf", "obs_2t", fahrenheit_to_celsius),
    ("dwpf", "obs_2d", fahrenheit_to_celsius),
    ("sknt", "obs_10si", knots_to_ms),
    ("mslp", "obs_prmsl", lambda c: c),
    ("drct", "obs_10wdir", lambda c: c),
    ("relh", "obs_2r", lambda c: c),
    ("p01i", "obs_p01i", lambda c: c),
]


def observation_project(reports: DataFrame) -> DataFrame:
    """Reports as pair-table observation columns; the temperature is required."""
    return reports.where(F.col("tmpf").isNotNull()).select(
        "station",
        F.col("valid").alias("obs_valid"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "elevation",
        *[conv(F.col(src)).cast("double").alias(dst) for src, dst, conv in OBSERVATION_RULES],
    )


def convert_field(field: str, value: Column) -> Column:
    if field in KELVIN_FIELDS:
        return kelvin_to_celsius(value)
    if field in PASCAL_FIELDS:
        return pascal_to_hectopascal(value)
    return value


def forecast_columns() -> list[Column]:
    """Run, step and the ``gdps_<field>`` columns in their units, from a column per field."""
    return [
        F.col("forecast_time"), F.col("step_id"),
        (F.col("step_id").cast("long") * STEP_SECONDS).alias("step"),
        *[convert_field(f, F.col(f"`{f}`")).cast("double").alias(f"gdps_{f}") for f in FORECAST_FIELDS],
    ]


def forecast_project(fields_long: DataFrame, prefer: list[str] | None = None) -> DataFrame:
    """Long (station, run, step, field, value) to one row per forecast with ``gdps_<field>`` columns.

    With ``prefer`` the input may hold several candidate rows per field (for
    example repeated messages); the one with the greatest ``prefer`` values
    wins.  Choosing inside the pivot aggregation keeps it to one shuffle, and
    candidates are combined map-side before it.
    """
    keys = fields_long.groupBy("station", "forecast_time", "step_id")
    if not prefer:
        wide = keys.pivot("field", FORECAST_FIELDS).agg(F.first("value"))
    else:
        # One conditional maximum per field instead of a pivot, which would group by field first.
        wide = keys.agg(*[
            F.max(F.when(F.col("field") == f, F.struct(*prefer, "value")))["value"].alias(f) for f in FORECAST_FIELDS
        ])
    return wide.select("station", *forecast_columns())


def pair_table(messages: DataFrame, stations: DataFrame, reports: DataFrame, tolerance_s: int = 20 * 60) -> DataFrame:
    """Wide pairs: all fields of the labelled ``messages`` and the nearest report within the tolerance (both ends included).

    Reports are matched to valid times first, so fields are interpolated only where there is a report.
    """
    times = messages.select(valid_time_from_step_id(F.col("forecast_time"), F.col("step_id")).alias("valid"))
    obs = observation_project(clean_reports(reports))
    payload = [c for c in obs.columns if c not in ("station", "obs_valid")]
    best = nearest_within(times, obs, tolerance_s, payload=payload)
    pairs = fields_at_reports(messages, stations, best, FORECAST_FIELDS)
    return conform(pairs.select(*best.drop("valid").columns, *forecast_columns()), PAIRS_SCHEMA)
