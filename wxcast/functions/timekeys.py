"""Time keys of the pair table: valid time, lead, run hour, seasonal ids.

All expressions assume the session time zone is UTC (see
``wxcast.sources.tables.use_utc``).
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_SECONDS = 3 * 3600
N_FORECAST_IDS = 730
# Model cut-over dates (UTC, half-open): version 0 before the first,
# 1 before the second, 2 afterwards.
MODEL_VERSION_CUTOVERS = ["2019-07-03 00:00:00", "2021-12-01 00:00:00"]


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Timestamp plus a whole number of seconds, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * 1_000_000)


def valid_time(forecast_time: Column, step_seconds: Column) -> Column:
    return add_seconds(forecast_time, step_seconds)


def valid_time_from_step_id(forecast_time: Column, step_id: Column) -> Column:
    return add_seconds(forecast_time, step_id.cast("long") * STEP_SECONDS)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / 1_000_000


def forecast_id(forecast_time: Column) -> Column:
    """Seasonal run index 0..729: two per day of year, day 366 shares day 365.

    Runs at hours other than 00 and 12 UTC get NULL.
    """
    hour = F.hour(forecast_time)
    base = 2 * (F.least(F.dayofyear(forecast_time), F.lit(365)) - 1)
    return (
        F.when(hour == 0, base)
        .when(hour == 12, base + 1)
        .otherwise(F.lit(None))
        .cast("int")
    )


def model_version(forecast_time: Column) -> Column:
    expr = F.lit(len(MODEL_VERSION_CUTOVERS))
    for idx in reversed(range(len(MODEL_VERSION_CUTOVERS))):
        expr = F.when(
            forecast_time < F.to_timestamp(F.lit(MODEL_VERSION_CUTOVERS[idx])), F.lit(idx)
        ).otherwise(expr)
    return expr.cast("int")


def ts(text: str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(text))
