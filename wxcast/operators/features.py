"""Feature assembly for training sets and models."""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxcast.functions.timekeys import valid_time
from wxcast.sources.pairs import in_range

# Inputs of the exported training set, in order.
EXPORT_FORECAST_FEATURES = ["gdps_2t", "gdps_2d", "gdps_10si", "gdps_prmsl"]
LEAD_SCALE_SECONDS = 237 * 3600


def cyclic_features(valid):
    return [
        F.sin(2 * math.pi * F.dayofyear(valid) / 366.0),
        F.sin(2 * math.pi * F.hour(valid) / 24.0),
    ]


def training_features(pairs: DataFrame) -> DataFrame:
    """Split 2019 runs into train and 2020 runs into validation, with the feature vector."""
    split = F.when(F.col("forecast_time") < F.lit("2020-01-01").cast("timestamp"), "train").otherwise("validation")
    valid = valid_time(F.col("forecast_time"), F.col("step"))
    feats = [F.col(c) for c in EXPORT_FORECAST_FEATURES] + cyclic_features(valid) + [F.col("step") / LEAD_SCALE_SECONDS]
    not_null = F.col("obs_2t").isNotNull()
    for c in EXPORT_FORECAST_FEATURES:
        not_null = not_null & F.col(c).isNotNull()
    # A time range, unlike a year, can skip data in the scan.
    return pairs.where(in_range("forecast_time", "2019-01-01", "2021-01-01") & not_null).select(
        "station", "forecast_time", "step_id", split.alias("split"),
        F.array(*[f.cast("double") for f in feats]).alias("features"),
        F.col("obs_2t").alias("target"),
    )


def write_training_set(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a training set as Parquet partitioned by split."""
    df.write.mode(mode).partitionBy("split").parquet(path)


# ---------------------------------------------------------------- run labels


def run_time_from_parts(date_int, time_int):
    """Run time from an integer date (yyyyMMdd) and time (HHmm), padded to 8 and 4 digits."""
    text = F.concat(F.lpad(date_int.cast("string"), 8, "0"), F.lpad(time_int.cast("string"), 4, "0"))
    return F.try_to_timestamp(text, F.lit("yyyyMMddHHmm"))


def run_label(ts):
    return F.date_format(ts, "yyyyMMddHH")


def run_time_from_label(label):
    return F.try_to_timestamp(label, F.lit("yyyyMMddHH"))


# ---------------------------------------------------------------- normalisation

# Fixed rescalings of bounded quantities (divisors), and the elevation transform.
RESCALE = {"obs_2r": 100.0, "gdps_2r": 100.0, "obs_10wdir": 360.0, "gdps_10wdir": 360.0, "step": 864000.0,
           "latitude": 90.0, "longitude": 180.0}
PRECIPITATION = ["gdps_prate", "obs_p01i"]


def elevation_feature(c):
    return (F.log(c + 44.0 + 1e-6) - 5.069) / 1.5448


def normalize(df: DataFrame, zscore: dict[str, tuple[float, float]]) -> DataFrame:
    """Rescale bounded columns, cube-root precipitation, log elevation and z-score the rest.

    ``zscore`` maps a column to (mean, deviation), for example from
    ``fit_zscore``.  Columns absent from ``df`` are skipped.
    """
    present = set(df.columns)
    out = {}
    for c, d in RESCALE.items():
        if c in present:
            out[c] = F.col(c) / d
    for c in PRECIPITATION:
        if c in present:
            out[c] = F.pow(F.col(c), 1.0 / 3.0)
    if "elevation" in present:
        out["elevation"] = elevation_feature(F.col("elevation"))
    for c, (m, s) in zscore.items():
        if c in present and c not in out:
            out[c] = (F.col(c) - m) / s
    return df.withColumns(out)


def fit_zscore(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation per column, in one aggregation."""
    r = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(cols) if r[f"s{i}"]}


# Mean and deviation that put the 2 m temperature target in normalised units.
TARGET_MEAN, TARGET_DEVIATION = 10.565, 12.662
# Inputs of the networks in order: forecast field, mean, deviation.  Thickness is scaled in metres.
NETWORK_FIELDS = [
    ("2t", 9.8198, 12.986), ("gh_500", 5661.8, 195.47), ("thick", 5525.8, 199.63), ("q_500", 0.00086652, 0.00082185),
    ("u_500", 13.445, 11.286), ("v_500", -0.5291, 10.798), ("10si", 3.3827, 2.2737), ("al", 20.382, 12.725),
    ("10u", 0.48103, 2.7273), ("10v", 0.22835, 2.9773), ("2d", 3.8937, 11.986), ("gh_1000", 134.2, 65.682),
    ("gh_500", 5661.8, 195.47), ("gh_850", 1481.2, 73.154), ("prmsl", 1016.5, 8.2304), ("q_850", 0.0050483, 0.0038303),
    ("t_500", -16.717, 8.3867), ("t_850", 6.2828, 10.911),
]


def network_features() -> list[Column]:
    """Normalised forecast fields, then place, height, season and run hour."""

    def scaled(field: str, mean: float, deviation: float) -> Column:
        value = F.col(f"gdps_{field}") * 10 if field == "thick" else F.col(f"gdps_{field}")
        return (value - mean) / deviation

    return [scaled(*f) for f in NETWORK_FIELDS] + [
        F.col("latitude") / RESCALE["latitude"], F.col("longitude") / RESCALE["longitude"],
        elevation_feature(F.col("elevation")), F.dayofyear("forecast_time") / 366.0,
        F.when(F.hour("forecast_time") == 0, 1.0).otherwise(0.0),
    ]


def target_scaled(temperature: Column) -> Column:
    return (temperature - TARGET_MEAN) / TARGET_DEVIATION


def target_restored(scaled: Column) -> Column:
    """The temperature in degC of a normalised target or prediction."""
    return scaled * TARGET_DEVIATION + TARGET_MEAN


# ---------------------------------------------------------------- assembly

# Forecast features of the corrector models, in order (the first is the forecast itself).
MODEL_FEATURES = [
    "gdps_2t", "gdps_gh_500", "gdps_thick", "gdps_q_500", "gdps_u_500", "gdps_v_500", "gdps_10si", "gdps_al",
    "gdps_10u", "gdps_10v", "gdps_2d", "gdps_gh_1000", "gdps_gh_500", "gdps_gh_850", "gdps_prmsl", "gdps_q_850",
    "gdps_t_500", "gdps_t_850", "elevation",
]


def feature_assemble(df: DataFrame, n_features: int | None = None, features: list[str] | None = None, metadata: bool = True) -> DataFrame:
    """``features`` array: the first ``n`` listed features (positions kept) plus optional metadata.

    Metadata appends latitude, longitude, elevation, day of year / 366 of the
    run and a flag that is 1 for the 00 UTC run.
    """
    cols = features if features is not None else MODEL_FEATURES[: n_features or len(MODEL_FEATURES)]
    parts = [F.col(c).cast("double") for c in cols]
    if metadata:
        parts += [
            F.col("latitude").cast("double"), F.col("longitude").cast("double"), F.col("elevation").cast("double"),
            F.dayofyear("forecast_time") / 366.0, F.when(F.hour("forecast_time") == 0, 1.0).otherwise(0.0),
        ]
    return df.withColumn("features", F.array(*parts))


def as_vector(df: DataFrame, col: str = "features") -> DataFrame:
    """The features array as an MLlib vector."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(col, array_to_vector(col))


def error_columns(df: DataFrame, errors: dict[str, Column]) -> DataFrame:
    """Add ``error_``, ``squared_error_`` and ``abs_error_`` columns for each named error expression."""
    named = df.withColumns({f"error_{name}": e for name, e in errors.items()})
    powers = {}
    for name in errors:
        e = F.col(f"error_{name}")
        powers |= {f"squared_error_{name}": e * e, f"abs_error_{name}": F.abs(e)}
    return named.withColumns(powers)


def one_hot_stations(encoded: DataFrame, n_stations: int, index_col: str = "station_idx", out_col: str = "station_onehot") -> DataFrame:
    """One-hot vector of a dense station id over ``n_stations`` slots; unknown ids (-1) give all zeros."""
    from pyspark.ml.functions import array_to_vector

    idx = F.col(index_col)
    hot = F.transform(F.sequence(F.lit(0), F.lit(n_stations - 1)), lambda i: F.when(i == idx, 1.0).otherwise(0.0))
    return encoded.withColumn(out_col, array_to_vector(hot))
