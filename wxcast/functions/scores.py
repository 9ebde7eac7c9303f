"""Error and score expressions shared by the verification jobs."""
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def error(forecast: Column, observed: Column) -> Column:
    """Signed error, always forecast minus observation."""
    return forecast - observed


def score_aggs(err: Column, prefix: str = "") -> list[Column]:
    """count, bias, MAE, MSE and RMSE of an error column, pooled over rows."""
    return [
        F.count(err).alias(prefix + "n"),
        F.avg(err).alias(prefix + "bias"),
        F.avg(F.abs(err)).alias(prefix + "mae"),
        F.avg(err * err).alias(prefix + "mse"),
        F.sqrt(F.avg(err * err)).alias(prefix + "rmse"),
    ]


def angular_error(forecast_deg: Column, observed_deg: Column) -> Column:
    """Smallest angle between two directions, in radians."""
    d = F.abs(F.radians(forecast_deg - observed_deg))
    return F.least(d, F.lit(2 * math.pi) - d)


def std_normal_cdf(z: Column) -> Column:
    """Standard normal distribution function via erf (Abramowitz-Stegun 7.1.26).

    Spark has no erf, so the rational approximation (absolute error below
    1.5e-7) is written as Column arithmetic.
    """
    # Coefficients of formula 7.1.26 in Abramowitz and Stegun.
    p = 0.3275911
    a1, a2, a3, a4, a5 = 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + p * x)
    poly = ((((a5 * t + a4) * t + a3) * t + a2) * t + a1) * t
    erf_abs = 1.0 - poly * F.exp(-(x * x))
    erf = F.when(z < 0, -erf_abs).otherwise(erf_abs)
    return 0.5 * (1.0 + erf)


def std_normal_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def gaussian_crps(mu: Column, sigma: Column, y: Column) -> Column:
    """CRPS of a normal forecast N(mu, sigma) against observation y."""
    z = (mu - y) / sigma
    return F.abs(sigma) * (
        z * (2.0 * std_normal_cdf(z) - 1.0) + 2.0 * std_normal_pdf(z) - 1.0 / math.sqrt(math.pi)
    )
