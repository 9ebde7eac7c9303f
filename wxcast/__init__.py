"""wxcast: forecast post-processing and verification as Spark DataFrame jobs.

The package turns station reports, gridded forecasts and the archived pair
table into verification scores, data-quality audits, training sets and
bias-correction models.  Every public function takes and returns
DataFrames (or Columns); nothing is pulled to the driver except small,
size-checked dimension tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
