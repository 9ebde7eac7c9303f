"""Analysis of exported training-run logs (runs with parameters, metric histories)."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.sources.tables import read_table

BACKTEST_NAME = r"^([a-z]+)_d([0-9]+)_([0-9]{4})-([0-9]{2})$"


def param(name: str) -> Column:
    """A nested parameter written with either '.' or '/' separators."""
    return F.coalesce(
        F.try_element_at("params", F.lit(name)), F.try_element_at("params", F.lit(name.replace(".", "/")))
    )


def run_metrics(metrics: DataFrame) -> DataFrame:
    """Per run: least validation RMSE (NaN ignored) and the test RMSE of the greatest step."""
    val = F.when((F.col("key") == "val_rmse") & ~F.isnan("value"), F.col("value"))
    test = F.when(F.col("key") == "test_rmse", F.struct("step", "value"))
    return metrics.groupBy("run_id").agg(F.min(val).alias("best_val_rmse"), F.max(test).alias("_t")).select(
        "run_id", "best_val_rmse", F.col("_t.value").alias("test_rmse")
    )


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "experiment_runs")
    m = run_metrics(read_table(spark, root, "experiment_metrics"))
    days = param("experiment.split.train_days")
    return runs.join(m, "run_id", "left").select(
        "run_id", "run_name", param("model.name").alias("model"),
        F.when(F.trim(days).rlike(r"^[+-]?[0-9]+$"), F.trim(days).try_cast("int")).alias("train_days"),
        "best_val_rmse", "test_rmse",
    )


def experiment_compare(spark: SparkSession, root: str) -> DataFrame:
    """Mean test RMSE by model and training length over runs of the backtest series."""
    runs = read_table(spark, root, "experiment_runs").where(F.col("run_name").rlike(BACKTEST_NAME))
    m = run_metrics(read_table(spark, root, "experiment_metrics"))
    j = runs.join(m, "run_id").where(F.col("test_rmse").isNotNull() & ~F.isnan("test_rmse"))
    return j.groupBy(
        F.regexp_extract("run_name", BACKTEST_NAME, 1).alias("model"),
        F.regexp_extract("run_name", BACKTEST_NAME, 2).cast("int").alias("train_days"),
    ).agg(F.count(F.lit(1)).alias("n_runs"), F.avg("test_rmse").alias("mean_test_rmse"))


def experiment_duration(spark: SparkSession, root: str) -> DataFrame:
    """Total hours of finished runs per model."""
    runs = read_table(spark, root, "experiment_runs").where(F.col("end_time").isNotNull())
    return runs.groupBy(param("model.name").alias("model")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        (F.sum(F.col("end_time") - F.col("start_time")) / 3_600_000.0).alias("hours"),
    )


def flatten_params(spark: SparkSession, root: str) -> DataFrame:
    """Every run's parameters under dotted keys, however the run was logged.

    If several names of a run give one key, the first in byte order supplies the value.
    """
    named = read_table(spark, root, "experiment_runs").select("run_id", F.explode("params").alias("name", "value"))
    key = F.replace("name", F.lit("/"), F.lit(".")).alias("key")
    return named.groupBy("run_id", key).agg(F.min(F.struct("name", "value")).alias("first")).select("run_id", "key", "first.value")


# Reference SQL (DuckDB) of the jobs above, for tests.

_RUN_METRICS = """
m AS (SELECT run_id, min(CASE WHEN key = 'val_rmse' AND NOT isnan(value) THEN value END) AS best_val_rmse,
             arg_max(CASE WHEN key = 'test_rmse' THEN value END, CASE WHEN key = 'test_rmse' THEN (step, value) END) AS test_rmse
      FROM experiment_metrics GROUP BY run_id)
"""

EXPERIMENT_SUMMARY_SQL = "WITH" + _RUN_METRICS + """
SELECT r.run_id, r.run_name, coalesce(r.params['model.name'], r.params['model/name']) AS model,
       CASE WHEN regexp_matches(trim(coalesce(r.params['experiment.split.train_days'], r.params['experiment/split/train_days'])), '^[+-]?[0-9]+$')
            THEN CAST(trim(coalesce(r.params['experiment.split.train_days'], r.params['experiment/split/train_days'])) AS INTEGER) END AS train_days,
       m.best_val_rmse, m.test_rmse
FROM experiment_runs r LEFT JOIN m USING (run_id)
"""

EXPERIMENT_COMPARE_SQL = "WITH" + _RUN_METRICS + """
SELECT regexp_extract(r.run_name, '^([a-z]+)_d([0-9]+)_([0-9]{4})-([0-9]{2})$', 1) AS model,
       CAST(regexp_extract(r.run_name, '^([a-z]+)_d([0-9]+)_([0-9]{4})-([0-9]{2})$', 2) AS INTEGER) AS train_days,
       count(*) AS n_runs, avg(m.test_rmse) AS mean_test_rmse
FROM experiment_runs r JOIN m USING (run_id)
WHERE regexp_matches(r.run_name, '^([a-z]+)_d([0-9]+)_([0-9]{4})-([0-9]{2})$') AND m.test_rmse IS NOT NULL AND NOT isnan(m.test_rmse)
GROUP BY ALL
"""

EXPERIMENT_DURATION_SQL = """
SELECT coalesce(params['model.name'], params['model/name']) AS model, count(*) AS n_runs,
       sum(end_time - start_time) / 3600000.0 AS hours
FROM experiment_runs WHERE end_time IS NOT NULL GROUP BY ALL
"""

FLATTEN_PARAMS_SQL = """
WITH e AS (SELECT run_id, unnest(map_entries(params)) AS p FROM experiment_runs)
SELECT run_id, replace(p.key, '/', '.'), p.value FROM e
QUALIFY row_number() OVER (PARTITION BY run_id, replace(p.key, '/', '.') ORDER BY p.key) = 1
"""
