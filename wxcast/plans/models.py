"""Error models of the 2 m temperature forecast: trees, per-station fits and scorers."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxcast.operators.normal_equations import normal_sums, predict, solve_normal
from wxcast.sources.pairs import FORECAST_FIELDS, KEY, in_range, load_pairs, scored_rows

TREE_SPLIT = {"train_end": "2020-11-01", "valid_end": "2020-12-01"}


def _complete(pairs: DataFrame, features: list[str]) -> DataFrame:
    cond = F.col("obs_2t").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return pairs.where(cond).withColumn("label", F.col("gdps_2t") - F.col("obs_2t"))


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def best_rounds(losses: list[float], patience: int = 10) -> int:
    """Rounds to keep: stop once ``patience`` rounds pass without a new best validation loss."""
    return _patience_search(losses, patience)[0]


def _patience_search(losses: list[float], patience: int) -> tuple[int, bool]:
    """(rounds to keep, whether the patience rule stopped within ``losses``)."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def first_trees(model, rounds: int):
    """The boosted model as it was after its first ``rounds`` rounds."""
    from pyspark import SparkContext
    from pyspark.ml.regression import GBTRegressionModel

    gateway = SparkContext._active_spark_context._gateway
    kinds = gateway.jvm.org.apache.spark.ml.regression
    trees, weights = gateway.new_array(kinds.DecisionTreeRegressionModel, rounds), gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = model._java_obj.trees()[i], model.treeWeights[i]
    return model._copyValues(GBTRegressionModel(kinds.GBTRegressionModel(f"{model.uid}_{rounds}", trees, weights)))


def fit_boosted_trees(pairs: DataFrame, features: list[str] | None = None, seed: int = 7, max_rounds: int = 100, patience: int = 10):
    """Gradient-boosted trees on the error with patience-based early stopping.

    The validation runs pick the number of rounds (the first ``patience``
    rounds without a new best stop the search); the model keeps that many of
    its first trees.  They do not depend on the round budget, so the search
    fits a growing budget (four times the patience, doubled up to
    ``max_rounds``) only until the rule has stopped, instead of always fitting
    ``max_rounds``.  Without validation rows all ``max_rounds`` rounds count.  Returns (model, test rows with ``prediction``,
    per-round (round, split, loss) on validation and test, feature importances).
    """
    from pyspark.ml.regression import GBTRegressor

    features = features or [f"gdps_{f}" for f in FORECAST_FIELDS if f != "hpbl"]
    rows = _assembled(_complete(pairs, features), features)
    fit_rows = rows.where(in_range("forecast_time", None, TREE_SPLIT["train_end"]))
    val = rows.where(in_range("forecast_time", TREE_SPLIT["train_end"], TREE_SPLIT["valid_end"]))
    test = rows.where(in_range("forecast_time", TREE_SPLIT["valid_end"], None))
    params = dict(labelCol="label", featuresCol="features", lossType="squared", stepSize=0.3, maxDepth=3,
                  minInstancesPerNode=20, seed=seed)
    fit_rows = fit_rows.cache()
    has_val = bool(val.head(1))
    budget = min(max_rounds, 4 * patience) if has_val else max_rounds
    while True:
        model = GBTRegressor(maxIter=budget, **params).fit(fit_rows)
        losses = model.evaluateEachIteration(val, "squared") if has_val else []
        rounds, stopped = _patience_search(losses, patience) if losses else (budget, True)
        if stopped or budget >= max_rounds:
            break
        budget = min(max_rounds, 2 * budget)
    if rounds < budget:
        model = first_trees(model, rounds)
    fit_rows.unpersist()
    importances = list(zip(features, model.featureImportances.toArray().tolist()))
    test_losses = model.evaluateEachIteration(test, "squared") if test.head(1) else []
    curve = [(i, "validation", v) for i, v in enumerate(losses[:rounds])] + [(i, "test", v) for i, v in enumerate(test_losses)]
    return model, model.transform(test), curve, importances


def write_tree_report(spark: SparkSession, pairs: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Fit the boosted trees and write the loss per round and the importance per feature.

    Returns the test predictions.
    """
    _, scored, losses, importances = fit_boosted_trees(pairs)
    spark.createDataFrame(losses, "round int, split string, loss double").write.mode(mode).parquet(f"{path}/loss")
    spark.createDataFrame(importances, "feature string, importance double").write.mode(mode).parquet(f"{path}/importance")
    return scored.select(*KEY, F.col("prediction").alias("predicted_error"))


def raw_forecast(pairs: DataFrame) -> DataFrame:
    """The identity corrector: the prediction is the forecast itself (in degC)."""
    return pairs.select(*KEY, F.col("gdps_2t").alias("prediction"))


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    features = [f"gdps_{f}" for f in FORECAST_FIELDS if f != "hpbl"]
    pairs = load_pairs(spark, root)
    usable = _complete(pairs, features)
    if not usable.where(in_range("forecast_time", None, TREE_SPLIT["train_end"])).head(1):
        test = usable.where(in_range("forecast_time", TREE_SPLIT["valid_end"], None))
        return test.select(*KEY, F.lit(0.0).alias("predicted_error"))
    _, scored, _, _ = fit_boosted_trees(pairs, features)
    return scored.select(*KEY, F.col("prediction").alias("predicted_error"))


def random_forest(spark: SparkSession, root: str, n_trees: int = 100, split: str = "2020-12-01", seed: int = 7) -> DataFrame:
    """Random forest of the error on all forecast fields."""
    from pyspark.ml.regression import RandomForestRegressor

    features = [f"gdps_{f}" for f in FORECAST_FIELDS]
    rows = _assembled(_complete(load_pairs(spark, root), features), features)
    train = rows.where(in_range("forecast_time", None, split))
    test = rows.where(in_range("forecast_time", split, None))
    if not train.head(1):
        return test.select(*KEY, F.lit(0.0).alias("predicted_error"))
    rf = RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=n_trees, seed=seed)
    model = rf.fit(train)
    return model.transform(test).select(*KEY, F.col("prediction").alias("predicted_error"))


# Inputs of the per-station linear error model.
STATION_MODEL_FEATURES = ["gdps_2t", "gdps_2d", "gdps_10si", "gdps_prmsl", "step_id"]


def per_station_model(spark: SparkSession, root: str, split: str = "2020-12-01") -> DataFrame:
    """A separate linear error model per station, fitted on earlier runs, applied to later runs.

    Fitting uses summed normal equations, so a busy station is combined
    map-side like any other; only one small row per station is solved.
    """
    feats = STATION_MODEL_FEATURES
    rows = _complete(load_pairs(spark, root), feats)
    cols = [F.col(c).cast("double") for c in feats]
    sums = normal_sums(rows.where(in_range("forecast_time", None, split)), ["station"], cols, F.col("label"))
    coef = solve_normal(sums, ["station"], len(feats))
    test = rows.where(in_range("forecast_time", split, None)).join(coef.select("station", "coef"), "station")
    return test.where(F.col("coef").isNotNull()).select(*KEY, predict(F.col("coef"), cols).alias("predicted_error"))


#: Days of history that the lagged model reads, one weight for each.
LAG_DAYS = 7


def with_lags(rows: DataFrame, value: str, days: int = LAG_DAYS) -> DataFrame:
    """Add ``lags``: ``value`` in the station's runs of the same hour and lead, one entry per day.

    Entry 0 belongs to the first day whose report can be known at the run time: the lead in whole
    days, rounded up, and at least one day back.  Days without a run, or whose report came later,
    are gaps and hold 0.
    """
    day, t = 86400, F.unix_seconds("forecast_time")
    series = Window.partitionBy("station", "step_id", F.pmod(t, F.lit(day))).orderBy(t)
    furthest = (80 * 3 + 23) // 24 + days
    past = F.collect_list(F.struct(t.alias("t"), F.col("obs_valid").alias("known"), F.col(value).alias("v"))).over(
        series.rangeBetween(-furthest * day, -1)
    )
    known = F.filter(past, lambda h: h["known"] < F.col("forecast_time"))
    nearest = F.greatest(F.ceil(F.col("step_id") * 3 / 24), F.lit(1))
    lags = F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda lag: F.coalesce(F.get(F.filter("_past", lambda h: h["t"] == t - (nearest + lag) * day), F.lit(0))["v"], F.lit(0.0)),
    )
    return rows.withColumn("_past", known).withColumn("lags", lags).drop("_past")


def fit_lagged(rows: DataFrame, days: int = LAG_DAYS) -> DataFrame:
    """``coef`` per station and lead: an intercept and one weight per lag for what the forecast misses.

    Of all best fits the one with the smallest weights is taken, so lags that repeat each other, or
    are gaps throughout, do no harm.  Cells with fewer rows than weights have none.
    """
    lags = [F.get("lags", F.lit(i)) for i in range(days)]
    sums = normal_sums(rows, ["station", "step_id"], lags, F.col("obs_2t") - F.col("gdps_2t"))
    return solve_normal(sums, ["station", "step_id"], days, least_norm=True).select("station", "step_id", "coef")


def lagged_linear(spark: SparkSession, root: str, days: int = LAG_DAYS, split: str = "2020-12-01") -> DataFrame:
    """The forecast plus a weighted sum of the station's latest known errors, one weight per lag.

    Weights are fitted per station and lead on runs before ``split`` and applied to all runs; a
    station and lead without enough of them keeps its forecast.
    """
    rows = with_lags(scored_rows(load_pairs(spark, root)), "error", days)
    coef = fit_lagged(rows.where(in_range("forecast_time", None, split)), days)
    out = rows.join(coef, ["station", "step_id"], "left")
    correction = predict(F.col("coef"), [F.get("lags", F.lit(i)) for i in range(days)])
    return out.select(*KEY, (F.col("gdps_2t") + F.coalesce(correction, F.lit(0.0))).alias("prediction"))
