"""2 m temperature forecasts corrected by trained networks.

Rows need the networks' forecast fields; each gets one corrected value in degC.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxcast.operators import networks
from wxcast.sources.pairs import load_pairs
from wxcast.sources.tables import read_table


def inputs(spark: SparkSession, root: str, model: str) -> tuple[DataFrame, DataFrame, networks.Weights]:
    embeddings = read_table(spark, root, "model_embeddings")
    rows = networks.scoring_rows(load_pairs(spark, root), read_table(spark, root, "stations"), embeddings)
    return rows, embeddings, networks.read_weights(read_table(spark, root, "model_weights"), model)


def mlp_score(spark: SparkSession, root: str) -> DataFrame:
    """Corrections by a layered network over forecast fields and the station's vector."""
    rows, _, weights = inputs(spark, root, "mlp")
    return networks.score_mlp(rows, weights)


def factorized_score(spark: SparkSession, root: str) -> DataFrame:
    """Corrections by a product of station, time and forecast fields."""
    rows, _, weights = inputs(spark, root, "factorized")
    return networks.score_factorized(rows, weights)


def attention_score(spark: SparkSession, root: str) -> DataFrame:
    """Corrections that let all stations of a run and lead inform each other."""
    rows, embeddings, weights = inputs(spark, root, "attention")
    return networks.score_attention(rows, embeddings, weights)
