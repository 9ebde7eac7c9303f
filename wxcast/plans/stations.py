"""Station geometry and learned station embeddings."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wxcast.functions.geo import central_angle
from wxcast.operators.pairs import blocks_for, unordered_pairs
from wxcast.sources.tables import read_table


def great_circle_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Central angle between every two stations (station_a < station_b)."""
    s = read_table(spark, root, "stations").select("station", "latitude", "longitude")
    p = unordered_pairs(s, "station", blocks_for(s.count()))
    return p.select(
        "station_a", "station_b",
        central_angle(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b")).alias("angle"),
    )


def station_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Station embeddings (copies count once) with their Euclidean norm."""
    e = read_table(spark, root, "model_embeddings").where(F.col("kind") == "station").dropDuplicates(["kind", "id"])
    v = F.transform("vector", lambda x: x.cast("double"))
    return e.select(
        "id", v.alias("v"), F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)).alias("norm")
    )


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def embedding_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Dot product and true cosine between every two station embeddings."""
    vec = station_vectors(spark, root)
    p = unordered_pairs(vec, "id", blocks_for(vec.count()))
    dot = _dot(F.col("v_a"), F.col("v_b"))
    cos = F.when((F.col("norm_a") > 0) & (F.col("norm_b") > 0), dot / (F.col("norm_a") * F.col("norm_b")))
    return p.select(F.col("id_a"), F.col("id_b"), dot.alias("dot"), cos.alias("cosine"))


def similarity_vs_distance(spark: SparkSession, root: str, min_norm: float = 1e-6) -> DataFrame:
    """Cosine similarity against central angle for station pairs with usable embeddings."""
    vec = station_vectors(spark, root).where(F.col("norm") > min_norm)
    st = read_table(spark, root, "stations").select(F.col("station_id").alias("id"), "latitude", "longitude")
    joined = vec.join(st, "id")
    p = unordered_pairs(joined, "id", blocks_for(joined.count()))
    dot = _dot(F.col("v_a"), F.col("v_b"))
    angle = central_angle(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b"))
    return p.select("id_a", "id_b", (dot / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"), angle.alias("angle")).where(
        F.col("angle") != 0
    )


#: Stations fetched at once by the farthest-point search.
FETCHED = 2000

#: Smaller angles, and smaller differences of angles, are left to Spark, so that one arithmetic settles all ties.
LEAST_ANGLE, SAME_ANGLE = 1e-6, 1e-9


def farthest_stations(stations: DataFrame, chosen: list[Row], rows: int) -> list[Row]:
    """The unchosen stations farthest from all chosen ones, with their least ``angle``; ties by lower code."""
    points = F.array(*[F.struct(F.lit(c["latitude"]).alias("lat"), F.lit(c["longitude"]).alias("lon")) for c in chosen])
    angles = F.transform(points, lambda p: central_angle(F.col("latitude"), F.col("longitude"), p["lat"], p["lon"]))
    left = stations.where(~F.col("station").isin([c["station"] for c in chosen]))
    return left.withColumn("angle", F.array_min(angles)).orderBy(F.desc("angle"), "station").limit(rows).collect()


def choose_farthest(stations: DataFrame, total: int, fetched: int = FETCHED) -> list[Row]:
    """Greedy farthest-point selection of ``total`` stations, the first being the least code.

    One job fetches the farthest few stations.  Choosing goes on among them for as long as the
    farthest is provably farther than every station left behind: those were no farther than the last
    one fetched, and distances to a growing set never grow.
    """
    chosen = stations.orderBy("station").limit(1).collect()
    while chosen and len(chosen) < total:
        near = farthest_stations(stations, chosen, fetched)
        if not near:
            break
        lat, lon = (np.radians([r[c] for r in near]) for c in ("latitude", "longitude"))
        angle = np.array([r["angle"] for r in near])
        behind = angle[-1] if len(near) == fetched else LEAST_ANGLE
        best = 0
        while len(chosen) < total:
            chosen.append(near[best])
            cosine = np.sin(lat) * np.sin(lat[best]) + np.cos(lat) * np.cos(lat[best]) * np.cos(lon - lon[best])
            angle = np.minimum(angle, np.arccos(np.clip(cosine, -1, 1)))
            angle[best] = -np.inf
            best = int(angle.argmax())
            if not (angle[best] > behind + SAME_ANGLE and (angle >= angle[best] - SAME_ANGLE).sum() == 1):
                break
    return chosen


def farthest_point_sample(spark: SparkSession, root: str, total: int = 200) -> DataFrame:
    """A spread-out set of stations: each one is the farthest from those chosen before it."""
    stations = read_table(spark, root, "stations").select("station", "latitude", "longitude").dropDuplicates(["station"])
    picked = [(row["station"], order) for order, row in enumerate(choose_farthest(stations, total))]
    return spark.createDataFrame(picked, "station string, pick_order int")


# Reference SQL (DuckDB) of the jobs above, for tests.

GREAT_CIRCLE_PAIRS_SQL = """
SELECT a.station AS station_a, b.station AS station_b,
       acos(greatest(-1, least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(a.longitude) - radians(b.longitude))))) AS angle
FROM stations a JOIN stations b ON a.station < b.station
"""

_VECTORS = """
v AS (SELECT DISTINCT ON (id) id, CAST(vector AS DOUBLE[]) AS v FROM model_embeddings WHERE kind = 'station'),
n AS (SELECT id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM v)
"""

EMBEDDING_SIMILARITY_SQL = "WITH" + _VECTORS + """
SELECT a.id AS id_a, b.id AS id_b, list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.v[i])) AS dot,
       CASE WHEN a.norm > 0 AND b.norm > 0 THEN
            list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.v[i])) / (a.norm * b.norm) END AS cosine
FROM n a JOIN n b ON a.id < b.id
"""

SIMILARITY_VS_DISTANCE_SQL = "WITH" + _VECTORS + """,
j AS (SELECT n.*, s.latitude, s.longitude FROM n JOIN stations s ON s.station_id = n.id WHERE n.norm > 1e-6),
p AS (SELECT a.id AS id_a, b.id AS id_b,
             list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.v[i])) / (a.norm * b.norm) AS cosine,
             acos(greatest(-1, least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
                  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(a.longitude) - radians(b.longitude))))) AS angle
      FROM j a JOIN j b ON a.id < b.id)
SELECT * FROM p WHERE angle <> 0
"""
