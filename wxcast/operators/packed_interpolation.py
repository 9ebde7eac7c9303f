"""All forecast fields at many stations, a packed group of stations at a time.

The messages of one run and step travel together, cut down to the grid nodes that stations use,
and meet groups of stations.  Each group is interpolated at once, so there is never a row for each
station and message, and the finished rows are not shuffled.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wxcast.functions.timekeys import valid_time_from_step_id
from wxcast.operators.interpolation import bilinear_stencils, grid_geometries, grid_rank, station_points

#: Stations of a group, about.
STATIONS_TOGETHER = 1000


def run_steps(messages: DataFrame, points: DataFrame) -> DataFrame:
    """One row per run and step with its labelled messages, of each only the nodes around ``points``.

    Messages stand in the order in which they replace each other: the last one that holds a station
    and a field serves (grid of least origin, then highest number, then path).
    """
    nx = F.col("geometry.nx")
    corners = F.array("k00", F.col("k00") + 1, F.col("k00") + nx, F.col("k00") + nx + 1)
    stencils = bilinear_stencils(points, grid_geometries(messages), inside_only=False)
    used = stencils.select("geometry", F.explode_outer(F.when(F.col("inside"), corners)).alias("k"))
    used = used.groupBy("geometry").agg(F.sort_array(F.collect_set("k")).alias("nodes"))
    message = F.struct(
        grid_rank().alias("grid"), "message_no", "path", "field", "geometry", "nodes",
        F.transform("nodes", lambda k: F.element_at("values", k)).alias("values"),
    )
    return (
        messages.join(F.broadcast(used), "geometry")
        .groupBy("forecast_time", "step_id")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .withColumn("valid", valid_time_from_step_id(F.col("forecast_time"), F.col("step_id")))
    )


def _corners(geometry: dict, nodes: np.ndarray, lat: np.ndarray, lon: np.ndarray):
    """The stations inside a grid, where their four nodes stand in ``nodes``, and their weights."""
    ny, nx = geometry["ny"], geometry["nx"]
    fy, fx = (lat - geometry["lat0"]) / geometry["dlat"], (lon - geometry["lon0"]) / geometry["dlon"]
    inside = np.flatnonzero((fy >= 0) & (fy <= ny - 1) & (fx >= 0) & (fx <= nx - 1))
    fy, fx = fy[inside], fx[inside]
    y0 = np.maximum(np.minimum(np.floor(fy), ny - 2), 0).astype(np.int64)
    x0 = np.maximum(np.minimum(np.floor(fx), nx - 2), 0).astype(np.int64)
    k00 = y0 * nx + x0 + 1
    return inside, [np.searchsorted(nodes, k00 + k) for k in (0, 1, nx, nx + 1)], fy - y0, fx - x0


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def interpolated(messages: pa.StructArray, lat: np.ndarray, lon: np.ndarray, fields: list[str]) -> np.ndarray:
    """A row of values per field, NaN where there is none."""
    part = dict(zip((f.name for f in messages.type), messages.flatten()))
    found = np.full((len(fields), len(lat)), np.nan)
    geometry, corners = None, None
    for i, field in enumerate(part["field"].to_pylist()):
        if (here := part["geometry"][i].as_py()) != geometry:
            geometry, corners = here, _corners(here, _numbers(part["nodes"][i].values), lat, lon)
        inside, (a, b, c, d), wy, wx = corners
        v = _numbers(part["values"][i].values).astype(np.float64)
        found[fields.index(field), inside] = (1 - wy) * ((1 - wx) * v[a] + wx * v[b]) + wy * ((1 - wx) * v[c] + wx * v[d])
    return found


def fields_at_reports(messages: DataFrame, stations: DataFrame, reports: DataFrame, fields: list[str]) -> DataFrame:
    """Every field of each run and step at the stations that have a row for its valid time in ``reports``.

    ``messages`` are labelled; ``reports`` holds at most one row per ``station`` and ``valid``, whose other
    columns are kept.  Stations outside every grid have NULL values.
    """
    points = station_points(stations).dropDuplicates(["station"])
    groups = max(1, math.ceil(points.count() / STATIONS_TOGETHER))
    kept = [c for c in reports.columns if c != "valid"]
    packed = (
        reports.join(points, "station")
        .groupBy("valid", F.pmod(F.xxhash64("station"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct(*kept, "lat", "lon")).alias("places"))
    )
    steps = run_steps(messages, points)
    schema = StructType(
        [steps.schema["forecast_time"], steps.schema["step_id"], *[reports.schema[c] for c in kept]]
        + [StructField(f, DoubleType()) for f in fields]
    )

    def at_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run, step, message, place = (batch.column(c) for c in ("forecast_time", "step_id", "messages", "places"))
            for i in range(len(batch)):
                *columns, lat, lon = place[i].values.flatten()
                values = interpolated(message[i].values, _numbers(lat), _numbers(lon), fields)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(run[i], len(lat)), pa.repeat(step[i], len(lat)), *columns]
                    + [pa.array(v, mask=np.isnan(v)) for v in values],
                    names=schema.names,
                )

    return steps.join(packed, "valid").select("forecast_time", "step_id", "messages", "places").mapInArrow(at_places, schema)
