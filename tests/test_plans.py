"""Physical-plan checks: pushdown and pruning reach the scan, no cartesian joins, partitioned windows."""
from __future__ import annotations

import os
import re

import pytest

from tests.conftest import data_root
from wxcast.plans import grids, pair_audit, reports, stations, training, verification


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def root():
    return os.path.join(data_root(), "sf0.01")


def test_filters_and_columns_reach_the_pair_scan(spark):
    p = plan(pair_audit.pairs_scan(spark, root()))
    assert "GreaterThanOrEqual(forecast_time,2020-12-01 00:00:00.0)" in p
    assert "GreaterThan(step_id,0)" in p
    scan = plan(verification.error_by_lead(spark, root()))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == ["forecast_time", "gdps_2t", "obs_2t", "step_id"]


def test_grid_scan_reads_only_the_needed_field(spark):
    p = plan(grids.build_pairs(spark, root()))
    assert "EqualTo(short_name,2t)" in p
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize(
    "job",
    [grids.build_pairs, grids.bilinear_at_stations, grids.spacetime_interp, grids.exact_time_join,
     grids.distance_weighted_interp, grids.nearest_grid_node, reports.match_rate, reports.resample_observations,
     stations.great_circle_pairs, stations.embedding_similarity],
)
def test_no_cartesian_products(spark, job):
    p = plan(job(spark, root()))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("job", [training.history_window, pair_audit.run_spacing, reports.nearest_obs_gap, grids.limit_per_run])
def test_fact_table_windows_are_partitioned(spark, job):
    p = plan(job(spark, root()))
    specs = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", p)
    assert specs, "no window in the plan"
    for spec in specs:
        parts = re.findall(r"\[([^\]]*)\]", spec)
        assert len(parts) >= 2 and parts[1].strip(), f"window without partition keys: {spec}"


def test_pair_rows_are_not_shuffled_once_interpolated(spark):
    tree = plan(grids.pair_table(spark, root())).split("\n\n")[0]
    above = tree[: tree.index("MapInArrow")]
    assert "Exchange" not in above and "Aggregate" not in above and "Join" not in above
