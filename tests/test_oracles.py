"""Each job against a direct DuckDB statement of the same result over the test tables."""
from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_root, normalized_rows
from wxcast.plans import (
    coefficients,
    correctors,
    experiments,
    forecast_changes,
    grids,
    pair_audit,
    reports,
    scorecards,
    station_reports,
    stations,
    streams,
    training,
    verification,
)

TABLES = [
    "stations", "metar_reports", "metar_fetches", "pairs", "grid_messages", "grid_files", "swob_docs",
    "notifications", "experiment_runs", "experiment_metrics", "mos_coefficients", "model_embeddings",
]

CASES = {
    "error_by_lead": (verification.error_by_lead, verification.ERROR_BY_LEAD_SQL),
    "error_by_dimension": (verification.error_by_dimension, verification.ERROR_BY_DIMENSION_SQL),
    "skill_score": (verification.skill_score, verification.SKILL_SCORE_SQL),
    "error_histogram": (verification.error_histogram, verification.ERROR_HISTOGRAM_SQL),
    "column_summary": (verification.column_summary, verification.COLUMN_SUMMARY_SQL),
    "worst_stations": (verification.worst_stations, verification.WORST_STATIONS_SQL),
    "observation_dedup": (reports.observation_dedup, reports.OBSERVATION_DEDUP_SQL),
    "daily_obs_counts": (reports.daily_obs_counts, reports.DAILY_OBS_COUNTS_SQL),
    "station_coverage": (reports.station_coverage, reports.STATION_COVERAGE_SQL),
    "nearest_obs_gap": (reports.nearest_obs_gap, reports.NEAREST_OBS_GAP_SQL),
    "gap_statistics": (reports.gap_statistics, reports.GAP_STATISTICS_SQL),
    "match_rate": (reports.match_rate, reports.MATCH_RATE_SQL),
    "range_check": (reports.range_check, reports.RANGE_CHECK_SQL),
    "value_frequency": (reports.value_frequency, reports.VALUE_FREQUENCY_SQL),
    "station_catalog_export": (reports.station_catalog_export, reports.STATION_CATALOG_EXPORT_SQL),
    "grid_file_catalog": (grids.grid_file_catalog, grids.GRID_FILE_CATALOG_SQL),
    "run_completeness": (grids.run_completeness, grids.RUN_COMPLETENESS_SQL),
    "missing_runs": (grids.missing_runs, grids.MISSING_RUNS_SQL),
    "duplicate_runs": (grids.duplicate_runs, grids.DUPLICATE_RUNS_SQL),
    "limit_per_run": (grids.limit_per_run, grids.LIMIT_PER_RUN_SQL),
    "level_thin": (grids.level_thin, grids.LEVEL_THIN_SQL),
    "field_mean": (grids.field_mean, grids.FIELD_MEAN_SQL),
    "build_pairs": (grids.build_pairs, grids.BUILD_PAIRS_SQL),
    "exact_time_join": (grids.exact_time_join, grids.EXACT_TIME_JOIN_SQL),
    "station_timespan": (pair_audit.station_timespan, pair_audit.STATION_TIMESPAN_SQL),
    "min_support_filter": (pair_audit.min_support_filter, pair_audit.MIN_SUPPORT_FILTER_SQL),
    "run_spacing": (pair_audit.run_spacing, pair_audit.RUN_SPACING_SQL),
    "time_keys": (pair_audit.time_keys, pair_audit.TIME_KEYS_SQL),
    "station_encode": (pair_audit.station_encode, pair_audit.STATION_ENCODE_SQL),
    "pending_work": (pair_audit.pending_work, pair_audit.PENDING_WORK_SQL),
    "station_hour_pivot": (pair_audit.station_hour_pivot, pair_audit.STATION_HOUR_PIVOT_SQL),
    "monthly_debias": (correctors.monthly_debias, correctors.MONTHLY_DEBIAS_SQL),
    "yearly_mos": (correctors.yearly_mos, correctors.YEARLY_MOS_SQL),
    "mos_train_test": (correctors.mos_train_test, correctors.MOS_TRAIN_TEST_SQL),
    "constant_baselines": (correctors.constant_baselines, correctors.CONSTANT_BASELINES_SQL),
    "station_baselines": (correctors.station_baselines, correctors.STATION_BASELINES_SQL),
    "persistence_debias": (correctors.persistence_debias, correctors.PERSISTENCE_DEBIAS_SQL),
    "last_year_baseline": (correctors.last_year_baseline, correctors.LAST_YEAR_BASELINE_SQL),
    "circular_smooth": (coefficients.circular_smooth, coefficients.CIRCULAR_SMOOTH_SQL),
    "coefficient_smooth_2d": (coefficients.coefficient_smooth_2d, coefficients.COEFFICIENT_SMOOTH_2D_SQL),
    "coefficient_variability": (coefficients.coefficient_variability, coefficients.COEFFICIENT_VARIABILITY_SQL),
    "rolling_mos_predict": (coefficients.rolling_mos_predict, coefficients.ROLLING_MOS_PREDICT_SQL),
    "fixed_size_batches": (training.fixed_size_batches, training.FIXED_SIZE_BATCHES_SQL),
    "history_window": (training.history_window, training.HISTORY_WINDOW_SQL),
    "calendar_folds": (training.calendar_folds, training.CALENDAR_FOLDS_SQL),
    "resample_observations": (reports.resample_observations, reports.RESAMPLE_OBSERVATIONS_SQL),
    "station_series": (reports.station_series, reports.STATION_SERIES_SQL),
    "null_profile": (reports.null_profile, reports.NULL_PROFILE_SQL),
    "station_quality_select": (reports.station_quality_select, reports.STATION_QUALITY_SELECT_SQL),
    "bilinear_at_stations": (grids.bilinear_at_stations, grids.BILINEAR_AT_STATIONS_SQL),
    "grid_scan": (grids.grid_scan, grids.GRID_SCAN_SQL),
    "grid_decimate": (grids.grid_decimate, grids.GRID_DECIMATE_SQL),
    "field_difference": (grids.field_difference, grids.FIELD_DIFFERENCE_SQL),
    "nearest_grid_node": (grids.nearest_grid_node, grids.NEAREST_GRID_NODE_SQL),
    "spacetime_interp": (grids.spacetime_interp, grids.SPACETIME_INTERP_SQL),
    "error_correlation": (verification.error_correlation, verification.ERROR_CORRELATION_SQL),
    "error_by_quantile": (verification.error_by_quantile, verification.ERROR_BY_QUANTILE_SQL),
    "error_spatial_trend": (verification.error_spatial_trend, verification.ERROR_SPATIAL_TREND_SQL),
    "wind_direction_error": (verification.wind_direction_error, verification.WIND_DIRECTION_ERROR_SQL),
    "diurnal_station_flag": (verification.diurnal_station_flag, verification.DIURNAL_STATION_FLAG_SQL),
    "standardize": (pair_audit.standardize, pair_audit.STANDARDIZE_SQL),
    "reporting_profile": (pair_audit.reporting_profile, pair_audit.REPORTING_PROFILE_SQL),
    "split_station_gap": (pair_audit.split_station_gap, pair_audit.SPLIT_STATION_GAP_SQL),
    "pairs_scan": (pair_audit.pairs_scan, pair_audit.PAIRS_SCAN_SQL),
    "history_densify": (training.history_densify, training.HISTORY_DENSIFY_SQL),
    "fraction_split": (training.fraction_split, training.FRACTION_SPLIT_SQL),
    "training_length_folds": (training.training_length_folds, training.TRAINING_LENGTH_FOLDS_SQL),
    "training_export": (training.training_export, training.TRAINING_EXPORT_SQL),
    "step_examples": (training.step_examples, training.STEP_EXAMPLES_SQL),
    "adapt_new_stations": (correctors.adapt_new_stations, correctors.ADAPT_NEW_STATIONS_SQL),
    "adaptation_curve": (correctors.adaptation_curve, correctors.ADAPTATION_CURVE_SQL),
    "backtest_scores": (correctors.backtest_scores, correctors.BACKTEST_SCORES_SQL),
    "gaussian_mos": (correctors.gaussian_mos, correctors.GAUSSIAN_MOS_SQL),
    "great_circle_pairs": (stations.great_circle_pairs, stations.GREAT_CIRCLE_PAIRS_SQL),
    "embedding_similarity": (stations.embedding_similarity, stations.EMBEDDING_SIMILARITY_SQL),
    "similarity_vs_distance": (stations.similarity_vs_distance, stations.SIMILARITY_VS_DISTANCE_SQL),
    "experiment_summary": (experiments.experiment_summary, experiments.EXPERIMENT_SUMMARY_SQL),
    "experiment_compare": (experiments.experiment_compare, experiments.EXPERIMENT_COMPARE_SQL),
    "experiment_duration": (experiments.experiment_duration, experiments.EXPERIMENT_DURATION_SQL),
    "distance_weighted_interp": (grids.distance_weighted_interp, grids.DISTANCE_WEIGHTED_INTERP_SQL),
    "expanding_folds": (training.expanding_folds, training.EXPANDING_FOLDS_SQL),
    "metar_fetch_plan": (reports.metar_fetch_plan, reports.METAR_FETCH_PLAN_SQL),
    "verification_scorecard": (scorecards.verification_scorecard, scorecards.VERIFICATION_SCORECARD_SQL),
    "corrector_comparison": (scorecards.corrector_comparison, scorecards.CORRECTOR_COMPARISON_SQL),
    "evaluation_set_scores": (scorecards.evaluation_set_scores, scorecards.EVALUATION_SET_SCORES_SQL),
    "training_length_scores": (scorecards.training_length_scores, scorecards.TRAINING_LENGTH_SCORES_SQL),
    "model_features": (training.model_features, training.MODEL_FEATURES_SQL),
    "synoptic_observations": (reports.synoptic_observations, reports.SYNOPTIC_OBSERVATIONS_SQL),
    "node_climatology": (grids.node_climatology, grids.NODE_CLIMATOLOGY_SQL),
    "station_forecast": (coefficients.station_forecast, coefficients.STATION_FORECAST_SQL),
    "run_arrival": (streams.run_arrival, streams.RUN_ARRIVAL_SQL),
    "observation_records": (station_reports.observation_records, station_reports.OBSERVATION_RECORDS_SQL),
    "neighbour_check": (station_reports.neighbour_check, station_reports.NEIGHBOUR_CHECK_SQL),
    "crawl_gaps": (station_reports.crawl_gaps, station_reports.CRAWL_GAPS_SQL),
    "run_blend_scores": (forecast_changes.run_blend_scores, forecast_changes.RUN_BLEND_SCORES_SQL, 7),
    "issued_forecast_scores": (forecast_changes.issued_forecast_scores, forecast_changes.ISSUED_FORECAST_SCORES_SQL),
    "long_scores": (scorecards.long_scores, scorecards.LONG_SCORES_SQL),
    "model_change_recovery": (forecast_changes.model_change_recovery, forecast_changes.MODEL_CHANGE_RECOVERY_SQL),
    "cold_start_correction": (forecast_changes.cold_start_correction, forecast_changes.COLD_START_CORRECTION_SQL),
    "flatten_params": (experiments.flatten_params, experiments.FLATTEN_PARAMS_SQL),
    "run_labels": (grids.run_labels, grids.RUN_LABELS_SQL),
    "pair_errors": (verification.pair_errors, verification.PAIR_ERRORS_SQL),
    "attention_examples": (training.attention_examples, training.ATTENTION_EXAMPLES_SQL),
    "error_by_dimensions": (verification.error_by_dimensions, verification.ERROR_BY_DIMENSIONS_SQL),
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    job, sql, *digits = CASES[name]
    got = normalized_rows(job(spark, root).collect(), *(digits or [6]))
    want = normalized_rows(duck(root).execute(sql).fetchall(), *(digits or [6]))
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want
