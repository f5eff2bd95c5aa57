"""Compare every query that has a SQL equivalent with DuckDB on plant, edge-case and empty tables."""

import pytest

from shadowsift.queries import (
    common_sql,
    logs,
    logs_sql,
    matrices,
    matrices_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, get_test_data_dir

REFERENCE_SQL = {
    matrices.read_header_names: common_sql.HEADER_NAMES,
    matrices.quarantine_matrix_lines: matrices_sql.QUARANTINED_LINES,
    matrices.validate_observations: matrices_sql.OBSERVATION_PROFILE,
    matrices.export_selected_matrix: matrices_sql.EXPORTED_MATRIX,
    matrices.index_rows: matrices_sql.LINE_NUMBERS,
    matrices.observations_to_cells: matrices_sql.UNPIVOTED_OBSERVATIONS,
    matrices.cells_to_rows: matrices_sql.PIVOTED_CELLS,
    matrices.transpose_matrix: matrices_sql.TRANSPOSED_SPECTRA,
    matrices.column_catalog: matrices_sql.SPECTRA_CATALOG,
    matrices.assemble_features: matrices_sql.FEATURE_ARRAYS,
    statistics.column_moments: statistics_sql.MOMENTS,
    statistics.column_moments_by_unit: statistics_sql.MOMENTS_BY_UNIT,
    statistics.zscore_columns: statistics_sql.STANDARDISED_PREDICTORS,
    statistics.zscore_within_unit: statistics_sql.CELL_ZSCORES_BY_UNIT,
    statistics.extreme_zscore_by_unit: statistics_sql.EXTREME_ZSCORES_BY_UNIT,
    statistics.flag_by_p_value: statistics_sql.FLAGGED_CELLS,
    logs.max_shadow: logs_sql.MAX_SHADOWS,
    logs.rank_importances: logs_sql.IMPORTANCE_RANKS,
    logs.shadow_hits: logs_sql.HITS,
    logs.hit_counts: logs_sql.HIT_COUNTS,
    logs.hit_indicators: logs_sql.HIT_INDICATORS,
    logs.importance_summary: logs_sql.IMPORTANCE_SUMMARY,
    logs.decide_by_vote: logs_sql.VOTE_DECISIONS,
    logs.decide_by_extreme_zscore: logs_sql.EXTREME_DECISIONS,
    logs.decide_by_proportion: logs_sql.PROPORTION_DECISIONS,
    logs.decide_by_binomial: logs_sql.BINOMIAL_DECISIONS,
    logs.rule_agreement: logs_sql.RULE_AGREEMENT,
    logs.vote_ratio_sweep: logs_sql.VOTES_BY_RATIO,
    logs.round_summary: logs_sql.ROUND_SUMMARIES,
    logs.selected_feature_names: logs_sql.SELECTED_NAMES,
    logs.selection_frequency: logs_sql.SELECTION_FREQUENCIES,
    logs.keep_surviving_cells: logs_sql.SELECTED_FEATURE_CELLS,
    logs.holdout_rmse: logs_sql.TRIAL_ERRORS,
    logs.rmse_by_round: logs_sql.ROUND_ERRORS,
    logs.audit_trial_log: logs_sql.TRIAL_AUDIT,
    logs.audit_active_sets: logs_sql.ACTIVE_SET_AUDIT,
    logs.plan_run_restarts: logs_sql.RESTART_POINTS,
    logs.write_selection_report: logs_sql.REPORT_COUNTS,
    streams.stream_ingest_lines: streams_sql.LINE_COUNTS,
    streams.stream_cells_to_rows: streams_sql.COMPLETE_ROWS,
    streams.stream_column_moments: streams_sql.DAILY_MOMENTS,
    streams.stream_zscore_alerts: streams_sql.ALERTS,
    streams.stream_vote_decisions: streams_sql.DUE_VOTE_DECISIONS,
}

pytestmark = pytest.mark.parametrize("query", REFERENCE_SQL)


def test_matches_sql_on_plant_tables(spark, query):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_matches_sql_on_edge_case_tables(spark, odd_folder, query):
    result = query(spark, odd_folder)
    assert_matches_sql(result, REFERENCE_SQL[query], odd_folder)
    assert not result.isEmpty()


def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(query(spark, empty_folder), REFERENCE_SQL[query], empty_folder)
