"""Check physical plans for performance problems that run times on small tables would not reveal."""

import re

import pytest

from shadowsift.queries import logs, logs_sql, matrices, statistics, statistics_sql
from shadowsift.session import session_settings
from tests.support import assert_matches_sql, get_executed_plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (matrices.cells_to_rows, 1),
        (statistics.column_moments_by_unit, 1),
        (statistics.zscore_columns, 1),
        (statistics.zscore_within_unit, 1),
        (statistics.flag_by_p_value, 1),
        (logs.audit_trial_log, 1),
        (logs.rmse_by_round, 1),
    ],
)
def test_plan_reuses_shuffles_and_avoids_windows(spark, plant_folder, query, scans):
    plan = get_executed_plan(query(spark, plant_folder))
    assert not re.search("Window|Cartesian|NestedLoop|Python|InArrow", plan)
    assert plan.count("FileScan") == scans


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (logs.decide_by_vote, 4),
        (logs.decide_by_proportion, 4),
        (logs.vote_ratio_sweep, 4),
        (logs.round_summary, 6),
        (logs.audit_active_sets, 6),
        (logs.selection_frequency, 7),
    ],
)
def test_log_is_scanned_once_and_deduplicated_before_windows(
    spark, plant_folder, query, shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(query(spark, plant_folder))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*importance", plan)) == 1
    assert plan.count("Exchange") <= shuffles
    dedup_keys = re.search(
        r"HashAggregate\(keys=\[([^\]]*)", plan.rpartition("Window")[2]
    )[1]
    assert set(dedup_keys.split(", ")) == {
        "run_id",
        "round_no",
        "trial_no",
        "col_no",
        "is_shadow",
    }


def test_scan_prunes_columns_and_pushes_down_filters(spark, plant_folder):
    plan = get_executed_plan(logs.max_shadow(spark, plant_folder))
    assert "logged_at" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*is_shadow", plan)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (statistics.zscore_within_unit, statistics_sql.CELL_ZSCORES_BY_UNIT),
        (logs.keep_surviving_cells, logs_sql.SELECTED_FEATURE_CELLS),
        (logs.round_summary, logs_sql.ROUND_SUMMARIES),
        (logs.plan_run_restarts, logs_sql.RESTART_POINTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_auto_broadcast_disabled(spark, odd_folder, query, sql):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(query(spark, odd_folder), sql, odd_folder)
