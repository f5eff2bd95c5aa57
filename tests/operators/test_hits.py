from shadowsift.operators.hits import (
    count_hits,
    expand_hit_indicators,
    max_shadow,
    rank_importances,
    find_shadow_hits,
)
from tests.builders import make_importance_log, make_round_log_rows
from tests.support import NAN, assert_rows_equal, get_executed_plan

LOG_ROWS = [
    (1, 1, 1, 1, False, 0.5),
    (1, 1, 1, 1, False, 0.5),
    (1, 1, 1, 2, False, 0.2),
    (1, 1, 1, 2, True, 0.2),
    (1, 1, 1, 100, True, 0.2),
    (1, 1, 2, 1, False, 0.9),
    (1, 1, 2, 1, True, NAN),
]


def test_max_shadow_breaks_ties_by_lowest_column_number(spark):
    assert_rows_equal(
        max_shadow(make_importance_log(spark, LOG_ROWS)), [(1, 1, 1, 0.2, 2, 2)]
    )


def test_ties_and_trials_without_shadows_count_as_misses(spark):
    log = make_importance_log(spark, LOG_ROWS)
    assert_rows_equal(find_shadow_hits(log), [(1, 1, 1, 1, 0.5, 0.2)])
    assert_rows_equal(count_hits(log), [(1, 1, 1, 1, 2), (1, 1, 2, 0, 2)])


def test_hit_indicators_order_misses_first(spark):
    indicators = expand_hit_indicators(
        count_hits(make_importance_log(spark, make_round_log_rows({7: 1}, n_trials=5)))
    )
    assert_rows_equal(
        indicators.select("slot", "hit", "z"),
        [*((slot, 0, -0.5) for slot in range(1, 5)), (5, 1, 2.0)],
    )


def test_wide_trials_get_same_ranks_without_window_function(spark):
    log = make_importance_log(
        spark, LOG_ROWS + make_round_log_rows({1: 2, 2: 0, 3: 1}, n_trials=3, run_id=2)
    )
    ranked = rank_importances(log, max_window_columns=10)
    assert_rows_equal(ranked, rank_importances(log))
    assert "Window" not in get_executed_plan(ranked)
