"""Check the two log queries with no SQL equivalent against brute-force reference implementations."""

import math
from collections import defaultdict
from itertools import count

import pytest

from shadowsift.queries import logs
from shadowsift.sources.plant_tables import read_table
from tests.support import assert_rows_equal, get_test_data_dir


@pytest.fixture(params=["plant", "odd", "empty"])
def folder(request):
    return (
        get_test_data_dir("sf0.01")
        if request.param == "plant"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def load_clean_log_rows(spark, folder):
    rows = set(read_table(spark, folder, "trial_scores").collect())
    return [
        row
        for row in rows
        if row.importance is not None and math.isfinite(row.importance)
    ]


def replay_run(rows):
    active_cols = {
        row.col_no for row in rows if row.round_no == 1 and not row.is_shadow
    }
    for round_no in count(1):
        trials = {row.trial_no for row in rows if row.round_no == round_no}
        hits = dict.fromkeys(active_cols, 0)
        for trial_no in trials:
            trial_rows = [
                row
                for row in rows
                if (row.round_no, row.trial_no) == (round_no, trial_no)
                and row.col_no in hits
            ]
            max_shadow = max(
                (row.importance for row in trial_rows if row.is_shadow),
                default=math.inf,
            )
            for row in trial_rows:
                hits[row.col_no] += row.importance > max_shadow
        dropped_cols = {
            col_no
            for col_no in active_cols
            if 10 * hits[col_no] <= 9 * (len(trials) - 1)
        }
        active_cols -= dropped_cols
        yield from (
            (col_no, "dropped", round_no, hits[col_no]) for col_no in dropped_cols
        )
        converged = not any(hits[col_no] for col_no in dropped_cols)
        if converged or all(row.round_no != round_no + 1 for row in rows):
            yield from (
                (col_no, "selected" if converged else "open", round_no, hits[col_no])
                for col_no in active_cols
            )
            return


def test_replay_selection_matches_reference(spark, folder):
    rows_by_run = defaultdict(list)
    for row in load_clean_log_rows(spark, folder):
        rows_by_run[row.run_id].append(row)
    expected = [
        (run_id, *decision)
        for run_id, rows in rows_by_run.items()
        for decision in replay_run(rows)
    ]
    assert_rows_equal(logs.replay_selection(spark, folder), expected)


def test_quartile_rank_error_is_within_one_percent(spark, folder):
    dataset_by_run = {
        run.run_id: run.dataset
        for run in read_table(spark, folder, "selection_runs").collect()
    }
    groups = defaultdict(list)
    for row in load_clean_log_rows(spark, folder):
        if row.run_id in dataset_by_run:
            groups[
                dataset_by_run[row.run_id], row.round_no, row.col_no, row.is_shadow
            ].append(row.importance)

    result_df = logs.importance_quantiles(spark, folder)
    exact_stats = [
        (*key, len(values), min(values), max(values)) for key, values in groups.items()
    ]
    assert_rows_equal(result_df.drop("q25", "q50", "q75"), exact_stats)
    for row in result_df.collect():
        values = groups[row[:4]]
        for probability, quartile in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert quartile in values
            assert (
                sum(value <= quartile for value in values)
                >= (probability - 0.01) * row.n
            )
            assert (
                sum(value < quartile for value in values)
                <= (probability + 0.01) * row.n
            )
