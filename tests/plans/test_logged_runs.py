import pytest

from shadowsift import current_result
from shadowsift.plans.replay import replay_selection
from shadowsift.plans.reports import count_report_rows, write_selection_report
from shadowsift.plans.tallies import HitCountTable, BucketedLog
from shadowsift.sources.folders import Folder
from shadowsift.sources.journal import Journal
from shadowsift.sources.keyed_table import KeyedTable
from shadowsift.sources.local import create_local_df
from tests.builders import make_importance_log, make_round_log_rows
from tests.support import assert_rows_equal

FIRST_BATCH_ROWS = [
    (1, 1, 1, 1, False, 0.5),
    (1, 1, 1, 1, True, 0.1),
    (2, 1, 1, 1, False, 0.5),
    (2, 1, 1, 1, True, 0.1),
]
LATE_SHADOW_ROWS = [(1, 1, 1, 2, True, 0.6), (1, 1, 1, 1, False, 0.5)]


def test_merge_retracts_hit_on_late_shadow_and_is_idempotent(spark, output):
    for batch_no, rows in [
        (5, FIRST_BATCH_ROWS),
        (3, LATE_SHADOW_ROWS),
        (5, FIRST_BATCH_ROWS),
        (9, []),
    ]:
        HitCountTable(spark, output).merge(make_importance_log(spark, rows), batch_no)
    assert_rows_equal(
        HitCountTable(spark, output).read(), [(1, 1, 1, 0, 1, 5), (2, 1, 1, 1, 1, 5)]
    )


def test_interrupted_merge_preserves_previous_hit_counts(spark, monkeypatch):
    hit_count_table = HitCountTable(spark)
    original_upsert = KeyedTable.upsert
    hit_count_table.merge(make_importance_log(spark, FIRST_BATCH_ROWS), 1)

    def crash_after_writing(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", crash_after_writing)
        hit_count_table.merge(make_importance_log(spark, LATE_SHADOW_ROWS), 2)
    assert_rows_equal(hit_count_table.read(), [(1, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1)])
    hit_count_table.merge(make_importance_log(spark, LATE_SHADOW_ROWS), 2)
    assert_rows_equal(hit_count_table.read(), [(1, 1, 1, 0, 1, 2), (2, 1, 1, 1, 1, 1)])


def test_bucketed_log_bounds_files_read_per_batch_without_losing_rows(spark, output):
    journal = Journal(Folder(spark, output))
    bucketed_log, all_rows, file_counts = (
        BucketedLog(journal, runs_per_bucket=8, max_parts=3),
        [],
        [],
    )
    for batch_no in range(36):
        rows = [
            (run_id, 1, batch_no, 1, False, 0.5) for run_id in (batch_no, batch_no + 1)
        ]
        rows += [(0, 1, 0, 1, True, 0.9)] * (batch_no == 35)
        all_rows += rows
        with journal.append(f"batch-{batch_no}") as entry:
            affected_runs_log = bucketed_log.add(
                make_importance_log(spark, rows), batch_no, entry
            ).drop("batch_no")
        assert_rows_equal(
            affected_runs_log,
            [row for row in all_rows if row[0] in {new_row[0] for new_row in rows}],
        )
        file_counts.append(len(affected_runs_log.inputFiles()))
    assert max(file_counts) <= 2 * (bucketed_log.max_parts + 1)


def test_replay_excludes_shadows_of_dropped_columns(spark):
    first_round = make_round_log_rows({1: 2, 2: 1}, n_trials=2)
    second_round = [
        (1, 2, 1, 1, False, 0.3),
        (1, 2, 1, 1, True, 0.1),
        (1, 2, 1, 2, True, 0.6),
    ]
    incomplete_run = make_round_log_rows({1: 2, 2: 1}, n_trials=2, run_id=2)
    assert_rows_equal(
        replay_selection(
            make_importance_log(spark, first_round + second_round + incomplete_run),
            ratio=1,
        ),
        [
            (1, 1, "selected", 2, 1),
            (1, 2, "dropped", 1, 1),
            (2, 1, "open", 1, 2),
            (2, 2, "dropped", 1, 1),
        ],
    )


def test_report_replaces_previous_report_in_any_format(spark, output):
    runs = create_local_df(
        spark, [(1, "vote"), (2, "vote")], "run_id bigint, rule_name string"
    )
    for hits, file_format in enumerate(["csv", "json", "orc"], start=9):
        log = make_importance_log(
            spark,
            make_round_log_rows({1: hits, 2: 0})
            + make_round_log_rows({1: 13}, run_id=3),
        )
        report = write_selection_report(log, runs, output, file_format)
        assert_rows_equal(
            count_report_rows(report, runs),
            [(1, 1, 52, hits, 2, int(hits >= 10)), (2, 0, 0, 0, 0, 0)],
        )
        stored_hits = current_result(spark, output).read("hits")
        assert stored_hits.count() == hits
        assert all(file.endswith(file_format) for file in stored_hits.inputFiles())
