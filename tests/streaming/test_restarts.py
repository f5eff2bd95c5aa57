"""Check that each streaming job matches its batch result despite out-of-order rows, duplicates and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shadowsift import fit_forest, predict
from shadowsift.operators.validation import validate_rows
from shadowsift.queries import streams_sql
from shadowsift.session import session_settings
from shadowsift.sources.folders import Folder
from shadowsift.sources.local import create_local_df
from shadowsift.sources.plant_tables import (
    CELL_COLUMNS,
    MEASURES,
    PREDICTORS,
    SCHEMAS,
    TIMED_LINE_FIELDS,
    read_distinct_observations,
    read_table,
)
from shadowsift.streaming.ingest import LineIngestion, RowAssembly
from shadowsift.streaming.monitoring import (
    DailyMoments,
    ObservationScoring,
    ZScoreAlerts,
)
from shadowsift.streaming.votes import VoteDecisions
from tests.builders import TINY_FOREST
from tests.odd_tables import make_edge_case_tables
from tests.support import NAN, assert_matches_sql, assert_rows_equal

EARLY_ROWS_FILTER = "ts < TIMESTAMP_NTZ '2025-02-01'"


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source directory as one Parquet file and returns a stream over it."""
    source_dir = str(tmp_path / "inbox")

    def append_rows(rows, schema):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(source_dir)
        )

    return append_rows


@pytest.fixture
def run_with_crashes(deliver, monkeypatch):
    """Stream an edge-case table in four micro-batches, crashing just before one commit and just after another."""
    original_write_text = Folder.write_text
    crash_points = {"batch-1": "before", "batch-2": "after"}

    def flaky_write_text(self, name, text):
        crash_point = (
            crash_points.pop(name.split(".")[1], None)
            if Path(self.path).name == "_committed"
            else None
        )
        if crash_point != "before":
            original_write_text(self, name, text)
        if crash_point:
            raise InterruptedError

    def run(create_job, table_name, condition="true"):
        monkeypatch.setattr(Folder, "write_text", flaky_write_text)
        empty_df = create_job().result()
        for batch_no in range(4):
            stream_df = deliver(
                make_edge_case_tables()[table_name][batch_no::4], SCHEMAS[table_name]
            ).where(condition)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                create_job().catch_up(stream_df)
        job = create_job()
        assert job.catch_up(stream_df).dtypes == empty_df.dtypes
        assert len(job.journal.entries()) == 4
        return job

    return run


def test_line_ingestion(spark, odd_folder, output, run_with_crashes):
    job = run_with_crashes(
        lambda: LineIngestion(spark, TIMED_LINE_FIELDS, skip=1, output=output),
        "timed_lines",
    )
    assert_matches_sql(job.result(), streams_sql.LINE_COUNTS, odd_folder)
    totals_df = job.result().groupBy().sum("n_loaded", "n_rejected")
    assert_rows_equal(totals_df, [(job.matrix().count(), job.quarantine().count())])
    assert job.matrix().columns == ["file_name", "line_no", *CELL_COLUMNS]


def test_row_assembly(spark, odd_folder, output, run_with_crashes):
    job = run_with_crashes(lambda: RowAssembly(spark, CELL_COLUMNS, output), "cells")
    assert_matches_sql(job.result(), streams_sql.COMPLETE_ROWS, odd_folder)


def test_invalid_update_deletes_row_and_only_newer_update_restores_it(spark, deliver):
    job = RowAssembly(spark, ["x"])
    schema = "row_id bigint, col_no int, reading double, received_at int"
    steps = [
        (1.0, 1, [(7, 1.0, 1)]),
        (NAN, 3, []),
        (2.0, 2, []),
        (4.0, 4, [(7, 4.0, 4)]),
    ]
    for reading, received_at, expected in steps:
        assert_rows_equal(
            job.catch_up(deliver([(7, 1, reading, received_at)], schema)), expected
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_result_is_readable_while_stream_is_running(spark, deliver):
    job = DailyMoments(spark, ["x"])
    schema = "obs_id bigint, ts string, x double"
    query = job.start(
        deliver([(1, "2025-01-01", 1.0)], schema),
        state_partitions=1,
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result().select("n", "mean"), [(1, 1.0)])
        deliver([(1, "2025-01-01", 1.0), (2, "2025-01-01", 3.0)], schema)
        query.processAllAvailable()
        assert_rows_equal(job.result().select("n", "mean"), [(2, 2.0)])
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_daily_moments(spark, odd_folder, output, run_with_crashes):
    job = run_with_crashes(
        lambda: DailyMoments(spark, MEASURES, output), "observations"
    )
    assert_matches_sql(
        job.result().drop("variance", "lowest", "highest"),
        streams_sql.DAILY_MOMENTS,
        odd_folder,
    )


def test_alerts(spark, odd_folder, output, run_with_crashes):
    def create_job():
        return ZScoreAlerts(spark, PREDICTORS, output=output)

    observations_df = read_table(spark, odd_folder, "observations")
    create_job().fix_baseline(observations_df.where(EARLY_ROWS_FILTER))
    create_job().fix_baseline(observations_df)
    job = run_with_crashes(create_job, "observations", ~F.expr(EARLY_ROWS_FILTER))
    assert_matches_sql(job.result(), streams_sql.ALERTS, odd_folder)


def test_vote_decisions(spark, odd_folder, output, run_with_crashes):
    runs_df = read_table(spark, odd_folder, "selection_runs")
    job = run_with_crashes(
        lambda: VoteDecisions(runs_df, output=output), "trial_scores"
    )
    assert_matches_sql(job.result(), streams_sql.DUE_VOTE_DECISIONS, odd_folder)


def test_scoring(spark, odd_folder, output, run_with_crashes):
    def create_job():
        return ObservationScoring(spark, PREDICTORS, output)

    observations_df = read_distinct_observations(spark, odd_folder)
    assert create_job().fix_forest(observations_df, TINY_FOREST)
    assert create_job().fix_forest(observations_df, TINY_FOREST, seed=1)
    job = run_with_crashes(create_job, "observations")
    forest = fit_forest(
        observations_df, "obs_id", "label", PREDICTORS, size=TINY_FOREST
    )
    valid_df, quarantined_df = validate_rows(
        observations_df.select("obs_id", *MEASURES), PREDICTORS
    )
    assert_rows_equal(
        job.result(), predict(forest, valid_df).select("obs_id", "label", "prediction")
    )
    assert_rows_equal(job.quarantine(), quarantined_df)
