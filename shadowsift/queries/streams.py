"""Queries that run each streaming job over all data currently available in its source table.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.models.forest import QUICK_FOREST
from shadowsift.sources.plant_tables import (
    CELL_COLUMNS,
    MEASURES,
    PREDICTORS,
    TIMED_LINE_FIELDS,
    read_table,
    stream_table,
    table_bytes,
)
from shadowsift.streaming.ingest import LineIngestion, RowAssembly
from shadowsift.streaming.job import StreamJob
from shadowsift.streaming.monitoring import (
    DailyMoments,
    ObservationScoring,
    ZScoreAlerts,
)
from shadowsift.streaming.votes import VoteDecisions

ALERTS_START = "2025-02-01"
SCORING_START = "2025-03-01"

# Each task holds its partition of a micro-batch in hash tables, which take about 30 times the input file size.
_BYTES_PER_STATE_PARTITION = 16 << 20


def stream_ingest_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest timestamped lines into a typed table, quarantine invalid ones, and return counts per file."""
    return _run_stream_job(
        LineIngestion(spark, TIMED_LINE_FIELDS, skip=1, output=output),
        sf_dir,
        "timed_lines",
    )


def stream_cells_to_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all cells and their corrections, and return the complete training rows with only finite values."""
    return _run_stream_job(RowAssembly(spark, CELL_COLUMNS, output), sf_dir, "cells")


def stream_column_moments(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each column's daily mean and standard deviation, handling late and duplicate observations."""
    moments_df = _run_stream_job(
        DailyMoments(spark, MEASURES, output), sf_dir, "observations"
    )
    return moments_df.select("obs_date", "feature", "n", "mean", "stddev")


def stream_zscore_alerts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return readings from `ALERTS_START` onward that are outliers against their unit's historical baseline."""
    job = ZScoreAlerts(spark, PREDICTORS, output=output)
    job.fix_baseline(
        read_table(spark, sf_dir, "observations").where(_is_before(ALERTS_START))
    )
    return _run_stream_job(job, sf_dir, "observations", ~_is_before(ALERTS_START))


def stream_vote_decisions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the decisions of every vote round that has logged all its planned trials."""
    return _run_stream_job(
        VoteDecisions(read_table(spark, sf_dir, "selection_runs"), output=output),
        sf_dir,
        "trial_scores",
    )


def stream_score_observations(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score observations from `SCORING_START` onward with a random forest trained on the earlier ones."""
    history_df = read_table(spark, sf_dir, "observations").where(
        _is_before(SCORING_START)
    )
    job = ObservationScoring(spark, PREDICTORS, output)
    if not job.fix_forest(history_df, QUICK_FOREST):
        return job.result()
    return _run_stream_job(job, sf_dir, "observations", ~_is_before(SCORING_START))


def _run_stream_job(
    job: StreamJob, sf_dir: str, table: str, condition: Column | str = "true"
) -> DataFrame:
    """Run `job` over `table` with one state partition per core, or more for large tables."""
    spark = job.folder.spark
    partitions_by_size = table_bytes(spark, sf_dir, table) // _BYTES_PER_STATE_PARTITION
    stream_df = stream_table(spark, sf_dir, table).where(condition)
    return job.catch_up(
        stream_df, max(spark.sparkContext.defaultParallelism, partitions_by_size)
    )


def _is_before(date: str) -> Column:
    return F.col("ts") < F.lit(date).cast("timestamp_ntz")
