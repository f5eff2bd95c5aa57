"""Queries on the logs of past selection runs. None of them fits a forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.operators import audit, decisions, history, hits
from shadowsift.operators.catalog import resolve_feature_names
from shadowsift.plans import replay, reports
from shadowsift.sources.plant_tables import (
    CELL_COLUMNS,
    read_dataset_headers,
    read_table,
)

STRICT_RATIO = 0.9
SWEPT_PERCENTAGES = (50, 60, 70, 80, 90, 100)


def max_shadow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trial's maximum shadow importance (the hit threshold) and the shadow it belongs to."""
    return hits.max_shadow(_read_importance_log(spark, sf_dir))


def rank_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank real and shadow columns together by importance within each trial."""
    return hits.rank_importances(_read_importance_log(spark, sf_dir))


def shadow_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predictors that exceed the maximum shadow importance in each trial."""
    return hits.find_shadow_hits(_read_importance_log(spark, sf_dir))


def hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each predictor's hits per round, including zero counts."""
    return hits.count_hits(_read_importance_log(spark, sf_dir))


def hit_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each hit count into the standardized hit/miss indicators used by the extreme z rule."""
    return hits.expand_hit_indicators(hit_counts(spark, sf_dir))


def importance_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each predictor's importance per round and its margin over the shadows."""
    return hits.summarize_importances(_read_importance_log(spark, sf_dir))


def decide_by_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the vote rule to every logged round."""
    return decisions.decide_by_vote(hit_counts(spark, sf_dir))


def decide_by_extreme_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the z-test on the most extreme hit indicator z-score to every logged round."""
    return decisions.decide_by_zscore(hit_counts(spark, sf_dir), "extreme")


def decide_by_proportion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the z-test on the hit rate to every logged round."""
    return decisions.decide_by_zscore(hit_counts(spark, sf_dir), "proportion")


def decide_by_binomial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each logged round's predictors as important, unimportant or tentative by the exact binomial test."""
    return decisions.decide_by_binomial(hit_counts(spark, sf_dir))


def rule_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how often the vote rule and the two z rules agree, grouped by trials per round."""
    return decisions.summarize_rule_agreement(hit_counts(spark, sf_dir))


def vote_ratio_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each round's predictor retention and convergence at vote ratios from 50% to 100%."""
    return decisions.sweep_vote_ratios(
        hits.count_hits_with_shadow_rows(_read_importance_log(spark, sf_dir)),
        SWEPT_PERCENTAGES,
    )


def round_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each logged round under its run's decision rule, including whether it converged."""
    return decisions.summarize_rounds(
        history.decide_logged_runs(
            _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
        )
    )


def selected_feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predictors retained by each run's last round, with names from the dataset header."""
    selected_df = history.get_selected_columns(
        _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
    )
    named_df = resolve_feature_names(
        selected_df, read_dataset_headers(spark, sf_dir), by=["dataset"]
    )
    return named_df.select("run_id", "col_no", "round_no", "feature")


def selection_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each predictor of a dataset was a candidate and how often it was selected."""
    return history.selection_frequency(
        _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
    )


def importance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the importance quartiles of each predictor and shadow across all runs on a dataset."""
    return history.importance_quantiles(
        _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
    )


def keep_surviving_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter each unit's cells to the label and the columns selected by its latest run."""
    runs = _read_selection_runs(spark, sf_dir).where(F.col("dataset") == "cells")
    cells = read_table(spark, sf_dir, "cells")
    return history.filter_selected_cells(
        cells, _read_importance_log(spark, sf_dir), runs, label_col_no=len(CELL_COLUMNS)
    )


def holdout_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the root mean squared error of each logged trial on its holdout rows."""
    return history.holdout_rmse(read_table(spark, sf_dir, "holdout_scores"))


def rmse_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's holdout RMSE per round, relative to its first round."""
    return history.rmse_by_round(holdout_rmse(spark, sf_dir))


def audit_trial_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each trial for invalid importances, missing shadows, and duplication of an earlier trial."""
    return audit.audit_trials(_read_importance_log(spark, sf_dir))


def audit_active_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each round after the first used exactly the predictors retained by the previous round."""
    return history.audit_active_sets(
        _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
    )


def plan_run_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unfinished rounds and the trial at which each must restart."""
    return audit.plan_restarts(
        _read_importance_log(spark, sf_dir), _read_selection_runs(spark, sf_dir)
    )


def replay_selection(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Replay each logged run to find what it would have selected with the stricter vote ratio of 0.9."""
    return replay.replay_selection(
        _read_importance_log(spark, sf_dir), STRICT_RATIO, output
    )


def write_selection_report(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the report tables for all known runs and return their row counts per run."""
    runs = _read_selection_runs(spark, sf_dir)
    return reports.count_report_rows(
        reports.write_selection_report(
            _read_importance_log(spark, sf_dir), runs, output, file_format
        ),
        runs,
    )


def _read_importance_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trial_scores").drop("logged_at")


def _read_selection_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "selection_runs")
