"""Analyse past runs from their importance log and a runs table with one row per `run_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shadowsift.defaults import LOGGED_CRITICAL_Z
from shadowsift.functions.numeric import stddev
from shadowsift.operators.decisions import IMPORTANT, decide, passes_vote, passes_zscore
from shadowsift.operators.hits import ROUND_KEYS, clean_log, count_hits_with_shadow_rows
from shadowsift.operators.joins import join_group_values
from shadowsift.operators.statistics import compute_rmse
from shadowsift.sources.folders import materialize

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def decide_logged_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Join `count_hits_with_shadow_rows` to `runs`, and add `decision` under each run's rule and `selected`.

    Runs use the vote rule if `rule_name` is 'vote' and the proportion z-test otherwise. A column
    is selected if it is important in the last round that its run logged.
    """
    passes_z_test = passes_zscore("proportion", LOGGED_CRITICAL_Z)
    is_important = F.when(F.col("rule_name") == "vote", passes_vote()).otherwise(
        passes_z_test
    )
    # Each window partition holds one row per round and column of a run, regardless of the log's size.
    is_last_round = F.col("round_no") == F.max("round_no").over(
        Window.partitionBy("run_id")
    )
    hit_counts = count_hits_with_shadow_rows(log).join(runs.drop("n_trials"), "run_id")
    return decide(hit_counts, is_important).withColumn(
        "selected", is_important & is_last_round
    )


def get_selected_columns(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the decisions for the columns selected in each run's last round, even if the run is unfinished."""
    return decide_logged_runs(log, runs).where("selected").drop("selected")


def audit_active_sets(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Check that each round after the first uses exactly the columns retained by the previous round.

    Returns one row per such logged round, even if only its shadows were logged: `n_active` (its real columns),
    `n_expected` (retained columns), `n_missing` (retained but absent) and `n_unexpected` (present but not
    retained). The last three are null if the previous round was never logged.
    """
    col_no = F.col("col_no")
    round_no = F.col("round_no")
    retained_col_no = F.when(F.col("decision") == IMPORTANT, col_no)
    current_round = F.struct(round_no, col_no, F.lit(True).alias("own"))
    next_round = F.struct(
        (round_no + 1).alias("round_no"),
        retained_col_no.alias("col_no"),
        F.lit(False).alias("own"),
    )
    is_active = F.col("active")
    is_expected = F.col("expected")

    def count_if_previous_logged(condition: Column) -> Column:
        return F.when(F.bool_or(is_expected), F.count(F.when(condition, col_no)))

    return (
        decide_logged_runs(log, runs)
        .select("run_id", F.inline(F.array(current_round, next_round)))
        .groupBy(*ROUND_KEYS, "col_no")
        .agg(
            F.bool_or("own").alias("active"), F.bool_or(~F.col("own")).alias("expected")
        )
        .groupBy(*ROUND_KEYS)
        .agg(
            F.bool_or(is_active).alias("_logged"),
            F.count(F.when(is_active, col_no)).alias("n_active"),
            count_if_previous_logged(is_expected).alias("n_expected"),
            count_if_previous_logged(~is_active).alias("n_missing"),
            count_if_previous_logged(~is_expected).alias("n_unexpected"),
        )
        .where(F.col("_logged") & (round_no > 1))
        .drop("_logged")
    )


def selection_frequency(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the runs that evaluated and selected each `col_no` per `dataset`; `share` is the selection rate."""
    return (
        decide_logged_runs(log, runs)
        .where(F.col("col_no").isNotNull())
        .groupBy("dataset", "col_no")
        .agg(
            F.count_distinct("run_id").alias("n_offered"),
            F.count_if("selected").alias("n_selected"),
        )
        .withColumn("share", F.col("n_selected") / F.col("n_offered"))
    )


def importance_quantiles(
    log: DataFrame, runs: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute `n`, `lowest`, three quartiles and `highest` per `dataset`, round, column and `is_shadow`.

    The quartiles come from a mergeable sketch, with a rank error of at most `n / accuracy`.
    """
    quartiles = F.percentile_approx("importance", list(_QUARTILES.values()), accuracy)
    return (
        clean_log(log)
        .join(runs.select("run_id", "dataset"), "run_id")
        .groupBy("dataset", "round_no", "col_no", "is_shadow")
        .agg(
            F.count("*").alias("n"),
            F.min("importance").alias("lowest"),
            *(quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)),
            F.max("importance").alias("highest"),
        )
    )


def get_latest_run_per_unit(runs: DataFrame) -> DataFrame:
    """Return each unit's run with the latest `started_at`; ties go to the larger `run_id`."""
    return (
        runs.where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(F.max(F.struct("started_at", "run_id", "rule_name")).alias("run"))
        .select("unit_id", "run.*")
    )


def filter_selected_cells(
    cells: DataFrame, log: DataFrame, runs: DataFrame, label_col_no: int
) -> DataFrame:
    """Deduplicate `cells` and filter them to the label and the columns selected by their unit's latest run.

    Units without a run are dropped.
    """
    latest_runs = get_latest_run_per_unit(runs)
    selected_df = get_selected_columns(
        log.join(latest_runs, "run_id", "left_semi"), latest_runs
    )
    filter_keys_df = selected_df.select("unit_id", "col_no").union(
        latest_runs.select("unit_id", F.lit(label_col_no))
    )
    # If the materialized keys are small, Spark applies the semi join first. Otherwise it deduplicates first.
    return (
        cells.distinct()
        .join(materialize(filter_keys_df), ["unit_id", "col_no"], "left_semi")
        .select(cells.columns)
    )


def holdout_rmse(scores: DataFrame) -> DataFrame:
    """Apply `compute_rmse` to each trial's logged predictions, deduplicated by `row_no`."""
    trial_keys = [*ROUND_KEYS, "trial_no"]
    return compute_rmse(scores.dropDuplicates([*trial_keys, "row_no"]), by=trial_keys)


def rmse_by_round(trial_errors: DataFrame) -> DataFrame:
    """Compute `n_trials` (those with an `rmse`), `rmse_mean`, `rmse_stddev` and `ratio_to_first` per round.

    A ratio above 1 means that dropping predictors since the run's first round reduced accuracy.
    """
    rmse = F.col("rmse")
    rounds_df = (
        trial_errors.where(rmse.isNotNull())
        .groupBy(*ROUND_KEYS)
        .agg(
            F.count("*").alias("n_trials"),
            F.avg(rmse).alias("rmse_mean"),
            stddev(rmse).alias("rmse_stddev"),
        )
    )
    baseline_df = rounds_df.groupBy("run_id").agg(
        F.min_by("rmse_mean", "round_no").alias("_first")
    )
    ratio = F.try_divide("rmse_mean", "_first")
    return (
        join_group_values(rounds_df, baseline_df, ["run_id"])
        .withColumn("ratio_to_first", ratio)
        .drop("_first")
    )
