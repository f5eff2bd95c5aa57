"""Audit an importance log for invalid, duplicate or incomplete trials."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import salted_hash
from shadowsift.functions.numeric import finite_or_null
from shadowsift.operators.hits import ROUND_KEYS, filter_finite_rows
from shadowsift.operators.joins import join_group_values

_TRIAL_KEYS = (*ROUND_KEYS, "trial_no")


def audit_trials(log: DataFrame) -> DataFrame:
    """Return one row of data quality metrics per trial.

    `n_bad` counts rows without a finite importance. The other metrics cover the remaining rows: `n_real`,
    `n_shadow`, `n_unpaired` (columns with only one of the two), their `total`, and `same_as`, the
    first earlier trial in the round with identical importances. Such a duplicate adds no evidence.

    Trials are compared by an order-independent 128-bit fingerprint, which avoids pairwise comparison.
    """
    importance_or_nan = F.coalesce(finite_or_null(F.col("importance")), F.lit(math.nan))
    is_shadow = F.col("is_shadow")
    per_column_df = log.groupBy(*_TRIAL_KEYS, "col_no").agg(
        F.max(F.when(~is_shadow, importance_or_nan)).alias("real"),
        F.max(F.when(is_shadow, importance_or_nan)).alias("shadow"),
    )

    real = finite_or_null(F.col("real"))
    shadow = finite_or_null(F.col("shadow"))
    pair_total = F.coalesce(real + shadow, real, shadow)
    fingerprint_cols = {
        name: F.bit_xor(
            F.when(
                pair_total.isNotNull(),
                salted_hash(name, "col_no", real.isNull(), real, shadow),
            )
        )
        for name in ("_fingerprint_high", "_fingerprint_low")
    }
    trials_df = per_column_df.groupBy(*_TRIAL_KEYS).agg(
        (F.count_if(F.isnan("real")) + F.count_if(F.isnan("shadow"))).alias("n_bad"),
        F.count(real).alias("n_real"),
        F.count(shadow).alias("n_shadow"),
        F.count_if(real.isNull() != shadow.isNull()).alias("n_unpaired"),
        F.sum(pair_total).alias("total"),
        *(expr.alias(name) for name, expr in fingerprint_cols.items()),
    )

    dedup_keys = [*ROUND_KEYS, *fingerprint_cols]
    first_trials_df = trials_df.groupBy(dedup_keys).agg(
        F.min("trial_no").alias("_original")
    )
    is_duplicate = F.col("total").isNotNull() & (F.col("_original") < F.col("trial_no"))
    return (
        join_group_values(trials_df, first_trials_df, dedup_keys)
        .withColumn("same_as", F.when(is_duplicate, F.col("_original")))
        .drop("_original", *fingerprint_cols)
    )


def plan_restarts(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rounds of `runs` in which any planned trial (1 to `n_trials`) is incomplete.

    A trial is complete if it has a real and a shadow importance for each of the `n_columns` logged
    in its round. `n_complete` counts the complete planned trials and `next_trial` is the first
    incomplete one. A run with no log rows is treated as an empty round 1.
    """
    per_column_df = (
        filter_finite_rows(log)
        .groupBy(*_TRIAL_KEYS, "col_no")
        .agg((F.min("is_shadow") != F.max("is_shadow")).alias("paired"))
    )
    trials_df = per_column_df.groupBy(*_TRIAL_KEYS).agg(
        F.count_if("paired").alias("n_paired")
    )
    column_counts = (
        filter_finite_rows(log)
        .groupBy(*ROUND_KEYS)
        .agg(F.count_distinct("col_no").alias("n_columns"))
    )
    rounds_df = (
        runs.select("run_id", "n_trials")
        .join(column_counts, "run_id", "left")
        .fillna({"round_no": 1, "n_columns": 0})
    )

    trial_no = F.col("trial_no")
    complete_df = join_group_values(trials_df, rounds_df, ROUND_KEYS, "inner").where(
        (F.col("n_paired") == F.col("n_columns"))
        & trial_no.between(1, F.col("n_trials"))
    )
    # The first gap is either trial 1 or directly after a complete trial, so only check those.
    current_trial = F.struct(trial_no, F.lit(True).alias("complete"))
    next_trial = F.struct(
        (trial_no + 1).alias("trial_no"), F.lit(False).alias("complete")
    )
    candidates_df = complete_df.select(
        *rounds_df.columns, F.inline(F.array(current_trial, next_trial))
    ).unionByName(
        rounds_df.withColumns({"trial_no": F.lit(1), "complete": F.lit(False)})
    )
    return (
        candidates_df.groupBy(*rounds_df.columns, "trial_no")
        .agg(F.max("complete").alias("complete"))
        .groupBy(rounds_df.columns)
        .agg(
            F.count_if("complete").alias("n_complete"),
            F.min(F.when(~F.col("complete"), trial_no)).alias("next_trial"),
        )
        .where(F.col("n_complete") < F.col("n_trials"))
        .drop("n_trials")
    )
