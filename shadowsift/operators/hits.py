"""Compute hits from feature importances.

An importance log has one row per trial and column: the columns that identify a round (`round_keys`),
`trial_no`, `col_no`, `is_shadow` and `importance`. A real column scores a *hit* in a trial if its
importance is strictly above every shadow's; a trial without shadows has no hits.

Every operator accepts the raw log: duplicate rows count once, and rows
without a finite importance are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shadowsift.functions.numeric import is_finite, z_score, stddev
from shadowsift.operators.indexing import with_row_index
from shadowsift.operators.joins import join_group_values

ROUND_KEYS = ("run_id", "round_no")
MAX_WINDOW_COLUMNS = 100_000


def filter_finite_rows(log: DataFrame) -> DataFrame:
    """Return the rows with a finite importance, without deduplicating."""
    return log.where(is_finite(F.col("importance")))


def clean_log(log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS) -> DataFrame:
    """Drop rows without a finite importance and deduplicate the rest."""
    return filter_finite_rows(log).dropDuplicates(
        [*round_keys, "trial_no", "col_no", "is_shadow"]
    )


def max_shadow(log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS) -> DataFrame:
    """Return `max_shadow`, its `col_no` (the lowest on a tie) and `n_shadows` for each trial with shadows."""
    top_shadow = F.min(F.struct((-F.col("importance")).alias("descending"), "col_no"))
    return (
        clean_log(log, round_keys)
        .where("is_shadow")
        .groupBy(*round_keys, "trial_no")
        .agg(
            F.max("importance").alias("max_shadow"),
            top_shadow["col_no"].alias("col_no"),
            F.count("*").alias("n_shadows"),
        )
    )


def count_trials_per_round(
    log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS
) -> DataFrame:
    """Count the distinct trials logged in each round as `n_trials`."""
    return (
        filter_finite_rows(log)
        .groupBy(*round_keys)
        .agg(F.count_distinct("trial_no").alias("n_trials"))
    )


def mark_hits(log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS) -> DataFrame:
    """Clean the log and add each trial's `max_shadow` and a `hit` flag, which is always false for shadows.

    Deduplicating before the window limits each trial to at most two rows per column.
    """
    max_shadow_importance = F.max(F.when(F.col("is_shadow"), F.col("importance")))
    clean_df = clean_log(log, round_keys).withColumn(
        "max_shadow", max_shadow_importance.over(_trial_window(round_keys))
    )
    return clean_df.withColumn(
        "hit", F.coalesce(F.col("importance") > F.col("max_shadow"), F.lit(False))
    )


def find_shadow_hits(
    log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS
) -> DataFrame:
    """Return one row per hit: the trial keys, `col_no`, `importance` and the `max_shadow` it exceeded."""
    return (
        mark_hits(log, round_keys)
        .where(F.col("hit") & ~F.col("is_shadow"))
        .drop("is_shadow", "hit")
    )


def count_hits_with_shadow_rows(
    log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS
) -> DataFrame:
    """Like `count_hits`, plus one row for each round's shadows, with a null `col_no` and zero hits.

    Every logged round therefore has a row, even one with no real columns. The log is scanned once.
    """
    column_key = F.struct("col_no", "is_shadow")
    return (
        mark_hits(log, round_keys)
        .withColumn(
            "_opens_trial",
            column_key == F.min(column_key).over(_trial_window(round_keys)),
        )
        .groupBy(
            *round_keys, F.when(~F.col("is_shadow"), F.col("col_no")).alias("col_no")
        )
        .agg(
            F.count_if("hit").alias("hits"),
            F.count_if("_opens_trial").alias("n_trials"),
        )
        .withColumn("n_trials", F.sum("n_trials").over(Window.partitionBy(*round_keys)))
    )


def count_hits(log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS) -> DataFrame:
    """Return `hits` (possibly 0) and the round's `n_trials` for each real column logged in each round."""
    return count_hits_with_shadow_rows(log, round_keys).where(
        F.col("col_no").isNotNull()
    )


def expand_hit_indicators(counts: DataFrame) -> DataFrame:
    """Expand hit counts to one row per `slot`: `hit` is 0 for the misses, then 1 for the hits.

    `z` standardises `hit` within its series and is null if the series is constant.
    """
    hits, n_trials = F.col("hits"), F.col("n_trials")
    hit_rate = hits / n_trials
    return (
        counts.withColumn("slot", F.explode(F.sequence(F.lit(1), n_trials.cast("int"))))
        .withColumn("hit", (F.col("slot") > n_trials - hits).cast("int"))
        .withColumn(
            "z", z_score(F.col("hit"), hit_rate, F.sqrt(hit_rate * (1 - hit_rate)))
        )
        .drop("hits", "n_trials")
    )


def rank_importances(
    log: DataFrame,
    round_keys: Sequence[str] = ROUND_KEYS,
    max_window_columns: int = MAX_WINDOW_COLUMNS,
) -> DataFrame:
    """Clean the log and add `rank_no`, each row's rank within its trial by descending importance.

    Ties are broken by column order, with a real column before its shadow. A trial has at most two rows
    per column, so a window function is enough when there are few columns. Beyond `max_window_columns`
    the ranks come from a range-partitioned sort, which splits a trial across tasks.
    """
    clean_df = clean_log(log, round_keys)
    trial_keys = [*round_keys, "trial_no"]
    sort_cols = [F.desc("importance"), "col_no", "is_shadow"]
    min_col_no, max_col_no = log.agg(F.min("col_no"), F.max("col_no")).first()
    if min_col_no is None or max_col_no - min_col_no < max_window_columns:
        return clean_df.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy(trial_keys).orderBy(*sort_cols)),
        )
    indexed_df = with_row_index(clean_df, [*trial_keys, *sort_cols], "_index")
    offsets_df = indexed_df.groupBy(trial_keys).agg(F.min("_index").alias("_start"))
    rank_no = (F.col("_index") - F.col("_start") + 1).cast("int")
    return (
        join_group_values(indexed_df, offsets_df, trial_keys)
        .withColumn("rank_no", rank_no)
        .drop("_index", "_start")
    )


def summarize_importances(
    log: DataFrame, round_keys: Sequence[str] = ROUND_KEYS
) -> DataFrame:
    """Compute `n`, `mean`, `stddev` and `z` of the importances per round and real column.

    `z` standardises the mean against all shadow importances of the round. It is null if the round
    has no shadows or their importances are all equal.
    """
    clean_df = clean_log(log, round_keys)
    importance = F.col("importance")
    real_stats = (
        clean_df.where(~F.col("is_shadow"))
        .groupBy(*round_keys, "col_no")
        .agg(
            F.count("*").alias("n"),
            F.avg(importance).alias("mean"),
            stddev(importance).alias("stddev"),
        )
    )
    shadow_stats = (
        clean_df.where("is_shadow")
        .groupBy(*round_keys)
        .agg(F.avg(importance).alias("_mean"), stddev(importance).alias("_spread"))
    )
    z = z_score(F.col("mean"), F.col("_mean"), F.col("_spread"))
    return (
        join_group_values(real_stats, shadow_stats, round_keys)
        .withColumn("z", z)
        .drop("_mean", "_spread")
    )


def _trial_window(round_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*round_keys, "trial_no")
