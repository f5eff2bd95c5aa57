"""Replay logged runs with a different vote ratio, without refitting."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shadowsift.operators.decisions import passes_vote
from shadowsift.operators.hits import (
    filter_finite_rows,
    count_trials_per_round,
    find_shadow_hits,
)
from shadowsift.operators.joins import join_group_values
from shadowsift.sources.folders import read_from_folders
from shadowsift.sources.journal import publish

_FEATURE_KEYS = ["run_id", "col_no"]


def replay_selection(
    log_df: DataFrame, ratio: float, output: str | None = None
) -> DataFrame:
    """Return `status`, `last_round` evaluated and that round's `hits` for each run's non-shadow round 1 features.

    Dropping a feature also drops its shadow, which lowers the hit threshold in later rounds, so each
    round depends on the previous one. All runs are processed together, with one query per round. The
    final status is 'dropped', 'selected', or 'open' if the replay needs a round that was never logged.
    """
    log_df = filter_finite_rows(log_df)
    candidates_df = (
        log_df.where((F.col("round_no") == 1) & ~F.col("is_shadow"))
        .select(_FEATURE_KEYS)
        .distinct()
    )
    with publish(log_df.sparkSession, output, "replay") as folder:
        rounds_df, active_df = folder.write_all(
            {"rounds": count_trials_per_round(log_df), "offered": candidates_df}
        )
        round_folders = []
        for round_no in count(1):
            round_folders.append(folder / f"round-{round_no}")
            decisions_df = round_folders[-1].write(
                "judged", _replay_round(log_df, rounds_df, active_df, round_no, ratio)
            )
            active_df = decisions_df.where(F.col("status").isNull()).select(
                _FEATURE_KEYS
            )
            if active_df.isEmpty():
                break
            if round_no == 1:
                # Most features are decided in round 1, so prune the log to avoid rescanning it in later rounds.
                log_df = folder.write(
                    "rest",
                    log_df.where(F.col("round_no") > 1).join(
                        active_df, _FEATURE_KEYS, "left_semi"
                    ),
                )
    return read_from_folders(round_folders, "judged").where(F.col("status").isNotNull())


def _replay_round(
    log_df: DataFrame,
    rounds_df: DataFrame,
    active_df: DataFrame,
    round_no: int,
    ratio: float,
) -> DataFrame:
    """Evaluate the active features for one round. `status` is null for those that continue to the next round."""
    round_log_df = log_df.where(F.col("round_no") == round_no).join(
        active_df, _FEATURE_KEYS, "left_semi"
    )
    hits_df = (
        find_shadow_hits(round_log_df)
        .select(*_FEATURE_KEYS, "trial_no")
        .unionByName(active_df, allowMissingColumns=True)
    )
    hit_counts_df = hits_df.groupBy(_FEATURE_KEYS).agg(
        F.count("trial_no").alias("hits")
    )
    current_round_df = (
        rounds_df.where(F.col("round_no").between(round_no, round_no + 1))
        .groupBy("run_id")
        .agg(
            F.min_by("n_trials", "round_no").alias("n_trials"),
            (F.max("round_no") > round_no).alias("has_next"),
        )
    )
    is_retained = passes_vote(ratio)
    # Each window partition holds one row per predictor in the run, regardless of log size.
    has_converged = F.bool_and(is_retained | (F.col("hits") == 0)).over(
        Window.partitionBy("run_id")
    )
    status = (
        F.when(~is_retained, "dropped")
        .when(has_converged, "selected")
        .when(~F.col("has_next"), "open")
    )
    return join_group_values(hit_counts_df, current_round_df, ["run_id"]).select(
        *_FEATURE_KEYS,
        status.alias("status"),
        F.lit(round_no).alias("last_round"),
        "hits",
    )
