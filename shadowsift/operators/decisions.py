"""Classify features, e.g. as 'important' or 'unimportant', from their hit counts (`hits`, `n_trials`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import ALPHA, LOGGED_CRITICAL_Z, VOTE_RATIO
from shadowsift.functions.numeric import critical_z
from shadowsift.functions.rules import (
    binomial_p_value,
    extreme_z,
    proportion_z,
    exceeds_vote_threshold,
)
from shadowsift.operators.hits import ROUND_KEYS
from shadowsift.operators.statistics import add_normal_p_value

IMPORTANT = "important"
UNIMPORTANT = "unimportant"
TENTATIVE = "tentative"

_Z_STATISTICS = {"proportion": proportion_z, "extreme": extreme_z}
DECISION_RULES = ("vote", *_Z_STATISTICS)


def passes_vote(ratio: float = VOTE_RATIO) -> Column:
    """Return a condition that is true for hit counts that `decide_by_vote` marks as important."""
    return exceeds_vote_threshold(F.col("hits"), F.col("n_trials"), ratio)


def passes_zscore(statistic: str, threshold: float) -> Column:
    """Return a condition that is true where `statistic` (see `decide_by_zscore`) exceeds `threshold`."""
    z = _get_z_statistic(statistic)
    test_statistic = z if statistic == "proportion" else F.abs(z)
    return F.coalesce(test_statistic > threshold, F.lit(False))


def decide(counts: DataFrame, is_important: Column) -> DataFrame:
    """Add `decision`: 'important' where `is_important` is true, otherwise 'unimportant'."""
    return counts.withColumn(
        "decision", F.when(is_important, IMPORTANT).otherwise(UNIMPORTANT)
    )


def decide_by_vote(counts: DataFrame, ratio: float = VOTE_RATIO) -> DataFrame:
    """Add `decision`: important with more than `ratio * (n_trials - 1)` hits, e.g. 10 of 13 by default."""
    return decide(counts, passes_vote(ratio))


def decide_by_zscore(
    counts: DataFrame, statistic: str = "proportion", alpha: float = ALPHA
) -> DataFrame:
    """Add `z`, its two-sided `p_value`, and `decision`, using one of two statistics.

    'proportion' tests whether a column's hit rate is above one half: it is important
    if z > 0 and p < `alpha`, which in 10 trials requires 10 hits.

    'extreme' takes the most extreme z-score among the column's hit indicators, and only requires
    p < `alpha`. That measures imbalance rather than success: in 10 trials it accepts 1 or 9 hits
    and rejects 10. Use it only to reproduce selections that were made with it.
    """
    tested_df = add_normal_p_value(counts.withColumn("z", _get_z_statistic(statistic)))
    return decide(tested_df, passes_zscore(statistic, critical_z(alpha)))


def decide_by_binomial(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the `p_value` of an exact two-sided binomial test against a hit rate of 0.5, and a `decision`.

    If p < `alpha`, a column is important when its hit rate is above 0.5 and unimportant when below. Otherwise
    it is 'tentative' and needs more trials. In 10 trials, only 0 or 10 hits are significant.
    """
    decision_if_significant = F.when(
        2 * F.col("hits") > F.col("n_trials"), IMPORTANT
    ).otherwise(UNIMPORTANT)
    tested_df = counts.withColumn(
        "p_value", binomial_p_value(F.col("hits"), F.col("n_trials"))
    )
    return tested_df.withColumn(
        "decision",
        F.when(F.col("p_value") < alpha, decision_if_significant).otherwise(TENTATIVE),
    )


def surviving_features(decisions: DataFrame) -> DataFrame:
    """Filter `decisions` to the important columns, which stay active in the next round."""
    return decisions.where(F.col("decision") == IMPORTANT)


def summarize_rounds(
    decisions: DataFrame, round_keys: Sequence[str] = ROUND_KEYS
) -> DataFrame:
    """Compute `n_features`, `n_hit`, `n_important`, `n_unimportant` and `converged` per round.

    A round has converged when every column with a hit is important. Columns without a hit are eliminated
    but neither count as unimportant nor trigger another round. To include rounds without real columns,
    derive `decisions` from `count_hits_with_shadow_rows`.
    """
    n_hit = F.count_if(F.col("hits") > 0)
    n_important = F.count_if(F.col("decision") == IMPORTANT)
    return decisions.groupBy(*round_keys).agg(
        F.count("col_no").alias("n_features"),
        n_hit.alias("n_hit"),
        n_important.alias("n_important"),
        (n_hit - n_important).alias("n_unimportant"),
        (n_hit == n_important).alias("converged"),
    )


def sweep_vote_ratios(
    counts: DataFrame,
    percentages: Sequence[int],
    round_keys: Sequence[str] = ROUND_KEYS,
) -> DataFrame:
    """Compute `n_important` and `converged` under the vote rule for each round and `ratio_pct`."""
    n_hit = F.count_if(F.col("hits") > 0)

    def build_outcome(percentage: int) -> Column:
        n_important = F.count_if(passes_vote(percentage / 100))
        return F.struct(
            F.lit(percentage).alias("ratio_pct"),
            n_important.alias("n_important"),
            (n_important == n_hit).alias("converged"),
        )

    return (
        counts.groupBy(*round_keys)
        .agg(
            F.array([build_outcome(percentage) for percentage in percentages]).alias(
                "outcomes"
            )
        )
        .select(*round_keys, F.inline("outcomes"))
    )


def summarize_rule_agreement(counts: DataFrame) -> DataFrame:
    """Count the rows (`n_cases`) and distinct runs (`n_runs`) per `n_trials` and combination of rule outcomes."""
    return counts.groupBy(
        "n_trials",
        passes_vote().alias("by_vote"),
        passes_zscore("proportion", LOGGED_CRITICAL_Z).alias("by_proportion"),
        passes_zscore("extreme", LOGGED_CRITICAL_Z).alias("by_extreme"),
    ).agg(F.count("*").alias("n_cases"), F.count_distinct("run_id").alias("n_runs"))


def _get_z_statistic(name: str) -> Column:
    if name not in _Z_STATISTICS:
        raise ValueError(
            f"the statistic must be one of {list(_Z_STATISTICS)}, not {name!r}"
        )
    return _Z_STATISTICS[name](F.col("hits"), F.col("n_trials"))
