import math

import pytest
from pyspark.sql import functions as F

from shadowsift.operators.decisions import (
    decide_by_binomial,
    decide_by_vote,
    decide_by_zscore,
    summarize_rounds,
    summarize_rule_agreement,
    surviving_features,
)
from shadowsift.operators.hits import expand_hit_indicators
from shadowsift.operators.statistics import compute_extreme_zscores
from shadowsift.sources.local import create_local_df
from tests.support import assert_rows_equal


def make_all_hit_counts(spark, n_trials):
    return spark.range(n_trials + 1).select(
        F.col("id").alias("hits"), F.lit(n_trials).alias("n_trials")
    )


def collect_surviving_hits(decisions):
    return sorted(row.hits for row in surviving_features(decisions).collect())


@pytest.mark.parametrize(
    ("n_trials", "ratio", "fewest"),
    [(13, 0.8, 10), (6, 0.8, 5), (1, 0.8, 1), (101, 0.57, 58)],
)
def test_vote_threshold_is_exclusive(spark, n_trials, ratio, fewest):
    assert collect_surviving_hits(
        decide_by_vote(make_all_hit_counts(spark, n_trials), ratio)
    ) == list(range(fewest, n_trials + 1))


@pytest.mark.parametrize(
    ("statistic", "expected"), [("extreme", [1, 9]), ("proportion", [10])]
)
def test_zscore_rules_with_ten_trials(spark, statistic, expected):
    assert (
        collect_surviving_hits(
            decide_by_zscore(make_all_hit_counts(spark, 10), statistic)
        )
        == expected
    )


@pytest.mark.parametrize("n_trials", [10, 13])
def test_extreme_statistic_matches_extreme_zscore_of_hit_indicators(spark, n_trials):
    counts = make_all_hit_counts(spark, n_trials).withColumn("k", F.col("hits"))
    expected = compute_extreme_zscores(expand_hit_indicators(counts), ["hit"], by=["k"])
    assert_rows_equal(
        decide_by_zscore(counts, "extreme").select("k", "z"), expected.select("k", "z")
    )


def test_unknown_statistic_raises(spark):
    with pytest.raises(ValueError, match="median"):
        decide_by_zscore(make_all_hit_counts(spark, 10), "median")


def test_only_columns_with_hits_block_convergence(spark):
    rows = [(1, 1, 13), (1, 2, 5), (1, 3, 0), (2, 1, 13), (2, 2, 0), (3, 1, 0)]
    counts = create_local_df(
        spark, rows, "round_no int, col_no int, hits int"
    ).withColumn("n_trials", F.lit(13))
    expected = [(1, 3, 2, 1, 1, False), (2, 2, 1, 1, 0, True), (3, 1, 0, 0, 0, True)]
    assert_rows_equal(summarize_rounds(decide_by_vote(counts), ["round_no"]), expected)


def test_rule_agreement_uses_rounded_threshold_and_z_tests_use_exact_level(spark):
    counts = create_local_df(
        spark,
        [(1, 19_014, 37_529), (1, 1301, 9933)],
        "run_id int, hits bigint, n_trials bigint",
    )
    decisions = summarize_rule_agreement(counts).select(
        "n_trials", "by_proportion", "by_extreme"
    )
    assert_rows_equal(decisions, [(37_529, True, False), (9933, False, True)])
    for statistic in ("proportion", "extreme"):
        assert collect_surviving_hits(decide_by_zscore(counts, statistic)) == []


def test_binomial_rule_is_tentative_except_at_zero_or_ten_hits(spark):
    decisions = decide_by_binomial(make_all_hit_counts(spark, 10)).select(
        "hits", "decision"
    )
    assert_rows_equal(
        decisions, enumerate(["unimportant", *["tentative"] * 9, "important"])
    )


def test_binomial_p_values_are_exact_for_any_number_of_trials(spark):
    def compute_exact_p_value(hits, n_trials):
        term = total = 1
        for k in range(min(hits, n_trials - hits)):
            term = term * (n_trials - k) // (k + 1)
            total += term
        return min(1.0, 2 * total / 2**n_trials)

    cases = [
        (0, 1),
        (3, 13),
        (5, 10),
        (0, 2000),
        (950, 2000),
        (19_014, 37_529),
        (25_000, 50_000),
    ]
    for row in decide_by_binomial(
        create_local_df(spark, cases, "hits bigint, n_trials bigint")
    ).collect():
        assert math.isclose(
            row.p_value, compute_exact_p_value(row.hits, row.n_trials), rel_tol=1e-12
        )
