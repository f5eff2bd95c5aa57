from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shadowsift.operators import permutation
from shadowsift.operators.permutation import ShadowPool, add_shadows, permute_columns
from shadowsift.session import cached, session_settings
from shadowsift.sources.local import create_local_df
from tests.support import INF, NAN, assert_rows_equal, get_executed_plan

COLUMNS = ["a", "b", "c"]
N_ROWS = 3000
ONE_BLOCK, MANY_BLOCKS = 10**6, 200


def make_row_id_df(spark, n_rows=N_ROWS):
    """Build a DataFrame whose value columns equal the row ID, so permuted values identify their source row."""
    unit = (
        F.when(F.col("id") < 2000, 0)
        .when(F.col("id") < 2990, F.lit(None))
        .otherwise(F.col("id"))
    )
    return spark.range(n_rows).select(
        "id", unit.alias("unit"), *(F.col("id").alias(name) for name in COLUMNS)
    )


def packed(spark, n_rows=N_ROWS):
    return make_row_id_df(spark, n_rows).select(
        "id", F.array(COLUMNS).alias("predictors")
    )


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


def assert_independent_permutations(*columns):
    assert all(sorted(column) == sorted(columns[0]) for column in columns)
    correlations = np.corrcoef(columns) - np.eye(len(columns))
    assert np.abs(correlations).max() < 4.5 / np.sqrt(len(columns[0]))


@pytest.mark.parametrize("block_rows", [ONE_BLOCK, MANY_BLOCKS])
def test_permutations_are_independent_across_columns_seeds_and_trials(
    spark, block_rows
):
    draws = [
        to_sorted_pandas(
            permute_columns(
                make_row_id_df(spark),
                "id",
                COLUMNS,
                seed=seed,
                trial=trial,
                block_rows=block_rows,
            )
        )
        for seed, trial in [(1, 1), (1, 2), (2, 1)]
    ]
    assert_independent_permutations(
        draws[0]["id"], *(draw[name] for draw in draws for name in COLUMNS)
    )


def test_values_are_permuted_across_blocks(spark):
    permuted = to_sorted_pandas(
        permute_columns(make_row_id_df(spark), "id", COLUMNS, block_rows=MANY_BLOCKS)
    )
    source_ids = permuted[COLUMNS].to_numpy()
    reachable_ids = np.array([0])
    for _ in range(15):
        reachable_ids = np.union1d(reachable_ids, source_ids[reachable_ids])
    assert len(reachable_ids) == N_ROWS
    assert (permuted["a"] == permuted["id"]).sum() < 7


@pytest.mark.parametrize("by", [(), ("unit",)])
def test_permutation_is_independent_of_row_order_and_partitioning(spark, by):
    expected = to_sorted_pandas(
        permute_columns(
            make_row_id_df(spark), "id", COLUMNS, by=by, block_rows=MANY_BLOCKS
        )
    )
    reordered = make_row_id_df(spark).repartition(5).sortWithinPartitions(F.desc("id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        actual = to_sorted_pandas(
            permute_columns(reordered, "id", COLUMNS, by=by, block_rows=MANY_BLOCKS)
        )
    pd.testing.assert_frame_equal(actual, expected)


def test_values_are_permuted_independently_within_each_group(spark):
    def permute(df):
        return to_sorted_pandas(
            permute_columns(df, "id", COLUMNS, by=["unit"], block_rows=MANY_BLOCKS)
        )

    permuted = permute(make_row_id_df(spark))
    for group in (permuted[:2000], permuted[2000:2990]):
        assert_independent_permutations(*(group[name] for name in ["id", *COLUMNS]))
    assert (permuted[2990:]["a"] == permuted[2990:]["id"]).all()
    assert permute(make_row_id_df(spark).where("unit = 0"))[COLUMNS].equals(
        permuted[:2000][COLUMNS]
    )


def test_permutation_preserves_nulls_nans_and_other_columns(spark):
    values = [None, None, NAN, INF, -INF, 1.5, 1.5]
    df = create_local_df(
        spark,
        [(f"k{i}", x, x) for i, x in enumerate(values)],
        "`the.key` string, `x.1` double, y double",
    )
    permuted = permute_columns(df, "the.key", ["x.1"], block_rows=3)
    assert permuted.columns == df.columns
    assert_rows_equal(permuted.select("`x.1`"), df.select("`x.1`"))
    assert_rows_equal(permuted.drop("x.1"), df.drop("x.1"))


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_add_shadows_leaves_predictors_unchanged(spark, n_rows):
    shadowed = add_shadows(packed(spark, n_rows), "id", len(COLUMNS))
    assert_rows_equal(
        shadowed.select("id", "predictors", F.size("shadows")),
        [(i, [i] * 3, 3) for i in range(n_rows)],
    )


def test_multi_block_draws_are_independent_deterministic_and_use_one_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation, "_block_rows", lambda width: 100)

    def collect_shadows(df):
        return np.stack(to_sorted_pandas(df)["shadows"]).T

    pool = ShadowPool(
        packed(spark), "id", width=3, n_rows=N_ROWS, partitions=2, salt="s"
    )
    with cached(pool.rows):
        draws = [collect_shadows(pool.draw(trial)) for trial in range(1, 5)]
        assert (
            get_executed_plan(pool.draw(5))
            .split("InMemoryRelation")[0]
            .count("Exchange")
            == 1
        )
    assert_independent_permutations(np.arange(N_ROWS), *draws[0], *draws[1])
    assert (collect_shadows(pool.draw(1)) == draws[0]).all()
    # Two independent permutations match on one row on average. Permuting within 30 fixed blocks would give 30 matches.
    match_counts = [
        (left == right).sum(axis=1) for left, right in combinations(draws, 2)
    ]
    assert np.mean(match_counts) == pytest.approx(1, abs=0.75)
