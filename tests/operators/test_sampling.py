import pytest

from shadowsift.operators.sampling import sample_rows, train_test_split

N_ROWS = 10_000


def ids(df):
    return set(df.toArrow()["id"].to_pylist())


def test_split_is_disjoint_and_complete_with_duplicate_keys(spark):
    train_ids, test_ids = map(
        ids, train_test_split(spark.range(N_ROWS).union(spark.range(N_ROWS)), "id")
    )
    assert train_ids.isdisjoint(test_ids)
    assert train_ids | test_ids == set(range(N_ROWS))
    assert len(train_ids) == pytest.approx(0.7 * N_ROWS, abs=200)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(N_ROWS)
    train_ids = ids(train_test_split(df, "id", seed=1)[0])
    assert train_ids == ids(train_test_split(df.repartition(3), "id", seed=1)[0])
    assert len(train_ids & ids(train_test_split(df, "id", seed=2)[0])) == pytest.approx(
        0.49 * N_ROWS, abs=200
    )


def test_sample_is_independent_of_split(spark):
    sample = sample_rows(spark.range(N_ROWS), "id", 0.1)
    assert sample.count() == pytest.approx(0.1 * N_ROWS, abs=120)
    assert train_test_split(sample, "id")[1].count() == pytest.approx(
        0.03 * N_ROWS, abs=70
    )
