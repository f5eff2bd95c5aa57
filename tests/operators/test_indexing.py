from shadowsift.operators import indexing
from shadowsift.operators.indexing import add_array_hash_key
from shadowsift.sources.local import create_local_df
from tests.support import assert_rows_equal


def test_duplicates_get_distinct_keys_regardless_of_order_or_chunk_size(
    spark, monkeypatch
):
    rows = (
        [([1.0, 2.0],)] * 10
        + [([2.0, 1.0],)] * 6
        + [([3.0, 3.0],)] * 3
        + [([1.0, 1.0],)]
    )
    keyed = add_array_hash_key(
        create_local_df(spark, rows, "v array<double>"), "v"
    ).collect()
    assert len({row.row_id for row in keyed}) == len(rows)
    assert_rows_equal([(row.v,) for row in keyed], rows)
    monkeypatch.setattr(indexing, "_COPIES_PER_CHUNK", 3)
    assert_rows_equal(
        add_array_hash_key(create_local_df(spark, rows[::-1], "v array<double>"), "v"),
        keyed,
    )
