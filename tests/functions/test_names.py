from hypothesis import given, settings
from hypothesis import strategies as st

from shadowsift.functions.names import quoted_col, make_unique_names


def test_renames_only_empty_duplicate_and_reserved_names():
    names = ["a.b", "", "Level", "level", "key", "温度"]
    assert make_unique_names(names, reserved=["KEY"]) == [
        "a.b",
        "col_2",
        "Level",
        "level_4",
        "key_5",
        "温度",
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from(["", "a", "A", "a_2", "a_3", "a_3_3", "col_1", "col_2"]))
)
def test_output_names_are_unique_ignoring_case(names):
    assert len({name.lower() for name in make_unique_names(names)} - {""}) == len(names)


def test_quoted_col_handles_dots_and_backticks(spark):
    assert spark.range(3, 4).toDF("a.`b").select(quoted_col("a.`b")).first()[0] == 3
