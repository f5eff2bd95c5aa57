import math
import re
from itertools import product

from pyspark.sql import functions as F

from shadowsift.functions.text import field_error_reason
from shadowsift.sources import numeric_text
from shadowsift.sources.numeric_text import parse_lines
from tests.builders import make_df_from_columns
from tests.support import assert_rows_equal

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = [
    "".join(characters)
    for length in range(6)
    for characters in product("+-9.ed \t", repeat=length)
]


def expected_field_error(field):
    text = field.strip(" \t")
    if not DECIMAL_PATTERN.fullmatch(text):
        return "not_numeric" if text else "empty"
    return None if math.isfinite(float(text)) else "not_finite"


def test_field_validation_matches_decimal_grammar_for_all_short_fields(spark):
    lines_df = make_df_from_columns(spark, {"line": FIELDS}).repartition(4)
    assert_rows_equal(
        lines_df.select("line", field_error_reason(F.col("line"))),
        [(field, expected_field_error(field)) for field in FIELDS],
    )
    expected_loaded = [
        ([float(field)],) for field in FIELDS if expected_field_error(field) is None
    ]
    assert_rows_equal(parse_lines(lines_df, width=1).loaded, expected_loaded)


def test_invalid_lines_never_bypass_rejection_via_fast_path(spark):
    lines = [f"1.5,{field}" for field in FIELDS]
    invalid_rows = [
        (line, expected_field_error(field))
        for line, field in zip(lines, FIELDS)
        if expected_field_error(field)
    ]
    edge_cases = [
        ("12", "width"),
        ("1,2,", "width"),
        ("1,2,3", "width"),
        (",1", "empty"),
        ("1,2\n", "not_numeric"),
    ]
    edge_cases += [("1," + "9" * 400, "not_finite"), ("1,1e999", "not_finite")]
    lines_df = make_df_from_columns(
        spark, {"line": [*lines, *dict(edge_cases), None, " "]}
    ).repartition(4)
    assert_rows_equal(
        parse_lines(lines_df, width=2).rejected.select("line", "reason"),
        invalid_rows + edge_cases,
    )


def test_rejected_output_does_not_split_wide_simple_lines(spark, monkeypatch):
    simple_line = ",".join([" -1.25", "7\t"] * 10_000)
    short_line = "1,2"

    def split_or_fail_on_simple_line(line):
        return F.split(
            F.when(
                line.endswith("7\t"), F.raise_error(F.lit("split in vain"))
            ).otherwise(line),
            ",",
        )

    monkeypatch.setattr(numeric_text, "split_fields", split_or_fail_on_simple_line)
    rejected_df = parse_lines(
        make_df_from_columns(spark, {"line": [simple_line, short_line]}), width=20_000
    ).rejected
    assert_rows_equal(rejected_df.select("line", "reason"), [(short_line, "width")])
