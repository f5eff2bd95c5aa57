"""Parsing and validation of unquoted comma-separated fields, optionally padded with spaces and tabs.

A number is ASCII digits with an optional sign, decimal point and exponent, or one of `NON_FINITE_LITERALS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shadowsift.functions.numeric import is_finite

NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def trim(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs from `text`. Other whitespace is preserved."""
    return F.btrim(text, F.lit(" \t"))


def is_blank(text: Column) -> Column:
    """Return true if `text` is empty or contains only spaces and tabs."""
    return trim(text) == ""


def split_fields(line: Column) -> Column:
    """Split `line` on commas. A trailing comma produces an empty last field."""
    return F.split(line, ",")


def has_only_numeric_chars(text: Column) -> Column:
    """Return true if `text` contains only decimal number characters, commas and padding.

    For such text, Spark's cast accepts only valid numbers. Without this check it also accepts `1d` or `0x1p3`.
    """
    return ~text.rlike(r"[^-+0-9.eE, \t]")


def is_simple_numeric_row(line: Column, n_fields: int) -> Column:
    """Return true if `line` is exactly `n_fields` short numbers without exponents, which are always finite."""
    number_pattern = r"[ \t]*+[-+]?+[0-9]{1,30}+(?:\.[0-9]*+)?+[ \t]*+"
    # Possessive quantifiers avoid backtracking and recursion, regardless of line length.
    return line.rlike(rf"\A(?:{number_pattern}(?:,(?!\z)|\z)){{{n_fields}}}+\z")


def field_error_reason(field: Column) -> Column:
    """Return 'empty', 'not_numeric' or 'not_finite' for an invalid `field`, or null for a finite number."""
    value = field.try_cast("double")
    return (
        F.when(is_blank(field), "empty")
        .when(trim(field).isin(*NON_FINITE_LITERALS), "not_finite")
        .when(~has_only_numeric_chars(field) | value.isNull(), "not_numeric")
        .when(~is_finite(value), "not_finite")
    )


def parse_header_fields(header_text: Column) -> Column:
    """Return the trimmed column names from the last non-blank line of a header file, or null if there is none."""
    lines = F.filter(F.split(header_text, r"\r?\n"), lambda line: ~is_blank(line))
    return F.transform(split_fields(F.try_element_at(lines, F.lit(-1))), trim)
