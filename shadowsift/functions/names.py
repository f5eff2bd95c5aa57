"""Helpers for column names from header files, which may contain dots or quotes, or be empty or duplicated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Backtick-quote `name` so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply `quote_identifier` to each of `names`."""
    return [quote_identifier(name) for name in names]


def quoted_col(name: str) -> Column:
    """Return the column with the literal name `name`."""
    return F.col(quote_identifier(name))


def double_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares each of `names` as a double."""
    return ", ".join(f"{name} double" for name in quote_identifiers(names))


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Convert header names into unique, non-empty column names.

    An empty name becomes `col_<position>`. A reserved or duplicate name (compared case-insensitively,
    as in Spark) gets the suffix `_<position>`. All other names are unchanged.
    """
    used_names = {name.lower() for name in reserved}
    result = []
    for position, name in enumerate(names, start=1):
        candidate = name or f"col_{position}"
        while candidate.lower() in used_names:
            candidate = f"{candidate}_{position}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result
