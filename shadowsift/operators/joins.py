"""Skew-tolerant joins that add group-level values to each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifiers

MAX_BROADCAST_ROWS = 1_000_000
_NUM_SALT_BUCKETS = 32


def join_group_values(
    df: DataFrame, group_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `group_df`, which has one row per value of `by`, onto `df`.

    This replaces a window aggregate, which would move each group into a single task. Null keys
    form a group like any other. The null-safe join keys also give each side its own shuffle, which
    lets adaptive query execution broadcast a side that turns out to be small, or else split a skewed
    group across tasks. If `by` is empty, the single row is added through a scalar subquery.
    """
    value_cols = quote_identifiers(
        column for column in group_df.columns if column not in by
    )
    if not by:
        global_values = group_df.select(F.struct(value_cols)).scalar()
        return df.withColumn("_overall", global_values).select(
            *quote_identifiers(df.columns), "_overall.*"
        )
    key_aliases = {key: f"_group_{index}" for index, key in enumerate(by)}
    right_df = group_df.select(
        *(quoted_col(key).alias(alias) for key, alias in key_aliases.items()),
        *value_cols,
    )
    join_conditions = [
        quoted_col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(right_df, join_conditions, how).drop(*key_aliases.values())


def join_stream_with_lookup(
    stream: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a stream with a narrow static lookup table.

    Stateful streams run without adaptive query execution, so the join strategy is chosen here: broadcast
    the lookup if it has at most `max_broadcast_rows` rows, or else salt the join on `spread_by` to split hot keys.
    """
    if lookup.count() <= max_broadcast_rows:
        return stream.join(F.broadcast(lookup), list(on))
    salted_stream = stream.withColumn(
        "_salt", F.pmod(F.hash(quoted_col(spread_by)), _NUM_SALT_BUCKETS)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_stream.join(replicated_lookup.hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )
