"""Build report tables from logged runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.operators.history import decide_logged_runs
from shadowsift.operators.hits import clean_log, find_shadow_hits
from shadowsift.sources.journal import publish


class SelectionReport(NamedTuple):
    """The report tables, as read back from the output folder."""

    importances: DataFrame
    hits: DataFrame
    decisions: DataFrame
    selected: DataFrame


def write_report(
    tables: Mapping[str, DataFrame],
    output: str | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish `tables` together, replacing the previous report in `output`, and read them back."""
    with publish(next(iter(tables.values())).sparkSession, output, "report") as folder:
        return dict(zip(tables, folder.write_all(tables, file_format)))


def write_selection_report(
    log_df: DataFrame,
    runs_df: DataFrame,
    output: str | None = None,
    file_format: str = "parquet",
) -> SelectionReport:
    """Publish the importances, hits, decisions and selected features for the runs in `runs_df`.

    The log is cleaned once, and each downstream table is derived from those already written.
    """
    with publish(log_df.sparkSession, output, "report") as folder:
        importances_df = folder.write(
            "importances",
            clean_log(log_df).join(runs_df, "run_id", "left_semi"),
            file_format,
        )
        raw_decisions_df = decide_logged_runs(
            importances_df, runs_df.select("run_id", "rule_name")
        ).drop("rule_name")
        tables = {
            "hits": find_shadow_hits(importances_df),
            "decisions": raw_decisions_df.where(F.col("col_no").isNotNull()),
        }
        hits_df, decisions_df = folder.write_all(tables, file_format)
        selected_df = decisions_df.where("selected").select(
            "run_id", "round_no", "col_no"
        )
        return SelectionReport(
            importances_df,
            hits_df,
            decisions_df,
            folder.write("selected", selected_df, file_format),
        )


def count_report_rows(report: SelectionReport, runs_df: DataFrame) -> DataFrame:
    """Return each run's round count as `n_rounds` and its row count in each report table as `n_<table>`."""
    tables = {
        "rounds": report.importances.select("run_id", "round_no").distinct(),
        **report._asdict(),
    }
    tagged_dfs = [
        df.select("run_id", F.lit(name).alias("table"))
        for name, df in {**tables, "runs": runs_df}.items()
    ]
    count_exprs = [
        F.count_if(F.col("table") == name).alias(f"n_{name}") for name in tables
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy("run_id").agg(*count_exprs)
