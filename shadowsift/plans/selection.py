"""All-relevant feature selection: run rounds of trials until every predictor with a hit is important.

A run checkpoints all of its state to its folder, so it can be resumed after any interruption:

    matrix/, quarantine/, settings.json    written before the first fit
    trials/                                one entry per trial: importances and holdout error
    rounds/                                one entry per round: hits, decisions, summary, active predictors
    result/                                the selected predictors, once the run has finished

A run can be resumed as soon as its matrix is stored, but becomes the `current_result` of its output
only when it has finished. Only importances and column numbers are collected to the driver. A round that
does not converge drops at least one predictor, so no limit on the number of rounds is needed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shadowsift.functions.names import quote_identifiers
from shadowsift.models.matrix import (
    TrainingMatrix,
    keyless_training_rows,
    training_rows,
)
from shadowsift.operators.decisions import (
    IMPORTANT,
    summarize_rounds,
    surviving_features,
)
from shadowsift.operators.hits import count_hits, find_shadow_hits
from shadowsift.operators.validation import ValidationResult
from shadowsift.plans.settings import Settings
from shadowsift.plans.trials import (
    AnyRound,
    TrialLog,
    can_run_trials,
    create_round,
    store_matrix,
)
from shadowsift.session import run_concurrently
from shadowsift.sources.folders import Folder
from shadowsift.sources.journal import Journal, resolve_output_folder
from shadowsift.sources.local import create_local_df

logger = logging.getLogger(__name__)

DECISIONS_SCHEMA = "round_no int, col_no int, hits bigint, n_trials bigint, z double, p_value double, decision string, feature string"
_HITS_SCHEMA = "round_no int, trial_no int, col_no int, importance double, max_shadow double, feature string"
_SUMMARY_SCHEMA = "round_no int, n_features bigint, n_hit bigint, n_important bigint, n_unimportant bigint, converged boolean"
_SELECTED_SCHEMA = "col_no int, feature string"
_ROUND_KEYS = ["round_no"]
_RESUMABLE_MARKER = "_resumable"


class Selection:
    """A finished or in-progress feature selection run, backed by its folder."""

    def __init__(self, folder: Folder) -> None:
        metadata = folder.read_json("settings.json")
        self.folder = folder
        self.settings = Settings.from_dict(metadata["settings"])
        self.predictors: list[str] = metadata["predictors"]
        self._input = (
            Folder(folder.spark, metadata["input"]) if metadata.get("input") else folder
        )
        self._trials = TrialLog(folder / "trials")
        self._rounds = Journal(folder / "rounds")
        self._result = Journal(folder / "result")

    @property
    def finished(self) -> bool:
        """Whether the run has finished and been committed."""
        return self.folder in Journal(self.folder.parent).entries()

    @property
    def matrix(self) -> DataFrame:
        """The run's training matrix: the key, the predictors and the label."""
        return self._input.read("matrix")

    @property
    def quarantine(self) -> DataFrame:
        """The input rows that failed validation, each with its rejection reason."""
        return self._input.read("quarantine")

    @property
    def importances(self) -> DataFrame:
        """The real and shadow importances of all finished trials, with each trial's `rmse`."""
        return self._trials.read()

    @property
    def hits(self) -> DataFrame:
        """The hits of all finished rounds."""
        return self._rounds.read("hits", _HITS_SCHEMA)

    @property
    def decisions(self) -> DataFrame:
        """The decisions, one row per finished round and active predictor."""
        return self._rounds.read("decisions", DECISIONS_SCHEMA)

    @property
    def summary(self) -> DataFrame:
        """The `summarize_rounds` output for all finished rounds."""
        return self._rounds.read("summary", _SUMMARY_SCHEMA)

    @property
    def errors(self) -> DataFrame:
        """The mean holdout `rmse` of each round's trials; null without a train/test split."""
        trials = self.importances.select("round_no", "trial_no", "rmse").distinct()
        return trials.groupBy("round_no").agg(F.avg("rmse").alias("rmse"))

    @property
    def outcome(self) -> DataFrame:
        """The `get_latest_decisions` output for a finished run: one row per predictor."""
        self._require_finished()
        return get_latest_decisions(self.decisions)

    @property
    def selected(self) -> DataFrame:
        """The `col_no` and `feature` of the predictors selected by a finished run."""
        self._require_finished()
        return self._result.entries()[-1].read("selected")

    def selected_names(self) -> list[str]:
        """Return the names of the selected predictors, in column order."""
        return [row.feature for row in sorted(self.selected.collect())]

    def advance(self, matrix: TrainingMatrix, max_trials: int | None = None) -> None:
        """Continue the run until it finishes or `max_trials` more trials have been fitted."""
        attempt = self._new_attempt()
        round_no, active, converged = self._progress(matrix)
        while active and not converged:
            round_no += 1
            round_ = create_round(matrix, self.settings, round_no, active)
            pending_trials = self._trials.missing(round_)
            self._trials.run(round_, pending_trials[:max_trials], attempt)
            if max_trials is not None:
                max_trials -= len(pending_trials)
                if max_trials < 0:
                    return
            active, converged = self._decide(round_)
            logger.info(
                "round %d keeps %d of %d predictors",
                round_no,
                len(active),
                len(round_.active),
            )
        selected = [(col_no, self.predictors[col_no - 1]) for col_no in active]
        with self._result.append("selected") as entry:
            entry.write(
                "selected",
                create_local_df(entry.spark, selected, _SELECTED_SCHEMA).coalesce(1),
            )
        Journal(self.folder.parent).commit(self.folder)

    def _new_attempt(self) -> int:
        attempts_folder = self.folder / "attempts"
        attempt = len(attempts_folder.names()) + 1
        attempts_folder.write_text(
            str(attempt), self.folder.spark.sparkContext.applicationId
        )
        return attempt

    def _progress(self, matrix: TrainingMatrix) -> tuple[int, list[int], bool]:
        """Return the number of finished rounds, the active predictors, and whether the run has converged."""
        rounds = self._rounds.entries()
        if not rounds:
            return (
                0,
                matrix.col_nos if can_run_trials(matrix, self.settings) else [],
                False,
            )
        state = rounds[-1].read_json("state.json")
        return len(rounds), state["active"], state["converged"]

    def _decide(self, round_: AnyRound) -> tuple[list[int], bool]:
        """Compute and store a round's decisions. Return the remaining predictors and whether it converged."""
        # A round's log has only two rows per trial and predictor, so use one partition to avoid all shuffles.
        log_df = self._trials.read_round(round_).coalesce(1)
        hits = find_shadow_hits(log_df, _ROUND_KEYS).to(
            StructType.fromDDL(_HITS_SCHEMA)
        )
        decisions = add_feature_names(
            self.settings.decide(count_hits(log_df, _ROUND_KEYS)), self.predictors
        )
        with self._rounds.append(f"round-{round_.round_no}") as entry:
            _, decisions = entry.write_all({"hits": hits, "decisions": decisions})
            summary = summarize_rounds(decisions.coalesce(1), _ROUND_KEYS)
            active_rows, summary_row, _ = run_concurrently(
                entry.spark,
                [
                    surviving_features(decisions).collect,
                    summary.first,
                    partial(entry.write, "summary", summary),
                ],
            )
            active = sorted(row.col_no for row in active_rows)
            entry.write_json(
                "state.json", {"active": active, "converged": summary_row.converged}
            )
        return active, summary_row.converged

    def _require_finished(self) -> None:
        if not self.finished:
            raise RuntimeError(
                f"the run in {self.folder.path} has not ended; resume it first"
            )


def run_selection(
    rows: ValidationResult,
    settings: Settings,
    *,
    names: Sequence[str] | None = None,
    output: str | None = None,
    max_trials: int | None = None,
) -> Selection:
    """Start a new run on the result of `training_rows`, in a subfolder of `output`.

    `names` overrides the predictors' column names and may contain duplicates. With `max_trials` the run
    stops after that many trials, and `resume_selection` continues it. If there are no valid rows, or
    the train or test set is empty, the run finishes without any rounds and selects nothing.
    """
    with _create_run_folder(rows.usable.sparkSession, output) as folder:
        matrix = store_matrix(rows, folder, names)
        folder.write_json(
            "settings.json", {"settings": asdict(settings), "predictors": matrix.names}
        )
    selection = Selection(folder)
    selection.advance(matrix, max_trials)
    return selection


def run_on_stored_matrix(
    matrix: TrainingMatrix, matrix_folder: Folder, settings: Settings, output: str
) -> Selection:
    """Run a selection on the matrix that `store_matrix` wrote to `matrix_folder`, which runs can share."""
    with _create_run_folder(matrix_folder.spark, output) as folder:
        metadata = {
            "settings": asdict(settings),
            "predictors": matrix.names,
            "input": matrix_folder.path,
        }
        folder.write_json("settings.json", metadata)
    selection = Selection(folder)
    selection.advance(matrix)
    return selection


def resume_selection(
    spark: SparkSession, output: str, max_trials: int | None = None
) -> Selection:
    """Resume the latest run in `output` from its stored state, without refitting finished trials.

    The result equals that of an uninterrupted run. A finished run is returned unchanged.
    """
    runs = Journal(Folder(spark, output), _RESUMABLE_MARKER).entries()
    if not runs:
        raise FileNotFoundError(f"no run to resume in {output}")
    selection = Selection(runs[-1])
    if not selection.finished:
        selection.advance(
            TrainingMatrix.of(selection.matrix, selection.predictors), max_trials
        )
    return selection


def select_by_vote(
    df: DataFrame,
    key: str,
    label: str | None = None,
    predictors: Sequence[str] | None = None,
    *,
    output: str | None = None,
    **settings: Any,
) -> Selection:
    """Select the predictors that exceed the maximum shadow importance in at least 10 of a round's 13 trials.

    `settings` are fields of `Settings`, such as `seed` and the forest's `size`.
    """
    return run_selection(
        training_rows(df, key, label, predictors), Settings(**settings), output=output
    )


def select_by_zscore(
    df: DataFrame,
    key: str,
    label: str | None = None,
    predictors: Sequence[str] | None = None,
    *,
    statistic: str = "proportion",
    output: str | None = None,
    **settings: Any,
) -> Selection:
    """Select the predictors whose hit rate passes a z-test, and measure the holdout error.

    Each round runs 10 trials on the same 70% training split. See `decide_by_zscore` for `statistic`.
    """
    rows = training_rows(df, key, label, predictors)
    return run_selection(rows, Settings.for_rule(statistic, **settings), output=output)


def select_from_arrays(
    df: DataFrame, column: str, *, output: str | None = None, **settings: Any
) -> Selection:
    """Like `select_by_vote`, but for numeric arrays with the label last and no key, declared width or names.

    See `keyless_training_rows` for which arrays are used. Predictors are identified by `col_no`.
    """
    return run_selection(
        keyless_training_rows(df, column), Settings(**settings), output=output
    )


def add_feature_names(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add a `feature` column with the predictor name for each `col_no`."""
    return df.withColumn(
        "feature", F.element_at(F.lit(list(predictors)), F.col("col_no"))
    )


def get_latest_decisions(decisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each predictor's `last_round`, with `hits`, `z`, `p_value` and `selected` from that round."""
    is_selected = F.col("decision") == IMPORTANT
    decision_struct = F.struct(
        F.col("hits").cast("int").alias("hits"),
        "z",
        "p_value",
        is_selected.alias("selected"),
    )
    group_keys = [*quote_identifiers(by), "col_no", "feature"]
    return (
        decisions.groupBy(group_keys)
        .agg(
            F.max("round_no").alias("last_round"),
            F.max_by(decision_struct, "round_no").alias("_verdict"),
        )
        .select(*group_keys, "last_round", "_verdict.*")
    )


def _create_run_folder(
    spark: SparkSession, output: str | None
) -> AbstractContextManager[Folder]:
    return Journal(
        resolve_output_folder(spark, output, "selection"), _RESUMABLE_MARKER
    ).append("selection")
