"""Trial execution: fit a random forest on the active predictors and a fresh shadow (permuted copy) of each."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.models.binned_forest import (
    BinnedForest,
    Binning,
    should_use_binned_forest,
)
from shadowsift.models.matrix import ROW_KEY, TrainingMatrix
from shadowsift.operators.blocks import Block, BlockedMatrix, kept
from shadowsift.operators.permutation import ShadowPool
from shadowsift.operators.sampling import is_training_row, train_test_split
from shadowsift.operators.statistics import compute_rmse
from shadowsift.operators.validation import ValidationResult
from shadowsift.plans.settings import Settings
from shadowsift.session import cached, run_concurrently
from shadowsift.sources.folders import Folder, read_from_folders
from shadowsift.sources.journal import Journal, publish
from shadowsift.sources.local import create_empty_df, create_local_df

TRIAL_SCHEMA = (
    "round_no int, trial_no int, col_no int, feature string, is_shadow boolean, importance double, "
    "n_train bigint, n_test bigint, rmse double, attempt int"
)
# Avoid small partitions: each adds one histogram per node to a fit, and concurrent trials already use all cores.
MIN_PARTITION_CELLS = 1 << 20

_TASKS_PER_CORE = 4


class TrialResult(NamedTuple):
    """The feature importances and holdout metrics of one trial."""

    real: np.ndarray
    shadow: np.ndarray
    n_test: int
    rmse: float | None


class Round:
    """A round of trials on one set of active predictors.

    Each trial draws its own shadows, over all rows, from the round's `ShadowPool`. Run trials inside
    `prepared()`, which caches that pool.
    """

    def __init__(
        self,
        matrix: TrainingMatrix,
        settings: Settings,
        round_no: int,
        active: Sequence[int],
    ) -> None:
        self.matrix = matrix
        self.settings = settings
        self.round_no = round_no
        self.active = active
        self._partitions = matrix.partitions(len(active), MIN_PARTITION_CELLS)
        packed_df = matrix.packed(active)
        salt = f"{settings.seed}/{round_no}"
        self._pool = ShadowPool(
            packed_df, ROW_KEY, len(active), matrix.n_rows, self._partitions, salt
        )

    @property
    def concurrent_trials(self) -> int:
        """The number of trials to run at once: just enough to saturate the cluster, as each caches its own shadows."""
        cores = self.matrix.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(_TASKS_PER_CORE * cores / self._partitions)

    @contextmanager
    def prepared(self) -> Iterator[None]:
        """Materialize the shadow pool so concurrent trials do not race to compute it, and unpersist it on exit."""
        with cached(self._pool.rows) as pool_df:
            pool_df.count()
            yield

    def shadowed(self, trial_no: int) -> DataFrame:
        """Return a trial's input rows, with the array columns `predictors` and `shadows`."""
        return self._pool.draw(1 if self.settings.redraw == "none" else trial_no)

    def fit(self, trial_no: int) -> TrialResult:
        """Run one trial. The result is deterministic given the data, the settings and the trial number."""
        rng = random.Random(f"{self.settings.seed}/{self.round_no}/{trial_no}")
        regressor = self.settings.size.regressor(seed=rng.getrandbits(62))
        # Spark ML breaks split ties in favor of the lowest feature indices, which inflates their
        # importance in deep trees. To counter this, each trial rotates the columns by a random offset.
        n_features = 2 * len(self.active)
        rotation = rng.randrange(n_features)
        features = F.slice(
            F.concat("predictors", "shadows", "predictors", "shadows"),
            rotation + 1,
            n_features,
        )
        examples = self.shadowed(trial_no).select(
            ROW_KEY, array_to_vector(features).alias("features"), "label"
        )
        with cached(examples):
            train, test = self._split(examples, trial_no)
            model = regressor.fit(train)
            n_test, rmse = (
                (0, None) if test is None else self._error(model.transform(test))
            )
        real, shadow = np.split(
            np.roll(model.featureImportances.toArray(), rotation), 2
        )
        return TrialResult(real, shadow, n_test, rmse)

    def _split(
        self, examples: DataFrame, trial_no: int
    ) -> tuple[DataFrame, DataFrame | None]:
        if self.settings.train_share is None:
            return examples, None
        return train_test_split(
            examples,
            ROW_KEY,
            self.settings.train_share,
            self.settings.split_seed(trial_no),
        )

    def _error(self, predictions: DataFrame) -> tuple[int, float]:
        """Return the number of holdout rows and their RMSE on the label's original scale."""
        metrics = compute_rmse(predictions).first()
        return metrics.n_rows, metrics.rmse * self.matrix.labels.unit


class BinnedRound:
    """A `Round` for large tables that bins the rows once for all trials. Trials must run inside `prepared()`."""

    _binned: BlockedMatrix
    _shared_sides: RDD | None

    def __init__(
        self,
        matrix: TrainingMatrix,
        settings: Settings,
        round_no: int,
        active: Sequence[int],
    ) -> None:
        self.matrix = matrix
        self.settings = settings
        self.round_no = round_no
        self.active = active
        split_trials = range(1, settings.n_trials + 1) if settings.train_share else ()
        self._split_seeds = sorted(
            {settings.split_seed(trial_no) for trial_no in split_trials}
        )

    @property
    def concurrent_trials(self) -> int:
        """As for `Round`, but at least two, so one trial can run tasks while the other chooses its tree splits."""
        blocks = self._binned.blocks
        return max(
            math.ceil(
                _TASKS_PER_CORE
                * blocks.context.defaultParallelism
                / blocks.getNumPartitions()
            ),
            2,
        )

    @contextmanager
    def prepared(self) -> Iterator[None]:
        """Bin the rows by the quantiles of the first trial's training set, and unpersist them on exit.

        With `redraw='none'`, all trials also share one set of shadows, which is materialized here.
        """
        matrix, settings = self.matrix, self.settings
        train_flags = [
            is_training_row(ROW_KEY, settings.train_share, seed)
            for seed in self._split_seeds
        ]
        train_matrix = (
            replace(matrix, rows=matrix.rows.where(train_flags[0]))
            if train_flags
            else matrix
        )
        binning = Binning.of(
            train_matrix,
            self.active,
            settings.size.max_bins,
            f"{settings.seed}/{self.round_no}",
        )
        with (
            binning.blocks(matrix.rows, matrix.n_rows, train_flags) as self._binned,
            (
                self._sides(1) if settings.redraw == "none" else nullcontext()
            ) as self._shared_sides,
        ):
            if self._shared_sides is not None:
                self._shared_sides.count()
            yield

    def shadow_salt(self, trial_no: int) -> str:
        """Return the salt that a trial passes to `BlockedMatrix.with_shadows`."""
        return f"{self.settings.seed}/{self.round_no}/{1 if self.settings.redraw == 'none' else trial_no}"

    def fit(self, trial_no: int) -> TrialResult:
        """Run one trial. The result is deterministic given the data, the settings and the trial number."""
        matrix, settings = self.matrix, self.settings
        seed = random.Random(f"{settings.seed}/{self.round_no}/{trial_no}").getrandbits(
            62
        )
        n_test, rmse = 0, None
        with (
            self._sides(trial_no)
            if self._shared_sides is None
            else nullcontext(self._shared_sides)
        ) as split_rdd:
            train = split_rdd.map(itemgetter(0))
            test = split_rdd.map(itemgetter(1))
            forest = BinnedForest.fit(
                train, matrix.n_rows, range(2 * len(self.active)), settings.size, seed
            )
            if self._split_seeds:
                n_test, scaled_rmse = forest.error(test)
                rmse = scaled_rmse * matrix.labels.unit
        return TrialResult(*np.split(forest.importances, 2), n_test, rmse)

    def _sides(self, trial_no: int) -> AbstractContextManager[RDD]:
        """Persist the (train, test) split of each block, including the trial's shadows."""
        split_index = (
            self._split_seeds.index(self.settings.split_seed(trial_no))
            if self._split_seeds
            else None
        )
        return kept(
            self._binned.with_shadows(self.shadow_salt(trial_no)).map(
                partial(_split_block, side=split_index)
            )
        )


AnyRound = Round | BinnedRound


def create_round(
    matrix: TrainingMatrix, settings: Settings, round_no: int, active: Sequence[int]
) -> AnyRound:
    """Create a `Round` or `BinnedRound` based on the matrix and forest size. All rounds of a run use the same type."""
    return (BinnedRound if should_use_binned_forest(matrix, settings.size) else Round)(
        matrix, settings, round_no, active
    )


class TrialLog:
    """The stored importances of finished trials. Each trial is committed atomically."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._journal = Journal(folder)

    def missing(self, round_: AnyRound) -> list[int]:
        """Return the numbers of a round's unfinished trials."""
        finished = self._journal.by_tag()
        return [
            trial_no
            for trial_no, tag in _build_trial_tags(round_).items()
            if tag not in finished
        ]

    def run(self, round_: AnyRound, trial_nos: Sequence[int], attempt: int = 1) -> None:
        """Fit the given trials concurrently, committing each as soon as it finishes."""
        jobs = [
            partial(self._run_trial, round_, trial_no, attempt)
            for trial_no in trial_nos
        ]
        if jobs:
            with round_.prepared():
                run_concurrently(self._spark, jobs, round_.concurrent_trials)

    def read(self) -> DataFrame:
        """Return one row per finished trial and real or shadow column (see `TRIAL_SCHEMA`)."""
        # Trials finish in any order. Read them in a fixed order so floating-point sums are bitwise reproducible.
        entries = [entry for _, entry in sorted(self._journal.by_tag().items())]
        return (
            read_from_folders(entries, "importances")
            if entries
            else create_empty_df(self._spark, TRIAL_SCHEMA)
        )

    def read_round(self, round_: AnyRound) -> DataFrame:
        """Like `read`, but for a single finished round."""
        finished = self._journal.by_tag()
        return read_from_folders(
            [finished[tag] for tag in _build_trial_tags(round_).values()], "importances"
        )

    def _run_trial(self, round_: AnyRound, trial_no: int, attempt: int) -> None:
        result = round_.fit(trial_no)
        matrix = round_.matrix
        trial_metadata = (
            matrix.n_rows - result.n_test,
            result.n_test,
            result.rmse,
            attempt,
        )
        rows = [
            (
                round_.round_no,
                trial_no,
                col_no,
                matrix.names[col_no - 1],
                is_shadow,
                importance,
                *trial_metadata,
            )
            for is_shadow, importances in ((False, result.real), (True, result.shadow))
            for col_no, importance in zip(round_.active, importances)
        ]
        with self._journal.append(_build_trial_tags(round_)[trial_no]) as entry:
            entry.write(
                "importances",
                create_local_df(entry.spark, rows, TRIAL_SCHEMA).coalesce(1),
            )


def store_matrix(
    rows: ValidationResult, folder: Folder, names: Sequence[str] | None = None
) -> TrainingMatrix:
    """Write the `matrix` and `quarantine` tables, so that every trial starts from a plain table scan."""
    valid_df, _ = folder.write_all(
        {"matrix": rows.usable, "quarantine": rows.quarantined}
    )
    return TrainingMatrix.of(valid_df, names)


def can_run_trials(matrix: TrainingMatrix, settings: Settings) -> bool:
    """Return whether every trial has a non-empty training set and, with a split, a non-empty test set."""
    if settings.train_share is None or not matrix.n_rows:
        return matrix.n_rows > 0
    seeds = {
        settings.split_seed(trial_no) for trial_no in range(1, settings.n_trials + 1)
    }
    n_train = matrix.rows.agg(
        *(
            F.count_if(is_training_row(ROW_KEY, settings.train_share, seed))
            for seed in seeds
        )
    )
    return all(0 < n < matrix.n_rows for n in n_train.first())


def run_first_round(
    matrix: TrainingMatrix, settings: Settings, folder: Folder
) -> DataFrame:
    """Run one round on all predictors, write it to a `TrialLog` in `folder`, and return the logged rows."""
    trial_log = TrialLog(folder)
    if can_run_trials(matrix, settings):
        round_ = create_round(matrix, settings, 1, matrix.col_nos)
        trial_log.run(round_, trial_log.missing(round_))
    return trial_log.read()


def run_trials(
    rows: ValidationResult, settings: Settings, output: str | None = None
) -> DataFrame:
    """Run one round of trials on the result of `training_rows`, without a decision rule; see `TrialLog.read`."""
    with publish(rows.usable.sparkSession, output, "trials") as folder:
        return run_first_round(store_matrix(rows, folder), settings, folder / "trials")


def _split_block(block: Block, side: int | None) -> tuple[Block, Block | None]:
    return (
        (block, None)
        if side is None
        else (block.where(block.flags[side]), block.where(~block.flags[side]))
    )


def _build_trial_tags(round_: AnyRound) -> dict[int, str]:
    trial_nos = range(1, round_.settings.n_trials + 1)
    return {
        trial_no: f"round-{round_.round_no}-trial-{trial_no}" for trial_no in trial_nos
    }
