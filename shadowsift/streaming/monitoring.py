"""Streaming jobs that monitor incoming observations (`obs_id`, `unit_id`, `ts` and numeric columns)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.defaults import ALPHA, SEED
from shadowsift.functions.names import double_fields_ddl, quote_identifiers
from shadowsift.functions.numeric import critical_z, finite_or_null, z_score
from shadowsift.models.forest import (
    FULL_FOREST,
    Forest,
    ForestSize,
    fit_forest,
    predict,
)
from shadowsift.operators.joins import join_stream_with_lookup
from shadowsift.operators.reshape import unpivot_to_cells
from shadowsift.operators.statistics import (
    compute_column_moments,
    merge_moments,
    add_normal_p_value,
)
from shadowsift.operators.validation import validate_rows
from shadowsift.session import cached
from shadowsift.sources.folders import Folder
from shadowsift.sources.journal import Journal
from shadowsift.sources.local import create_empty_df
from shadowsift.streaming.job import StreamJob, deduplicate_stream

_PREDICTIONS_SCHEMA = "obs_id bigint, label double, prediction double"
_MOMENTS_SCHEMA = (
    "obs_date date, feature string, n bigint, mean double, variance double, stddev double, "
    "lowest double, highest double"
)
_ALERTS_SCHEMA = "obs_id bigint, feature string, unit_id bigint, reading double, z double, p_value double"


class DailyMoments(StreamJob):
    """Maintains `compute_column_moments` per day of `ts`. Late rows count toward their event date."""

    def __init__(
        self, spark: SparkSession, columns: Sequence[str], output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self._columns = columns

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.select(
            "obs_id",
            F.to_date("ts").alias("obs_date"),
            *quote_identifiers(self._columns),
        )
        return deduplicate_stream(
            dated_df.where(F.col("obs_date").isNotNull()), ["obs_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        batch_moments_df = compute_column_moments(
            batch_df, self._columns, ["obs_date"]
        ).where(F.col("n") > 0)
        entry.write(
            "moments", merge_moments(self.result(), batch_moments_df, ["obs_date"])
        )

    def result(self) -> DataFrame:
        """Return one row per `obs_date` and `feature` that has at least one finite value."""
        entries = self.journal.entries()
        return (
            entries[-1].read("moments")
            if entries
            else create_empty_df(self.folder.spark, _MOMENTS_SCHEMA)
        )


class ZScoreAlerts(StreamJob):
    """Appends an alert for each reading whose z-score against its unit's baseline has a p-value below `alpha`."""

    def __init__(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        alpha: float = ALPHA,
        output: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._columns, self._alpha = columns, alpha
        self._baselines = Journal(self.folder / "baseline")

    def fix_baseline(self, history_df: DataFrame) -> None:
        """Save the per-unit moments of `history_df` as the baseline, unless one already exists.

        A column only gets a baseline in units where it has at least two distinct finite values.
        """
        if not self._baselines.entries():
            deduplicated_df = history_df.where(
                F.col("unit_id").isNotNull()
            ).dropDuplicates(["obs_id"])
            moments_df = compute_column_moments(
                deduplicated_df, self._columns, ["unit_id"]
            ).where(F.col("stddev") > 0)
            with self._baselines.append("baseline") as entry:
                entry.write(
                    "moments", moments_df.select("unit_id", "feature", "mean", "stddev")
                )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        baseline_entries = self._baselines.entries()
        if not baseline_entries:
            raise RuntimeError("call fix_baseline before starting the stream")
        readings_df = unpivot_to_cells(stream_df, ["obs_id", "unit_id"], self._columns)
        z = z_score(finite_or_null(F.col("reading")), F.col("mean"), F.col("stddev"))
        alerts_df = (
            join_stream_with_lookup(
                readings_df,
                baseline_entries[0].read("moments"),
                ["unit_id", "feature"],
                spread_by="obs_id",
            )
            .select("obs_id", "feature", "unit_id", "reading", z.alias("z"))
            .where(F.abs("z") > critical_z(self._alpha))
        )
        return deduplicate_stream(alerts_df, ["obs_id", "feature"])

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        entry.write("alerts", add_normal_p_value(batch_df))

    def result(self) -> DataFrame:
        """Return one row per alert: `obs_id`, `feature`, `unit_id`, `reading`, `z` and `p_value`."""
        return self.journal.read("alerts", _ALERTS_SCHEMA)


class ObservationScoring(StreamJob):
    """Scores each observation with a saved random forest and quarantines invalid rows."""

    def __init__(
        self, spark: SparkSession, predictors: Sequence[str], output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self._predictors = predictors
        self._forests = Journal(self.folder / "forest")

    def fix_forest(
        self, history_df: DataFrame, size: ForestSize = FULL_FOREST, seed: int = SEED
    ) -> bool:
        """Fit a forest on `history_df` and save it, unless this job already has one.

        Returns whether a saved forest is now available. Fitting requires at least one valid row.
        """
        if self._forests.entries():
            return True
        forest = fit_forest(
            history_df, "obs_id", "label", self._predictors, size=size, seed=seed
        )
        if forest:
            with self._forests.append("forest") as entry:
                forest.save(entry)
        return forest is not None

    @cached_property
    def forest(self) -> Forest:
        """The saved forest, loaded once and reused across micro-batches."""
        forest_entries = self._forests.entries()
        if not forest_entries:
            raise RuntimeError("call fix_forest before starting the stream")
        return Forest.load(forest_entries[0])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(
                "obs_id", *quote_identifiers(self.forest.predictors), "label"
            ),
            ["obs_id"],
        )

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        with cached(batch_df):
            valid_df, quarantined_df = validate_rows(batch_df, self.forest.predictors)
            entry.write(
                "predictions",
                predict(self.forest, valid_df).select("obs_id", "label", "prediction"),
            )
            entry.write("quarantine", quarantined_df)

    def quarantine(self) -> DataFrame:
        """Return the observations with non-finite predictors, which are listed in `faulty_columns`."""
        schema = f"obs_id bigint, {double_fields_ddl(self._predictors)}, label double, faulty_columns array<string>"
        return self.journal.read("quarantine", schema)

    def result(self) -> DataFrame:
        """Return `obs_id`, `label` and `prediction` for each scored observation."""
        return self.journal.read("predictions", _PREDICTIONS_SCHEMA)
