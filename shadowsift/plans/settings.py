"""Settings that, together with the input data, fully determine the result of a selection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import (
    ALPHA,
    SEED,
    TRAIN_FRACTION,
    VOTE_RATIO,
    VOTE_TRIALS,
    ZSCORE_TRIALS,
)
from shadowsift.models.forest import FULL_FOREST, ForestSize
from shadowsift.operators.decisions import (
    DECISION_RULES,
    decide_by_vote,
    decide_by_zscore,
)

REDRAW_MODES = ("none", "shadows", "both")


@dataclass(frozen=True)
class Settings:
    """Configuration for running and evaluating trials. The defaults are those of the vote rule.

    Attributes:
        rule: The decision rule: 'vote', or the z statistic 'proportion' or 'extreme'.
        n_trials: Trials per round.
        ratio: The fraction of trials in which a predictor needs a hit to pass the vote.
        alpha: The significance level of the z-tests.
        train_share: The fraction of rows to train on; the error is measured on the rest. None
            trains on all rows.
        redraw: What each trial resamples besides its forest: 'shadows', 'both' (shadows and the
            train/test split), or 'none' (one set of shadows per round).
    """

    rule: str = "vote"
    n_trials: int = VOTE_TRIALS
    ratio: float = VOTE_RATIO
    alpha: float = ALPHA
    train_share: float | None = None
    redraw: str = "shadows"
    seed: int = SEED
    size: ForestSize = FULL_FOREST

    def __post_init__(self) -> None:
        checks = {
            f"rule must be one of {DECISION_RULES}": self.rule in DECISION_RULES,
            f"redraw must be one of {REDRAW_MODES}": self.redraw in REDRAW_MODES,
            "n_trials must be at least 1": self.n_trials >= 1,
            "ratio must be from 0 to 1": 0 <= self.ratio <= 1,
            "alpha must be between 0 and 1": 0 < self.alpha < 1,
            "train_share must be between 0 and 1": self.train_share is None
            or 0 < self.train_share < 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @classmethod
    def for_rule(cls, rule: str, **overrides: Any) -> Settings:
        """Return the defaults for `rule` with `overrides` applied. The z rules run 10 trials on 70% of the rows."""
        defaults = (
            {}
            if rule == "vote"
            else {"n_trials": ZSCORE_TRIALS, "train_share": TRAIN_FRACTION}
        )
        return cls(rule, **{**defaults, **overrides})

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Settings:
        """Deserialize settings from the output of `dataclasses.asdict`."""
        return cls(**{**data, "size": ForestSize(**data["size"])})

    def split_seed(self, trial_no: int) -> int:
        """Return the seed for a trial's train/test split."""
        return self.seed + trial_no - 1 if self.redraw == "both" else self.seed

    def decide(self, counts: DataFrame) -> DataFrame:
        """Add `z`, `p_value` (both null under the vote rule) and `decision` to hit counts."""
        if self.rule != "vote":
            return decide_by_zscore(counts, self.rule, self.alpha)
        null_double = F.lit(None).cast("double")
        return decide_by_vote(
            counts.withColumns({"z": null_double, "p_value": null_double}), self.ratio
        )
