"""Streaming job that computes per-round vote decisions from an incoming feature importance log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import VOTE_RATIO
from shadowsift.operators.decisions import decide_by_vote
from shadowsift.operators.hits import count_hits
from shadowsift.plans.tallies import HIT_COUNT_KEYS, BucketedLog
from shadowsift.sources.folders import Folder
from shadowsift.sources.keyed_table import KeyedTable
from shadowsift.streaming.job import StreamJob

_DECISIONS_SCHEMA = (
    "run_id bigint, round_no int, col_no int, hits bigint, decision string"
)


class VoteDecisions(StreamJob):
    """Upserts a round's decisions once it reaches its planned trial count, recomputing them on late rows.

    `runs` is a static table of `run_id`, `rule_name` and `n_trials`. Only runs that use the vote
    rule are processed.
    """

    def __init__(
        self, runs: DataFrame, ratio: float = VOTE_RATIO, output: str | None = None
    ) -> None:
        super().__init__(runs.sparkSession, output)
        self._ratio = ratio
        self._plans = runs.where(F.col("rule_name") == "vote").select(
            "run_id", F.col("n_trials").alias("planned")
        )
        self._decisions = KeyedTable(
            self.journal, "decisions", HIT_COUNT_KEYS, _DECISIONS_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        log_df = BucketedLog(self.journal).add(
            batch_df.join(self._plans, "run_id", "left_semi"), batch_id, entry
        )
        completed_df = (
            count_hits(log_df)
            .join(self._plans, "run_id")
            .where(F.col("n_trials") >= F.col("planned"))
        )
        self._decisions.upsert(
            entry,
            decide_by_vote(completed_df, self._ratio).select(
                *HIT_COUNT_KEYS, "hits", "decision"
            ),
        )

    def result(self) -> DataFrame:
        """Return `hits` and `decision` for each non-shadow column logged in a completed round."""
        return self._decisions.read()
