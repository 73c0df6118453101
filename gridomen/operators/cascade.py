"""Cascade scoring that filters each batch down to its highest-confidence warnings.

Each round rescales features over the remaining devices, so a device passes only if it still scores
high relative to the other candidates. All batches are scored together. Each round is materialized
because it reads its input twice, which would otherwise double the query plan every round.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, when

from gridomen.execution import scratch_table
from gridomen.operators.batches import Batches
from gridomen.operators.labels import OUTAGE_EXPECTED, OUTAGE_NOT_EXPECTED
from gridomen.operators.scaling import SCALED, BatchScaler
from gridomen.settings import Scaling


class Scorer(Protocol):
    """A model that predicts outage probability from scaled features selected by name."""

    @property
    def features(self) -> list[str]:
        """Feature names, in the order the model expects them in ``scaled``."""

    def score_scaled(self, df: DataFrame) -> DataFrame:
        """Add ``p_outage`` from the ``scaled`` column."""


class Rescoring:
    """Scoring strategies for ``candidates``, which has one row of raw features per batch and ``dev_name``."""

    def __init__(self, candidates: Batches, model: Scorer, scaling: Scaling) -> None:
        self._candidates = candidates
        self._batch = candidates.key
        self._model = model
        self._scaler = BatchScaler(model.features, scaling)

    def once(self) -> DataFrame:
        """Return every candidate with its ``p_outage`` from a single round."""
        return self._score(self._candidates.rows).drop("batch_rows")

    def outcomes(self, thresholds: Sequence[float]) -> DataFrame:
        """Return every candidate with ``rounds_passed``, its final ``p_outage`` and ``flagged``."""
        rounds = self._rounds(thresholds)
        outcome_dfs = [
            df.filter(~_exceeds_threshold(threshold))
            for df, threshold in zip(rounds, thresholds)
        ]
        outcome_dfs.append(rounds[-1].filter(_exceeds_threshold(thresholds[-1])))
        combined = _union_with_index(outcome_dfs, "rounds_passed", start=0)
        return combined.withColumn("flagged", col("rounds_passed") == len(thresholds))

    def survivors(self, thresholds: Sequence[float]) -> DataFrame:
        """Return the candidates that exceed every round's threshold, with their final ``p_outage``."""
        return self._rounds(thresholds)[-1].filter(_exceeds_threshold(thresholds[-1]))

    def round_counts(self, thresholds: Sequence[float]) -> DataFrame:
        """Count the devices that ``entered`` and ``survived`` each round, per batch."""
        counts = self.outcomes(thresholds).groupBy(self._batch, "rounds_passed").count()
        rounds = posexplode(lit(list(thresholds))).alias("earlier", "threshold")
        return (
            counts.select("*", rounds)
            .groupBy(self._batch, expr("earlier + 1 AS round_no"), "threshold")
            .agg(
                expr("sum(if(rounds_passed >= earlier, count, 0)) AS entered"),
                expr("sum(if(rounds_passed > earlier, count, 0)) AS survived"),
            )
        )

    def until_stable(self, threshold: float) -> DataFrame:
        """Rescore each batch until it stops shrinking; ``dropped_in_round`` is null for retained devices."""
        rounds = []
        scored = scratch_table(self._score(self._candidates.rows))
        while not rounds or not scored.isEmpty():
            rounds.append(scored.select(self._batch, "dev_name", "p_outage"))
            remaining = scored.filter(_exceeds_threshold(threshold)).select(
                *self._candidates.rows.columns, col("batch_rows").alias("entered")
            )
            scored = scratch_table(
                self._score(remaining).filter("batch_rows < entered")
            )
        final_scores = (
            _union_with_index(rounds, "round_no", start=1)
            .groupBy(self._batch, "dev_name")
            .agg(
                expr("max(round_no) AS round_no"),
                expr("max_by(p_outage, round_no) p_outage"),
            )
        )
        dropped_in_round = when(~_exceeds_threshold(threshold), col("round_no")).alias(
            "dropped_in_round"
        )
        return final_scores.select(
            self._batch, "dev_name", dropped_in_round, "p_outage"
        )

    def _rounds(self, thresholds: Sequence[float]) -> list[DataFrame]:
        rounds, remaining = [], self._candidates.rows
        for threshold in thresholds:
            rounds.append(scratch_table(self._score(remaining).drop("batch_rows")))
            remaining = (
                rounds[-1].filter(_exceeds_threshold(threshold)).drop("p_outage")
            )
        return rounds

    def _score(self, df: DataFrame) -> DataFrame:
        scaled = self._scaler.transform(self._candidates.narrowed(df))
        return self._model.score_scaled(scaled).drop(SCALED)


def with_prediction(scored: DataFrame) -> DataFrame:
    """Append the ``predicted`` class and ``p_no_outage``, and move ``p_outage`` to the last column."""
    predicted = when(_exceeds_threshold(0.5), OUTAGE_EXPECTED).otherwise(
        OUTAGE_NOT_EXPECTED
    )
    return scored.select(
        *(name for name in scored.columns if name != "p_outage"),
        predicted.alias("predicted"),
        (1 - col("p_outage")).alias("p_no_outage"),
        "p_outage",
    )


def select_warnings(outcomes: DataFrame) -> DataFrame:
    """Return the flagged outcomes in the detail report schema."""
    return with_prediction(outcomes.filter("flagged").drop("rounds_passed", "flagged"))


def _exceeds_threshold(threshold: float) -> Column:
    """Check ``p_outage > threshold``; false for the nulls from a model trained on no examples."""
    return (col("p_outage") > threshold).eqNullSafe(True)


def _union_with_index(
    dfs: Sequence[DataFrame], index_column: str, start: int
) -> DataFrame:
    indexed_dfs = (
        df.withColumn(index_column, lit(index)) for index, df in enumerate(dfs, start)
    )
    return reduce(DataFrame.unionByName, indexed_dfs)
