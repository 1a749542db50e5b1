"""Tune boosted trees with successive halving (Jamieson and Talwalkar, 2016) and early stopping.

All candidates start with a small tree budget, and the best half advances to the next, larger one.
Training resumes from the previous round's trees and never goes past the early stopping point.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecast.operators.boosting import BoostedTrees
from tablecast.operators.growing import MAX_TASK_BINS, Ensemble, EnsembleTrainer
from tablecast.operators.summaries import lists_to_matrix, aggregate_batches
from tablecast.operators.tuning import SearchResult
from tablecast.sources.scratch import scratch_tables

_TUNABLE_PARAMS = ("learning_rate", "max_depth")
_SCORES_SCHEMA = """
    tree_budget int, score_rank int, learning_rate double, max_depth int, trees_grown int,
    best_trees int, validation_mape double
"""


@dataclass
class _Candidate:
    """An ensemble, its lowest validation ``error`` and the tree count that first reached it."""

    ensemble: Ensemble
    error: float = math.inf
    best_trees: int = 1

    @property
    def merit(self) -> tuple[float, ...]:
        return self.error, *(
            getattr(self.ensemble.settings, name) for name in _TUNABLE_PARAMS
        )

    def due(self, budget: int, patience: int) -> int:
        """Return the number of trees left to train, assuming the error does not improve."""
        return min(budget, self.best_trees + patience) - len(self.ensemble.trees)


def successive_halving(
    estimator: BoostedTrees,
    param_grid: Sequence[Mapping[str, float]],
    train_df: DataFrame,
    validation_df: DataFrame,
    budgets: Sequence[int] = (25, 50, 100, 200),
    patience: int = 10,
    max_task_bins: int = MAX_TASK_BINS,
) -> SearchResult:
    """Select the ``learning_rate`` and ``max_depth`` in ``param_grid`` by validation MAPE.

    Each round trains the remaining candidates up to its tree budget, stopping early after
    ``patience`` consecutive trees without improvement on ``validation_df``. ``scores`` has one row
    per round and candidate: ``tree_budget``, ``score_rank``, the hyperparameters, ``trees_grown``,
    ``best_trees`` and ``validation_mape``. Ties go to the lower learning rate, then the lower
    depth. The returned model is the best candidate, truncated to its best iteration.
    """
    if not param_grid or not all(
        set(params) <= set(_TUNABLE_PARAMS) for params in param_grid
    ):
        raise ValueError(
            f"give at least one candidate, with no settings but {_TUNABLE_PARAMS}"
        )
    if (
        not budgets
        or list(budgets) != sorted(set(budgets))
        or min(*budgets, patience) < 1
    ):
        raise ValueError(
            "the budgets must rise, and they and the patience must be positive"
        )
    spark, scores = train_df.sparkSession, []
    with scratch_tables(spark) as write_scratch:
        examples_df = write_scratch(estimator.examples(train_df))
        trainer = EnsembleTrainer(estimator, examples_df, max_task_bins)
        scorable_df = estimator.examples(validation_df).filter(
            F.col(estimator.label) != 0
        )
        holdout_df = write_scratch(trainer.binned(scorable_df, estimator.label))

        candidates = [
            _Candidate(trainer.start(replace(estimator, **params)))
            for params in param_grid
        ]
        for budget in budgets:
            while active := [
                candidate
                for candidate in candidates
                if candidate.due(budget, patience) > 0
            ]:
                tree_counts = [candidate.due(budget, patience) for candidate in active]
                _train_and_score_candidates(active, tree_counts, trainer, holdout_df)
            candidates.sort(key=lambda candidate: candidate.merit)
            for rank, candidate in enumerate(candidates, start=1):
                num_trees = len(candidate.ensemble.trees)
                scores.append(
                    (
                        budget,
                        rank,
                        *candidate.merit[1:],
                        num_trees,
                        candidate.best_trees,
                        candidate.error,
                    )
                )
            candidates = candidates[: math.ceil(len(candidates) / 2)]
        row_count = examples_df.count()

    best = candidates[0]
    best_estimator = replace(best.ensemble.settings, n_estimators=best.best_trees)
    schema = StructType.fromDDL(_SCORES_SCHEMA)
    scores_df = spark.createDataFrame(
        pa.table(dict(zip(schema.names, zip(*scores)))), schema
    )
    return SearchResult(
        best_estimator,
        trainer.pipeline(best.ensemble, best.best_trees),
        scores_df,
        row_count,
    )


def _train_and_score_candidates(
    candidates: Sequence[_Candidate],
    tree_counts: Sequence[int],
    trainer: EnsembleTrainer,
    holdout_df: DataFrame,
) -> None:
    """Train all ``candidates`` in one job, then evaluate every boosting iteration in another."""
    ensembles = trainer.grow(
        [candidate.ensemble for candidate in candidates], tree_counts
    )
    sums = aggregate_batches(holdout_df, partial(_sum_staged_errors, ensembles))
    if sums is None:
        raise ValueError("no validation row has a finite label other than 0")
    end_offsets = np.cumsum([len(ensemble.trees) for ensemble in ensembles])
    for candidate, ensemble, errors in zip(
        candidates, ensembles, np.split(sums / sums[-1], end_offsets)
    ):
        candidate.ensemble = ensemble
        candidate.error, candidate.best_trees = (
            float(errors.min()),
            int(errors.argmin()) + 1,
        )


def _sum_staged_errors(
    ensembles: Sequence[Ensemble], bins: pa.Array, labels: pa.Array
) -> np.ndarray:
    """Return the sum of relative errors per ensemble and iteration, followed by the row count."""
    bins, labels, sums = lists_to_matrix(bins), labels.to_numpy(), []
    for ensemble in ensembles:
        sums += [
            np.abs(1 - predictions / labels).sum()
            for predictions in ensemble.staged(bins)
        ][1:]
    return np.array([*sums, len(labels)])
