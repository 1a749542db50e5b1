"""Data splitting, hyperparameter tuning and model evaluation on held-out data.

``key_cols`` uniquely identify a row. Splits, folds and permutations are derived from them, so they
do not depend on input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.draws import random_bits, uniform_int, weighted_choice
from tablecast.functions.numbers import finite_or_null, is_finite, mape
from tablecast.operators.boosting import (
    BoostedTrees,
    TrainingSet,
    compute_staged_errors,
)
from tablecast.session import run_concurrently
from tablecast.sources.scratch import scratch_tables

_TUNABLE_PARAMS = ("learning_rate", "n_estimators", "max_depth")

# Feature values are permuted within random blocks of about this many rows.
_SHUFFLE_BLOCK_ROWS = 1_000


def random_split(
    df: DataFrame, key_cols: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add a ``split`` column by weighted random choice among the names in ``weights``."""
    return df.withColumn("split", weighted_choice(weights, key_cols, seed, "split"))


class NegatedMapeEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Negated MAPE, as in :func:`grid_search`, for tuning estimators with ``CrossValidator``."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        error = mape(
            finite_or_null(F.col(self.getLabelCol())), F.col(self.getPredictionCol())
        )
        return dataset.agg(F.coalesce(-error, F.lit(math.nan))).first()[0]


@dataclass(frozen=True)
class SearchResult:
    """The best hyperparameters, their model refitted on all rows, and every candidate's scores."""

    best: BoostedTrees
    model: PipelineModel
    scores: DataFrame
    training_rows: int


def grid_search(
    estimator: BoostedTrees,
    grid: Mapping[str, Sequence[float]],
    df: DataFrame,
    key_cols: Sequence[str],
    num_folds: int = 3,
    seed: int = 0,
) -> SearchResult:
    """Cross-validate every combination in ``grid`` using mean absolute percentage error (MAPE).

    ``scores`` has the grid's columns, ``mean_score`` (negated MAPE), ``std_score``, ``score_rank``
    and ``is_best``. Ties are broken by lower learning rate, then by smaller model.

    ``df`` is scanned once. All fits share one aggregation and run concurrently. Candidates that
    differ only in ``n_estimators`` share a fit, since the smaller model is a prefix of the larger.
    """
    if not set(grid) <= set(_TUNABLE_PARAMS):
        raise ValueError(
            f"only {_TUNABLE_PARAMS} can be tuned, not {sorted(set(grid) - set(_TUNABLE_PARAMS))}"
        )
    candidates = [
        replace(estimator, **dict(zip(grid, values)))
        for values in product(*grid.values())
    ]
    folds_df = df.withColumn(
        "_fold", uniform_int(0, num_folds - 1, key_cols, seed, "fold")
    )
    with scratch_tables(df.sparkSession) as materialise:
        examples_df = materialise(
            estimator.examples(folds_df, "_fold").sortWithinPartitions("_fold")
        )
        training_set = TrainingSet.prepare(estimator, examples_df, keep=["_fold"])
        errors = _compute_fold_errors(candidates, training_set, examples_df, num_folds)
        row_count = examples_df.count()

    def sort_key(candidate: BoostedTrees) -> tuple[float, ...]:
        return fmean(errors[candidate]), *(
            getattr(candidate, name) for name in _TUNABLE_PARAMS
        )

    ranked = sorted(errors, key=sort_key)
    scores = [
        {
            **{name: getattr(candidate, name) for name in grid},
            "mean_score": -fmean(errors[candidate]),
            "std_score": pstdev(errors[candidate]),
            "score_rank": pa.scalar(rank, pa.int32()),
            "is_best": rank == 1,
        }
        for rank, candidate in enumerate(ranked, start=1)
    ]
    scores_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(scores))
    return SearchResult(ranked[0], training_set.fit(ranked[0]), scores_df, row_count)


def _compute_fold_errors(
    candidates: Sequence[BoostedTrees],
    training_set: TrainingSet,
    folds_df: DataFrame,
    num_folds: int,
) -> dict[BoostedTrees, list[float]]:
    """Compute each candidate's MAPE on each fold after training on the remaining folds."""
    label = F.col(candidates[0].label).cast("double")
    fold = F.col("_fold")
    # MAPE equals the mean absolute error weighted by 1 / |label|, times the mean weight.
    valid_df = folds_df.where(is_finite(label) & (label != 0))
    weight = 1 / F.abs(label)
    mean_weights = dict(valid_df.groupBy(fold).agg(F.avg(weight)).collect())
    if len(mean_weights) < max(num_folds, 2):
        raise ValueError("each of at least two folds needs a row with a non-zero label")

    def compute_error_curve(run: tuple[BoostedTrees, int]) -> list[float]:
        estimator, test_fold = run
        model = training_set.fit(estimator, where=fold != test_fold)
        errors = compute_staged_errors(
            model, valid_df.where(fold == test_fold), "absolute", weight
        )
        return [error * mean_weights[test_fold] for error in errors]

    max_trees = max(candidate.n_estimators for candidate in candidates)
    shared_estimators = {
        candidate: replace(candidate, n_estimators=max_trees)
        for candidate in candidates
    }
    runs = list(product(dict.fromkeys(shared_estimators.values()), range(num_folds)))
    curves = dict(
        zip(runs, run_concurrently(folds_df.sparkSession, compute_error_curve, runs))
    )
    return {
        candidate: [
            curves[estimator, i][candidate.n_estimators - 1] for i in range(num_folds)
        ]
        for candidate, estimator in shared_estimators.items()
    }


def compute_boosting_curve(
    model: PipelineModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute train and test RMSE per ``tree_count``; ``is_best`` flags the lowest test error."""
    spark = train_df.sparkSession
    train_errors, test_errors = run_concurrently(
        spark,
        lambda df: compute_staged_errors(model, df, "squared"),
        [train_df, test_df],
    )
    tree_counts = range(1, len(test_errors) + 1)
    best_count = min(tree_counts, key=lambda count: test_errors[count - 1])
    curve = {
        "tree_count": pa.array(tree_counts, pa.int32()),
        "train_rmse": pa.array(
            map(math.sqrt, train_errors), pa.float64(), from_pandas=True
        ),
        "test_rmse": pa.array(
            map(math.sqrt, test_errors), pa.float64(), from_pandas=True
        ),
        "is_best": [count == best_count for count in tree_counts],
    }
    return spark.createDataFrame(pa.table(curve))


def permutation_importance(
    estimator: BoostedTrees,
    model: PipelineModel,
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Compute the ``mape_increase`` over ``base_mape`` from permuting each input ``feature``.

    ``feature_rank`` is 1 for the largest increase. All features are scored in a single pass.
    """

    def variant_mape(permuted_feature: str | None) -> Column:
        label = F.when(
            F.col("_shuffled").eqNullSafe(permuted_feature), F.col(estimator.label)
        )
        return mape(label, F.col(estimator.output))

    importances = [
        F.struct(
            (variant_mape(None) - variant_mape(name)).alias("order"),
            F.lit(name).alias("feature"),
            (variant_mape(name) - variant_mape(None)).alias("mape_increase"),
        )
        for name in estimator.inputs
    ]
    ranked_df = model.transform(
        _build_permuted_variants(estimator, df, key_cols, seed)
    ).agg(
        variant_mape(None).alias("base_mape"),
        F.sort_array(F.array(*importances)).alias("outcomes"),
    )
    return ranked_df.select("base_mape", F.posexplode("outcomes")).select(
        "col.feature",
        "base_mape",
        "col.mape_increase",
        (F.col("pos") + 1).alias("feature_rank"),
    )


def _build_permuted_variants(
    estimator: BoostedTrees, df: DataFrame, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return each labelled row unchanged, plus a copy per permuted feature, named in ``_shuffled``.

    Rows are assigned to random blocks and randomly ordered, then each takes the next row's value,
    wrapping around within its block. This permutes a column without a global row number.
    """
    labelled_df = df.where(is_finite(F.col(estimator.label)))
    max_block_id = labelled_df.count() // _SHUFFLE_BLOCK_ROWS
    block_window = Window.partitionBy(
        uniform_int(0, max_block_id, key_cols, seed, "block")
    )
    window = block_window.orderBy(random_bits(key_cols, seed, "shuffle"))
    features = F.struct(*estimator.inputs)
    next_features = F.coalesce(
        F.lead(features).over(window), F.first(features).over(window)
    )

    shuffled = F.col("_shuffled")
    neighbour = F.col("_neighbour")
    exprs = {
        n: F.when(shuffled == n, neighbour[n]).otherwise(F.col(n))
        for n in estimator.inputs
    }
    return (
        labelled_df.select(
            estimator.label, *estimator.inputs, next_features.alias("_neighbour")
        )
        .withColumn("_shuffled", F.explode(F.lit([None, *estimator.inputs])))
        .withColumns(exprs)
    )
