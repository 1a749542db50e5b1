"""Gradient-boosted trees with incremental training (warm start), which MLlib does not support.

Trees are trained level by level on the cells of a :class:`~tablecast.operators.boosting.TrainingSet`,
using residual histograms (Chen and Guestrin, 2016). If the cells fit in a single task, all models
are trained in one job, with one task per model. Otherwise each level's histogram is aggregated
across the cluster. Both strategies produce the same trees.

A tree is stored as an array with three rows. Node ``n`` (1-based) splits on feature ``tree[0, n]``
and routes bins above ``tree[1, n]`` to node ``2n + 1`` and the rest to ``2n``. ``tree[2]`` holds the
leaf values from left to right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal_sql, let_sql, quoted
from tablecast.operators.boosting import BoostedTrees, TrainingSet
from tablecast.operators.summaries import lists_to_matrix, aggregate_batches

# Maximum number of bin values (cells times features) that a single task can hold.
MAX_TASK_BINS = 10_000_000

# L2 regularisation: each leaf is shrunk as if it had this many extra rows with zero residual.
_LEAF_PRIOR = 1.0


@dataclass(frozen=True)
class Ensemble:
    """A boosted ensemble: a ``base`` prediction (the mean label) and the ``trees`` trained so far."""

    settings: BoostedTrees
    base: float
    trees: tuple[np.ndarray, ...] = ()

    def staged(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield staged predictions for the rows of ``bins``: the base, then one after each tree."""
        prediction = np.full(len(bins), self.base)
        yield prediction
        for tree in self.trees:
            prediction = (
                prediction
                + tree[2, _assign_rows_to_nodes(tree, bins, self.settings.max_depth)]
            )
            yield prediction

    def residuals(
        self, bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return each cell's total minus the weighted prediction of the full ensemble."""
        leaf_values = (
            tree[2, _assign_rows_to_nodes(tree, bins, self.settings.max_depth)]
            for tree in self.trees
        )
        return totals - weights * sum(leaf_values, self.base)


class EnsembleTrainer:
    """Incrementally trains any number of ensembles on a shared training set."""

    def __init__(
        self, settings: BoostedTrees, train_df: DataFrame, max_bins: int = MAX_TASK_BINS
    ):
        training_set = TrainingSet.prepare(settings, train_df)
        self._to_bins = training_set.to_bins
        self._names = settings.bin_columns
        # Shift bin indices by 1 so the missing-value bin, -1, becomes 0.
        self._bins = f"array({', '.join(f'{name} + 1' for name in self._names)})"
        cells_df = training_set.cells.selectExpr(
            self._bins, *training_set.cells.columns[-2:]
        )
        self._cells = cells_df.toDF("bins", "weight", "total")
        self._fits_in_a_task = training_set.cell_count * len(self._names) <= max_bins
        self._base, self._bin_count = self._cells.agg(
            F.sum("total") / F.sum("weight"), F.max(F.array_max("bins")) + 1
        ).first()

    def start(self, settings: BoostedTrees) -> Ensemble:
        """Create an empty ensemble with its own learning rate and maximum depth."""
        return Ensemble(settings, self._base)

    def binned(self, df: DataFrame, label_col: str) -> DataFrame:
        """Bin the features of ``df`` and return ``bins`` and ``label`` columns."""
        binned_df = self._to_bins.transform(df).selectExpr(
            self._bins, f"double({quoted(label_col)})"
        )
        return binned_df.toDF("bins", "label")

    def grow(
        self, ensembles: Sequence[Ensemble], tree_counts: Sequence[int]
    ) -> list[Ensemble]:
        """Return each ensemble extended by the corresponding number of trees in ``tree_counts``."""
        if not self._fits_in_a_task:
            return list(map(self._grow_on_cluster, ensembles, tree_counts))
        bin_count = self._bin_count

        def train_ensemble(cells: pa.Table) -> pa.Table:
            bins, weights, totals, model_ids = (
                column.combine_chunks() for column in cells
            )
            model_id = model_ids[0].as_py()
            bins = lists_to_matrix(bins)
            weights = weights.to_numpy()
            ensemble, trees = ensembles[model_id], []
            residuals = ensemble.residuals(bins, weights, totals.to_numpy())
            for _ in range(tree_counts[model_id]):
                histogram_fn = partial(
                    _build_histogram, bins, weights, residuals, bin_count
                )
                trees.append(tree := _grow_tree(histogram_fn, ensemble.settings))
                residuals -= (
                    weights
                    * tree[
                        2,
                        _assign_rows_to_nodes(tree, bins, ensemble.settings.max_depth),
                    ]
                )
            return pa.table({"number": model_ids[:1], "trees": [np.ravel(trees)]})

        replicated_cells = self._cells.withColumn(
            "number", F.explode(F.lit(list(range(len(ensembles)))))
        )
        replicated_cells = replicated_cells.repartition(
            len(ensembles), "number"
        ).groupBy("number")
        new_trees = dict(
            replicated_cells.applyInArrow(
                train_ensemble, "number int, trees array<double>"
            ).collect()
        )
        return [
            replace(
                ensemble,
                trees=(
                    *ensemble.trees,
                    *np.reshape(new_trees[model_id], (tree_count, 3, -1)),
                ),
            )
            for model_id, (ensemble, tree_count) in enumerate(
                zip(ensembles, tree_counts)
            )
        ]

    def pipeline(self, ensemble: Ensemble, tree_count: int) -> PipelineModel:
        """Export the first ``tree_count`` trees as a persistable pipeline that runs in the JVM."""
        trees = [
            {
                "inputs": list(map(int, features)),
                "cuts": list(map(int, thresholds)),
                "leaves": list(leaf_values),
            }
            for features, thresholds, leaf_values in ensemble.trees[:tree_count]
        ]
        trees_schema = (
            "array<struct<inputs: array<int>, cuts: array<int>, leaves: array<double>>>"
        )
        depth = ensemble.settings.max_depth
        child_sql = "2 * _node + int(_bins[_tree.inputs[_node]] > _tree.cuts[_node])"
        leaf_sql = f"aggregate(sequence(1, {depth}), 1, (_node, _level) -> {child_sql}) - {2**depth}"
        sum_sql = f"""aggregate(
            {typed_literal_sql(trees, trees_schema)}, {ensemble.base!r}D,
            (_sum, _tree) -> _sum + _tree.leaves[{leaf_sql}]
        )"""
        prediction_sql = f"{let_sql(_bins=self._bins, result=sum_sql)} AS {quoted(ensemble.settings.output)}"
        statement = f"SELECT * EXCEPT ({', '.join(self._names)}), {prediction_sql} FROM __THIS__"
        return PipelineModel([self._to_bins, SQLTransformer(statement=statement)])

    def _grow_on_cluster(self, ensemble: Ensemble, tree_count: int) -> Ensemble:
        cells_df, bin_count = self._cells, self._bin_count

        def aggregate_histogram(tree: np.ndarray, level: int) -> np.ndarray:
            def build_batch_histogram(
                bins: pa.Array, weights: pa.Array, totals: pa.Array
            ) -> np.ndarray:
                bins = lists_to_matrix(bins)
                weights = weights.to_numpy()
                residuals = ensemble.residuals(bins, weights, totals.to_numpy())
                return _build_histogram(
                    bins, weights, residuals, bin_count, tree, level
                )

            return aggregate_batches(cells_df, build_batch_histogram)

        for _ in range(tree_count):
            tree = _grow_tree(aggregate_histogram, ensemble.settings)
            ensemble = replace(ensemble, trees=(*ensemble.trees, tree))
        return ensemble


def _assign_rows_to_nodes(tree: np.ndarray, bins: np.ndarray, level: int) -> np.ndarray:
    """Return the left-to-right index of the node that each row of ``bins`` reaches at ``level``."""
    features, thresholds = tree[:2].astype(np.int64)
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    node = np.ones(len(bins), np.int64)
    for _ in range(level):
        node = 2 * node + (bins.take(row_offsets + features[node]) > thresholds[node])
    return node - 2**level


def _build_histogram(
    bins: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    bin_count: int,
    tree: np.ndarray,
    level: int,
) -> np.ndarray:
    """Sum the weights and residuals by node, feature and bin for one tree ``level``."""
    shape = 2**level, bins.shape[1], bin_count
    node_feature_indices = _assign_rows_to_nodes(tree, bins, level)[:, None] * shape[
        1
    ] + np.arange(shape[1])
    flat_indices = (node_feature_indices * bin_count + bins).ravel()
    stats = (stat.repeat(shape[1]) for stat in (weights, residuals))
    return np.reshape(
        [np.bincount(flat_indices, stat, np.prod(shape)) for stat in stats], (2, *shape)
    )


def _grow_tree(
    histogram_fn: Callable[..., np.ndarray], settings: BoostedTrees
) -> np.ndarray:
    """Grow a tree using each node's highest-gain split. Nodes with no gain route all rows left."""
    tree = np.zeros((3, 2**settings.max_depth))
    for level in range(settings.max_depth):
        left_sums = histogram_fn(tree, level).cumsum(axis=-1)
        weights, residuals = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=-1
        )
        leaf_values = residuals / (weights + _LEAF_PRIOR)
        scores = np.where(
            weights.all(axis=-1), (leaf_values * residuals).sum(axis=-1), -1
        )
        scores[:, 0, -1] = (leaf_values * residuals)[:, 0, -1, 0]

        # Pick the first split among those tied up to rounding error, so summation order is irrelevant.
        flat_scores = scores.reshape(2**level, -1)
        nodes = np.arange(2**level)
        best_splits = (
            flat_scores >= flat_scores.max(axis=1, keepdims=True) * (1 - 1e-9)
        ).argmax(axis=1)
        features, thresholds = np.divmod(best_splits, scores.shape[-1])
        is_split = thresholds < scores.shape[-1] - 1
        tree[:2, 2**level + nodes] = features, np.where(
            is_split, thresholds, np.iinfo(np.int32).max
        )
    tree[2] = settings.learning_rate * leaf_values[nodes, features, thresholds].ravel()
    return tree
